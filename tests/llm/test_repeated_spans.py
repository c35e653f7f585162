"""Test repeated span removal against brute-force sliding-window counts and check the suffix index lifecycle."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from shelfscore.llm import queries, repeated_spans, suffix_index
from shelfscore.llm.repeated_spans import cut_repeats, remove_repeated_spans
from shelfscore.llm.suffix_index import SuffixIndex, anchored_contexts
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    read_rows,
)


def compute_expected_span_removals(rows, min_bytes):
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        hash(data[start : start + min_bytes])
        for _, data in encoded_docs
        for start in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if window_counts[hash(data[start : start + min_bytes])] > 1:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def extract_span_removals(rows):
    return [
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    ]


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(kept_bytes) + (num_removed := sum(end - start for start, end in spans)),
            num_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in compute_expected_span_removals(
            read_rows(sample_dir, "documents", "doc_id", "text"), 400
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.repeated_spans(spark, sample_dir), expected)


def test_query_measures_span_length_in_bytes_not_words(spark, tmp_path):
    # Synthetic passages of 80 words each.
    below_threshold = " ".join(f"a{i:03}" for i in range(80))
    at_threshold = below_threshold.replace("a", "b") + "."
    rows = [
        (1, f"<{below_threshold}>"),
        (2, f"[{below_threshold}]"),
        (3, f"<{at_threshold}>"),
        (4, f"[{at_threshold}]"),
    ]
    documents(spark, rows).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (1, 401, 0, 0, sha256(f"<{below_threshold}>".encode()).hexdigest()),
        (2, 401, 0, 0, sha256(f"[{below_threshold}]".encode()).hexdigest()),
        (3, 402, 400, 1, sha256(b"<>").hexdigest()),
        (4, 402, 400, 1, sha256(b"[]").hexdigest()),
    ]
    result_df = queries.repeated_spans(spark, str(tmp_path))
    assert_same_rows(
        result_df.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"),
        expected,
    )


def test_handles_edge_cases_and_min_bytes_boundary(spark):
    at_threshold = generate_text(20, 100)[:400]
    below_threshold = generate_text(21, 100)[:399]
    rows = [
        *make_edge_case_documents(),
        (20, f"<{at_threshold}>{below_threshold}<"),
        (21, f"[{at_threshold}]{below_threshold}["),
        (22, "z" * 401),
        (23, "y" * 400),
        (24, f"{generate_text(22, 90)}|{generate_text(22, 90)}"),
    ]
    result_rows = remove_repeated_spans(documents(spark, rows), batches=2).collect()
    assert_same_rows(
        extract_span_removals(result_rows), compute_expected_span_removals(rows, 400)
    )
    assert_extra_columns_unchanged(result_rows)


def test_handles_hot_suffixes_spanning_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "BYTES_PER_BLOCK", 24 * 5)
    monkeypatch.setattr(suffix_index, "ENTRIES_PER_BLOCK", 50)
    rng = random.Random(1)

    def generate_noise():
        return "".join(rng.choices("ab\0", k=rng.randint(0, 25)))

    passages = ["a hot passage, 20 by", "short and hot", "ab" * 9]
    rows = [
        (doc_id, generate_noise() + rng.choice(passages) + generate_noise())
        for doc_id in range(400)
    ]
    result_rows = remove_repeated_spans(
        documents(spark, rows), min_bytes=24, batches=1
    ).collect()
    assert_same_rows(
        extract_span_removals(result_rows), compute_expected_span_removals(rows, 24)
    )


def test_index_merges_equal_sized_levels_and_persists_across_reopens(spark, tmp_path):
    rows = [
        (doc_id, f"{generate_text(doc_id, 400)} {generate_text(100 + doc_id % 3, 20)}")
        for doc_id in range(5)
    ]
    level_size_history = []
    for row in rows:
        index = SuffixIndex(spark, str(tmp_path), min_bytes=60, depth=16, shards=2)
        index.add(documents(spark, [row]))
        level_size_history.append(
            [level.last_batch - level.first_batch + 1 for level in index.levels()]
        )
    assert level_size_history == [[1], [2], [2, 1], [4], [4, 1]]
    assert_same_rows(
        extract_span_removals(cut_repeats(documents(spark, rows), index).collect()),
        compute_expected_span_removals(rows, 60),
    )

    older_df, newer_df = (
        index._read_array(level.array_folder) for level in index.levels()
    )
    assert "Exchange" not in get_physical_plan(
        suffix_index._find_shared_suffixes(newer_df, older_df)
    )
    merged_df = suffix_index._merge_suffix_arrays(newer_df, older_df)
    assert "Exchange" not in get_physical_plan(merged_df)
    assert_same_rows(
        merged_df.select("suffix"),
        {row[:1] for row in older_df.collect() + newer_df.collect()},
    )
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, str(tmp_path), min_bytes=61, depth=16)


def test_each_window_of_large_text_has_exactly_one_context():
    data = random.Random(2).randbytes(1_200_000)
    contexts = list(anchored_contexts(data, 400, 64))
    assert [start for start, _, _ in contexts] == [
        0,
        *(end - 399 for _, _, end in contexts[:-1]),
    ]
    assert contexts[-1][2] == len(data)
    assert all(
        end - 400 <= anchor <= start + 400 - 64 for start, anchor, end in contexts
    )


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, []), batches=2).isEmpty()
