"""Test near-duplicate detection against an all-pairs comparison and check similarity sketch properties."""

import random
from itertools import combinations

import numpy as np
import pytest

from shelfscore.llm import near_duplicates, queries
from shelfscore.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfscore.llm.similarity_sketch import (
    EMPTY_BIN,
    SimilarityConfig,
    fast_sketch,
    symmetric_difference_lower_bound,
    parity_bitmap,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
)


def compute_expected_near_duplicates(rows, threshold_percent):
    shingle_sets = []
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        shingle_sets.append(
            {
                hash(tuple(words[start : start + 5]))
                for start in range(max(1, len(words) - 4) if words else 0)
            }
        )
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and 100 * min_size >= threshold_percent * max_size
            and groups[a] is not groups[b]
        ):
            intersection_size = len(shingle_sets[a] & shingle_sets[b])
            if 100 * intersection_size >= threshold_percent * (
                min_size + max_size - intersection_size
            ):
                for member in (merged_group := groups[a] | groups[b]):
                    groups[member] = merged_group
    for row, shingles, group in zip(rows, shingle_sets, groups):
        component_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield row[0], len(shingles), component_id, row[0] == component_id


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_brute_force(spark, sample_dir):
    expected = list(
        compute_expected_near_duplicates(
            read_rows(sample_dir, "documents", "doc_id", "text"), 85
        )
    )
    assert not all(row[-1] for row in expected)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    chain_rows = [
        (100 - step, " ".join(generate_text(30, 200).split()[5 * step : 5 * step + 80]))
        for step in range(20)
    ]
    # Sharing 16 of 20 shingles exactly meets the Jaccard threshold; 15 of 19 falls below it.
    boundary_rows = [
        (20, generate_text(31, 24)),
        (21, generate_text(31, 20)),
        (22, generate_text(32, 23)),
        (23, generate_text(32, 19)),
    ]
    rows = [
        *make_edge_case_documents(),
        *chain_rows,
        *boundary_rows,
        (24, "ONE"),
        (25, "one one"),
        (26, "É"),
        (27, "é"),
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows)),
        compute_expected_near_duplicates(rows, 80),
    )


def test_skewed_lsh_buckets_preserve_connected_components(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODES_PER_BLOCK", 3)
    rng = random.Random(4)
    variants = [
        apply_random_edits(generate_text(40, 100), rng, rng.randint(1, 3))
        for _ in range(150)
    ]
    boilerplate = [
        f"{generate_text(41, 60)} {generate_text(1000 + i // 2, 12 + i % 2)}"
        for i in range(150)
    ]
    rows = list(enumerate([*variants, *boilerplate, *[variants[0]] * 150]))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(rows_per_band=2)
    )
    assert_same_rows(groups_df, compute_expected_near_duplicates(rows, 80))


def test_keeps_one_row_per_duplicate_group(spark):
    docs_df = documents(spark, [*make_edge_case_documents(), (2, "")])
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert_same_rows(
        [(row.doc_id,) for row in deduplicated_rows],
        [(doc_id,) for doc_id in (1, 2, 2, 3, 4, 5, 7, 7, None, -8, 9, 10)],
    )
    assert list(deduplicated_rows[0].asDict()) == docs_df.columns
    assert_extra_columns_unchanged(deduplicated_rows)


def test_handles_heavily_duplicated_rows(spark):
    rows = [
        *[(None, generate_text(50, 90))] * 200,
        *[(None, None)] * 200,
        *[(3, generate_text(51, 90))] * 200,
    ]
    deduplicated_rows = drop_near_duplicates(
        documents(
            spark, [*rows, (8, generate_text(50, 91)), (9, generate_text(51, 91))]
        )
    ).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated_rows],
        [(3, generate_text(51, 90)), (8, generate_text(50, 91)), *[(None, None)] * 200],
    )
    assert_extra_columns_unchanged(deduplicated_rows)


@pytest.mark.parametrize("size", [1, 3, 40, 3000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(60):
        elements = rng.integers(2**63, size=5 * size, dtype=np.uint64)
        left_sketch = fast_sketch(elements[: 4 * size], 256)
        right_sketch = fast_sketch(elements[size:], 256)
        assert EMPTY_BIN not in fast_sketch(elements[:size], 256)
        estimates.append(np.mean(left_sketch == right_sketch))
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.015)
    assert np.std(estimates) < 1.25 * (0.6 * 0.4 / 256) ** 0.5


def test_parity_bitmaps_never_overestimate_symmetric_difference():
    elements = np.random.default_rng(5).integers(2**63, size=400, dtype=np.uint64)
    for left_size, right_size in combinations(range(1, 400, 13), 2):
        left_bitmap, right_bitmap = parity_bitmap(elements[:left_size]), parity_bitmap(
            elements[:right_size]
        )
        bitmap_args = [
            value
            for bitmap in (left_bitmap, right_bitmap)
            for value in (int.from_bytes(bitmap, "little"), 8 * len(bitmap))
        ]
        assert (
            0 < symmetric_difference_lower_bound(*bitmap_args) <= right_size - left_size
        )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
