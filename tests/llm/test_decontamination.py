"""Test decontamination against a brute-force n-gram lookup. The benchmark items defined here are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from shelfscore.llm import queries
from shelfscore.llm.decontamination import decontaminate, find_contamination
from shelfscore.llm.suffix_automaton import SuffixAutomaton
from shelfscore.operators.reshape import literal_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    read_rows,
)

ITEMS_SCHEMA = {"item_id": "bigint", "text": "string"}


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_contamination(rows, items, ngram_size=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def test_query_matches_brute_force(spark, sample_dir):
    tables = read_rows(sample_dir, "documents", "doc_id", "text"), read_rows(
        sample_dir, "benchmark", *ITEMS_SCHEMA
    )
    expected = [
        (
            *leading_fields,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *leading_fields, item_ids, contaminated in compute_expected_contamination(
            *tables
        )
    ]
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        result_df
    )
    assert_same_rows(result_df.drop("longest_match"), expected)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_finds_all_ngrams_and_longest_match(seed):
    rng = random.Random(seed)
    items = [
        (item_id, rng.choices([b"a", b"b", b"c"], k=rng.randint(2, 12)))
        for item_id in range(8)
    ]
    words = rng.choices([b"a", b"b", b"c", b"x"], [5, 5, 5, 1], k=400)
    automaton = SuffixAutomaton.of(items, 5)
    text, matches = b"".join(words), set()
    for end, state, match_length in automaton.occurrences(words):
        size, item_ids = automaton.windows[state]
        matches |= {(end, size, item_id) for item_id in item_ids}
        lengths = [
            n
            for n in range(1, min(end, 12) + 1)
            for _, item in items
            if text[end - n : end] in b"".join(item)
        ]
        assert match_length == max(lengths)
    items_with_ngram_size = [
        (item_id, min(5, len(item)), b"".join(item)) for item_id, item in items
    ]
    assert matches == {
        (end, n, item_id)
        for item_id, n, item in items_with_ngram_size
        for end in range(n, 401)
        if text[end - n : end] in item
    }


@pytest.mark.parametrize("automaton_bytes", [10**6, 20_000])
def test_handles_edge_cases_with_single_and_multiple_blocks(spark, automaton_bytes):
    items = [
        (10, generate_text(10, 5000)),
        (9, generate_text(5, 20).upper()),
        (9, "ONE."),
        (None, "12, 345"),
        (3, None),
        (4, "?!"),
    ]
    rows = [
        *make_edge_case_documents(),
        (20, "-".join(generate_text(5, 12).split())),
        (21, "Éone one_one"),
    ]
    benchmark_df = literal_table(spark, items, ITEMS_SCHEMA)
    result_rows = find_contamination(
        documents(spark, rows), benchmark_df, automaton_bytes=automaton_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in result_rows
    ]
    assert_same_rows(actual, compute_expected_contamination(rows, items))
    assert_extra_columns_unchanged(result_rows)


def test_drops_documents_at_coverage_threshold_and_removes_matches_below_it(spark):
    rows = [
        (1, f"Secret; answer {generate_text(1, 38)}"),
        (2, f"é: Secret; answer! {generate_text(1, 38)}"),
        (3, "answer"),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    decontaminated_df = decontaminate(
        docs_df, literal_table(spark, [(1, "secret answer")], ITEMS_SCHEMA)
    )
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(
        decontaminated_df.select("doc_id", "text"),
        [(2, f"é: ! {generate_text(1, 38)}"), *rows[2:]],
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), literal_table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    assert (
        decontaminate(
            documents(spark, [(1, "a")]), literal_table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
