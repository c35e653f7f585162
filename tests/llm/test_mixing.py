"""Test source mixing against independently computed targets and check its invariants."""

import math
from collections import Counter
from itertools import cycle

import pytest

from shelfscore.llm import queries
from shelfscore.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
)


def size(text):
    return len((text or "").encode().split())


def sum_by_source(pairs):
    totals = Counter()
    for source, amount in pairs:
        totals[source] += amount
    return totals


def compute_expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    remaining_budget, capped_targets = 1.5 * source_sizes.total(), {}
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | shares
        for source in sources_over_cap:
            capped_targets[source], remaining_budget = (
                2.0 * source_sizes[source],
                remaining_budget - 2 * source_sizes[source],
            )
            del weights[source]


def test_query_meets_targets_to_nearest_word(spark, sample_dir):
    docs = {
        doc_id: fields
        for doc_id, *fields in read_rows(
            sample_dir, "documents", "doc_id", "source", "text"
        )
    }
    source_sizes = sum_by_source((source, size(text)) for source, text in docs.values())
    targets = compute_expected_targets(source_sizes)
    plan = queries.source_mix(spark, sample_dir).collect()
    expected = [
        (doc_id, size(text), source_sizes[source], targets[source])
        for doc_id, (source, text) in docs.items()
    ]
    assert_same_rows([row[:4] for row in plan], expected)
    sampled_sizes = sum_by_source((docs[row.doc_id][0], row.taken) for row in plan)
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    assert sum(row.taken % row.size > 0 for row in plan) <= len(source_sizes)


def test_edge_case_mix_matches_planned_word_counts_regardless_of_partitioning(spark):
    rows = [
        *make_edge_case_documents(),
        *[(30, generate_text(30, 700), "aa", "hot")] * 100,
    ]
    targets = compute_expected_targets(
        sum_by_source((row[3], size(row[1])) for row in rows)
    )
    mixed = mix_sources(documents(spark, rows), queries.MIX_CONFIG)
    assert_no_python_udfs(mixed)
    mixed = mixed.collect()
    assert sum_by_source((row.source, size(row.text)) for row in mixed) == {
        source: math.floor(target + 0.5) for source, target in targets.items()
    }
    assert all(
        any(
            row[0] == mixed_row.doc_id and row[1].startswith(mixed_row.text)
            for row in rows
        )
        for mixed_row in mixed
    )
    assert_extra_columns_unchanged(mixed)
    plan = plan_mix(
        documents(spark, rows[::-1]).repartition(7), queries.MIX_CONFIG
    ).collect()
    assert len(plan) == len(rows)
    assert +sum_by_source((row.doc_id, row.taken) for row in plan) == sum_by_source(
        (row.doc_id, size(row.text)) for row in mixed
    )


def test_named_weights_with_unreachable_budget_stop_at_max_epochs(spark):
    rows = [
        (1, "a b c d", None, "x"),
        (2, "e f", None, None),
        (3, "g h", None, "unlisted"),
    ]
    mixed_df = mix_sources(
        documents(spark, rows), MixConfig({"x": 1, None: 3}, scale=10, max_epochs=1.5)
    )
    assert_same_rows(
        mixed_df.select("text", "epoch"),
        [("a b c d", 0), ("a b", 1), ("e f", 0), ("e", 1)],
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(documents(spark, []), queries.MIX_CONFIG).isEmpty()
    with pytest.raises(ValueError, match="weights"):
        plan_mix(documents(spark, []), MixConfig([-1]))
