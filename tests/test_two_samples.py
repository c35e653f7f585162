"""Check rank tests, running totals and run numbering against reference implementations."""

import math
import random
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfscore.operators.joins import BROADCAST_LIMIT_SETTING
from shelfscore.operators.ordering import with_running_totals, with_run_numbers
from shelfscore.operators.reshape import literal_table
from shelfscore.operators.two_samples import (
    kolmogorov_smirnov,
    mann_whitney,
    pairwise_mann_whitney,
)
from shelfscore.plans.hypotheses import run_pairwise_rank_tests
from shelfscore.queries.inference import pairwise_rank_tests
from shelfscore.queries.shared_sql import FACETED_SCORES
from shelfscore.session import SHUFFLE_PARTITIONS_KEY, temporary_setting
from tests.helpers import assert_same_rows

VALUE_COUNTS_SCHEMA = {
    "key": "string",
    "value": "double",
    "first": "bigint",
    "second": "bigint",
}
GAMES_SCHEMA = {
    "row_no": "bigint",
    "price_group": "string",
    "wilson_score": "double",
    "owners_min_known": "boolean",
    "owners_midpoint": "double",
}


def compute_mann_whitney_u(a: np.ndarray, b: np.ndarray) -> tuple:
    u_stat = float((a[:, None] > b).sum() + (a[:, None] == b).sum() / 2)
    n = len(a) + len(b)
    tie_counts = np.unique(np.concatenate([a, b]), return_counts=True)[1]
    n_pairs = len(a) * len(b)
    variance = (
        n_pairs / 12 * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
    )
    p_value = (
        math.erfc(abs(u_stat - n_pairs / 2) / math.sqrt(2 * variance))
        if len(tie_counts) > 1
        else 1.0
    )
    return len(a), len(b), u_stat, u_stat / n_pairs, p_value


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Return sorted ``(key, place, state)`` rows with one hot key that spans several range partitions."""
    rng = random.Random(5)
    keys = sorted(rng.choice([7, rng.randrange(30)]) for _ in range(600))
    return [
        (key, position, 1 if 150 < position < 330 else rng.randrange(3))
        for position, key in enumerate(keys)
    ]


@pytest.fixture
def six_levels(spark) -> DataFrame:
    """Return 600 distinct values in six groups, so each value is used in 5 of the 15 pairwise comparisons."""
    return spark.range(600).selectExpr(
        "'all' AS facet", "id % 6 AS label", "double(id) AS value"
    )


@pytest.fixture
def stored(spark, monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames checkpointed during a test, since checkpointing drops their lineage from later plans."""
    checkpointed_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return checkpointed_dfs


def test_pairwise_rank_tests(spark, data_dir, sql):
    scores = sql.sql(
        f"WITH {FACETED_SCORES} FROM faceted WHERE facet <> 'is_free'"
    ).df()
    expected = []
    for facet, rows in scores.groupby("facet"):
        groups = {label: group.w.to_numpy() for label, group in rows.groupby("label")}
        tests = [
            (facet, a, b, *compute_mann_whitney_u(groups[a], groups[b]))
            for a, b in combinations(sorted(groups), 2)
        ]
        tests.sort(key=lambda test: test[-1])
        holm_p_values = accumulate(
            (min(1.0, (len(tests) - i) * test[-1]) for i, test in enumerate(tests)), max
        )
        expected += [
            (*test, p_value, p_value < 0.05)
            for test, p_value in zip(tests, holm_p_values)
        ]
    assert_same_rows(pairwise_rank_tests(spark, data_dir), expected, 1e-7)


@pytest.mark.parametrize(
    ("partitions", "broadcast_limit"), [("1", "1000000"), ("13", "1000000"), ("5", "0")]
)
def test_rank_tests_handle_edge_cases_across_partition_boundaries(
    spark, partitions, broadcast_limit
):
    rng = random.Random(3)
    scores = {
        "": [-0.0, 0.0, 0.5, 1.0],
        "ends": [0.0, 0.01, 0.99, 1.0],
        "flat": [0.5] * 60,
        "lone": [0.5],
        "wide": [round(rng.random(), 2) for _ in range(150)],
    }
    valid_rows = [
        (label, score) for label, values in scores.items() for score in values
    ]
    invalid_rows = [
        (None, 0.5),
        ("wide", None),
        ("wide", math.nan),
        ("flat", math.inf),
        ("unscored", None),
    ]
    rows = [(i, *row, None, None) for i, row in enumerate(valid_rows + invalid_rows)]
    samples = {label: np.array(values * 2) for label, values in scores.items()}
    expected = [
        ("price_group", a, b, *compute_mann_whitney_u(samples[a], samples[b]))
        for a, b in combinations(sorted(samples), 2)
    ]
    with (
        temporary_setting(spark, SHUFFLE_PARTITIONS_KEY, partitions),
        temporary_setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit),
    ):
        result = run_pairwise_rank_tests(literal_table(spark, rows * 2, GAMES_SCHEMA))
        assert_same_rows(result.drop("p_adjusted", "significant"), expected)


def test_values_are_not_shuffled_once_per_comparison(six_levels, stored, capsys):
    assert pairwise_mann_whitney(six_levels, ["facet"]).count() == 15
    assert max(df.count() for df in stored) == six_levels.count()
    for df in stored:
        df.explain()
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    (plan_after_explode,) = (
        plan.partition("Generate")[0] for plan in plans if "Generate" in plan
    )
    assert "Exchange" not in plan_after_explode


def test_partition_count_scales_with_exploded_row_count(
    six_levels, stored, monkeypatch
):
    monkeypatch.setattr("shelfscore.operators.two_samples.SORT_LIMIT", 300)
    pairwise_mann_whitney(six_levels, ["facet"])
    partitioned_df = next(df for df in stored if "slice_no" in df.columns)
    assert partitioned_df.select("slice_no").distinct().count() == 600 * 5 / 300


def test_mann_whitney_handles_extreme_inputs(spark):
    rows = [
        *[("tied", 0.5, 4, 9)],
        *[("apart", 0.1, 0, 200), ("apart", 0.9, 200, 0)],
        *[("far apart", 0.1, 0, 10**10), ("far apart", 0.9, 10**10, 0)],
        *[("one differs", 0.1, 10**10, 10**10 - 1), ("one differs", 0.9, 0, 1)],
    ]
    p_values = dict(
        mann_whitney(literal_table(spark, rows, VALUE_COUNTS_SCHEMA), ["key"])
        .select("key", "p_value")
        .collect()
    )
    assert (p_values["tied"], p_values["far apart"]) == (1.0, 0.0)
    assert math.isclose(p_values["apart"], math.erfc(math.sqrt(399 / 2)), rel_tol=1e-9)
    assert math.isclose(
        p_values["one differs"], math.erfc(math.sqrt(1 / 2)), rel_tol=1e-4
    )


def test_kolmogorov_smirnov_treats_ties_as_one_ecdf_step(spark):
    rows = [
        ("same", 1.0, 2, 4),
        ("same", 2.0, 1, 2),
        ("moved", 1.0, 3, 1),
        ("moved", 2.0, 1, 3),
        ("lone", 5.0, 2, 0),
    ]
    expected = [
        ("same", 3, 6, 4 / 3, 4 / 3, 0.0),
        ("moved", 4, 4, 1.25, 1.75, 0.5),
        ("lone", 2, 0, 5.0, None, None),
    ]
    assert_same_rows(
        kolmogorov_smirnov(literal_table(spark, rows, VALUE_COUNTS_SCHEMA), ["key"]),
        expected,
    )


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_running_totals_and_run_numbers_span_partition_boundaries(
    spark, skewed_rows, partitions
):
    expected_totals, expected_runs = [], []
    for _, group in groupby(skewed_rows, key=lambda row: row[0]):
        rows = list(group)
        expected_totals += [
            (*row, total)
            for row, total in zip(rows, accumulate(row[2] for row in rows))
        ]
        run_numbers = [
            i
            for i, (_, run) in enumerate(groupby(rows, key=lambda row: row[2]), start=1)
            for _ in run
        ]
        for row, run_no, next_row in zip(rows, run_numbers, [*rows[1:], None]):
            expected_runs.append(
                (
                    *row,
                    run_no,
                    next_row and next_row[1],
                    bool(next_row) and next_row[2] != row[2],
                )
            )
    df = literal_table(
        spark, skewed_rows, {"key": "int", "place": "int", "state": "int"}
    ).repartition(3)
    with temporary_setting(spark, SHUFFLE_PARTITIONS_KEY, partitions):
        assert_same_rows(
            with_running_totals(df, {"total": col("state")}, ["place"], ["key"]),
            expected_totals,
        )
        numbered_df = with_run_numbers(df, ["state"], ["place"], ["key"])
        assert_same_rows(
            numbered_df.withColumn("successor", col("successor.place")), expected_runs
        )
