"""Tests for the distributed operators, including code paths used only for large inputs."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    sin,
    spark_partition_id,
    when,
)

from shelfscore.operators import (
    joins,
    least_squares,
    order_statistics,
    ordering,
    profiling,
    sampling,
    shapes,
)
from shelfscore.operators.components import connected_components
from shelfscore.operators.reshape import literal_table
from shelfscore.session import temporary_setting
from tests import brute_force
from tests.helpers import assert_same_rows


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    with temporary_setting(spark, joins.BROADCAST_LIMIT_SETTING, "0"):
        yield


@pytest.fixture(scope="module")
def groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "crowded": 1e6 + rng.normal(size=3000),
        "one hot value": np.concatenate(
            [np.full(1000, 0.5), rng.normal(0.5, 1e-4, 2000)]
        ),
        "all magnitudes": rng.choice([-1, 1], 500)
        * 10.0 ** rng.uniform(-320, 100, 500),
        "two": np.array([-1.0, 0.0]),
    }


def make_long_format_df(spark, groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return literal_table(
        spark, rows, {"name": "string", "value": "double"}
    ).repartition(3)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_matches_standard_join(spark, nothing_fits_a_broadcast, how):
    join_key = when(col("id") % 3 == 0, 4).when(col("id") % 5 != 0, col("id") % 50)
    df = spark.range(600).withColumn("key", join_key)
    lookup_df = spark.range(0, 80, 2).select(
        col("id").alias("key"), col("id").cast("string").alias("text")
    )
    assert_same_rows(
        joins.lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_large_lookup_join_avoids_partition_skew_on_hot_key(
    spark, nothing_fits_a_broadcast, hot_key
):
    join_key = when(col("id") % 4 > 0, hot_key).otherwise(col("id"))
    skewed_df = spark.range(0, 4000, numPartitions=8).select(join_key.alias("id"))
    joined_df = joins.lookup_join(skewed_df, spark.range(4000), ["id"], "left")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 500


@pytest.mark.parametrize("parts", [4, 101])
@pytest.mark.parametrize("sort_limit", [3, 10_000])
def test_quantiles_are_exact(spark, groups, parts, sort_limit):
    groups = {
        **groups,
        "one": np.array([7.0]),
        "huge": np.array([1e295, 1e300, 1e305, -1e308]),
    }
    expected = [
        (name, i, np.quantile(values, i / parts))
        for name, values in groups.items()
        for i in range(1, parts)
    ]
    assert_same_rows(
        order_statistics.quantiles(
            make_long_format_df(spark, groups), ["name"], parts, sort_limit
        ),
        expected,
        1e-12,
    )


@pytest.mark.parametrize("sort_limit", [3, 10_000])
def test_ks_distances_are_exact(spark, groups, sort_limit):
    normal_params = [
        (name, values.mean(), values.std(ddof=1)) for name, values in groups.items()
    ]
    params_df = literal_table(
        spark, normal_params, {"name": "string", "mean": "double", "std": "double"}
    )
    distances_df = order_statistics.ks_distances(
        make_long_format_df(spark, groups), ["name"], params_df, sort_limit
    )
    assert_same_rows(
        distances_df,
        [(name, brute_force.ks_distance(values)) for name, values in groups.items()],
    )


def test_moments_are_shift_and_scale_invariant(spark):
    values = np.array([1, 2, 2, 3, 9, 4.5, 7])
    cases = {
        "plain": values,
        "moved": 1e9 + 8 * values,
        "three equal": np.full(3, 0.1),
        "two": values[:2],
    }
    moments = (7, 0.881037, -0.527184)
    expected = [
        ("plain", *moments),
        ("moved", *moments),
        ("three equal", 3, 0.0, None),
        ("two", 2, None, None),
    ]
    assert_same_rows(
        shapes.moments(make_long_format_df(spark, cases), ["name"]), expected, 1e-5
    )


def test_row_numbers_continue_across_partition_boundaries(spark):
    df = spark.range(300).withColumn(
        "side", when(col("id") % 10 == 0, "rare").otherwise("hot")
    )
    ids_by_group = {
        "rare": list(range(290, -1, -10)),
        "hot": [i for i in range(299, -1, -1) if i % 10],
    }
    expected = [
        (i, group, row_no)
        for group, ids in ids_by_group.items()
        for row_no, i in enumerate(ids, start=1)
    ]
    assert_same_rows(
        ordering.with_row_numbers(df, "place", [desc("id")], ["side"]), expected
    )


def test_ranks_continue_across_partition_boundaries(spark):
    df = spark.range(300).withColumns(
        {"side": col("id") % 10 == 0, "ties": col("id") % 7 + 1}
    )
    expanded_pdf = df.toPandas().loc[lambda pdf: pdf.index.repeat(pdf.ties)]
    expanded_pdf["rank"] = expanded_pdf.groupby("side").id.transform(
        lambda ids: ids.rank() - ids.rank().mean()
    )
    expected = expanded_pdf.drop_duplicates().itertuples(index=False)
    assert_same_rows(
        ordering.with_centred_ranks(df, "rank", "id", "ties", ["side"]), expected
    )


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_handles_chain_and_star_graphs(spark, links_per_task):
    chain = random.Random(2).sample([f"chain {i}" for i in range(400)], 400)
    spokes = [f"spoke {i}" for i in range(300)]
    pairs = [(f"left {i}", f"right {i}") for i in range(20)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in spokes),
        *pairs,
        *pairs,
    ]
    edges += [("alone", "alone"), ("x", None)]
    result_df = connected_components(
        literal_table(spark, edges, {"a": "string", "b": "string"}), links_per_task
    )
    members = [
        row.nodes
        for row in result_df.groupBy("component")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    ]
    assert sorted(map(sorted, members)) == sorted(
        map(sorted, [chain, ["hub", *spokes], *pairs])
    )


def test_samples_and_bootstraps_are_independent_of_partitioning_and_row_order(spark):
    input_df = spark.range(3000).withColumns(
        {"side": col("id") < 40, "value": sin("id")}
    )
    shuffled_df = input_df.orderBy(desc("value")).repartition(7)
    sample = sampling.sample_rows(input_df, "id", 50, ["side"]).collect()
    assert Counter((row.side, row.n) for row in sample) == {
        (True, 40): 40,
        (False, 2960): 50,
    }
    assert_same_rows(sampling.sample_rows(shuffled_df, "id", 50, ["side"]), sample)
    expected_df, actual_df = (
        sampling.bootstrap_means(df, ["side"], "id") for df in (input_df, shuffled_df)
    )
    assert_same_rows(actual_df, expected_df.collect())
    assert set(actual_df.drop("mean").collect()) == set(
        expected_df.drop("mean").collect()
    )


def test_large_group_bootstrap_matches_normal_approximation(spark):
    df = spark.range(400_000).withColumns(
        {"side": col("id") >= 0, "value": col("id") / 400_000}
    )
    interval = sampling.bootstrap_means(df, ["side"], "id").first()
    std_error = (12 * 400_000) ** -0.5
    expected_bounds = [0.5 - 1.96 * std_error, 0.5 + 1.96 * std_error]
    assert [interval.ci_low, interval.ci_high] == pytest.approx(
        expected_bounds, abs=0.3 * std_error
    )


def test_fingerprint_detects_changes_and_ignores_row_and_column_order(spark):
    first = ("a", None, ["x", None])
    second = ("b", "c", [])
    variants = [
        [first, second],
        [first],
        [first, second, second],
        [first, second, second, second],
        [("A", None, ["x", None]), second],
        [("a ", None, ["x", None]), second],
        [("a", "", ["x", None]), second],
        [(None, "a", ["x", None]), second],
        [("a", None, [None, "x"]), second],
        [first, ("c", "b", [])],
        [first, ("bc", "", [])],
        [first, ("b", "c", None)],
        [("b", None, ["x", None]), ("a", "c", [])],
    ]
    schema = {"one": "string", "two": "string", "many": "array<string>"}
    dfs = [literal_table(spark, rows, schema) for rows in variants]
    reordered_df = (
        dfs[0].orderBy(desc("one")).select("many", "two", "one").repartition(3)
    )
    *hashes, reordered_hash = (
        profiling.fingerprint(df).first().fingerprint for df in [*dfs, reordered_df]
    )
    assert len(set(hashes)) == len(variants) and reordered_hash == hashes[0]


def test_least_squares_drops_linearly_dependent_terms(spark):
    x = col("id").cast("double")
    terms = [lit(1.0), lit(0.0), x, 3 - x / 7, x * x, 2 + 0.5 * x * x]
    fit = least_squares.fit_ols(
        least_squares.cross_product_matrix(spark.range(20), terms), 5
    )
    assert (fit.terms, fit.residual_squares) == ([0, 2, 4], 0.0)
    assert fit.coefficients == pytest.approx([2, 0, 0.5], abs=1e-9)


def test_two_row_bootstrap_interval_spans_both_values_regardless_of_ids(spark):
    id_pairs = [(338, 49), *((i, i + 1) for i in range(0, 60, 2))]
    rows = [
        (str(pair), row_no, value)
        for pair in id_pairs
        for row_no, value in zip(pair, (0.1, 0.9))
    ]
    df = literal_table(
        spark, rows, {"pair": "string", "row_no": "bigint", "value": "double"}
    )
    bounds_df = sampling.bootstrap_means(df, ["pair"], "row_no").select(
        "ci_low", "ci_high"
    )
    assert_same_rows(bounds_df, [(0.1, 0.9)] * len(id_pairs))


def test_flags_differing_in_one_of_billions_of_rows_are_linearly_independent():
    near_singular_gram = np.array([[2e9, 2e9], [2e9, 2e9 + 1]])
    assert least_squares.residual_sums_of_squares(near_singular_gram) == pytest.approx(
        [1, 1], rel=1e-5
    )
    gram_with_target = np.array(
        [[2e9, 2e9, 1e9], [2e9, 2e9 + 1, 1e9 + 1], [1e9, 1e9 + 1, 1e9 + 1]]
    )
    assert least_squares.fit_ols(gram_with_target, 2, flags=[0, 1]).terms == [0, 1]
    # The third flag is the sum of the first two, the fourth is always zero, and the fifth is linearly independent.
    flags = np.array([[1, 0, 1, 0, 0], [0, 1, 1, 0, 0], [0, 0, 0, 0, 1]])
    assert least_squares.residual_sums_of_squares(
        flags.T @ flags * 3e9
    ) == pytest.approx([0, 0, 0, 0, 3e9])
