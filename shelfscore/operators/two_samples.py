"""Rank-based two-sample tests with exactly computed statistics.

Inputs are frequency tables: non-null key columns, a finite double ``value`` that is unique per key,
and its counts in the ``first`` and ``second`` samples. Ties therefore add no rows, and the
sort over distinct values is distributed across tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    rank,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from shelfscore.functions.distributions import SIGNIFICANCE, normal_p_value
from shelfscore.operators.joins import lookup_join
from shelfscore.operators.order_statistics import SORT_LIMIT
from shelfscore.operators.ordering import range_partition, with_running_totals
from shelfscore.session import checkpoint, get_shuffle_partitions


def kolmogorov_smirnov(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the size and mean of both samples and the maximum distance between their empirical CDFs.

    If a sample is empty, its mean and ``ks_distance`` are null.
    """
    stats_df = checkpoint(
        counts_df.groupBy(*keys).agg(
            *(F.sum(sample).alias(f"n_{sample}") for sample in ("first", "second")),
            *(_mean(sample).alias(f"mean_{sample}") for sample in ("first", "second")),
        )
    )
    cdf_diff = F.abs(
        try_divide("first_so_far", "n_first") - try_divide("second_so_far", "n_second")
    )
    return (
        lookup_join(_with_cumulative_counts(counts_df, keys), stats_df, keys)
        .groupBy(*stats_df.columns)
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )


def mann_whitney(
    counts_df: DataFrame, keys: Sequence[str], partition_col: str | None = None
) -> DataFrame:
    """Compute ``u_stat``, the number of pairs where the first sample's value is higher, and a two-sided ``p_value``.

    Ties count as 0.5 and reduce the variance of the normal approximation. If all values are tied, the p-value is 1.

    If ``range_partition`` has already split the input by value, ``partition_col`` names the partition ID column.
    Only one row per key and partition is then shuffled, and a value's counts may span several rows.
    """
    first_count = col("first").cast("double")
    second_count = col("second").cast("double")
    # Both sums decompose into a within-range term and a cross term against all lower value ranges.
    if partition_col:
        ranges_df = _aggregate_within_partitions(counts_df, [*keys, partition_col])
    else:
        # Treat each value as its own range, in which all pairs are tied.
        ranges_df = counts_df.withColumns(
            {"u_within": first_count * second_count / 2, "spread_within": lit(0.0)}
        )
    pooled_count = first_count + second_count
    cumulative_count = col("first_so_far") + col("second_so_far")
    sums = _with_cumulative_counts(ranges_df, keys).groupBy(*keys)
    sums = sums.agg(
        F.sum("first").alias("n_first"),
        F.sum("second").alias("n_second"),
        F.sum(
            col("u_within") + first_count * (col("second_so_far") - second_count)
        ).alias("u_stat"),
        # (n^3 - sum(ties^3)) / 3, rearranged to avoid catastrophic cancellation when nearly all values are tied.
        F.sum(
            col("spread_within")
            + pooled_count * (cumulative_count - pooled_count) * cumulative_count
        ).alias("spread"),
    )
    n_first = col("n_first").cast("double")
    n_second = col("n_second").cast("double")
    n = n_first + n_second
    n_pairs = n_first * n_second
    variance = try_divide(n_pairs * col("spread"), 4 * n * (n - 1))
    z = try_divide(col("u_stat") - n_pairs / 2, sqrt(variance))
    return sums.select(
        *keys,
        "n_first",
        "n_second",
        "u_stat",
        try_divide("u_stat", n_pairs).alias("superiority"),
        coalesce(normal_p_value(z), lit(1.0)).alias("p_value"),
    )


def pairwise_mann_whitney(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Run ``mann_whitney`` on the finite ``value`` column for every pair of ``label`` levels in each group.

    ``p_adjusted`` applies the Holm correction for multiple comparisons within the group. Rows are never
    self-joined: each level's value counts are replicated once for every other level. This happens after
    range partitioning, so the counts are aggregated in the task that generates them.
    """
    group_window = Window.partitionBy(*group_cols)
    level_no = col("level_no")
    other_no = col("other_no")
    value_counts_df = checkpoint(df.groupBy(*group_cols, "label", "value").count())
    levels_df = value_counts_df.groupBy(*group_cols, "label").agg(
        count("*").alias("cells")
    )
    level_cols = {
        "level_no": row_number().over(group_window.orderBy("label")),
        "levels": count("*").over(group_window),
    }
    levels_df = checkpoint(levels_df.withColumns(level_cols))
    indexed_df = lookup_join(
        value_counts_df, levels_df.drop("cells"), [*group_cols, "label"]
    ).drop("label")
    pair_cols = least(level_no, other_no).alias("no_a"), greatest(
        level_no, other_no
    ).alias("no_b")
    count_cols = _count_where(level_no < other_no).alias("first"), _count_where(
        level_no > other_no
    ).alias("second")
    pair_counts_df = (
        # Partition by value first so that a group with many levels is spread across all partitions.
        range_partition(
            indexed_df,
            "slice_no",
            ["value", *group_cols],
            _estimate_partition_count(levels_df),
        )
        .withColumn("other_no", explode(sequence(lit(1), col("levels").cast("int"))))
        .filter(level_no != other_no)
        .select(*group_cols, *pair_cols, "slice_no", "value", *count_cols)
    )
    results_df = mann_whitney(pair_counts_df, [*group_cols, "no_a", "no_b"], "slice_no")
    for side in "ab":
        labels_df = levels_df.select(
            *group_cols,
            level_no.alias(f"no_{side}"),
            col("label").alias(f"label_{side}"),
        )
        results_df = results_df.join(labels_df, [*group_cols, f"no_{side}"])
    size_cols = col("n_first").alias("n_a"), col("n_second").alias("n_b")
    return with_holm_adjustment(
        results_df.select(
            *group_cols,
            "label_a",
            "label_b",
            *size_cols,
            "u_stat",
            "superiority",
            "p_value",
        ),
        group_cols,
    )


def with_holm_adjustment(results_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``p_adjusted`` and ``significant``, using Holm's method to control each group's family-wise error rate."""
    group_window = Window.partitionBy(*group_cols)
    p_value_window = group_window.orderBy("p_value")
    remaining_tests = count("*").over(group_window) - rank().over(p_value_window) + 1
    scaled_df = results_df.withColumn(
        "p_adjusted", least(remaining_tests * col("p_value"), lit(1.0))
    )
    adjusted_df = scaled_df.withColumn(
        "p_adjusted", F.max("p_adjusted").over(p_value_window)
    )
    return adjusted_df.withColumn("significant", col("p_adjusted") < SIGNIFICANCE)


def _estimate_partition_count(levels_df: DataFrame) -> int:
    """Estimate the partition count for the exploded rows. Spark would size tasks by the much smaller shuffle input."""
    exploded_row_count = (
        levels_df.agg(F.sum(col("cells") * (col("levels") - 1))).first()[0] or 0
    )
    return max(
        get_shuffle_partitions(levels_df.sparkSession),
        math.ceil(exploded_row_count / SORT_LIMIT),
    )


def _aggregate_within_partitions(
    counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key and partition, with its minimum value, counts and partial Mann-Whitney sums."""
    value_window = Window.partitionBy(*keys).orderBy("value")
    cumulative_window = value_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tie_window = value_window.rangeBetween(Window.currentRow, Window.currentRow)
    pooled_count = col("first") + col("second")
    cumulative_count = F.sum(pooled_count).over(cumulative_window)
    tie_count = F.sum(pooled_count).over(tie_window)
    terms = {
        "u_within": col("first")
        * (
            F.sum("second").over(cumulative_window)
            - F.sum("second").over(tie_window) / 2
        ),
        "spread_within": pooled_count.cast("double")
        * (cumulative_count - tie_count)
        * cumulative_count,
    }
    sums = (F.sum(name).alias(name) for name in ("first", "second", *terms))
    return checkpoint(
        counts_df.withColumns(terms)
        .groupBy(*keys)
        .agg(F.min("value").alias("value"), *sums)
    )


def _with_cumulative_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    count_cols = {"first_so_far": col("first"), "second_so_far": col("second")}
    return with_running_totals(counts_df, count_cols, ["value"], keys)


def _mean(count_col: str) -> Column:
    return try_divide(F.sum(col(count_col) * col("value")), F.sum(count_col))


def _count_where(condition: Column) -> Column:
    return when(condition, col("count")).otherwise(0)
