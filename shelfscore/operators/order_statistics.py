"""Exact quantiles and Kolmogorov-Smirnov distances without a full sort.

Both need only a few order statistics per group. The first scan builds a histogram of narrow value ranges.
Ranges that cannot contain a target rank are pruned, and further scans split the rest until each
holds one distinct value. Only counts are shuffled, so large groups cause no skew.

Inputs are in long format: one or more non-null key columns and a finite double ``value``.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from shelfscore.functions.distributions import normal_cdf
from shelfscore.operators.joins import lookup_join
from shelfscore.session import checkpoint

# Ranges in the first scan have a relative width of about 0.1%; each later scan splits a range into PARTS_PER_SPLIT.
FIRST_SCAN_BITS = 10
PARTS_PER_SPLIT = 1024

# Maximum distinct values sorted by one task, and the relative standard deviation of the cardinality estimate.
SORT_LIMIT = 1_000_000
APPROX_DISTINCT_RSD = 0.2

FEW_PARTS = 500
MAX_SPLITTABLE_VALUE = 1e290


def quantiles(
    df: DataFrame, keys: Sequence[str], num_intervals: int, sort_limit: int = SORT_LIMIT
) -> DataFrame:
    """Return the linearly interpolated ``quantile`` at ``point_no / num_intervals`` for each group.

    ``point_no`` runs from 1 to ``num_intervals - 1``.
    """
    n = col("n")
    num_below = col("below")
    size = col("size")
    # Point p has zero-based rank (n - 1) * p / num_intervals and is interpolated from values less than one rank away.
    rank_span = greatest(n - 1, lit(1))
    first_point = greatest(
        call_function("div", (num_below - 1) * num_intervals, rank_span) + 1, lit(1)
    )
    last_point = least(
        call_function("div", (num_below + size) * num_intervals - 1, rank_span),
        lit(num_intervals - 1),
    )

    def prune_ranges(ranges: DataFrame) -> DataFrame:
        return ranges.filter(first_point <= last_point)

    bracketing_values = prune_ranges(
        _refine_ranges_to_values(df, keys, prune_ranges, sort_limit)
    )
    points = bracketing_values.withColumn(
        "point_no", explode(sequence(first_point, last_point).cast("array<int>"))
    )
    fraction = (n - 1) * col("point_no") % num_intervals / num_intervals
    quantile = F.min("low") + (F.max("low") - F.min("low")) * fraction
    return (
        points.groupBy(*keys, "point_no", "n").agg(quantile.alias("quantile")).drop("n")
    )


def quartiles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``q25``, ``q50`` and ``q75`` for each group."""
    quartile_cols = (
        F.max(when(col("point_no") == i, col("quantile"))).alias(f"q{25 * i}")
        for i in (1, 2, 3)
    )
    return quantiles(df, keys, 4).groupBy(*keys).agg(*quartile_cols)


def ks_distances(
    df: DataFrame,
    keys: Sequence[str],
    normal_params: DataFrame,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return the maximum distance between each group's empirical CDF and a normal CDF.

    ``normal_params`` holds the keys, ``mean`` and ``std`` of the groups to evaluate. A range is pruned
    once its upper bound on the distance falls below the largest lower bound in its group.
    """
    ecdf_before = col("below") / col("n")
    ecdf_after = (col("below") + col("size")) / col("n")
    lower_bound = greatest(col("at_low") - ecdf_before, ecdf_after - col("at_high"))
    upper_bound = greatest(
        col("at_high") - ecdf_before, ecdf_after - col("at_low"), lower_bound
    )
    z_scores = {
        f"z_{endpoint}": (col(endpoint) - col("mean")) / col("std")
        for endpoint in ("low", "high")
    }
    cdf_cols = {
        f"at_{endpoint}": normal_cdf(col(f"z_{endpoint}"))
        for endpoint in ("low", "high")
    }

    def with_normal_cdf(ranges: DataFrame) -> DataFrame:
        return (
            lookup_join(ranges, normal_params, keys)
            .withColumns(z_scores)
            .withColumns(cdf_cols)
        )

    def get_max_lower_bound(ranges_with_cdf: DataFrame) -> DataFrame:
        return ranges_with_cdf.groupBy(*keys).agg(
            F.max(lower_bound).alias("ks_distance")
        )

    def prune_ranges(ranges: DataFrame) -> DataFrame:
        ranges_with_cdf = checkpoint(with_normal_cdf(ranges))
        candidates = ranges_with_cdf.join(
            get_max_lower_bound(ranges_with_cdf), list(keys)
        ).filter(upper_bound >= col("ks_distance"))
        return candidates.select(*ranges.columns)

    return get_max_lower_bound(
        with_normal_cdf(_refine_ranges_to_values(df, keys, prune_ranges, sort_limit))
    )


def _refine_ranges_to_values(
    df: DataFrame,
    keys: Sequence[str],
    prune_ranges: Callable[[DataFrame], DataFrame],
    sort_limit: int,
) -> DataFrame:
    """Return the distinct values in the ranges that remain after applying ``prune_ranges`` to each scan.

    Each range has bounds ``low`` and ``high``, a row count ``size``, the number of values ``below`` it
    and its group size ``n``. In the result ``low`` equals ``high``. Ranges are split into equal-width bins
    until none has more than ``sort_limit`` distinct values; only then are values sorted within each range.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    binned = df.select(
        *keys,
        value,
        lit(0).cast("bigint").alias("start"),
        _round_to_leading_bits(value).alias("part"),
    )
    ranges = _count_ranges(binned, keys, variety=count("*"))
    ranges = ranges.withColumn(
        "n", F.sum("size").over(Window.partitionBy(*keys, "start"))
    )
    resolved_ranges = []
    while True:
        candidates = checkpoint(prune_ranges(ranges))
        resolved_ranges.append(candidates.filter(low == high))
        unresolved_ranges = candidates.filter(low < high)
        max_cardinality, bin_ids = unresolved_ranges.agg(
            F.max("variety"), F.slice(collect_set("part"), 1, FEW_PARTS + 1)
        ).first()
        if not bin_ids:
            break
        if len(bin_ids) <= FEW_PARTS:
            # Pre-filtering is cheaper than probing the join and removes nearly all rows.
            binned = binned.filter(col("part").isin(bin_ids))
        is_sortable = max_cardinality <= sort_limit
        bin_id = (
            value
            if is_sortable
            else floor((value - low) / (high - low) * PARTS_PER_SPLIT)
        )
        binned = lookup_join(
            binned.drop("n"), unresolved_ranges, [*keys, "start", "part"]
        )
        binned = binned.select(
            *keys, "n", value, col("below").alias("start"), bin_id.alias("part")
        )
        if is_sortable:
            resolved_ranges.append(_count_ranges(binned, [*keys, "n"], variety=lit(1)))
            break
        # Use the distinct count: a range that is large only because of one frequent value needs no further split.
        ranges = _count_ranges(
            binned,
            [*keys, "n"],
            variety=approx_count_distinct(value, APPROX_DISTINCT_RSD),
        )
    return reduce(DataFrame.unionByName, resolved_ranges)


def _count_ranges(binned: DataFrame, keys: Sequence[str], variety: Column) -> DataFrame:
    """Aggregate binned values into ranges.

    ``part`` is a value's bin within its parent range, and ``start`` is the number of values below that parent.
    ``variety`` is an aggregate expression that estimates or bounds a range's distinct count.
    """
    ranges = binned.groupBy(*keys, "start", "part").agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        variety.alias("variety"),
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*keys, "start").orderBy("low")
    )
    return ranges.withColumn("below", col("start") + cumulative_count - col("size"))


def _round_to_leading_bits(value: Column) -> Column:
    """Round the value to ``FIRST_SCAN_BITS`` significant bits using Veltkamp splitting.

    This preserves order and yields a bounded number of ranges without needing the data's minimum and maximum.
    """
    value = least(
        greatest(value, lit(-MAX_SPLITTABLE_VALUE)), lit(MAX_SPLITTABLE_VALUE)
    )
    scaled = value * float(2 ** (53 - FIRST_SCAN_BITS) + 1)
    return scaled - (scaled - value)
