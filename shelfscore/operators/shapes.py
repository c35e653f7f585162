"""Distribution statistics: summaries, histograms, box plots, density curves and moments.

Inputs are in long format: one or more non-null key columns and a finite double ``value``.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

from shelfscore.functions.numeric import sample_std, varies
from shelfscore.operators.joins import lookup_join
from shelfscore.operators.order_statistics import quantiles, quartiles
from shelfscore.operators.profiling import merge_group
from shelfscore.operators.reshape import literal_table

WHISKER_IQR_MULTIPLIER = 1.5

# A KLL sketch of this size has a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 2000

# KDE settings, in units of bandwidth: the grid padding beyond the min and max, the bin width
# for pre-aggregating values, and the distance beyond which a kernel is below 1e-21 of its peak.
CURVE_MARGIN = 3
KDE_BIN_WIDTH = 1 / 64
KERNEL_CUTOFF = 10


def describe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each group."""
    value = col("value")
    summary_df = df.groupBy(*keys).agg(
        count(value).alias("n"),
        avg(value).alias("mean"),
        sample_std(value).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    stats_df = summary_df.join(quartiles(df, keys), list(keys))
    return stats_df.select(
        *keys, "n", "mean", "std", "min_value", "q25", "q50", "q75", "max_value"
    )


def approximate_quartiles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact count, min and max, and its KLL sketch quartiles, in a single scan."""
    sketches_df = df.groupBy(*keys, merge_group()).agg(
        count("*").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    return sketches_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"),
        *(
            kll_sketch_get_quantile_double(merged_sketch, lit(pct / 100)).alias(
                f"q{pct}"
            )
            for pct in (25, 50, 75)
        ),
        F.max("max_value").alias("max_value"),
    )


def histogram(df: DataFrame, keys: Sequence[str], num_bins: int) -> DataFrame:
    """Count values in ``num_bins`` equal-width bins between each group's min and max, including empty bins.

    The maximum falls into the last bin. A constant group gets a range of width 1 centered on its value.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    bin_no = col("bin_no")
    margin = when(varies(value), 0.0).otherwise(0.5)
    bounds_df = df.groupBy(*keys).agg(
        (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    )
    assigned_bin = least(
        floor(try_divide(value - low, high - low) * num_bins), lit(num_bins - 1)
    ).cast("int")
    bin_counts_df = (
        lookup_join(df, bounds_df, keys)
        .groupBy(*keys, low, high, assigned_bin.alias("bin_no"))
        .count()
    )
    counts_by_bin = map_from_entries(collect_list(struct(bin_no, "count")))
    histograms_df = bin_counts_df.groupBy(*keys, low, high).agg(
        counts_by_bin.alias("counts")
    )
    return histograms_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(num_bins - 1)))
    ).select(
        *keys,
        bin_no,
        (low + (high - low) * bin_no / num_bins).alias("bin_low"),
        (low + (high - low) * (bin_no + 1) / num_bins).alias("bin_high"),
        coalesce(try_element_at("counts", bin_no), lit(0)).alias("count"),
    )


def box_plot(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact quartiles, Tukey whiskers and outlier count of each group."""
    value = col("value")
    q25 = col("q25")
    q75 = col("q75")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q75 - q25)
    is_inlier = value.between(q25 - fence_offset, q75 + fence_offset)
    return (
        lookup_join(df, quartiles(df, keys), keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            *(F.max(name).alias(name) for name in ("q25", "q50", "q75")),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def density_curves(
    df: DataFrame, keys: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's ``bandwidth`` at evenly spaced ``x`` for each non-constant group.

    Values in the same bin, ``KDE_BIN_WIDTH`` bandwidths wide, share one kernel at their mean. This changes
    the curve by far less than 1% and lets kernels be evaluated per bin rather than per row.
    """
    value = col("value")
    bandwidth = col("bandwidth")
    start = col("start")
    step = col("step")
    scott_bandwidth = sample_std(value) * F.pow(count("*"), -0.2)
    grids_df = df.groupBy(*keys).agg(
        count("*").alias("n"),
        scott_bandwidth.alias("bandwidth"),
        (F.min(value) - CURVE_MARGIN * scott_bandwidth).alias("start"),
        (
            (F.max(value) - F.min(value) + 2 * CURVE_MARGIN * scott_bandwidth)
            / (num_points - 1)
        ).alias("step"),
    )
    bins_df = (
        lookup_join(df, grids_df.filter(bandwidth > 0), keys)
        .groupBy(
            *grids_df.columns, floor((value - start) / (bandwidth * KDE_BIN_WIDTH))
        )
        .agg(count("*").alias("size"), avg(value - start).alias("offset"))
    )

    offset = col("offset")
    point_no = col("point_no")
    first_point = greatest(floor((offset - KERNEL_CUTOFF * bandwidth) / step), lit(0))
    last_point = least(
        ceil((offset + KERNEL_CUTOFF * bandwidth) / step), lit(num_points - 1)
    )
    z = (point_no * step - offset) / bandwidth
    kernel_sums_df = (
        bins_df.withColumn(
            "point_no",
            explode(sequence(first_point.cast("int"), last_point.cast("int"))),
        )
        .groupBy(*grids_df.columns, point_no)
        .agg(F.sum(col("size") * exp(-z * z / 2)).alias("mass"))
        .groupBy(*grids_df.columns)
        .agg(map_from_entries(collect_list(struct(point_no, "mass"))).alias("masses"))
    )
    kernel_sum = coalesce(try_element_at("masses", point_no), lit(0.0))
    return kernel_sums_df.withColumn(
        "point_no", explode(sequence(lit(0), lit(num_points - 1)))
    ).select(
        *keys,
        point_no,
        "n",
        bandwidth,
        (start + point_no * step).alias("x"),
        (kernel_sum / (col("n") * bandwidth * math.sqrt(2 * math.pi))).alias("density"),
    )


def normal_qq(df: DataFrame, keys: Sequence[str], num_points: int = 1000) -> DataFrame:
    """Return Q-Q plot points of exact versus standard normal quantiles, with the fitted normal reference line."""
    theoretical_df = literal_table(
        df.sparkSession,
        [
            (point_no, NormalDist().inv_cdf(point_no / (num_points + 1)))
            for point_no in range(1, num_points + 1)
        ],
        {"point_no": "int", "theoretical": "double"},
    )
    fit_params_df = df.groupBy(*keys).agg(
        avg("value").alias("mean"), stddev_pop("value").alias("std")
    )
    qq_df = (
        quantiles(df, keys, num_points + 1)
        .join(broadcast(theoretical_df), "point_no")
        .join(fit_params_df, list(keys))
    )
    return qq_df.select(
        *keys,
        "point_no",
        "theoretical",
        col("quantile").alias("observed"),
        (col("mean") + col("std") * col("theoretical")).alias("fitted"),
    )


def moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return bias-corrected ``skewness`` and excess ``kurtosis``: 0 for constant groups, null with too few values."""
    value = col("value")
    n = count(value).cast("double")
    skewness = F.skewness(value) * try_divide(sqrt(n * (n - 1)), n - 2)
    kurtosis = ((n + 1) * F.kurtosis(value) + 6) * try_divide(n - 1, (n - 2) * (n - 3))
    return df.groupBy(*keys).agg(
        count(value).alias("n"),
        when(n >= 3, when(varies(value), skewness).otherwise(0.0)).alias("skewness"),
        when(n >= 4, when(varies(value), kurtosis).otherwise(0.0)).alias("kurtosis"),
    )
