"""Hypothesis tests, trend lines and confidence intervals from sufficient statistics.

Each operator groups by the ``by`` columns, which must be non-null, and ignores non-finite values.
A test whose preconditions are not met reports no effect: statistic 0, p-value 1 and the label ``N/A``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from shelfscore.functions.distributions import f_p_value, t_critical_value, t_p_value
from shelfscore.functions.logic import bucketize_exclusive
from shelfscore.functions.numeric import (
    clip,
    correlation,
    finite_or_null,
    finite_pair,
    sample_std,
    sample_variance,
    varies,
)
from shelfscore.operators.joins import lookup_join
from shelfscore.operators.ordering import with_centred_ranks
from shelfscore.session import checkpoint

MIN_GROUP_SIZE = 30

# Conventional effect size labels, each mapped to its exclusive upper bound.
COHENS_D_THRESHOLDS = {"SMALL": 0.5, "MEDIUM": 0.8, "LARGE": math.inf}
ETA_SQUARED_THRESHOLDS = {"SMALL": 0.06, "MEDIUM": 0.14, "LARGE": math.inf}
CORRELATION_THRESHOLDS = {
    "No correlation": 0.1,
    "Weak": 0.3,
    "Moderate": 0.5,
    "Strong": math.inf,
}


def welch_test(
    df: DataFrame,
    first: Column,
    second: Column,
    by: Sequence[str] = (),
    min_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Run Welch's t-test and compute Cohen's d for the difference in means, ``first`` minus ``second``.

    Requires at least ``min_size`` values in each sample and non-zero variance in at least one.
    """
    first = finite_or_null(first)
    second = finite_or_null(second)
    sample_stats = df.groupBy(*by).agg(
        count(first).alias("n_first"),
        count(second).alias("n_second"),
        (avg(first) - avg(second)).alias("difference"),
        sample_variance(first).alias("var_first"),
        sample_variance(second).alias("var_second"),
    )
    n1, n2, var1, var2 = map(col, ("n_first", "n_second", "var_first", "var_second"))
    se_sq1, se_sq2 = var1 / n1, var2 / n2
    is_testable = (least(n1, n2) >= min_size) & (var1 + var2 > 0)
    dof = try_divide(
        (se_sq1 + se_sq2) ** 2, se_sq1**2 / (n1 - 1) + se_sq2**2 / (n2 - 1)
    )
    pooled_std = sqrt(((n1 - 1) * var1 + (n2 - 1) * var2) / (n1 + n2 - 2))
    test_stats = sample_stats.withColumns(
        {
            "t_stat": when(
                is_testable, try_divide("difference", sqrt(se_sq1 + se_sq2))
            ),
            "dof": when(is_testable, dof),
            "cohens_d": when(is_testable, try_divide("difference", pooled_std)),
        }
    )
    return test_stats.select(
        *by,
        n1,
        n2,
        "t_stat",
        "dof",
        t_p_value(col("t_stat"), col("dof")).alias("p_value"),
        "cohens_d",
        bucketize_exclusive(F.abs("cohens_d"), COHENS_D_THRESHOLDS).alias("effect"),
    ).fillna({"t_stat": 0.0, "p_value": 1.0, "cohens_d": 0.0, "effect": "N/A"})


def one_way_anova(
    df: DataFrame, value: Column, factor: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run a one-way ANOVA of ``value`` across the non-null levels of ``factor``.

    Requires at least two levels, at least two values per level, and non-zero variance in at least one level.
    """
    # Without grouping columns, add a constant join key so the grand mean can be joined back.
    df, keys = (
        (df, by) if by else (df.withColumn("whole_table", lit(True)), ["whole_table"])
    )
    return anova_from_moments(level_moments(df, value, factor, keys), by)


def level_moments(
    df: DataFrame, value: Column, factor: Column, by: Sequence[str]
) -> DataFrame:
    """Eagerly compute the ``size``, ``mean`` and ``variance`` of the values for each ``level`` of ``factor``."""
    value = when(factor.isNotNull(), finite_or_null(value))
    moments = (
        count(value).alias("size"),
        avg(value).alias("mean"),
        sample_variance(value).alias("variance"),
    )
    return checkpoint(df.groupBy(*by, factor.alias("level")).agg(*moments))


def anova_from_moments(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``one_way_anova`` result from the output of ``level_moments``."""
    keys = by or ["whole_table"]
    size = col("size")
    mean = col("mean")
    grand_means = moments.groupBy(*keys).agg(
        try_divide(F.sum(size * mean), F.sum(size)).alias("grand_mean")
    )
    ss_between = F.sum(size * (mean - col("grand_mean")) ** 2)
    ss_within = F.sum((size - 1) * col("variance"))
    is_testable = (
        (count_if(size > 0) >= 2) & (count_if(size == 1) == 0) & (ss_within > 0)
    )
    anova_table = (
        lookup_join(moments, grand_means, keys)
        .groupBy(*by)
        .agg(
            zeroifnull(F.sum(size)).alias("n"),
            count_if(size > 0).cast("int").alias("group_count"),
            when(is_testable, ss_between).alias("ss_between"),
            when(is_testable, ss_within).alias("ss_within"),
        )
    )
    between = col("ss_between")
    within = col("ss_within")
    between_dof = col("group_count") - 1
    within_dof = col("n") - col("group_count")
    f_stat = try_divide(between * within_dof, within * between_dof)
    eta_squared = between / (between + within)
    return anova_table.select(
        "*",
        f_stat.alias("f_stat"),
        f_p_value(f_stat, between_dof, within_dof).alias("p_value"),
        eta_squared.alias("eta_squared"),
        bucketize_exclusive(eta_squared, ETA_SQUARED_THRESHOLDS).alias("effect"),
    ).fillna({"f_stat": 0.0, "p_value": 1.0, "eta_squared": 0.0, "effect": "N/A"})


def pearson_test(
    df: DataFrame, x: Column, y: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's ``r`` with its p-value, strength and direction.

    Requires at least three pairs and non-constant ``x`` and ``y``.
    """
    n = count(finite_pair(x, y)[0])
    return correlation_test_from_coefficients(
        df.groupBy(*by).agg(n.alias("n"), correlation(x, y).alias("r")), by
    )


def spearman_test(
    df: DataFrame, x: Column, y: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``pearson_test``, but on exact ranks. Tied values get their average rank.

    Only distinct values are ranked, so ties add no ranking cost. The ranks of ``x`` are aggregated
    by ``y`` before ``y`` is ranked, which avoids joining the second ranking back to the rows.
    """
    x, y = finite_pair(x, y)
    pairs = df.select(*by, x.alias("x"), y.alias("y"))
    tie_count = count("x").alias("ties")
    x_rank = col("x_rank")
    y_rank = col("y_rank")
    x_ranks = with_centred_ranks(
        pairs.groupBy(*by, "x").agg(tie_count), "x_rank", "x", "ties", by
    ).drop("ties")
    rank_sums_by_y = (
        lookup_join(pairs, x_ranks, [*by, "x"], "left")
        .groupBy(*by, "y")
        .agg(
            tie_count,
            F.sum(x_rank).alias("x_sum"),
            F.sum(x_rank * x_rank).alias("x_squares"),
        )
    )
    ranked = with_centred_ranks(rank_sums_by_y, "y_rank", "y", "ties", by)
    denominator = sqrt(F.sum("x_squares") * F.sum(col("ties") * y_rank * y_rank))
    r = clip(try_divide(F.sum(col("x_sum") * y_rank), denominator), -1.0, 1.0)
    return correlation_test_from_coefficients(
        ranked.groupBy(*by).agg(zeroifnull(F.sum("ties")).alias("n"), r.alias("r")), by
    )


def fit_trend_line(
    df: DataFrame, x: Column, y: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares regression line of ``y`` on ``x``.

    The slope and intercept are null if ``x`` is constant; ``r_squared`` is null if either column is constant.
    """
    x, y = finite_pair(x, y)
    return df.groupBy(*by).agg(
        count(x).alias("n"),
        when(varies(x), regr_slope(y, x)).alias("slope"),
        when(varies(x), regr_intercept(y, x)).alias("intercept"),
        (correlation(x, y) ** 2).alias("r_squared"),
    )


def mean_confidence_intervals(
    df: DataFrame, value: Column, by: Sequence[str], confidence_pcts: Sequence[int]
) -> DataFrame:
    """Return each group's mean and Student's t interval, with one row per confidence level (in percent)."""
    value = finite_or_null(value)
    group_stats = df.groupBy(*by).agg(
        count(value).alias("n"),
        avg(value).alias("mean"),
        sample_std(value).alias("std"),
    )
    intervals = with_t_intervals(group_stats.filter(col("n") > 0), confidence_pcts)
    return intervals.select(
        *by, "confidence_pct", "n", "mean", "std", "ci_low", "ci_high"
    )


def with_t_intervals(
    group_stats: DataFrame, confidence_pcts: Sequence[int]
) -> DataFrame:
    """Explode rows by ``confidence_pct`` and add ``ci_low`` and ``ci_high`` from ``n``, ``mean`` and ``std``."""
    validate_confidence_levels(confidence_pcts)
    exploded = group_stats.withColumn(
        "confidence_pct", explode(lit(list(confidence_pcts)))
    )
    margin = (
        t_critical_value(col("confidence_pct") / 100, col("n") - 1)
        * col("std")
        / sqrt("n")
    )
    return exploded.withColumns(
        {"ci_low": col("mean") - margin, "ci_high": col("mean") + margin}
    )


def validate_confidence_levels(confidence_pcts: Sequence[int]) -> None:
    """Raise ``ValueError`` unless every confidence level is strictly between 0 and 100."""
    if not all(0 < level < 100 for level in confidence_pcts):
        raise ValueError(
            f"Confidence levels lie strictly between 0 and 100, unlike {list(confidence_pcts)}."
        )


def correlation_test_from_coefficients(
    coefficients: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the ``pearson_test`` result from each group's pair count ``n`` and coefficient ``r``."""
    n, r = col("n"), col("r")
    t = coalesce(r * sqrt(try_divide(n - 2, 1 - r * r)), lit(math.inf))
    return coefficients.withColumn("r", coalesce(when(n >= 3, r), lit(0.0))).select(
        *by,
        n,
        r,
        (r * r).alias("r_squared"),
        when(r == 0, 1.0).otherwise(t_p_value(t, n - 2)).alias("p_value"),
        bucketize_exclusive(F.abs(r), CORRELATION_THRESHOLDS).alias("strength"),
        when(r < 0, "negative").otherwise("positive").alias("direction"),
    )
