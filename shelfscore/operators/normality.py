"""Normality tests on long-format data: one or more key columns and a finite double ``value``."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    kurtosis,
    pandas_udf,
    size,
    skewness,
    sort_array,
    stddev_samp,
    when,
)

from shelfscore.functions.distributions import SIGNIFICANCE, MIN_P_VALUE
from shelfscore.functions.numeric import finite_or_null, varies
from shelfscore.functions.shapiro_wilk import MAX_SAMPLE_SIZE, shapiro_wilk
from shelfscore.operators.order_statistics import ks_distances
from shelfscore.operators.sampling import sample_rows
from shelfscore.session import checkpoint


def full_sample_normality_tests(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the Jarque-Bera test and compute the Kolmogorov-Smirnov distance to the fitted normal, without sampling.

    Results are null for groups that are constant or have fewer than three values.
    """
    value = col("value")
    is_testable = (count(value) >= 3) & varies(value)
    jarque_bera = count(value) / 6 * (skewness(value) ** 2 + kurtosis(value) ** 2 / 4)
    group_stats = checkpoint(
        df.groupBy(*keys).agg(
            count(value).alias("n"),
            avg(value).alias("mean"),
            when(is_testable, finite_or_null(stddev_samp(value))).alias("std"),
            when(is_testable, finite_or_null(jarque_bera)).alias("jarque_bera"),
        )
    )
    normal_params = group_stats.where(col("std") > 0).select(*keys, "mean", "std")
    distances = ks_distances(df, keys, normal_params)
    p_value = exp(-col("jarque_bera") / 2)
    return group_stats.join(distances, list(keys), "left").select(
        *keys,
        "n",
        "jarque_bera",
        when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value).alias("p_value"),
        (p_value >= SIGNIFICANCE).alias("is_normal"),
        "ks_distance",
    )


def shapiro_wilk_tests(
    df: DataFrame, keys: Sequence[str], id_col: str, sample_size: int = 3000
) -> DataFrame:
    """Run the Shapiro-Wilk test on a deterministic sample of each group with at least three values.

    The test is only calibrated for up to a few thousand values. The ``sample_rows`` column lists the sampled row IDs.
    """
    if not 3 <= sample_size <= MAX_SAMPLE_SIZE:
        raise ValueError(
            f"The Shapiro-Wilk test takes 3 to {MAX_SAMPLE_SIZE} values, not {sample_size}."
        )

    @pandas_udf("w_stat double, p_value double")
    def shapiro_wilk_udf(samples: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [shapiro_wilk(sample) for sample in samples], columns=["w_stat", "p_value"]
        )

    samples = sample_rows(df, id_col, sample_size, keys).where(col("n") >= 3)
    test_results = samples.groupBy(*keys, "n").agg(
        sort_array(collect_list(id_col)).alias("sample_rows"),
        shapiro_wilk_udf(sort_array(collect_list("value"))).alias("test"),
    )
    return test_results.select(
        *keys,
        "n",
        size("sample_rows").alias("sample_size"),
        "sample_rows",
        "test.*",
        (col("test.p_value") >= SIGNIFICANCE).alias("is_normal"),
    )
