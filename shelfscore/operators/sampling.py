"""Deterministic sampling and bootstrapping. Randomness comes from hashing row IDs and is independent of file layout."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    get,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from shelfscore.functions.hashing import GOLDEN, mix_hash
from shelfscore.functions.logic import column
from shelfscore.operators.joins import lookup_join
from shelfscore.operators.ordering import top_k, with_row_numbers
from shelfscore.schemas import POSITIONAL_METADATA, to_ddl

SEED = 42

# Values are split into multiples of these two steps so they can be summed in any order without rounding error.
COARSE, FINE = 2.0**-15, 2.0**-30
ROWS_PER_PRODUCT = 256
MAX_POISSON_WEIGHT = 9


def sample_rows(
    df: DataFrame,
    row_id: str,
    size: int,
    group_cols: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``size`` rows per group (all rows of smaller groups), adding the group size as ``n``.

    Selects the rows with the lowest random keys. Keys far above the expected cutoff are filtered
    out during the scan, so a group's final task receives a small multiple of ``size`` rows regardless
    of the task count. The probability that this filter keeps too few rows is below 1e-40.
    """
    if group_cols:
        counted_df = lookup_join(
            df, df.groupBy(*group_cols).agg(F.count("*").alias("n")), group_cols
        )
    else:
        counted_df = df.withColumn("n", lit(df.count()).cast("bigint"))
    random_key = shiftrightunsigned("draw", 11) / float(2**53)
    candidates_df = _with_random_draws(counted_df, row_id, seed).where(
        random_key * col("n") < 2 * size + 200
    )
    return top_k(candidates_df, size, [random_key, row_id], group_cols).drop(
        "rank_no", "draw"
    )


def bootstrap_means(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Return ``n`` and ``mean`` of ``value`` per group, with percentile bootstrap bounds ``ci_low`` and ``ci_high``.

    Uses the Poisson bootstrap, deriving each row's weight in each resample from its hash (Chamandy et
    al. 2012, "Estimating Uncertainty for Massive Data Streams"). The data is read once, and each
    task shuffles only its partial sums per group and resample. An empty resample has a null mean.
    """
    key_ddl = to_ddl({name: data_type for name, data_type in df.select(*keys).dtypes})
    schema = f"{key_ddl}, n bigint, total double, low double, high double, sums array<array<double>>"
    draws_df = _with_random_draws(df.select(*keys, row_id, "value"), row_id, seed).drop(
        row_id
    )
    partial_sums_df = draws_df.mapInPandas(
        partial(_resample_sums, keys=list(keys), resamples=resamples), schema
    )

    coarse_sum, fine_sum, weight_sum = (
        F.sum(col("sum")[str(index)]) for index in range(3)
    )
    per_resample = posexplode(
        arrays_zip(*(get("sums", index) for index in range(3)))
    ).alias("resample", "sum")
    resample_means = partial_sums_df.select("*", per_resample).groupBy(
        *keys, "resample"
    )
    resample_means = resample_means.agg(
        *(F.sum(name).alias(name) for name in ("n", "total")),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        try_divide(coarse_sum + fine_sum, weight_sum).alias("resampled"),
    )
    # Clamp the bounds to the observed range, since rounding can push a mean slightly outside it.
    ci_low, ci_high = (
        least(greatest(percentile("resampled", quantile), F.min("low")), F.max("high"))
        for quantile in ((1 - confidence) / 2, (1 + confidence) / 2)
    )
    mean = (F.max("total") / F.max("n")).alias("mean")
    return resample_means.groupBy(*keys).agg(
        F.max("n").alias("n"), mean, ci_low.alias("ci_low"), ci_high.alias("ci_high")
    )


def _with_random_draws(df: DataFrame, row_id: str, seed: int) -> DataFrame:
    """Add a pseudorandom ``draw`` by hashing ``row_id``, or the row's rank by content if the ID is positional."""
    if df.schema[row_id].metadata != POSITIONAL_METADATA:
        return df.withColumn("draw", xxhash64(lit(seed), row_id))
    ranked_df = with_row_numbers(
        df, "draw", [*(column(name) for name in df.columns if name != row_id), row_id]
    )
    return ranked_df.withColumn("draw", xxhash64(lit(seed), "draw"))


def _resample_sums(
    batches: Iterator[pd.DataFrame], keys: list[str], resamples: int
) -> Iterator[pd.DataFrame]:
    """Yield count, sum, min and max per batch and group, plus each resample's coarse sum, fine sum and weight."""
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(MAX_POISSON_WEIGHT)]
    )
    weight_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(float)
    # Each 64-bit hash supplies 16 bits to each of four resamples.
    stream_offsets = np.arange(math.ceil(resamples / 4), dtype=np.uint64) * GOLDEN
    for batch in batches:
        results = []
        for key, group in batch.groupby(keys):
            values, draws = group["value"].to_numpy(), group["draw"].to_numpy().view(
                np.uint64
            )
            coarse = values - np.fmod(values, COARSE)
            components = np.stack(
                [coarse, np.rint((values - coarse) / FINE) * FINE, np.ones(len(values))]
            )
            sums = np.zeros((3, resamples))
            for chunk in (
                slice(start, start + ROWS_PER_PRODUCT)
                for start in range(0, len(values), ROWS_PER_PRODUCT)
            ):
                sums += (
                    components[:, chunk]
                    @ weight_lookup[
                        mix_hash(draws[chunk, None] + stream_offsets).view("<u2")[
                            :, :resamples
                        ]
                    ]
                )
            results.append(
                (
                    *key,
                    len(values),
                    values.sum(),
                    values.min(),
                    values.max(),
                    sums.tolist(),
                )
            )
        yield pd.DataFrame(results)
