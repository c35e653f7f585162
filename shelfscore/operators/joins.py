"""A lookup join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    octet_length,
)

from shelfscore.functions.logic import any_of
from shelfscore.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.shelfscore.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
HOT_KEYS = 2000
BYTES_PER_CELL = 16


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``lookup_df``, which must have scalar columns and one row per join key.

    The lookup table is checkpointed and its size estimated. A small table is broadcast, which avoids
    shuffling ``rows``. Otherwise only the entries for the hot (most frequent) keys are broadcast,
    and the remaining, unskewed rows use a sort-merge join.
    """
    on, lookup_df = list(on), checkpoint(lookup_df)
    if _size_in_bytes(lookup_df) <= broadcast_limit(rows.sparkSession):
        return rows.join(broadcast(lookup_df), on, how)

    top_key_counts = (
        rows.groupBy(*on).count().orderBy(desc("count"), *on).limit(HOT_KEYS)
    )
    hot_keys = broadcast(
        checkpoint(top_key_counts.select(*on, lit(True).alias("_hot")))
    )
    hot_lookup_df = broadcast(lookup_df.join(hot_keys, on, "left_semi"))
    # Route null keys through the broadcast join: they never match, but a shuffle would send them all to one task.
    flagged = rows.join(hot_keys, on, "left")
    use_broadcast = isnotnull("_hot") | any_of(map(isnull, on))
    broadcast_joined = flagged.filter(use_broadcast).join(hot_lookup_df, on, how)
    merge_joined = flagged.filter(~use_broadcast).join(lookup_df.hint("merge"), on, how)
    return broadcast_joined.unionByName(merge_joined).drop("_hot")


def _size_in_bytes(df: DataFrame) -> int:
    string_sizes = (
        F.sum(octet_length(name))
        for name, data_type in df.dtypes
        if data_type == "string"
    )
    sizes = df.agg(count("*") * BYTES_PER_CELL * len(df.columns), *string_sizes).first()
    return sum(size or 0 for size in sizes)
