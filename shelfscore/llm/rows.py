"""Helpers for passing input columns through an operator and for joining on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from shelfscore.functions.logic import column, alias_columns
from shelfscore.session import get_shuffle_partitions
from shelfscore.staging import materialize

# ASCII whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
HOT_KEYS = 10_000
ROWS_PER_SALT = 64


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(column(name), lit(""))


def utf8_bytes(name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Return a 16-byte key for joining results back to their row, even if its id is null or not unique."""
    content = concat(
        coalesce(column(id_column).cast("string"), lit("")),
        lit("\0"),
        text_or_empty(text_column),
    )
    return unhex(substring(sha2(content, 256), 1, 32))


def pack_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working columns."""
    return df.select(
        struct(*map(column, df.columns)).alias("row"), *alias_columns(working_columns)
    )


def unpack_rows(df: DataFrame, /, **outputs: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the outputs. An output replaces a column of the same name in place."""
    outputs_by_name = {
        name.lower(): output.alias(name) for name, output in outputs.items()
    }
    row_columns = [
        outputs_by_name.pop(name.lower(), col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_columns, *outputs_by_name.values())


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join with a ``lookup`` table that has one row per key, salting hot keys to avoid skew.

    ``group_size`` in ``sizes`` (by default, in ``lookup``) gives the row count of each key in ``df``. Rows
    in the ``HOT_KEYS`` largest groups are salted by a hash of ``salt_by``, and the lookup row is replicated
    for each salt. Only those keys are broadcast; any other key holds under 1/``HOT_KEYS`` of the rows.
    """
    hot_keys = _find_hot_keys(lookup if sizes is None else sizes, key)
    required_salts = least(
        ceil(col("group_size") / ROWS_PER_SALT),
        lit(8 * get_shuffle_partitions(df.sparkSession)),
    )
    salt_counts = broadcast(hot_keys.select(key, required_salts.alias("_salts")))
    num_salts = coalesce("_salts", lit(1))
    salted = df.join(salt_counts, key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), num_salts)
    )
    replicated = lookup.join(salt_counts, key, "left").withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def deduplicate_by_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one arbitrary row for each ``key`` in ``keys``, joined with the other columns of ``keys``.

    ``keys`` has one row per key, with that key's row count in ``group_size``. Rows in the
    ``HOT_KEYS`` largest groups are deduplicated map-side, before the shuffle.
    This requires a second scan, which is skipped when there are no hot keys.
    """
    hot_keys = materialize(_find_hot_keys(keys, "key").select("key"))
    if not hot_keys.isEmpty():
        hot_rows, other_rows = (
            df.join(broadcast(hot_keys), "key", how)
            for how in ("left_semi", "left_anti")
        )
        df = other_rows.unionByName(hot_rows.dropDuplicates(["key"]))
    return df.join(keys.drop("group_size").hint("shuffle_hash"), "key").dropDuplicates(
        ["key"]
    )


def _find_hot_keys(sizes: DataFrame, key: str) -> DataFrame:
    large_groups = sizes.select(key, "group_size").filter(
        col("group_size") > ROWS_PER_SALT
    )
    return large_groups.orderBy(desc("group_size"), key).limit(HOT_KEYS)
