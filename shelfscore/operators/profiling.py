"""Column profiling and table fingerprints."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from shelfscore.functions.logic import column, alias_columns
from shelfscore.functions.numeric import nan_to_null, percentage
from shelfscore.operators.reshape import Records, aggregate_to_rows, with_empty_groups
from shelfscore.schemas import DUPLICATE_NAME_MARKER, stored_name

TYPE_CATEGORIES = {
    "tinyint": "int",
    "smallint": "int",
    "int": "int",
    "bigint": "int",
    "float": "float",
    "double": "float",
    "boolean": "bool",
}

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14
MERGE_GROUPS = 512


def get_type_category(data_type: str) -> str:
    """Map a Spark type to its category: int, float, bool, date, string or list."""
    return (
        "list"
        if data_type.startswith("array")
        else TYPE_CATEGORIES.get(data_type, data_type)
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return the count and percentage of ``missing`` values (null or NaN) for each column."""
    return missing_counts_from_aggregates(
        aggregate_to_rows(df, non_missing_aggregates(df))
    )


def non_missing_aggregates(df: DataFrame) -> Records:
    """Yield the per-column aggregate expressions used by ``missing_counts``."""
    row_count = count("*")
    for name, data_type, value in _cells(df):
        yield {
            "column_name": stored_name(name),
            "kind": get_type_category(data_type),
            "rows": row_count,
            "filled": count(value),
        }


def missing_counts_from_aggregates(counts_df: DataFrame) -> DataFrame:
    """Compute ``missing_counts`` from the results of ``non_missing_aggregates``."""
    missing = col("rows") - col("filled")
    missing_pct = bround(percentage(missing, col("rows")), 2)
    return counts_df.select(
        "column_name",
        "kind",
        "rows",
        missing.alias("missing"),
        missing_pct.alias("missing_pct"),
    )


def exact_profile(df: DataFrame) -> DataFrame:
    """Return ``kind``, ``non_null``, ``null_pct`` and an exact ``distinct_values`` count for each column.

    Columns are unpivoted to long format by data type. Using several ``count_distinct`` calls in one
    aggregation would instead replicate each full-width row once per column.
    """
    columns_by_type = defaultdict(dict)
    for name, data_type, value in _cells(df):
        columns_by_type[data_type][name] = value

    def count_values(columns: dict[str, Column]) -> DataFrame:
        long_df = df.select(*alias_columns(columns)).unpivot(
            [], list(map(column, columns)), "column_name", "value"
        )
        counts_df = long_df.groupBy("column_name", "value").count()
        return counts_df.select(
            "column_name", "count", isnotnull("value").alias("filled")
        )

    value_counts_df = reduce(
        DataFrame.unionByName, map(count_values, columns_by_type.values())
    )
    category_map = create_map(
        *(
            lit(item)
            for name, data_type in df.dtypes
            for item in (name, get_type_category(data_type))
        )
    )
    row_count = F.sum("count")
    non_null = zeroifnull(F.sum(when(col("filled"), col("count"))))
    return (
        with_empty_groups(
            value_counts_df, ["column_name"], [(name,) for name in df.columns]
        )
        .groupBy("column_name")
        .agg(
            category_map[col("column_name")].alias("kind"),
            non_null.alias("non_null"),
            bround(percentage(row_count - non_null, row_count), 2).alias("null_pct"),
            count_if("filled").alias("distinct_values"),
        )
        .withColumn(
            "column_name",
            regexp_replace("column_name", rf"{DUPLICATE_NAME_MARKER}\d+\z", ""),
        )
    )


def merge_group() -> Column:
    """Return a salt key so that per-partition sketches merge in two stages rather than in a single task."""
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def approximate_profile(df: DataFrame) -> DataFrame:
    """Return exact ``non_null`` and ``null_count``, and a HyperLogLog ``approx_distinct``, for each column."""
    partial_aggs = {"rows": count("*")}
    for index, (_, _, value) in enumerate(_cells(df)):
        partial_aggs[f"filled_{index}"] = count(value)
        # Hash first to support every data type and to count empty strings, which the sketch would skip.
        partial_aggs[f"sketch_{index}"] = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), SKETCH_BITS
        )

    def build_column_profile(index: int, name: str) -> dict[str, object]:
        non_null = zeroifnull(F.sum(f"filled_{index}"))
        return {
            "column_name": name,
            "non_null": non_null,
            "null_count": zeroifnull(F.sum("rows")) - non_null,
            "approx_distinct": least(
                hll_sketch_estimate(hll_union_agg(f"sketch_{index}")), non_null
            ),
        }

    sketches_df = df.groupBy(merge_group()).agg(*alias_columns(partial_aggs))
    return aggregate_to_rows(
        sketches_df,
        (build_column_profile(index, name) for index, name in enumerate(df.columns)),
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``column_count`` and a 16-digit hex content hash that ignores row and column order."""
    return df.agg(*alias_columns(fingerprint_aggregates(df)))


def fingerprint_aggregates(df: DataFrame) -> dict[str, object]:
    """Build the aggregate expressions used by ``fingerprint``.

    Row hashes are summed rather than XORed so that duplicate rows do not cancel out.
    Spark's hash skips nulls, so each column gets a null indicator to detect values moving between columns.
    """
    hash_inputs = []
    for name, data_type in sorted(df.dtypes):
        value = (
            to_json(column(name))
            if get_type_category(data_type) == "list"
            else column(name)
        )
        hash_inputs += [column(name).isNull(), value]
    hash_sum = F.sum(xxhash64(*hash_inputs).cast("decimal(38, 0)"))
    digest = sha2(
        concat_ws("/", lit(sorted(map(stored_name, df.columns))), count("*"), hash_sum),
        256,
    )
    return {
        "row_count": count("*"),
        "column_count": len(df.columns),
        "fingerprint": substring(digest, 1, 16),
    }


def _cells(df: DataFrame) -> list[tuple[str, str, Column]]:
    """Return the name, data type and expression of each column, with NaN converted to null."""
    return [
        (
            name,
            data_type,
            (
                nan_to_null(column(name)).cast(data_type)
                if get_type_category(data_type) == "float"
                else column(name)
            ),
        )
        for name, data_type in df.dtypes
    ]
