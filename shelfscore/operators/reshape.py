"""Reshape between wide and long format, and build small DataFrames from Python values."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    get,
    inline,
    inline_outer,
    lit,
    posexplode,
    struct,
    when,
)

from shelfscore.functions.logic import alias_columns
from shelfscore.functions.numeric import is_finite
from shelfscore.schemas import ColumnTypes, to_ddl
from shelfscore.session import checkpoint

# Report rows, each mapping the same column names to literals or aggregate expressions.
Records = Iterable[Mapping[str, object]]


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: ColumnTypes
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a local relation."""
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema)
    }
    return spark.createDataFrame(pa.table(column_values), to_ddl(schema))


def explode_by_conditions(
    df: DataFrame,
    output_col: str,
    conditions: Mapping[object, Column],
    data_type: str = "string",
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's key in ``output_col``.

    Overlapping groups, such as genres or saved filters, can then be aggregated in one scan.
    """
    keys = array(*(when(condition, key) for key, condition in conditions.items()))
    return df.withColumn(output_col, explode(keys.cast(f"array<{data_type}>"))).filter(
        col(output_col).isNotNull()
    )


def explode_facets(df: DataFrame, labels: Iterable[tuple[str, Column]]) -> DataFrame:
    """Emit each row once per non-null label, adding ``facet`` and ``label`` columns."""
    facets, columns = zip(*labels, strict=True)
    exploded_df = df.select("*", posexplode(array(*columns)).alias("facet", "label"))
    return exploded_df.filter(col("label").isNotNull()).withColumn(
        "facet", get(lit(list(facets)), "facet")
    )


def unpivot_finite_values(
    df: DataFrame, variables: Mapping[str, Column], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``variables`` to rows of ``id_cols``, ``column_name`` and ``value``, keeping only finite values."""
    wide_df = df.select(
        *id_cols,
        *(variable.cast("double").alias(name) for name, variable in variables.items()),
    )
    return wide_df.unpivot(
        list(id_cols), list(variables), "column_name", "value"
    ).filter(is_finite(col("value")))


def fill_missing_variables(
    summary_df: DataFrame, variables: Sequence[str], count_cols: Sequence[str] = ("n",)
) -> DataFrame:
    """Add missing variables to a per-``column_name`` summary of ``unpivot_finite_values``, with ``count_cols`` set to 0."""
    variables_df = literal_table(
        summary_df.sparkSession,
        [(name,) for name in variables],
        {"column_name": "string"},
    )
    return variables_df.join(broadcast(summary_df), "column_name", "left").fillna(
        0, list(count_cols)
    )


def with_empty_groups(
    df: DataFrame, keys: Sequence[str], groups: Sequence[tuple]
) -> DataFrame:
    """Add a null placeholder row for each listed group so that empty groups appear in aggregated output."""
    dtypes = dict(df.dtypes)
    placeholders_df = literal_table(
        df.sparkSession, groups, {key: dtypes[key] for key in keys}
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)


def aggregate_to_rows(
    df: DataFrame, rows: Records, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute multiple output rows per group in a single aggregation."""
    return (
        df.groupBy(*group_cols)
        .agg(_to_struct_array(rows).alias("records"))
        .select(*group_cols, inline_outer("records"))
    )


def aggregate_to_tables(df: DataFrame, **reports: Records) -> dict[str, DataFrame]:
    """Compute one small DataFrame per report from a single, eagerly evaluated aggregation."""
    results_df = checkpoint(
        df.agg(*(_to_struct_array(rows).alias(name) for name, rows in reports.items()))
    )
    return {name: results_df.select(inline(name)) for name in reports}


def build_funnel(df: DataFrame, steps: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    """Return one numbered row per step with its metrics and the decrease in ``row_count`` as ``dropped``."""
    row_counts = [metrics["row_count"] for metrics in steps.values()]
    rows = (
        {
            "step_no": index + 1,
            "step_name": name,
            **metrics,
            "dropped": row_counts[max(index - 1, 0)] - row_counts[index],
        }
        for index, (name, metrics) in enumerate(steps.items())
    )
    return aggregate_to_rows(df, rows)


def _to_struct_array(rows: Records) -> Column:
    return array(*(struct(*alias_columns(row)) for row in rows))
