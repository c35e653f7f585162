"""Table I/O for Parquet, CSV and JSON Lines. Column types are always declared, never inferred."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    regexp_replace,
)

from shelfscore import schemas
from shelfscore.functions.logic import column
from shelfscore.operators.reshape import literal_table
from shelfscore.schemas import (
    POSITIONAL_METADATA,
    ColumnTypes,
    disambiguate_column_names,
    stored_name,
)
from shelfscore.session import case_sensitive_columns
from shelfscore.sources import csv_files, files
from shelfscore.staging import materialize

MAX_ROWS_PER_FILE = 2**33
URL_SCHEME_PATTERN = "^[^/]*/+"
FORMATS_BY_SUFFIX = {
    "parquet": "parquet",
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
}


def detect_format(spark: SparkSession, location: str) -> str:
    """Detect a table's format from the first recognized file extension, defaulting to Parquet."""
    file_names = files.entries(spark, location, recursive=True)
    suffixes = (
        suffix for name in file_names for suffix in reversed(name.split(".")[1:])
    )
    return next(
        (
            FORMATS_BY_SUFFIX[suffix]
            for suffix in suffixes
            if suffix in FORMATS_BY_SUFFIX
        ),
        "parquet",
    )


def validate_columns(
    spark: SparkSession, location: str, file_format: str, schema: ColumnTypes
) -> list[str]:
    """Check that the files contain every schema column except ``row_no``, and return the stored column names.

    Spark would fill missing columns with nulls, so a job given the wrong table would publish an
    empty result. JSON Lines files and empty folders declare no columns and are assumed to match the schema.
    """
    if file_format == "csv":
        stored_columns = csv_files.read_header(spark, location)
    elif file_format == "parquet" and any(
        files.entries(spark, location, recursive=True)
    ):
        stored_columns = spark.read.parquet(location).columns
    else:
        stored_columns = list(schema)
    if missing_columns := [
        name for name in schema if name not in stored_columns and name != "row_no"
    ]:
        raise files.MissingInputError(
            f"The table at {location} lacks the columns {', '.join(missing_columns)}."
        )
    return stored_columns


def read_table(spark: SparkSession, location: str, schema: ColumnTypes) -> DataFrame:
    """Read a table with exactly the schema's columns, deriving a missing ``row_no`` from row order."""
    location = files.resolve_table_location(spark, location)
    file_format = detect_format(spark, location)
    stored_columns = validate_columns(spark, location, file_format, schema)
    needs_row_numbers = "row_no" in schema and "row_no" not in stored_columns
    if file_format == "csv":
        df = csv_files.read_csv(spark, location, schema, stored_columns)
        return _add_row_numbers_by_partition(df) if needs_row_numbers else df
    df = spark.read.load(location, file_format, schemas.to_ddl(schema))
    return (_add_row_numbers_by_file(df) if needs_row_numbers else df).select(*schema)


def read_release(
    spark: SparkSession, location: str, keep_stored_types: bool = False
) -> DataFrame:
    """Read a release, casting its columns to their declared types and adding ``row_no`` if missing.

    Set ``keep_stored_types`` to skip the casts for Parquet, so an audit can detect type mismatches.
    """
    location = files.resolve_table_location(spark, location)
    if detect_format(spark, location) == "csv":
        header = csv_files.read_header(spark, location)
        declared_types = schemas.resolve_release_schema(
            dict.fromkeys(disambiguate_column_names(dict.fromkeys(header)), "string")
        )
        release_df = csv_files.read_csv(spark, location, declared_types, header)
        return (
            release_df
            if "row_no" in header
            else _add_row_numbers_by_partition(release_df)
        )

    with case_sensitive_columns(spark):
        release_df = spark.read.parquet(location)
        release_df = (
            release_df
            if "row_no" in release_df.columns
            else _add_row_numbers_by_file(release_df)
        )
        if (
            unique_names := disambiguate_column_names(release_df.columns)
        ) != release_df.columns:
            # Parquet columns are resolved by name at scan time, so names differing only by case must be read in this block.
            release_df = materialize(release_df.toDF(*unique_names))
    declared_types = schemas.resolve_release_schema(
        schemas.get_column_types(release_df)
    )
    mismatched_columns = [
        name
        for name, stored_type in release_df.dtypes
        if stored_type != declared_types[name]
    ]
    if mismatched_columns and not keep_stored_types:
        release_df = release_df.withColumns(
            {
                name: column(name).try_cast(declared_types[name])
                for name in mismatched_columns
            }
        )
    return release_df


def write_parquet(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with Parquet files and return the written data."""
    spark = df.sparkSession
    stored_names = list(map(stored_name, df.columns))
    if stored_names == df.columns:
        with files.replacing(spark, location) as folder:
            df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(location)
    materialized_df = materialize(df)
    with files.replacing(spark, location) as folder, case_sensitive_columns(spark):
        materialized_df.toDF(*stored_names).write.parquet(folder)
    return materialized_df


def store_csv(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with CSV files and read it back."""
    csv_files.write_csv(df, location)
    return csv_files.read_exported_csv(
        df.sparkSession, location, schemas.get_column_types(df)
    )


def _add_row_numbers_by_file(scan_df: DataFrame) -> DataFrame:
    """Number Parquet rows by file path and row index, without blocking predicate pushdown."""
    paths = sorted(
        re.sub(URL_SCHEME_PATTERN, "", path) for path in scan_df.inputFiles()
    )
    file_index_df = literal_table(
        scan_df.sparkSession,
        list(enumerate(paths)),
        {"_file_no": "bigint", "_file": "string"},
    )
    data_columns = [column(name) for name in scan_df.columns if name != "row_no"]
    path = regexp_replace("_metadata.file_path", URL_SCHEME_PATTERN, "")
    indexed_df = scan_df.select(
        *data_columns, path.alias("_file"), col("_metadata.row_index").alias("_place")
    )
    row_no = (col("_file_no") * MAX_ROWS_PER_FILE + col("_place")).alias(
        "row_no", metadata=POSITIONAL_METADATA
    )
    return indexed_df.join(broadcast(file_index_df), "_file", "left").select(
        row_no, *data_columns
    )


def _add_row_numbers_by_partition(df: DataFrame) -> DataFrame:
    """Add row numbers that increase monotonically within each CSV file. Gaps depend on the partitioning."""
    return df.select(
        monotonically_increasing_id().alias("row_no", metadata=POSITIONAL_METADATA), "*"
    )
