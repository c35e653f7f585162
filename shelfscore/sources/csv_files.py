"""Lossless CSV I/O: RFC 4180 quoting, with nulls as empty fields and empty strings as ``""``."""

import csv
import io
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import from_json, left, length, to_json, when
from pyspark.sql.streaming import DataStreamReader

from shelfscore.functions.list_literals import parse_list_literal, to_list_literal
from shelfscore.functions.logic import column
from shelfscore.functions.numeric import nan_to_null
from shelfscore.schemas import ColumnTypes, to_ddl, stored_name
from shelfscore.sources import csv_folders, files

Reader = DataFrameReader | DataStreamReader

# Multiline CSV files are not splittable, so file size determines read parallelism.
RECORDS_PER_FILE = 1_000_000

# The parser preallocates this many fields, so use this limit only for a header of unknown width.
MAX_COLUMNS = 1_000_000
COLUMN_HEADROOM = 20_000

QUOTE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": RECORDS_PER_FILE,
}
# Spark replaces unquoted empty fields with nullValue, then converts nullValue to null. The default
# would also convert empty strings to null; a sentinel that appears in no file preserves them.
READ_OPTIONS = {**QUOTE_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    empty_parts: Iterable[int] = (),
) -> None:
    """Write ``df`` as UTF-8 CSV files with headers, overwriting the directory at ``path``.

    ``empty_parts`` lists the ``partition_by`` values that have no rows; each gets a header-only file.
    """
    columns_to_serialize = [
        (name, data_type)
        for name, data_type in df.dtypes
        if data_type.startswith(("double", "array"))
    ]
    csv_df = df.withColumns(
        {
            name: _serialize_cell(column(name), data_type)
            for name, data_type in columns_to_serialize
        }
    )
    names = list(map(stored_name, df.columns))
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(
        name for name in names if name != partition_by
    )
    with files.replacing(df.sparkSession, path) as staging_dir:
        writer = csv_df.toDF(*names).write.options(**WRITE_OPTIONS)
        (writer.partitionBy(partition_by) if partition_by else writer).csv(staging_dir)
        for value in empty_parts:
            part_path = files.join_path(
                staging_dir, f"{partition_by}={value}/part-empty.csv"
            )
            files.write_text(df.sparkSession, part_path, header.getvalue())


def read_exported_csv(spark: SparkSession, path: str, schema: ColumnTypes) -> DataFrame:
    """Read a table written by ``write_csv`` using the given schema."""
    array_types = {
        name: data_type
        for name, data_type in schema.items()
        if data_type.startswith("array")
    }
    stored_types = [
        "string" if name in array_types else data_type
        for name, data_type in schema.items()
    ]
    header = list(map(stored_name, schema))
    df = _scan_csv(spark.read.option("lineSep", "\n"), path, header, stored_types).toDF(
        *schema
    )
    return df.withColumns(
        {
            name: _parse_cell(column(name), data_type)
            for name, data_type in array_types.items()
        }
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return a CSV table's column names exactly as written, without reading its records."""
    header = (
        spark.read.options(**READ_OPTIONS, maxColumns=MAX_COLUMNS).csv(path).first()
    )
    if header is None:
        raise files.MissingInputError(f"The CSV table at {path} has no header.")
    return [name or "" for name in header]


def read_csv(
    spark: SparkSession, path: str, schema: ColumnTypes, header: Sequence[str]
) -> DataFrame:
    """Read CSV files from any producer, selecting the schema columns present in the header.

    For duplicate column names, the first occurrence is used. Values that cannot be cast become null.
    """
    # With CRLF line endings, Spark's reader would also normalize CRLF to LF inside quoted fields.
    if spark.read.text(path, lineSep="\n").first().value.endswith("\r"):
        return _cast_to_schema(
            csv_folders.read_table_cells(spark, path, header).select("cells.*"),
            schema,
            header,
        )
    return _cast_to_schema(
        _scan_csv(spark.read, path, header, ["string"] * len(header)), schema, header
    )


def stream_csv(
    reader: DataStreamReader, path: str, schema: ColumnTypes, header: Sequence[str]
) -> DataFrame:
    """Stream CSV files like ``read_csv``, except that quoted CRLF becomes LF in files with CRLF line endings."""
    return _cast_to_schema(
        _scan_csv(reader, path, header, ["string"] * len(header)), schema, header
    )


def _cast_to_schema(
    raw_df: DataFrame, schema: ColumnTypes, header: Sequence[str]
) -> DataFrame:
    source_names = dict(zip(reversed(header), reversed(raw_df.columns[: len(header)])))
    raw_columns = {
        name: column(source_names[stored_name(name)])
        for name in schema
        if stored_name(name) in source_names
    }
    return raw_df.select(
        *(
            _parse_cell(col, schema[name]).alias(name)
            for name, col in raw_columns.items()
        )
    )


def _scan_csv(
    reader: Reader, path: str, header: Sequence[str], types: Sequence[str]
) -> DataFrame:
    """Read one column per header field, in order. A header mismatch is an error unless reading by position."""
    # Spark rejects column names that differ only in case, so such a header must be read by position.
    by_position = len({name.lower() for name in header if name}) < len(header)
    names = (
        [f"field_{index}" for index in range(len(header))] if by_position else header
    )
    reader = reader.options(**READ_OPTIONS, header=True, enforceSchema=by_position)
    reader = reader.option("maxColumns", len(header) + COLUMN_HEADROOM)
    return reader.csv(path, to_ddl(dict(zip(names, types, strict=True))))


def _serialize_cell(col: Column, data_type: str) -> Column:
    if data_type == "double":
        return nan_to_null(col)
    return to_list_literal(col) if data_type == "array<string>" else to_json(col)


def _parse_cell(col: Column, data_type: str) -> Column:
    if data_type == "array<string>":
        return parse_list_literal(col, allow_none=True)
    if data_type.startswith("array"):
        return from_json(col, data_type)
    if data_type in ("int", "bigint"):
        # DataFrame libraries write integer columns containing nulls as floats, e.g. 347.0.
        return (
            when(col.endswith(".0"), left(col, length(col) - 2))
            .otherwise(col)
            .try_cast(data_type)
        )
    return col.try_cast(data_type)
