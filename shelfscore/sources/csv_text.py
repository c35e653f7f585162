"""Parsing for CSV files stored in a string column, each with its own header.

Spark's CSV reader assumes all files share one header. This module splits records and fields with
regular expressions instead, so columns can be resolved by name in each file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    substring,
    transform,
    when,
)

from shelfscore.functions.logic import let

# RFC 4180: an escaped quote ("") matches as two adjacent quoted segments, which is sufficient for splitting.
RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
FIELD_AND_COMMA_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'
FIRST_LINE_PATTERN = r"^(?:[^\r\n]++|\r(?!\n))*+"


def summaries(csv_files: DataFrame) -> DataFrame:
    """Return each file's ``sha256``, ``size_bytes`` and ``first_line``, treating null content as empty."""
    content = coalesce("content", lit(""))
    return csv_files.select(
        "file_id",
        "file_name",
        sha2(content, 256).alias("sha256"),
        octet_length(content).cast("bigint").alias("size_bytes"),
        regexp_extract(content, FIRST_LINE_PATTERN, 0).alias("first_line"),
    )


def records(csv_files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse each data record into ``file_id``, 1-based ``record_no``, ``malformed`` and the named string columns.

    A record whose field count differs from its header's is malformed, and all its cells are null.
    Blank lines are skipped. Missing columns and empty fields are null.
    """
    fields = regexp_extract_all(
        concat("record", lit(",")), lit(FIELD_AND_COMMA_PATTERN), 1
    )
    parsed_df = _split_records(csv_files, names).withColumn("fields", fields)

    is_malformed = size("fields") != col("width")
    cells = transform("places", lambda index: let(get("fields", index), _unquote))
    return parsed_df.withColumns(
        {"malformed": is_malformed, "cells": when(~is_malformed, cells)}
    ).select(
        "file_id",
        col("record_no").cast("bigint"),
        "malformed",
        *(get("cells", i).alias(name) for i, name in enumerate(names)),
    )


def _split_records(csv_files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each raw data ``record``, its header's field count (``width``) and the indices of ``names`` (``places``)."""
    split_df = csv_files.select(
        "file_id",
        regexp_extract_all("content", lit(RECORD_PATTERN), 0).alias("records"),
    )
    header = split(get("records", 0), ",")
    column_indices = array(
        *(array_position(header, name).cast("int") - 1 for name in names)
    )
    indexed_df = split_df.select(
        "file_id",
        "records",
        size(header).alias("width"),
        column_indices.alias("places"),
    )
    exploded_df = indexed_df.select(
        "file_id",
        "width",
        "places",
        posexplode_outer("records").alias("record_no", "record"),
    )
    return exploded_df.filter(col("record_no") > 0)


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unescaped).otherwise(field)
    )
