"""Streaming reads of CSV folders. Tasks parse one record at a time, so files can be of any size.

Spark's CSV reader does not expose the metadata these jobs need: record numbers, field counts,
per-file headers and checksums. It also skips zero-byte files.
"""

import csv
import hashlib
import io
import math
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, xxhash64

from shelfscore.operators.reshape import literal_table
from shelfscore.sources import files
from shelfscore.sources.files import open_in_task
from shelfscore.tasks import map_rows

BYTES_PER_TASK = 128 * 1024 * 1024
READ_BUFFER_BYTES = 1024 * 1024
MAX_FIELD_SIZE = 2**31 - 1


def records(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Parse all ``*.csv`` files in a folder recursively, with the same output as ``csv_text.records``."""
    schema = "file_id bigint, record_no bigint, malformed boolean, cells array<string>"
    records_df = map_rows(
        _list_files(spark, folder, "*.csv"),
        partial(_read_cells_by_name, names=names),
        schema,
    )
    return records_df.select(
        "*", *(get("cells", i).alias(name) for i, name in enumerate(names))
    ).drop("cells")


def summarize_files(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize all ``*.csv`` files in a folder recursively, with the same output as ``csv_text.summaries``."""
    schema = "file_id bigint, file_name string, sha256 string, size_bytes bigint, first_line string"
    return map_rows(_list_files(spark, folder, "*.csv"), _summarize_partition, schema)


def read_table_cells(
    spark: SparkSession, location: str, header: Sequence[str]
) -> DataFrame:
    """Return the ``file_name``, ``record_no``, field count (``fields``) and ``cells`` of each record in a table.

    Cells are strings, one per header column. The read fails if any file has a different header.
    """
    cells_ddl = ", ".join(f"field_{i}: string" for i in range(len(header)))
    schema = (
        f"file_name string, record_no bigint, fields int, cells struct<{cells_ddl}>"
    )
    return map_rows(
        _list_files(spark, location, "*"),
        partial(_read_cells_by_position, header=list(header)),
        schema,
    )


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List matching files with their relative path (``file_name``), its hash (``file_id``) and their location."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    root_path = urlparse(files.qualify_path(spark, folder)).path
    rows = []
    for uri in reader.load(folder).inputFiles():
        path = unquote(urlparse(uri).path)
        rows.append(
            (
                path.removeprefix(root_path).lstrip("/") or path.rpartition("/")[2],
                unquote(uri),
            )
        )
    partitions_by_size = math.ceil(
        files.get_content_summary(spark, folder).size_bytes / BYTES_PER_TASK
    )
    num_partitions = (
        min(len(rows), max(partitions_by_size, spark.sparkContext.defaultParallelism))
        or 1
    )
    listing = literal_table(
        spark, rows, {"file_name": "string", "location": "string"}
    ).repartition(num_partitions)
    return listing.select(xxhash64("file_name").alias("file_id"), "*")


def _parse_records(location: str) -> Iterator[list[str | None]]:
    """Yield non-blank records. Empty fields parse as None if unquoted, or as an empty string if quoted."""
    csv.field_size_limit(MAX_FIELD_SIZE)
    file_system, path = open_in_task(location)
    with io.TextIOWrapper(
        file_system.open_input_stream(path), "utf-8-sig", "replace", newline=""
    ) as stream:
        yield from filter(None, csv.reader(stream, quoting=csv.QUOTE_NOTNULL))


def _read_cells_by_name(
    listing: Iterator[tuple], names: Sequence[str]
) -> Iterator[tuple]:
    for file_id, _, location in listing:
        reader = _parse_records(location)
        header = next(reader, [])
        column_indices = [
            header.index(name) if name in header else None for name in names
        ]
        for record_no, fields in enumerate(reader, start=1):
            if len(fields) != len(header):
                yield file_id, record_no, True, None
            else:
                yield file_id, record_no, False, [
                    None if i is None else fields[i] or None for i in column_indices
                ]


def _read_cells_by_position(
    listing: Iterator[tuple], header: list[str]
) -> Iterator[tuple]:
    padding = [None] * len(header)
    for _, file_name, location in listing:
        reader = _parse_records(location)
        if [name or "" for name in next(reader, header)] != header:
            raise ValueError(
                f"{file_name} has another header than the rest of its table."
            )
        for record_no, fields in enumerate(reader, start=1):
            yield file_name, record_no, len(fields), tuple(
                (fields + padding)[: len(header)]
            )


def _summarize_partition(listing: Iterator[tuple]) -> Iterator[tuple]:
    for file_id, file_name, location in listing:
        file_system, path = open_in_task(location)
        with io.BufferedReader(
            file_system.open_input_stream(path, compression=None)
        ) as stream:
            line = stream.readline()
            digest, size_bytes = hashlib.sha256(line), len(line)
            while chunk := stream.read(READ_BUFFER_BYTES):
                digest.update(chunk)
                size_bytes += len(chunk)
        first_line = (
            line.removesuffix(b"\r\n").removesuffix(b"\n").decode(errors="replace")
        )
        yield file_id, file_name, digest.hexdigest(), size_bytes, first_line
