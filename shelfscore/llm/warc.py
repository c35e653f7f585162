"""Write WARC files and read them in parallel splits, regardless of individual file size.

Payloads can contain arbitrary bytes, including entire WARC records, so magic bytes alone do not
identify a record boundary. Each task therefore only reports the candidate offsets in its split and
the next-record offset that each implies. The real records are those on the chain from offset 0,
which pointer jumping (Wyllie 1979) resolves in a logarithmic number of steps: first within each
split, then across splits.

Tasks open files with pyarrow, which supports shared file systems, HDFS and common object stores.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from shelfscore.functions.logic import column
from shelfscore.llm.rows import utf8_bytes, salted_join
from shelfscore.llm.warc_records import (
    GZIP_MAGIC,
    GZIP_WBITS,
    PAGE_FIELD,
    RECORD_MAGIC,
    REFERRED_PAGE_FIELD,
    RangeReader,
    decode_record,
    encode_record,
    gzip_successor,
    payload_digest,
    plain_successor,
)
from shelfscore.sources import files
from shelfscore.sources.files import open_in_task
from shelfscore.staging import Stage, materialize, staging_area
from shelfscore.tasks import map_rows

SPLIT_BYTES = 16 * 1024 * 1024
GZIP_LEVEL = 3
SPLIT_SCHEMA = "file string, start bigint, end bigint"
RECORD_SCHEMA = (
    "file string, offset bigint, headers map<string, string>, http_headers map<string, string>, "
    "payload binary, digest string"
)


class CorruptArchiveError(ValueError):
    """Raised when the record chain points to an offset with no valid record."""


def write_warc(
    pages: DataFrame,
    location: str,
    compress: bool = True,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Overwrite ``location`` with a directory of WARC files containing one record per row.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response record and the rest become revisit records that refer to it. Null ids
    sort lowest, and rows tied for the largest id are all responses. Null HTML is written as an empty
    payload. A null or empty URL is written as ``about:blank``, and spaces and control characters in
    URLs are percent-encoded.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_df = pages.select(
        column(id_column).alias("id"),
        column(url_column).alias("url"),
        utf8_bytes(html_column).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    eligible_df = hashed_df.filter(F.length("payload") >= min_revisit_bytes)
    groups_df = eligible_df.groupBy("content").agg(
        count("*").alias("group_size"), F.max("id").alias("response")
    )

    with staging_area(spark) as stage, files.replacing(spark, location) as folder:
        duplicates_df = stage(groups_df.filter(col("group_size") > 1))
        joined_df = salted_join(
            hashed_df, duplicates_df, "content", struct("id", "url"), "left"
        )
        refers_to = when(~col("id").eqNullSafe(col("response")), col("response"))
        write_partition = partial(
            _write_archive,
            folder=files.qualify_path(spark, folder),
            compress=compress,
            date=date,
        )
        stage(
            map_rows(
                joined_df.select("id", "url", "payload", refers_to),
                write_partition,
                "file string",
            )
        )
        files.touch(spark, files.join_path(folder, "_SUCCESS"))


def read_warc(
    spark: SparkSession,
    location: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files at ``location``, returning one row per record.

    The columns are ``file``, ``offset``, ``headers``, ``http_headers``, ``record_type``, ``url``,
    ``payload``, ``payload_bytes`` and ``payload_digest``, plus ``page_id`` and ``refers_to``, which
    are null for archives written by other tools. Revisit records have a null payload and report the
    size and digest of the referenced payload. A broken record chain raises an error if ``strict``;
    otherwise the file's output ends with a row of type ``damaged``.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files_df = reader.load(files.resolve_table_location(spark, location)).select(
        col("path").alias("file"), "length"
    )
    starts_df = files_df.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    )
    splits_df = starts_df.select(
        "file", "start", least("length", col("start") + split_bytes).alias("end")
    )
    num_splits, max_start = splits_df.agg(count("*"), F.max("start")).first()
    num_tasks = max(1, num_splits)

    with staging_area(spark) as stage:
        schema = f"{SPLIT_SCHEMA}, offsets array<bigint>, successors array<bigint>, exits array<bigint>"
        candidates_df = stage(
            map_rows(
                splits_df.repartition(num_tasks), _find_candidates, schema, batch_rows=1
            )
        )
        entries_df = _find_entry_offsets(
            candidates_df, ((max_start or 0) // split_bytes).bit_length(), stage
        )
        entries_df = entries_df.withColumn(
            "start", col("offset") - col("offset") % split_bytes
        )
        verified_df = materialize(
            candidates_df.drop("exits").join(entries_df, ["file", "start"])
        )

    df = map_rows(
        verified_df.repartition(num_tasks),
        partial(_read_chains, strict=strict),
        RECORD_SCHEMA,
        batch_rows=128,
    )
    return _extract_record_columns(df)


def _extract_record_columns(records_df: DataFrame) -> DataFrame:
    headers = col("headers")
    is_revisit = headers["warc-type"].eqNullSafe("revisit")
    declared_bytes = col("http_headers")["content-length"].try_cast("bigint")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return records_df.select(
        "file",
        "offset",
        when(headers.isNull(), "damaged")
        .otherwise(headers["warc-type"])
        .alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers[PAGE_FIELD.lower()].try_cast("bigint").alias("page_id"),
        headers[REFERRED_PAGE_FIELD.lower()].try_cast("bigint").alias("refers_to"),
        when(~is_revisit, col("payload")).alias("payload"),
        when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("digest"))
        .alias("payload_digest"),
        "headers",
        "http_headers",
    )


def _find_entry_offsets(
    candidates_df: DataFrame, num_rounds: int, stage: Stage
) -> DataFrame:
    """Return the ``offset`` of the first record in each split reachable from the start of its ``file``."""
    reached_df = candidates_df.filter(col("start") == 0).select(
        "file", col("start").alias("offset")
    )
    edges_df = candidates_df.select(
        "file", inline(arrays_zip("offsets", "exits"))
    ).toDF("file", "offset", "target")
    targets_df = (
        edges_df.select("file", col("target").alias("offset"))
        .union(reached_df)
        .distinct()
    )
    jumps_df = edges_df.join(targets_df, ["file", "offset"])
    for _ in range(num_rounds):
        jumps_df = stage(jumps_df)
        reached_df = stage(
            reached_df.union(
                reached_df.join(jumps_df, ["file", "offset"]).select("file", "target")
            )
        )
        next_df = jumps_df.toDF("file", "target", "beyond")
        jumps_df = jumps_df.join(next_df, ["file", "target"]).select(
            "file", "offset", col("beyond").alias("target")
        )
    return reached_df


def _write_archive(
    pages: Iterator[tuple], folder: str, compress: bool, date: str
) -> Iterator[tuple]:
    """Write a partition to a hidden temporary file unique to the task attempt, and rename it on success."""
    first_page = next(pages, None)
    if first_page is None:
        return
    file_system, path = open_in_task(folder)
    name = f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    file_system.create_dir(path)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as output:
        for page in chain([first_page], pages):
            record = encode_record(*page, date)
            output.write(
                zlib.compress(record, GZIP_LEVEL, GZIP_WBITS) if compress else record
            )
    file_system.move(temp_path, f"{path}/{name}")
    yield (name,)


def _find_candidates(splits: Iterator[tuple]) -> Iterator[tuple]:
    for file, start, end in splits:
        magic, find_next = (
            (GZIP_MAGIC, gzip_successor)
            if file.endswith(".gz")
            else (RECORD_MAGIC, plain_successor)
        )
        with _open_range_reader(file, start, end + len(magic)) as read:
            matches = re.finditer(
                re.escape(magic), read(start, end - start + len(magic) - 1)
            )
            offsets = (start + match.start() for match in matches)
            successors = {
                offset: next_offset
                for offset in offsets
                if (next_offset := find_next(read, offset))
            }
        yield file, start, end, list(successors), list(
            successors.values()
        ), _find_exit_offsets(successors)


def _find_exit_offsets(successors: dict[int, int]) -> list[int]:
    """Return, for each candidate, the first offset on its chain that is not a candidate in the same split."""
    index_by_offset = {offset: i for i, offset in enumerate(successors)}
    pointers = np.array(
        [
            index_by_offset.get(next_offset, i)
            for i, next_offset in enumerate(successors.values())
        ],
        int,
    )
    for _ in range(len(pointers).bit_length()):
        pointers = pointers[pointers]
    return np.array(list(successors.values()), np.int64)[pointers].tolist()


def _read_chains(splits: Iterator[tuple], strict: bool) -> Iterator[tuple]:
    for file, start, end, offsets, successors, offset in splits:
        next_offsets = dict(zip(offsets, successors))
        with _open_range_reader(file, start, end) as read:
            while offset in next_offsets:
                raw_bytes = read(offset, next_offsets[offset] - offset)
                record = (
                    zlib.decompress(raw_bytes, GZIP_WBITS)
                    if file.endswith(".gz")
                    else raw_bytes
                )
                headers, http_headers, payload = decode_record(record)
                yield file, offset, headers, http_headers, payload, payload_digest(
                    payload
                )
                offset = next_offsets[offset]
        if offset < end:
            if strict:
                raise CorruptArchiveError(
                    f"No whole record starts at byte {offset} of {file}."
                )
            yield file, offset, None, None, None, None


@contextmanager
def _open_range_reader(file: str, start: int, end: int) -> Iterator[RangeReader]:
    """Yield a random-access reader for a file, prefetching the given byte range in a single request."""
    file_system, path = open_in_task(file)
    with file_system.open_input_file(path) as source:
        file_size = source.size()
        buffer = source.read_at(min(end, file_size) - start, start)

        def read(offset: int, length: int) -> bytes:
            stop = min(offset + length, file_size)
            if stop <= max(offset, start + len(buffer)):
                return buffer[offset - start : stop - start]
            return source.read_at(stop - offset, offset)

        yield read
