"""An incremental corpus index of sparse suffix arrays, using the logarithmic method (Bentley and Saxe 1980).

A full suffix array is several times the size of its text. To find duplicate substrings of
``min_bytes``, it is enough to sort a sample of the suffixes, provided identical strings are sampled
identically. Each window of ``min_bytes`` therefore selects one position based only on its content,
its minimizer (Roberts et al. 2004). Only the suffixes at these *anchors* are sorted, by their first
``depth`` bytes, so identical windows always sort together. The windows that share an anchor are
consecutive, and the range they cover is the anchor's *context*.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    lag,
    lead,
    monotonically_increasing_id,
    struct,
)

from shelfscore.functions.hashing import GOLDEN
from shelfscore.llm.rows import utf8_bytes, row_key
from shelfscore.session import get_shuffle_partitions, temporary_setting
from shelfscore.sources import files
from shelfscore.staging import eager_shuffle_cleanup, staging_area
from shelfscore.tasks import map_rows

# ``suffix`` holds the leading bytes at ``anchor``, and ``context`` is a digest of the bytes from ``start``
# to ``end``. ``batch`` and ``serial`` distinguish duplicate rows.
ENTRY = "suffix binary, context binary, doc binary, batch int, serial bigint, start int, anchor int, end int"
# In a sorted array, ``leads`` flags the first entry per suffix; ``repeats`` flags all entries of a duplicated suffix.
SORTED_ENTRY = f"{ENTRY}, leads boolean, repeats boolean"
ENTRIES_PER_BLOCK = 100_000
POSITION_BITS = 20
# Two levels are merged unless the older one has more than this many times the entries of the newer one.
GROWTH = 1.5
TRUST_SORTED_BUCKETS = "spark.sql.legacy.bucketedTableScan.outputOrdering"


@dataclass(frozen=True)
class IndexLevel:
    """Metadata for the suffix array covering batches ``first_batch`` through ``last_batch``."""

    first_batch: int
    last_batch: int
    entries: int
    array_folder: str
    matches_folder: str


class SuffixIndex:
    """A suffix index persisted at ``location``. Supports one writer at a time, including from later applications.

    Every level is bucketed by suffix into ``shards`` sorted buckets, so levels can be joined and
    merged without a shuffle. Size ``shards`` for the expected corpus; it defaults to the session's
    number of shuffle partitions. An existing index keeps its stored shard count.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_bytes: int = 400,
        depth: int = 64,
        shards: int | None = None,
    ) -> None:
        if not 8 <= depth <= min_bytes < 2 ** (POSITION_BITS - 1):
            raise ValueError(
                "depth must lie between 8 and min_bytes, and min_bytes below 512 KB."
            )
        self.spark = spark
        self.location = location
        self.min_bytes = min_bytes
        self.depth = depth
        self._own_arrays: dict[str, files.ScratchFolder] = {}
        if not self._records("settings"):
            self._record(
                "settings", (min_bytes, depth, shards or get_shuffle_partitions(spark))
            )
        *stored, self.shards = map(int, self._records("settings")[0])
        if stored != [min_bytes, depth]:
            raise ValueError(
                f"The index at {location} was built with min_bytes and depth {stored}."
            )

    def levels(self) -> list[IndexLevel]:
        """Return the active levels, which together cover all batches, from oldest (and largest) to newest."""
        active_levels: list[IndexLevel] = []
        for level in self._history():
            active_levels = [
                *(
                    older
                    for older in active_levels
                    if older.last_batch < level.first_batch
                ),
                level,
            ]
        return active_levels

    def add(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> None:
        """Index a batch and record its matches, both within the batch and against all earlier batches.

        The batch is committed only when its level is recorded in the final step, so add it again
        after a failure. Superseded levels are deleted only if this instance wrote them.
        """
        df = docs.select(
            row_key(id_column, text_column),
            monotonically_increasing_id(),
            utf8_bytes(text_column),
        )
        with eager_shuffle_cleanup(self.spark), temporary_setting(
            self.spark, TRUST_SORTED_BUCKETS, "true"
        ):
            self._add_texts(df)

    def matches(self) -> DataFrame:
        """Return entries whose suffix shares its first ``depth`` bytes with another. May contain duplicate rows."""
        folders = [
            files.join_path(self.location, level.matches_folder)
            for level in self._history()
        ]
        return self.spark.read.schema(ENTRY).parquet(*folders)

    def _add_texts(self, texts_df: DataFrame) -> None:
        levels = self.levels()
        batch = levels[-1].last_batch + 1 if levels else 0
        sort_blocks = partial(
            _build_block_suffix_arrays,
            batch=batch,
            min_bytes=self.min_bytes,
            depth=self.depth,
        )
        matches_folder = files.ScratchFolder(self.spark, self.location, "matches")
        with staging_area(self.spark) as stage:
            blocks_df = stage(map_rows(texts_df, sort_blocks, SORTED_ENTRY))
            name = self._write_array(
                _build_batch_suffix_array(blocks_df.filter("leads"), self.shards)
            )
            array_df, num_entries = (
                self._read_array(name),
                blocks_df.filter("leads").count(),
            )
            shared_dfs = (
                _find_shared_suffixes(array_df, self._read_array(level.array_folder))
                for level in levels
            )
            matches_df = reduce(
                DataFrame.union,
                [blocks_df.filter("repeats"), array_df.filter("repeats"), *shared_dfs],
            )
            matches_df.drop("leads", "repeats").write.mode("append").parquet(
                matches_folder.location
            )

        first_batch, superseded = batch, set()
        while levels and levels[-1].entries <= GROWTH * num_entries:
            older = levels.pop()
            first_batch = older.first_batch
            num_entries = num_entries + older.entries
            superseded |= {name, older.array_folder}
            name = self._write_array(
                _merge_suffix_arrays(
                    self._read_array(name), self._read_array(older.array_folder)
                )
            )
        self._record(
            "levels",
            astuple(
                IndexLevel(first_batch, batch, num_entries, name, matches_folder.name)
            ),
        )
        for folder in superseded & self._own_arrays.keys():
            self._own_arrays.pop(folder).remove()

    def _history(self) -> list[IndexLevel]:
        levels = (
            IndexLevel(*map(int, fields[:3]), *fields[3:])
            for fields in self._records("levels")
        )
        return sorted(levels, key=lambda level: level.last_batch)

    def _record(self, kind: str, fields: tuple) -> None:
        """Write a metadata record atomically by encoding its fields in the name of an empty marker file."""
        files.touch(
            self.spark,
            files.join_path(self.location, f"{kind}/{'_'.join(map(str, fields))}"),
        )

    def _records(self, kind: str) -> list[list[str]]:
        return [
            name.split("_")
            for name in files.entries(self.spark, files.join_path(self.location, kind))
        ]

    def _write_array(self, entries_df: DataFrame) -> str:
        folder = files.ScratchFolder(self.spark, self.location, "array")
        self._own_arrays[folder.name] = folder
        writer = (
            entries_df.write.bucketBy(self.shards, "suffix")
            .sortBy("suffix")
            .option("compression", "zstd")
        )
        with self._table_name() as table:
            writer.saveAsTable(
                table, "parquet", path=files.qualify_path(self.spark, folder.location)
            )
        return folder.name

    def _read_array(self, name: str) -> DataFrame:
        layout = f"({SORTED_ENTRY}) USING parquet CLUSTERED BY (suffix) SORTED BY (suffix) INTO {self.shards} BUCKETS"
        location = files.qualify_path(self.spark, files.join_path(self.location, name))
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} {layout} LOCATION {{at}}", at=location
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark tracks bucketing only in the catalog. Dropping an external table does not delete its files.
        """
        name = f"suffix_array_{uuid.uuid4().int}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def anchored_contexts(
    data: bytes, min_bytes: int, depth: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, anchor, end) for each context. Every window of ``min_bytes`` belongs to exactly one context."""
    num_candidates = min_bytes - depth + 1
    num_windows = len(data) - min_bytes + 1
    chunk_size = 2 ** (POSITION_BITS - 1)
    for offset in range(0, num_windows, chunk_size):
        chunk_windows = min(chunk_size, num_windows - offset)
        ngrams = np.ndarray(
            chunk_windows + num_candidates - 1, "<u8", data, offset, strides=(1,)
        )
        minimizers = (ngrams * GOLDEN >> POSITION_BITS << POSITION_BITS) | np.arange(
            len(ngrams), dtype=np.uint64
        )
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        starts = [0, *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()]
        anchors = (minimizers[starts] % 2**POSITION_BITS).tolist()
        for start, anchor, next_start in zip(
            starts, anchors, [*starts[1:], chunk_windows]
        ):
            yield offset + start, offset + anchor, offset + next_start - 1 + min_bytes


def _build_block_suffix_arrays(
    docs: Iterator[tuple], batch: int, min_bytes: int, depth: int
) -> Iterator[tuple]:
    """Sort suffixes within each block and set the ``leads`` and ``repeats`` flags.

    Only a block's first entry per suffix is shuffled later, which limits skew from hot suffixes.
    """
    entries = (
        (
            data[anchor : anchor + depth],
            xxhash.xxh3_128_digest(data[start:end]),
            doc,
            batch,
            serial,
            start,
            anchor,
            end,
        )
        for doc, serial, data in docs
        for start, anchor, end in anchored_contexts(data, min_bytes, depth)
    )
    while block := sorted(islice(entries, ENTRIES_PER_BLOCK), key=itemgetter(0)):
        for _, (first_entry, *duplicates) in groupby(block, itemgetter(0)):
            yield *first_entry, True, bool(duplicates)
            for entry in duplicates:
                yield *entry, False, True


def _build_batch_suffix_array(first_entries_df: DataFrame, shards: int) -> DataFrame:
    """Combine each block's first entry per suffix into one sorted array and recompute the flags."""
    suffix_window = Window.partitionBy("suffix").orderBy("suffix")
    prev_batch = lag("batch").over(suffix_window)
    next_batch = lead("batch").over(suffix_window)
    flags = {
        "leads": prev_batch.isNull(),
        "repeats": coalesce(prev_batch, next_batch).isNotNull(),
    }
    return first_entries_df.repartition(shards, "suffix").withColumns(flags)


def _find_shared_suffixes(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Return each array's first entry for every suffix present in both."""
    return _join_on_suffix(newer, older, "inner").select(
        inline(array("newer", "older"))
    )


def _merge_suffix_arrays(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Merge two arrays, deduplicating by suffix. All occurrences of a duplicate are already recorded as matches."""
    return (
        _join_on_suffix(newer, older, "full")
        .select(coalesce("older", "newer").alias("entry"))
        .select("entry.*")
    )


def _join_on_suffix(newer: DataFrame, older: DataFrame, how: str) -> DataFrame:
    left_df, right_df = (
        array_df.filter("leads").select("suffix", struct("*").alias(name))
        for name, array_df in {"newer": newer, "older": older}.items()
    )
    return left_df.join(right_df.hint("merge"), "suffix", how)
