"""Byte-balanced sharding using histogram sort (Kale and Krishnan 1993) and native Spark expressions.

Rows are ordered by a seeded hash. Splitters are computed without shuffling the rows: each pass
builds an exact histogram of bytes between probe keys, then adds finer probes wherever none is close
enough to a target boundary. The rows are then shuffled once, directly to their final partition.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from shelfscore.functions.logic import column
from shelfscore.llm.rows import pack_rows, text_or_empty, unpack_rows
from shelfscore.sources import files
from shelfscore.staging import staging_area

# The high bits of a sort key identify the row's group; the low bits order rows within the group.
KEY_BITS, MEMBER_BITS = 62, 22
PROBES_PER_BOUNDARY = 32
# Allowed error for a partition boundary within a shard, as a fraction of the bytes per task.
TASK_TOLERANCE = 0.1


class _HistogramBin(NamedTuple):
    """Key range, total bytes and row count of the rows between two adjacent probes."""

    low: int
    high: int
    size: int
    rows: int


def assign_shards(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.001,
    keep_copies_together: bool = False,
    row_overhead: int = 8,
    task_bytes: int = 32 * 1024 * 1024,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (zero-based, contiguous position within the shard).

    A row's size is the UTF-8 byte length of its text (0 if null) plus ``row_overhead``. Each shard
    boundary deviates from its target by at most ``tolerance`` of a shard or half the largest row,
    whichever is greater. With ``keep_copies_together``, duplicate texts are adjacent and are split
    only when needed to meet that bound. Rows with the same id and text are never split and count as
    one row for the bound. Small inputs may leave shards empty. Each shard is sorted in partitions of
    about ``task_bytes`` to maintain parallelism when there are only a few large shards.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    text = text_or_empty(text_column)
    row_hash = xxhash64(lit(seed), column(id_column), text)
    group_hash = xxhash64(lit(seed), text) if keep_copies_together else row_hash
    high_bits = shiftleft(
        shiftrightunsigned(group_hash, 64 - KEY_BITS + MEMBER_BITS), MEMBER_BITS
    )
    row_bytes = octet_length(text).cast("long") + row_overhead
    packed_df = pack_rows(
        docs,
        key=high_bits + pmod(row_hash, 2**MEMBER_BITS),
        tie=row_hash,
        size=row_bytes,
    )

    with staging_area(docs.sparkSession) as stage:
        sizes_df = stage(packed_df.select("key", "size"))
        total_bytes, max_row_bytes = (
            value or 0 for value in sizes_df.agg(F.sum("size"), F.max("size")).first()
        )
        tasks_per_shard = max(1, math.ceil(total_bytes / shards / task_bytes))
        num_tasks = shards * tasks_per_shard
        max_errors = (
            TASK_TOLERANCE * total_bytes / num_tasks,
            tolerance * total_bytes / shards,
        )
        boundaries = [
            (total_bytes * i / num_tasks, max_errors[i % tasks_per_shard == 0])
            for i in range(1, num_tasks)
        ]
        splitters, row_offsets = _find_splitters(sizes_df, boundaries, max_row_bytes)

    row_offsets = [0, *row_offsets]
    first_slots = [
        row_offsets[task] - row_offsets[task - task % tasks_per_shard]
        for task in range(num_tasks)
    ]
    shuffled_df = packed_df.withColumn(
        "piece", _bisect_right(splitters, col("key"))
    ).repartitionById(num_tasks, "piece")
    row_index = row_number().over(Window.partitionBy("piece").orderBy("key", "tie")) - 1
    return unpack_rows(
        shuffled_df,
        size=col("size"),
        shard=floor(col("piece") / tasks_per_shard).cast("int"),
        slot=get(_array_literal(first_slots), col("piece")) + row_index,
    )


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Overwrite ``location`` with Parquet files partitioned by shard (``shard=N``), each sorted by slot."""
    with files.replacing(sharded_df.sparkSession, location) as folder:
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(folder)


def _find_splitters(
    sizes_df: DataFrame, boundaries: Sequence[tuple[float, float]], max_row_bytes: int
) -> tuple[list[int], list[int]]:
    """Return the first key after, and the row count before, each (target bytes, allowed error) boundary."""
    probes = set(
        _generate_probes(
            0, 2**KEY_BITS - 1, PROBES_PER_BOUNDARY * (len(boundaries) + 1)
        )
    )
    while True:
        bins = [
            *_build_histogram(sizes_df, sorted(probes)),
            _HistogramBin(2**KEY_BITS, 2**KEY_BITS, 0, 0),
        ]
        byte_offsets = [0, *accumulate(hist_bin.size for hist_bin in bins)]
        split_indices, bins_to_refine = [], Counter()
        for target_bytes, max_error in boundaries:
            index = bisect_right(byte_offsets, target_bytes, hi=len(bins)) - 1
            error, nearest_edge = min(
                (abs(byte_offsets[edge] - target_bytes), edge)
                for edge in (index, index + 1)
            )
            hist_bin = bins[index]
            if hist_bin.low >> MEMBER_BITS == hist_bin.high >> MEMBER_BITS:
                max_error = max(max_error, max_row_bytes / 2)
            if error > max_error and hist_bin.low < hist_bin.high:
                bins_to_refine[hist_bin] += 1
            split_indices.append(nearest_edge)

        splitters = [bins[index].low for index in split_indices]
        if not bins_to_refine:
            row_offsets = [0, *accumulate(hist_bin.rows for hist_bin in bins)]
            return splitters, [row_offsets[index] for index in split_indices]
        # Keep probes only for bins adjacent to a boundary, so the histogram size stays bounded.
        probes = {
            hist_bin.low
            for index in split_indices
            for hist_bin in bins[max(0, index - 1) : index + 2]
        }
        for hist_bin, num_unresolved in bins_to_refine.items():
            probes.update(
                _generate_probes(
                    hist_bin.low, hist_bin.high, PROBES_PER_BOUNDARY * num_unresolved
                )
            )


def _generate_probes(low: int, high: int, count: int) -> range:
    """Return evenly spaced keys above ``low``, aligned to group boundaries unless the range is within one group."""
    alignment = 1 if low >> MEMBER_BITS == high >> MEMBER_BITS else 2**MEMBER_BITS
    step = ((high - low) // (count * alignment) + 1) * alignment
    return range(low - low % alignment + step, high + 1, step)


def _build_histogram(sizes_df: DataFrame, probes: Sequence[int]) -> list[_HistogramBin]:
    grouped = sizes_df.select(
        "key", "size", _bisect_right(probes, col("key")).alias("cell")
    ).groupBy("cell")
    totals_df = grouped.agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    ).drop("cell")
    return sorted(_HistogramBin(*row) for row in totals_df.collect())


def _bisect_right(sorted_keys: Sequence[int], key: Column) -> Column:
    """Build a Spark expression equivalent to ``bisect_right``, using binary search with power-of-two steps."""
    values = _array_literal(sorted_keys)
    steps = [2**i for i in reversed(range(len(sorted_keys).bit_length() or 1))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(values, index + step - 1) <= key, index + step).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)


def _array_literal(values: Sequence[int]) -> Column:
    """Build a bigint array from a single literal to avoid one expression per element."""
    return split(lit(",".join(map(str, values))), ",").try_cast("array<bigint>")
