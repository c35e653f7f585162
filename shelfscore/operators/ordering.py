"""First and last rows, top-k, row numbers, ranks, running totals and runs, without shuffling a whole group to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from shelfscore.functions.logic import all_of, column
from shelfscore.operators.joins import lookup_join
from shelfscore.session import checkpoint

SortOrder = Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key, plus any additional per-key ``aggregates``.

    Uses an aggregation instead of a window, so each task emits one row per key regardless of
    skew, and the same code works on streaming DataFrames.
    """
    return _select_row_per_key(df, keys, order_by, min_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the row with the highest ``order_by``."""
    return _select_row_per_key(df, keys, order_by, max_by, aggregates)


def top_k(
    df: DataFrame, k: int, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered in ``rank_no``. Each task emits only its local top ``k``."""
    candidates = df if by else df.orderBy(*order_by).limit(k)
    rank_no = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("rank_no", rank_no).filter(col("rank_no") <= k)


def with_row_numbers(
    df: DataFrame, output_col: str, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. ``by`` must be non-null and ``order_by`` must have no ties.

    Rows are sorted into similarly sized range partitions, regardless of group boundaries. A row's number is its
    position among its group's rows in the partition plus the group's row count in earlier partitions,
    so the data is shuffled once.
    """
    partitioned = _sort_into_partitions(df, [*by, *order_by])
    partition_totals = partitioned.groupBy(*by, "_slice").agg(
        count("*").alias("_total"), F.min("_place").alias("_start")
    )
    joined = _join_partition_totals(
        partitioned, _with_partition_offsets(partition_totals, by), by
    )
    row_number = col("_earlier") + col("_place") - col("_start") + 1
    return joined.select(*map(column, df.columns), row_number.alias(output_col))


def with_centred_ranks(
    df: DataFrame,
    output_col: str,
    value_col: str,
    count_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each distinct value's average rank minus its group's mean rank. ``count_col`` holds the value's frequency.

    The underlying running total is computed per partition, as in ``with_row_numbers``.
    """
    partitioned = _sort_into_partitions(df, [*by, value_col])
    partition_totals = _with_partition_offsets(
        partitioned.groupBy(*by, "_slice").agg(F.sum(count_col).alias("_total")), by
    )
    partition_totals = partition_totals.withColumn(
        "_all", F.sum("_total").over(Window.partitionBy(*by))
    )
    running_total = col("_earlier") + F.sum(count_col).over(
        Window.partitionBy(*by, "_slice").orderBy("_place")
    )
    rank = running_total - (col(count_col) + col("_all")) / 2
    return _join_partition_totals(partitioned, partition_totals, by).select(
        *map(column, df.columns), rank.alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: SortOrder,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of ``amounts`` within each group, including the current row.

    ``amounts`` and ``by`` must be non-null and ``order_by`` must have no ties.
    """
    running_totals = _with_prefix_sums(
        _sort_into_partitions(df, [*by, *order_by]), amounts, by
    )
    return running_totals.select(*map(column, df.columns), *amounts)


def with_run_numbers(
    df: DataFrame,
    state_cols: Sequence[str],
    order_by: SortOrder,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``run_no`` for each group's runs of consecutive rows with equal ``state_cols`` (gaps and islands).

    ``successor`` is the group's next row as a struct, or null, and ``changes`` indicates whether that row
    starts a new run. ``by`` must be non-null and ``order_by`` must have no ties. The first row of each
    partition is broadcast so that the last row of the previous partition can look up its successor.
    """
    partitioned = _sort_into_partitions(df, [*by, *order_by])
    row = struct(*map(column, df.columns))
    first_rows = partitioned.groupBy("_slice").agg(min_by(row, "_place").alias("_head"))
    next_first_rows = first_rows.withColumn(
        "_head", lead("_head").over(Window.orderBy("_slice"))
    )
    next_row = coalesce(
        lead(row).over(Window.partitionBy("_slice").orderBy("_place")), "_head"
    )
    successor = col("successor")
    change_flag = col("changes").cast("bigint")

    def matches_successor(col_names: Sequence[str]) -> Column:
        return all_of(successor[name].eqNullSafe(column(name)) for name in col_names)

    flagged = (
        partitioned.join(broadcast(next_first_rows), "_slice")
        .withColumn("successor", next_row)
        .withColumn("successor", when(matches_successor(by), successor))
        .withColumn("changes", successor.isNotNull() & ~matches_successor(state_cols))
    )
    run_no = (col("_changes") - change_flag + 1).alias("run_no")
    cumulative_changes = _with_prefix_sums(flagged, {"_changes": change_flag}, by)
    return cumulative_changes.select(
        *map(column, df.columns), run_no, "successor", "changes"
    )


def range_partition(
    df: DataFrame, output_col: str, order_by: SortOrder, num_partitions: int
) -> DataFrame:
    """Split rows into similarly sized range partitions, with the ID in ``output_col``. Tied rows share a partition.

    The result is partitioned by that ID, so windows and aggregations within a partition need no
    further shuffle, even if each row is first expanded into many.
    """
    # Sorted rows compress better in the second shuffle.
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    # Range boundaries are sampled, so checkpoint to give all downstream consumers the same partitioning.
    return checkpoint(
        sorted_df.withColumn(output_col, spark_partition_id())
    ).repartitionById(num_partitions, output_col)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    row = struct(*(column(name) for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(row, struct(*order_by)).alias("_row"), *aggregates
    )
    return aggregated.select(*keys, "_row.*", *aggregated.columns[len(keys) + 1 :])


def _sort_into_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort the rows, adding a partition ID (``_slice``) and an increasing row ID (``_place``).

    Range boundaries are sampled, so the result is checkpointed to give all downstream consumers the same partitioning.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_cols))


def _with_prefix_sums(
    partitioned: DataFrame, amounts: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Compute prefix sums within each partition, then add the offsets from earlier partitions.

    Only a partition's last group can continue into the next, so one row per partition is broadcast.
    """
    local_window = (
        Window.partitionBy("_slice", *by)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = checkpoint(
        partitioned.withColumns(
            {name: F.sum(amount).over(local_window) for name, amount in amounts.items()}
        )
    )
    last_rows = last_per_key(
        local_sums.select("_slice", "_place", *by, *amounts), ["_slice"], ["_place"]
    )
    running_totals = struct(
        *(
            F.sum(name).over(Window.partitionBy(*by).orderBy("_slice")).alias(name)
            for name in amounts
        )
    )
    offsets = last_rows.withColumn("_carried", running_totals).withColumn(
        "_slice", lead("_slice").over(Window.orderBy("_slice"))
    )
    joined = local_sums.join(
        broadcast(offsets.select("_slice", *by, "_carried")), ["_slice", *by], "left"
    )
    return joined.withColumns(
        {name: col(name) + zeroifnull(col("_carried")[name]) for name in amounts}
    )


def _with_partition_offsets(
    partition_totals: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``_earlier``, the group's total over all preceding partitions.

    Each window holds one row per partition, so its size does not depend on the data volume.
    """
    running_total = F.sum("_total").over(Window.partitionBy(*by).orderBy("_slice"))
    return partition_totals.withColumn("_earlier", running_total - col("_total"))


def _join_partition_totals(
    partitioned: DataFrame, totals: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join the per-partition totals back to the rows.

    Without grouping columns there is one total per partition, so the totals are broadcast without a size check.
    """
    return (
        lookup_join(partitioned, totals, [*by, "_slice"])
        if by
        else partitioned.join(broadcast(totals), "_slice")
    )
