"""Test sharding invariants: each row is assigned once, boundaries are within tolerance and slots are contiguous."""

import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, repeat, spark_partition_id, when

from shelfscore.llm import queries
from shelfscore.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    read_rows,
)


def assert_valid_shards(rows, num_shards, tolerance=0.001):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(num_shards))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    target_size = sum(row.size for row in rows) / num_shards
    max_deviation = max(tolerance * target_size, max(row.size for row in rows) / 2)
    boundaries = accumulate(
        sum(row.size for row in rows_by_shard[shard]) for shard in range(num_shards)
    )
    assert all(
        abs(boundary - i * target_size) <= max_deviation + 1e-6
        for i, boundary in enumerate(boundaries, 1)
    )


def test_query_assigns_valid_shards_with_single_shuffle(spark, sample_dir):
    result_df = queries.shards(spark, sample_dir)
    assert_no_python_udfs(result_df)
    assert get_physical_plan(result_df).count("Exchange") == 1
    rows = result_df.collect()
    input_rows = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in input_rows
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_valid_shards(rows, queries.SHARDS)


def test_splits_skewed_group_and_sorts_shards_across_multiple_partitions(spark):
    text_col = when(col("id") % 3 == 0, "a hot text").otherwise(
        repeat(col("id").cast("string"), 3)
    )
    docs_df = spark.range(30_000).select(
        col("id").alias("doc_id"), text_col.alias("text")
    )
    sharded_df = assign_shards(
        docs_df, 7, tolerance=0.0002, keep_copies_together=True, task_bytes=30_000
    )
    assert sharded_df.select(spark_partition_id()).distinct().count() > 14
    rows = sharded_df.collect()
    assert_valid_shards(rows, 7, tolerance=0.0002)
    rerun_df = assign_shards(
        docs_df.repartition(5),
        7,
        tolerance=0.0002,
        keep_copies_together=True,
        task_bytes=30_000,
    )
    assert sorted(rerun_df.collect()) == sorted(rows) and len(rows) == 30_000


@pytest.mark.parametrize("shards", [1, 40])
def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path, shards):
    write_shards(
        assign_shards(documents(spark, make_edge_case_documents()), shards),
        str(tmp_path / "shards"),
    )
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_same_rows([row[:4] for row in rows], make_edge_case_documents())
    assert_valid_shards(rows, shards)
    assert_extra_columns_unchanged(rows)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
