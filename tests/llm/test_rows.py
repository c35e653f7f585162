"""Test the helpers that pack rows to pass through an operator and salt skewed join keys."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from shelfscore.llm.rows import pack_rows, salted_join, unpack_rows
from shelfscore.session import temporary_setting
from tests.helpers import assert_same_rows


def test_output_column_replaces_input_column_with_same_name(spark):
    packed_df = pack_rows(
        spark.sql("SELECT 1 AS Size, 2 AS `a.b`, 3 AS row"), size=lit(4)
    )
    result_df = unpack_rows(packed_df, size=col("size"), new=lit(5))
    assert result_df.first().asDict() == {"size": 4, "a.b": 2, "row": 3, "new": 5}


def test_salted_join_distributes_hot_key_across_all_partitions(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") < 6000, -1).otherwise(col("id"))
    )
    lookup_df = (
        skewed_df.filter(col("key") % 2 != 0)
        .groupBy("key")
        .agg(F.count("*").alias("group_size"))
    )
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = salted_join(skewed_df, lookup_df, "key", col("id"), "left")
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left").collect())
        partition_counts = (
            joined_df.groupBy(spark_partition_id()).agg(F.count("group_size")).collect()
        )
    assert (
        len(partition_counts) == 4
        and max(count for _, count in partition_counts) < 3500
    )
