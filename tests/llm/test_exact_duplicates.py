"""Test exact deduplication against a SQL reference and check Bloom filter selectivity."""

import duckdb
import pytest
from pyspark.sql.functions import col, sha2

from shelfscore.llm import exact_duplicates, queries
from shelfscore.llm.exact_duplicates import (
    MAX_FILTER_WORDS,
    drop_exact_duplicates,
    find_duplicate_groups,
)
from shelfscore.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.helpers import assert_same_rows, open_tables
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    get_physical_plan,
)

ROWS = [
    *make_edge_case_documents(),
    (20, " "),
    (21, "one "),
    (22, "One"),
    *((doc_id, "a hot\vtext") for doc_id in range(100, 400)),
]


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_no_python_udfs(result_df)
    assert_same_rows(
        result_df, open_tables(sample_dir).sql(EXACT_DUPLICATES_SQL).fetchall()
    )


@pytest.mark.parametrize("max_filter_words", [MAX_FILTER_WORDS, 1])
def test_handles_edge_cases_with_sparse_and_saturated_bloom_filters(
    spark, max_filter_words
):
    docs_df = documents(spark, ROWS)
    connection = duckdb.connect()
    expected = (
        connection.register("documents", docs_df.toArrow())
        .sql(EXACT_DUPLICATES_SQL)
        .fetchall()
    )
    assert_same_rows(find_duplicate_groups(docs_df, max_filter_words), expected)
    deduplicated_rows = drop_exact_duplicates(docs_df, max_filter_words).collect()
    assert_same_rows(
        [(row.doc_id,) for row in deduplicated_rows],
        [row[:1] for row in expected if row[3]],
    )
    assert_extra_columns_unchanged(deduplicated_rows)


def test_nearly_all_unique_rows_skip_shuffle(spark):
    digests_df = spark.range(21_000).select(
        sha2((col("id") % 20_000).cast("string"), 256).alias("digest")
    )
    unique_df, candidates_df = exact_duplicates._split_duplicate_candidates(
        digests_df, 21_000, MAX_FILTER_WORDS
    )
    assert 2000 <= candidates_df.count() < 2100
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)


def test_handles_empty_input(spark):
    assert (
        find_duplicate_groups(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )
