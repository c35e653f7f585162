"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

from importlib import import_module

import pytest

from shelfscore.operators.joins import BROADCAST_LIMIT_SETTING
from shelfscore.queries import quality, quality_sql
from shelfscore.queries.registry import get_all_queries
from shelfscore.session import temporary_setting
from tests.helpers import assert_same_rows, open_tables

QUERIES_WITH_SQL = [
    pytest.param(query, statement, id=name)
    for name, query in get_all_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), f"{name.upper()}_SQL", None
        )
    )
]
QUERIES_WITH_LOOKUPS = (
    "crawl_status",
    "describe_columns",
    "score_box_stats",
    "codebook_quarantine",
    "search_export",
)


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_matches_reference_sql(spark, data_dir, sql, query, statement):
    expected = sql.sql(statement)
    result = query(spark, data_dir)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "statement", "free_text"),
    [
        pytest.param(
            quality.validate_published_games,
            quality_sql.RELEASE_CHECKLIST_SQL,
            "details",
            id="checklist",
        ),
        pytest.param(
            quality.audit_report,
            quality_sql.AUDIT_FINDINGS_SQL,
            "sample_json",
            id="audit",
        ),
        pytest.param(
            quality.violation_samples,
            quality_sql.FIRST_OFFENDERS_SQL,
            "row_json",
            id="samples",
        ),
        pytest.param(
            quality.missingness_report,
            quality_sql.COLUMN_GAPS_SQL,
            "handling",
            id="missingness",
        ),
    ],
)
def test_matches_reference_sql_excluding_free_text_column(
    spark, data_dir, sql, query, statement, free_text
):
    assert_same_rows(
        query(spark, data_dir).drop(free_text), sql.sql(statement).fetchall()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [case for case in QUERIES_WITH_SQL if case.id in QUERIES_WITH_LOOKUPS],
)
def test_matches_reference_sql_with_broadcast_disabled(
    spark, data_dirs, query, statement
):
    expected = open_tables(data_dirs["awkward"]).sql(statement).fetchall()
    with (
        temporary_setting(spark, BROADCAST_LIMIT_SETTING, "0"),
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        assert_same_rows(query(spark, data_dirs["awkward"]), expected)
