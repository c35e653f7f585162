"""Check that saved filters select the expected games without shuffling them, in one or more batches."""

import math

import pytest

from shelfscore import schemas
from shelfscore.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from shelfscore.operators.reshape import literal_table
from shelfscore.plans import selection
from shelfscore.queries.shared_sql import FILTER_MATCHES
from shelfscore.session import temporary_setting
from shelfscore.sources.catalog import release, table
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_saved_filters_match_reference_sql(spark, data_dir, sql, broadcast_limit):
    games = release(spark, data_dir)
    with temporary_setting(spark, BROADCAST_LIMIT_SETTING, str(broadcast_limit)):
        filtered_df = selection.apply_saved_filters(
            games, table(spark, data_dir, "saved_filters")
        )
    assert filtered_df.columns == [*games.columns, "filter_id"]
    expected = sql.sql(
        f"WITH {FILTER_MATCHES} SELECT filter_id, row_no FROM matches"
    ).fetchall()
    assert_same_rows(filtered_df.select("filter_id", "row_no"), expected)


def test_nan_price_bound_matches_no_games(spark, data_dirs):
    price_bounds = [(math.nan, None), (None, math.nan)]
    rows = [
        (i, None, low, high, None, None, None, None)
        for i, (low, high) in enumerate(price_bounds)
    ]
    saved_filters = literal_table(spark, rows, schemas.SAVED_FILTERS)
    assert selection.apply_saved_filters(
        release(spark, data_dirs["awkward"]), saved_filters
    ).isEmpty()


def test_filters_support_more_genres_than_fit_in_one_bitmask(spark):
    flag_exprs = (f"int(id = {i}) AS genre_{i}" for i in range(70))
    games = spark.range(70).selectExpr(
        "id", "2023 AS year", "1.0D AS price", *flag_exprs
    )
    rows = [(i, None, None, None, [str(i)], None, None, None) for i in range(70)]
    filtered_df = selection.apply_saved_filters(
        games, literal_table(spark, rows, schemas.SAVED_FILTERS)
    )
    assert_same_rows(filtered_df.select("filter_id", "id"), [(i, i) for i in range(70)])
