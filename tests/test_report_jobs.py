"""Tests for the output of the page, reconciliation, drift and price history jobs. All inputs are synthetic."""

import json
import math
from datetime import timedelta

import pytest

from shelfscore import cli
from shelfscore.jobs import analysis, curation, panels
from shelfscore.plans import exploration, hypotheses, reconciliation
from shelfscore.plans.selection import Selection
from shelfscore.sources.tables import read_release
from tests import made_up
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def release(tmp_path_factory) -> str:
    """Write a release with 80 games from 2023 (10 free), 4 from 2024, and 5 from 2025 with no price or score."""
    games = [
        made_up.make_published_game(
            i,
            ["puzzle", "cozy"] if i % 2 else ["puzzle"],
            developer=f"Firm {i % 20}",
            wilson_score=0.5 + i / 200,
            **(
                {"price": 0.0, "price_group": "Free", "is_free": 1}
                if i < 10
                else {"price": i / 10}
            ),
        )
        for i in range(80)
    ]
    games += [
        made_up.make_published_game(i, year=2024, developer="All", price=i / 10)
        for i in range(80, 84)
    ]
    games += [
        made_up.make_published_game(i, year=2025, price=math.nan, wilson_score=None)
        for i in range(84, 89)
    ]
    return made_up.write_table(
        tmp_path_factory.mktemp("pages") / "games.parquet", "published_games", games
    )


@pytest.fixture(scope="module")
def filters(tmp_path_factory) -> str:
    rows = [{"filter_id": year, "chart_year": year} for year in range(2022, 2026)]
    return made_up.write_table(
        tmp_path_factory.mktemp("pages") / "filters.parquet", "saved_filters", rows
    )


def test_exploration_page_is_consistent_for_saved_filters_and_selection(
    spark, release, filters, tmp_path
):
    page = panels.exploration_page(spark, release, str(tmp_path / "all"), filters)
    assert_same_rows(page.tables["too_little_data"], [(2022, 0), (2024, 4)])
    assert (
        page.facts == {"filters_with_too_little_data": 2}
        and "Too little data" in page.warnings[0]
    )
    unpriced_bins = page.tables["price_bins"].filter("filter_id = 2025")
    assert_same_rows(
        unpriced_bins, [(2025, bin_no, None, None, 0) for bin_no in range(40)]
    )

    tables_2023 = {
        name: df.filter("filter_id = 2023").drop("filter_id")
        for name, df in page.tables.items()
    }
    assert_same_rows(
        tables_2023["common_genres"].filter("games > 0"),
        [("puzzle", 80, 1), ("cozy", 40, 2)],
    )
    assert_same_rows(
        tables_2023["price_bins"].filter("bin_no = 0"), [(0, 0.0, 7.9 / 40, 10)]
    )
    games = read_release(spark, release).filter("year = 2023")
    assert_same_rows(
        tables_2023["genre_performance"], exploration.rank_genres(games).collect()
    )
    assert_same_rows(
        tables_2023["price_groups"], exploration.summarize_price_groups(games).collect()
    )
    expected_ranking = [(f"Firm {20 - rank}", rank) for rank in range(1, 16)]
    assert_same_rows(
        tables_2023["top_developers"].select("developer", "rank_no"), expected_ranking
    )

    page_2023 = panels.exploration_page(
        spark, release, str(tmp_path / "one"), selection=Selection(chart_year=2023)
    )
    assert not page_2023.warnings
    assert_same_rows(
        page_2023.tables["panels"].drop("filter_id"), tables_2023["panels"].collect()
    )


def test_statistics_page_applies_confidence_level_and_min_group_size(
    spark, release, filters, tmp_path
):
    tables = panels.statistics_page(
        spark, release, str(tmp_path), filters, confidence_pct=99, min_group_size=10
    ).tables
    tables_2023 = {
        name: df.filter("filter_id = 2023").drop("filter_id")
        for name, df in tables.items()
    }
    games = read_release(spark, release).filter("year = 2023")
    intervals = hypotheses.compute_mean_intervals(games, [99]).drop("confidence_pct")
    assert_same_rows(
        tables_2023["panels"].filter("facet <> 'tier'").select(*intervals.columns),
        intervals.collect(),
    )
    assert_same_rows(
        tables_2023["tests"].drop("effect"), hypotheses.summary(games, 10).collect()
    )
    expected_effects = {
        "welch": "LARGE",
        "pearson": "Strong",
        "anova_price": "LARGE",
        "anova_popularity": "N/A",
    }
    assert (
        dict(tables_2023["tests"].select("test_name", "effect").collect())
        == expected_effects
    )
    assert (
        tables_2023["popularity_correlation"].count() == 2
        and tables_2023["normality"].count() == 3
    )
    assert (
        tables["tests"].filter("filter_id = 2025 AND n = 0 AND NOT significant").count()
        == 4
    )


def test_scatter_plot_keeps_points_but_omits_trend_line_for_small_samples(
    spark, release, filters, tmp_path
):
    tables = panels.feed_scatter_plots(spark, release, str(tmp_path), filters).tables
    assert_same_rows(
        tables["trend_lines"],
        [(2023, "<$10", 70, 0.05, 0.5, 1.0), (2023, "Free", 10, None, None, None)],
    )
    assert_same_rows(
        tables["points"].filter("filter_id > 2023").select("year", "trend_score"),
        [(2024, None)] * 4,
    )


def test_developer_choices_ignore_name_and_developer_filters(spark, release, tmp_path):
    selection = Selection(chart_year=2024, name_pattern="(", developer="Firm 1")
    choices = panels.list_developers(
        spark, release, str(tmp_path), selection=selection
    ).tables["developer_choices"]
    assert_same_rows(choices, [(0, 0, "All"), (0, 1, "All")])


def test_saved_filters_and_selection_are_mutually_exclusive(
    spark, release, filters, tmp_path, capsys
):
    options = [
        f"--release={release}",
        f"--filters={filters}",
        f"--output={tmp_path}",
        "--chart-year=2023",
    ]
    assert cli.main(["exploration-page", *options]) == 1
    assert "not both" in json.loads(capsys.readouterr().out)["failure"]


def test_reconciliation_reports_both_source_values(spark, tmp_path):
    matching_fields = {
        "store_name": "Tin Otter",
        "developer_y": "Moth Works",
        "publisher_x": "",
        "publisher_y": "",
    }
    overrides = [
        {"price": 4.99, "discount": 50, "is_free": False},
        {"price": 499.0, "discount": 50, "name": " ÉCLAT", "store_name": "éclat "},
        {"price": 9.98, "discount": 0, "is_free": True, "developer_x": None},
    ]
    rows = [
        made_up.make_raw_game(i, **matching_fields | override)
        for i, override in enumerate(overrides)
    ]
    raw_path = made_up.write_table(tmp_path / "raw.parquet", "raw_games", rows)
    result = curation.reconcile(spark, raw_path, str(tmp_path))
    expected = [
        (1, "name", 1, "spelling", " ÉCLAT", "éclat "),
        (1, "price", 1, "cents", "499.5", "499.0"),
        (2, "developer", 2, "stats_missing", None, "Moth Works"),
        (2, "price", 2, "conflict", "999.0", "9.98"),
        (2, "is_free", 2, "conflict", "999", "true"),
    ]
    assert_same_rows(result.tables["findings"], expected)
    assert result.facts == {"rows": {f"{row[1]}: {row[3]}": 1 for row in expected}}
    assert (
        "Exchange"
        not in reconciliation.findings(spark.read.parquet(raw_path))
        ._jdf.queryExecution()
        .toString()
    )


def test_drift_reports_added_and_dropped_flags(spark, release, tmp_path):
    rows = [
        made_up.make_raw_game(1, genres="['cozy', 'Cozy', 'cozy']"),
        made_up.make_raw_game(2, genres="['rare']", positive=1),
    ]
    raw_path = made_up.write_table(tmp_path / "raw.parquet", "raw_games", rows)
    facts = curation.measure_drift(spark, raw_path, release, str(tmp_path)).facts
    dropped_flags = [f"genre_{genre}" for genre in made_up.GENRES if genre != "cozy"]
    assert facts == {"added_flags": ["genre_Cozy"], "dropped_flags": dropped_flags}


def test_price_history_ignores_invalid_readings_and_is_overwritten_on_rerun(
    spark, tmp_path
):
    days = [made_up.BASE_TIMESTAMP + timedelta(days=i) for i in range(6)]
    rows = [
        made_up.reading(9 - i, fetched_at=days[i], discount=discount, positive=i * i)
        for i, discount in enumerate([0, 101, 0, 50, 0, 0])
    ]
    readings_path = made_up.write_table(
        tmp_path / "readings.parquet", "stats_readings", rows * 2
    )
    result = analysis.trace_prices(spark, readings_path, str(tmp_path))
    expected = [
        (1, 1, days[0], days[3], 9.99, 0, 2, 9, 0),
        (1, 2, days[3], days[4], 9.99, 50, 1, 7, 0),
        (1, 3, days[4], None, 9.99, 0, 2, 9, 0),
    ]
    assert_same_rows(result.tables["price_history"], expected)
    assert result.facts == {"invalid_readings": 1, "failed": {"valid_discount": 1}}

    subset_path = made_up.write_table(
        tmp_path / "fewer.parquet", "stats_readings", rows[:1]
    )
    analysis.trace_prices(spark, subset_path, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "price_history")),
        [(1, 1, days[0], None, 9.99, 0, 1, 0, 0)],
    )
