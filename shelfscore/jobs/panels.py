"""Jobs that write a dashboard page's tables, for either a table of saved ``filters`` or a single selection."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscore import schemas, study
from shelfscore.jobs.results import JobResult, deliver
from shelfscore.operators.inference import MIN_GROUP_SIZE, validate_confidence_levels
from shelfscore.plans import exploration, hypotheses, panels
from shelfscore.plans.panels import BY_FILTER, FilteredGames
from shelfscore.plans.selection import SELECT_ALL, Selection
from shelfscore.sources.files import join_path
from shelfscore.sources.tables import read_release, read_table, write_parquet

TOP_DEVELOPERS = 15


def exploration_page(
    spark: SparkSession,
    release: str,
    output: str,
    filters: str | None = None,
    selection: Selection = SELECT_ALL,
) -> JobResult:
    """Write the exploration page tables: genres, prices, score box plots, price groups and top developers.

    ``panels`` holds the data for the page's three charts in long format.
    """
    games = _load_filtered_games(spark, release, filters, selection)
    analysable = games.analysable
    tables = deliver(
        spark,
        output,
        genre_pairs=lambda: panels.genre_pairs(games),
        price_bins=lambda: panels.price_bins(games),
        tier_boxes=lambda: panels.tier_boxes(games),
        genre_performance=lambda: exploration.rank_genres(analysable, BY_FILTER),
        price_groups=lambda: exploration.summarize_price_groups(analysable, BY_FILTER),
        top_developers=lambda: exploration.rank_developers(
            analysable, TOP_DEVELOPERS, by=BY_FILTER
        ),
    )
    genre_pairs, price_bins, box_stats = (
        tables[name] for name in ("genre_pairs", "price_bins", "tier_boxes")
    )
    charts = panels.build_exploration_panels(genre_pairs, price_bins, box_stats)
    tables |= deliver(
        spark, output, common_genres=panels.common_genres(genre_pairs), panels=charts
    )
    return _publish_panel_tables(games, output, tables)


def statistics_page(
    spark: SparkSession,
    release: str,
    output: str,
    filters: str | None = None,
    selection: Selection = SELECT_ALL,
    confidence_pct: int = 95,
    min_group_size: int = MIN_GROUP_SIZE,
) -> JobResult:
    """Write the statistics page: group means with confidence intervals, the four tests, correlations and normality."""
    validate_confidence_levels([confidence_pct])
    games = _load_filtered_games(spark, release, filters, selection)
    analysable = games.analysable
    tables = deliver(
        spark,
        output,
        panels=lambda: panels.build_statistics_panels(
            games, confidence_pct, min_group_size
        ),
        tests=lambda: hypotheses.summarize_with_effect_labels(
            analysable, min_group_size, BY_FILTER
        ),
        popularity_correlation=lambda: hypotheses.popularity_correlation(
            analysable, BY_FILTER
        ),
        normality=lambda: panels.build_normality_table(games).drop("sample_rows"),
    )
    return _publish_panel_tables(games, output, tables)


def feed_scatter_plots(
    spark: SparkSession,
    release: str,
    output: str,
    filters: str | None = None,
    selection: Selection = SELECT_ALL,
) -> JobResult:
    """Write all scatter plot ``points`` and the ``trend_lines`` of score against price for each price group."""
    games = _load_filtered_games(spark, release, filters, selection)
    tables = deliver(spark, output, trend_lines=panels.fit_price_trends(games))
    tables["points"] = write_parquet(
        panels.build_scatter_feed(games, tables["trend_lines"]),
        join_path(output, "points"),
    )
    return _publish_panel_tables(games, output, tables)


def list_developers(
    spark: SparkSession,
    release: str,
    output: str,
    filters: str | None = None,
    selection: Selection = SELECT_ALL,
) -> JobResult:
    """Write the ``developer_choices`` search options, ignoring the current name and developer search terms."""
    games = _load_filtered_games(
        spark, release, filters, replace(selection, name_pattern=None, developer=None)
    )
    choices = write_parquet(
        panels.developer_choices(games), join_path(output, "developer_choices")
    )
    return JobResult({"developer_choices": choices})


def _load_filtered_games(
    spark: SparkSession, release: str, filters: str | None, selection: Selection
) -> FilteredGames:
    if filters and selection != SELECT_ALL:
        raise ValueError("Give either saved filters or a selection, not both.")
    criteria = (
        read_table(spark, filters, schemas.SAVED_FILTERS) if filters else selection
    )
    return FilteredGames(read_release(spark, release), criteria)


def _publish_panel_tables(
    games: FilteredGames, output: str, tables: dict[str, DataFrame]
) -> JobResult:
    """Write the filters with too few games to analyse to ``too_little_data`` and return it along with ``tables``."""
    undersized_filters = games.counts.filter(~col("enough")).drop("enough")
    tables = tables | deliver(
        games.release.sparkSession, output, too_little_data=undersized_filters
    )
    n_skipped = undersized_filters.count()
    warning = (
        f"Too little data under {n_skipped} of the filters: fewer than {study.MIN_GAMES_TO_ANALYSE} games match. "
        f"They are listed in {join_path(output, 'too_little_data')}."
    )
    return JobResult(
        tables,
        {"filters_with_too_little_data": n_skipped},
        [warning] if n_skipped else [],
    )
