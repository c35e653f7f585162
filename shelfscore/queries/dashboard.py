"""Dashboard panel queries, computed per saved filter."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfscore.jobs.analysis import refresh_dashboard
from shelfscore.jobs.panels import exploration_page, feed_scatter_plots, statistics_page
from shelfscore.jobs.results import JobResult
from shelfscore.plans import dashboard, distributions, exploration, hypotheses, panels
from shelfscore.plans.panels import BY_FILTER, FilteredGames
from shelfscore.plans.selection import (
    apply_saved_filters_keep_empty,
    apply_saved_filters,
)
from shelfscore.session import create_work_dir
from shelfscore.sources.catalog import location, release, table


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job and return the summary metrics for each filter."""
    return _run_job(refresh_dashboard, spark, data_dir)["overview"]


def exploration_panels_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration page job and return each filter's genre pairs, price bins and score box plots by tier."""
    return _run_job(exploration_page, spark, data_dir)["panels"]


def statistics_panels_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics page job and return each filter's group means, confidence intervals and ANOVA results."""
    return _run_job(statistics_page, spark, data_dir)["panels"]


def scatter_feed_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filter's scored games with hover fields and fitted values from their price group's trend line."""
    return _run_job(feed_scatter_plots, spark, data_dir)["points"]


def developer_choices_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the developer search drop-down options per filter, numbered in display order."""
    return panels.developer_choices(
        FilteredGames(*_load_games_and_filters(spark, data_dir))
    )


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available filter options: years, genres, developers and the maximum price."""
    return dashboard.get_filter_options(release(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 2,000 games for the scatter plots."""
    return dashboard.sample_scatter_points(release(spark, data_dir))


def games_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games by filter and release year."""
    return dashboard.games_by_year(*_load_games_and_filters(spark, data_dir))


def genre_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted rating and weighted Wilson score by filter and genre, in long format."""
    return exploration.genre_metrics_long(
        apply_saved_filters(*_load_games_and_filters(spark, data_dir)), BY_FILTER
    )


def developer_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 developers per filter, with truncated labels."""
    return exploration.developer_treemap(
        apply_saved_filters(*_load_games_and_filters(spark, data_dir)), BY_FILTER
    )


def price_groups_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scores and prices by filter and price group."""
    return exploration.summarize_price_groups(
        apply_saved_filters(*_load_games_and_filters(spark, data_dir)), BY_FILTER
    )


def welch_free_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on paid vs. free game scores per filter and report the effect size."""
    return hypotheses.compare_paid_and_free(
        apply_saved_filters_keep_empty(*_load_games_and_filters(spark, data_dir)),
        BY_FILTER,
    )


def anova_price_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ANOVA of score across price groups per filter and report the explained variance."""
    return hypotheses.run_price_group_anova(
        apply_saved_filters_keep_empty(*_load_games_and_filters(spark, data_dir)),
        BY_FILTER,
    )


def price_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and score per filter."""
    return hypotheses.price_correlation(
        apply_saved_filters_keep_empty(*_load_games_and_filters(spark, data_dir)),
        BY_FILTER,
    )


def popularity_correlation_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-scale and rank correlations between owner count and score per filter."""
    return hypotheses.popularity_correlation(
        apply_saved_filters_keep_empty(*_load_games_and_filters(spark, data_dir)),
        BY_FILTER,
    )


def genre_counts_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most common genres for each filter that matches at least one game."""
    return exploration.genre_counts(
        apply_saved_filters(*_load_games_and_filters(spark, data_dir)), by=BY_FILTER
    )


def genre_pairs_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurring genre pairs and their game counts per filter."""
    return exploration.genre_cooccurrence(
        apply_saved_filters(*_load_games_and_filters(spark, data_dir)), BY_FILTER
    ).filter("games > 0")


def score_boxes_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filter's score box plot statistics by tier, price group and free vs. paid."""
    return distributions.compute_score_box_stats(
        apply_saved_filters(*_load_games_and_filters(spark, data_dir)), BY_FILTER
    )


def price_histogram_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram over each filter's full price range."""
    filtered_games = apply_saved_filters(*_load_games_and_filters(spark, data_dir))
    return distributions.compute_histograms(
        filtered_games, ["price"], distributions.PRICE_BINS, BY_FILTER
    ).drop("column_name")


def scatter_sample_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 2,000 games per filter, with the scatter plot hover fields."""
    filtered_games = apply_saved_filters(*_load_games_and_filters(spark, data_dir))
    return dashboard.sample_scatter_points(
        filtered_games, by=BY_FILTER, hover=dashboard.HOVER_COLUMNS
    )


def trend_lines_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regression lines of score on price and on owner count, using all games that match each filter."""
    return hypotheses.trend_lines(
        apply_saved_filters(*_load_games_and_filters(spark, data_dir)), BY_FILTER
    )


def anova_tiers_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ANOVA of score across popularity tiers per filter."""
    return hypotheses.run_tier_anova(
        apply_saved_filters_keep_empty(*_load_games_and_filters(spark, data_dir)),
        BY_FILTER,
    )


def mean_intervals_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filter's mean scores with t confidence intervals, by price group and free vs. paid."""
    return hypotheses.compute_mean_intervals(
        apply_saved_filters(*_load_games_and_filters(spark, data_dir)), by=BY_FILTER
    )


def normality_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skewness, kurtosis and Shapiro-Wilk tests of score, price and ratings per filter with enough games."""
    return panels.build_normality_table(
        FilteredGames(*_load_games_and_filters(spark, data_dir))
    )


def developers_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filter's developers and their game counts, numbered in name order."""
    return dashboard.developer_choices(
        apply_saved_filters(*_load_games_and_filters(spark, data_dir)), BY_FILTER
    )


def _load_games_and_filters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return release(spark, data_dir), table(spark, data_dir, "saved_filters")


def _run_job(
    job: Callable[..., JobResult], spark: SparkSession, data_dir: str
) -> Mapping[str, DataFrame]:
    games_path = location(data_dir, "published_games")
    filters_path = location(data_dir, "saved_filters")
    return job(
        spark, release=games_path, filters=filters_path, output=create_work_dir(spark)
    ).tables
