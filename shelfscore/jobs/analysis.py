"""Jobs that build the tables for the dashboard's charts and statistical tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfscore import schemas
from shelfscore.functions.numeric import finite_or_null
from shelfscore.jobs.results import JobResult, deliver
from shelfscore.operators.inference import MIN_GROUP_SIZE
from shelfscore.plans import (
    dashboard,
    distributions,
    exploration,
    hypotheses,
    models,
    prices,
)
from shelfscore.plans.selection import SELECT_ALL, Selection
from shelfscore.sources.files import join_path
from shelfscore.sources.tables import read_release, read_table, write_parquet
from shelfscore.study import MIN_GAMES_TO_ANALYSE


def refresh_dashboard(
    spark: SparkSession, release: str, filters: str, output: str
) -> JobResult:
    """Write the overview tables for each saved filter: summary metrics, games per year and price correlation."""
    games_df = read_release(spark, release)
    filters_df = read_table(spark, filters, schemas.SAVED_FILTERS)
    return JobResult(
        deliver(spark, output, **dashboard.build_overview_tables(games_df, filters_df))
    )


def explore(
    spark: SparkSession, release: str, output: str, selection: Selection = SELECT_ALL
) -> JobResult:
    """Compare the selected games by genre, price group, popularity tier and developer."""
    games_df = selection.apply(read_release(spark, release))
    tables = deliver(
        spark,
        output,
        facets=lambda: exploration.build_facet_report(games_df),
        genre_counts=lambda: exploration.genre_counts(games_df),
        price_histogram=lambda: distributions.compute_price_histogram(games_df),
        top_developers=lambda: exploration.rank_developers(games_df),
    )
    row_count, *bounds = games_df.agg(
        count("*"),
        F.min("year"),
        F.max("year"),
        F.min(finite_or_null("price")),
        F.max(finite_or_null("price")),
    ).first()
    return JobResult(
        tables,
        {
            "rows": row_count,
            "year_range": tuple(bounds[:2]),
            "price_range": tuple(bounds[2:]),
        },
    )


def feed_charts(
    spark: SparkSession, release: str, output: str, selection: Selection = SELECT_ALL
) -> JobResult:
    """Write the bar chart, heatmap, treemap, box plot and scatter plot data for the selected games."""
    games_df = selection.apply(read_release(spark, release))
    if failure := _check_sufficient_data(games_df):
        return JobResult({}, failure=failure)
    tables = deliver(
        spark,
        output,
        genre_ranking=lambda: exploration.rank_genres(games_df),
        genre_cooccurrence=lambda: exploration.genre_cooccurrence(games_df),
        genre_trends=lambda: exploration.compute_genre_trends(games_df),
        price_groups=lambda: exploration.summarize_price_groups(games_df),
        developer_treemap=lambda: exploration.developer_treemap(games_df),
        score_boxes=lambda: distributions.compute_score_box_stats(games_df),
        score_density=lambda: distributions.estimate_score_density(games_df),
        bootstrap_intervals=lambda: hypotheses.compute_bootstrap_intervals(games_df),
        scatter_points=lambda: dashboard.sample_scatter_points(
            games_df, hover=dashboard.HOVER_COLUMNS
        ),
        trend_lines=lambda: hypotheses.trend_lines(games_df),
        popularity_correlation=lambda: hypotheses.popularity_correlation(games_df),
    )
    return JobResult(tables)


def check_assumptions(
    spark: SparkSession, release: str, output: str, selection: Selection = SELECT_ALL
) -> JobResult:
    """Write test assumption diagnostics for the selected games: distributions, normality and collinearity."""
    games_df = selection.apply(read_release(spark, release))
    if failure := _check_sufficient_data(games_df):
        return JobResult({}, failure=failure)
    tables = deliver(
        spark,
        output,
        summary=lambda: distributions.describe_variables(games_df),
        histograms=lambda: distributions.compute_histograms(games_df),
        densities=lambda: distributions.estimate_variable_density(games_df),
        qq_points=lambda: distributions.compute_qq_points(games_df),
        normality_tests=lambda: distributions.run_normality_tests(games_df),
        score_divergence=lambda: distributions.compute_score_divergence(games_df),
        genre_vif=lambda: models.genre_vif(games_df),
    )
    collinear_rows = (
        tables["genre_vif"].filter(col("status").isin("high", "dependent")).collect()
    )
    return JobResult(
        tables, {"collinear_genres": sorted(row.genre for row in collinear_rows)}
    )


def run_statistics(
    spark: SparkSession,
    release: str,
    output: str,
    selection: Selection = SELECT_ALL,
    confidence_pct: int = 95,
    min_group_size: int = MIN_GROUP_SIZE,
) -> JobResult:
    """Test how price and popularity relate to the score of the selected games."""
    games_df = selection.apply(read_release(spark, release))
    if failure := _check_sufficient_data(games_df):
        return JobResult(
            {"tests": hypotheses.summary(games_df, min_group_size)}, failure=failure
        )
    group_means_df = hypotheses.compute_mean_intervals(games_df, [confidence_pct])
    tables = deliver(
        spark,
        output,
        tests=lambda: hypotheses.summary(games_df, min_group_size),
        group_means=lambda: group_means_df,
        normality=lambda: distributions.assess_normality(games_df),
    )
    return JobResult(
        tables, {row.test_name: row.interpretation for row in tables["tests"].collect()}
    )


def predict(spark: SparkSession, release: str, output: str) -> JobResult:
    """Write held-out score ``predictions`` for every game and report their RMSE against a mean baseline."""
    predictions_df = write_parquet(
        models.predict_scores(read_release(spark, release)),
        join_path(output, "predictions"),
    )
    return JobResult(
        {"predictions": predictions_df},
        models.compute_holdout_rmse(predictions_df).first().asDict(),
    )


def trace_prices(spark: SparkSession, readings: str, output: str) -> JobResult:
    """Write each game's constant-price intervals to ``price_history`` and count the invalid readings."""
    readings_df = read_table(spark, readings, schemas.STATS_READINGS)
    history_df = write_parquet(
        prices.price_history(readings_df), join_path(output, "price_history")
    )
    failures = dict(prices.count_invalid_readings(readings_df).collect())
    return JobResult(
        {"price_history": history_df},
        {"invalid_readings": sum(failures.values()), "failed": failures},
    )


def _check_sufficient_data(games_df: DataFrame) -> str | None:
    if (
        row_count := len(games_df.select("row_no").take(MIN_GAMES_TO_ANALYSE))
    ) < MIN_GAMES_TO_ANALYSE:
        return f"Too little data: {row_count} games are selected, and at least {MIN_GAMES_TO_ANALYSE} are needed."
    return None
