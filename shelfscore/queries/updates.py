"""Incremental and streaming queries. Streams run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.jobs.analysis import trace_prices
from shelfscore.jobs.maintenance import refresh_ratings
from shelfscore.plans import readings
from shelfscore.session import create_work_dir
from shelfscore.sources.catalog import location, table
from shelfscore.streaming import jobs as streams


def dedupe_first_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the first to arrive for each game."""
    return readings.deduplicate_readings(table(spark, data_dir, "stats_readings"))


def refresh_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid readings into the release and return each game with its merge action."""
    input_paths = location(data_dir, "published_games"), location(
        data_dir, "stats_readings"
    )
    refreshed_df = refresh_ratings(spark, *input_paths, create_work_dir(spark)).tables[
        "refreshed"
    ]
    metric_columns = ["positive_ratings", "negative_ratings", "price", "wilson_score"]
    return refreshed_df.select(
        "appid", "merge_action", "reading_id", "name", "developer", *metric_columns
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price history job and return each game's price periods with the ratings gained per period."""
    return trace_prices(
        spark, location(data_dir, "stats_readings"), create_work_dir(spark)
    ).tables["price_history"]


def stream_first_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stats pages and return the earliest listing for each game."""
    result = streams.track_listings(
        spark, location(data_dir, "stats_pages"), create_work_dir(spark)
    )
    return result.tables["first_listings"]


def stream_enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed listings to streamed store responses, marking unmatched listings as pending."""
    input_paths = location(data_dir, "stats_pages"), location(
        data_dir, "store_responses"
    )
    return streams.enrich_listings(spark, *input_paths, create_work_dir(spark)).tables[
        "enriched_listings"
    ]


def stream_curate_genre_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw games as a stream and return the weighted score for each genre."""
    return streams.score_genres(
        spark, location(data_dir, "raw_games"), create_work_dir(spark)
    ).tables["genre_scores"]


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's latest ratings, price and score from a stream with late and duplicate readings."""
    result = streams.track_ratings(
        spark, location(data_dir, "stats_readings"), create_work_dir(spark)
    )
    return result.tables["latest_ratings"]


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and return a daily PASS or FAIL status for each data quality rule."""
    result = streams.monitor_quality(
        spark, location(data_dir, "stats_readings"), create_work_dir(spark)
    )
    return result.tables["daily_quality"]
