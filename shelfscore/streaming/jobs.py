"""Streaming jobs. When restarted with the same ``output``, each resumes without losing or duplicating rows."""

from pyspark.sql import SparkSession

from shelfscore import schemas
from shelfscore.jobs.results import JobResult
from shelfscore.plans import pages as page_plans
from shelfscore.streaming import plans
from shelfscore.streaming.runner import (
    DEFAULT_INGESTION_OPTIONS,
    IngestionOptions,
    upsert_stream,
)


def track_listings(
    spark: SparkSession,
    pages: str,
    output: str,
    landing: IngestionOptions = DEFAULT_INGESTION_OPTIONS,
) -> JobResult:
    """Upsert each game's earliest listing into ``first_listings`` and append invalid pages to ``pages_set_aside``."""
    pages_df = landing.read(spark, pages, schemas.STATS_PAGES)
    invalid_df = (
        page_plans.parse_pages(pages_df)
        .filter(~page_plans.is_valid_page())
        .drop("listings")
    )
    result_df = upsert_stream(
        plans.first_listings(pages_df),
        output,
        "first_listings",
        ["appid"],
        landing,
        pages_set_aside=invalid_df,
    )
    return JobResult({"first_listings": result_df})


def enrich_listings(
    spark: SparkSession,
    pages: str,
    responses: str,
    output: str,
    landing: IngestionOptions = DEFAULT_INGESTION_OPTIONS,
) -> JobResult:
    """Match listings with store responses regardless of arrival order and upsert them into ``enriched_listings``."""
    input_streams = landing.read(spark, pages, schemas.STATS_PAGES), landing.read(
        spark, responses, schemas.STORE_RESPONSES
    )
    result_df = upsert_stream(
        plans.enriched_listings(*input_streams),
        output,
        "enriched_listings",
        ["appid"],
        landing,
    )
    return JobResult({"enriched_listings": result_df})


def score_genres(
    spark: SparkSession,
    raw: str,
    output: str,
    landing: IngestionOptions = DEFAULT_INGESTION_OPTIONS,
) -> JobResult:
    """Clean incoming raw games and upsert per-genre metrics into ``genre_scores``."""
    updates_df = plans.genre_scores(landing.read(spark, raw, schemas.RAW_GAMES))
    return JobResult(
        {
            "genre_scores": upsert_stream(
                updates_df, output, "genre_scores", ["genre"], landing
            )
        }
    )


def track_ratings(
    spark: SparkSession,
    readings: str,
    output: str,
    landing: IngestionOptions = DEFAULT_INGESTION_OPTIONS,
) -> JobResult:
    """Upsert each game's current ratings, price and score into ``latest_ratings``."""
    updates_df = plans.latest_ratings(
        landing.read(spark, readings, schemas.STATS_READINGS)
    )
    return JobResult(
        {
            "latest_ratings": upsert_stream(
                updates_df, output, "latest_ratings", ["appid"], landing
            )
        }
    )


def monitor_quality(
    spark: SparkSession,
    readings: str,
    output: str,
    landing: IngestionOptions = DEFAULT_INGESTION_OPTIONS,
) -> JobResult:
    """Upsert a PASS or FAIL per day and rule into ``daily_quality``. Late readings update their fetch date's results."""
    updates_df = plans.daily_quality(
        landing.read(spark, readings, schemas.STATS_READINGS)
    )
    result_df = upsert_stream(
        updates_df, output, "daily_quality", ["fetch_date", "rule_name"], landing
    )
    return JobResult({"daily_quality": result_df})
