"""Queries over the landed JSON from the stats and store services."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.functions.games import total_ratings
from shelfscore.jobs import collection as jobs
from shelfscore.jobs.rebuild import rebuild
from shelfscore.plans import collection, pages, responses
from shelfscore.session import checkpoint, create_work_dir
from shelfscore.sources.catalog import location, table


def collect_raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job and return the raw table columns used by downstream stages."""
    landing_paths = location(data_dir, "stats_pages"), location(
        data_dir, "store_responses"
    )
    raw_games = jobs.collect(spark, *landing_paths, create_work_dir(spark)).tables[
        "raw_games"
    ]
    listing_cols = [
        "name",
        "developer_x",
        "publisher_x",
        "positive",
        "negative",
        "owners",
        "price",
        "initialprice",
    ]
    store_cols = [
        "store_name",
        "release_date",
        "genres",
        "developer_y",
        "publisher_y",
        "is_free",
        "year",
    ]
    return raw_games.select("appid", *listing_cols, *store_cols)


def rebuild_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from landed JSON to an audited release and return the games read back from it."""
    landing_paths = location(data_dir, "stats_pages"), location(
        data_dir, "store_responses"
    )
    release = rebuild(
        spark, *landing_paths, create_work_dir(spark), location(data_dir, "column_docs")
    ).tables["release"]
    ratings = total_ratings().alias("total_ratings")
    return release.select(
        "appid",
        "name",
        "developer",
        "release_date",
        "price",
        ratings,
        "wilson_score",
        "genres",
    )


def ingest_stats_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed pages into typed listings, truncating each crawl at its first empty or failed page."""
    return jobs.ingest_pages(
        spark, location(data_dir, "stats_pages"), create_work_dir(spark)
    ).tables["listings"]


def crawl_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's stop page, stop reason, and page and listing counts."""
    return pages.crawl_status(table(spark, data_dir, "stats_pages"))


def extract_store_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed game details from each valid store response."""
    return jobs.extract_details(
        spark, location(data_dir, "store_responses"), create_work_dir(spark)
    ).tables["details"]


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct store date string with its parsed date, or null if it cannot be parsed."""
    return responses.summarize_release_date_strings(
        table(spark, data_dir, "store_responses")
    )


def unenriched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed games that have no valid store response."""
    stats_pages = table(spark, data_dir, "stats_pages")
    store_responses = table(spark, data_dir, "store_responses")
    joined = collection.join_sources(
        stats_pages,
        pages.build_page_index(stats_pages),
        store_responses,
        listing_fields=[],
        store_fields=[],
    )
    return collection.unenriched(joined, store_responses)


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each step of the collection job."""
    stats_pages = table(spark, data_dir, "stats_pages")
    store_responses = table(spark, data_dir, "store_responses")
    page_index = checkpoint(pages.build_page_index(stats_pages))
    joined = collection.join_sources(
        stats_pages,
        page_index,
        store_responses,
        listing_fields=[],
        store_fields=["date_text"],
    )
    return collection.collection_funnel(page_index, joined)
