"""Jobs that ingest raw JSON from the statistics service and the store."""

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from shelfscore import schemas
from shelfscore.jobs.results import JobResult, deliver
from shelfscore.plans import collection
from shelfscore.plans import pages as page_plans
from shelfscore.plans import responses as response_plans
from shelfscore.session import checkpoint
from shelfscore.sources.files import join_path
from shelfscore.sources.tables import read_table, write_parquet


def ingest_pages(spark: SparkSession, pages: str, output: str) -> JobResult:
    """Flatten raw pages into ``listings`` and quarantine invalid pages in ``bad_pages``."""
    pages_df = read_table(spark, pages, schemas.STATS_PAGES)
    bad_pages_df = write_parquet(
        page_plans.bad_pages(pages_df), join_path(output, "bad_pages")
    )
    listings_df = write_parquet(
        page_plans.extract_listings(pages_df, bad_pages_df),
        join_path(output, "listings"),
    )
    metrics = {"bad_pages": dict(bad_pages_df.groupBy("problem").count().collect())}
    return JobResult({"listings": listings_df, "bad_pages": bad_pages_df}, metrics)


def extract_details(spark: SparkSession, responses: str, output: str) -> JobResult:
    """Extract typed game ``details`` from the store's responses and count the usable and failed responses."""
    responses_df = read_table(spark, responses, schemas.STORE_RESPONSES)
    details_df = write_parquet(
        response_plans.details(responses_df), join_path(output, "details")
    )
    n_usable = details_df.count()
    n_total = responses_df.select("response_id").distinct().count()
    return JobResult(
        {"details": details_df},
        {"usable_responses": n_usable, "failed_responses": n_total - n_usable},
    )


def collect(
    spark: SparkSession,
    pages: str,
    responses: str,
    output: str,
    parquet_copy: str | None = None,
) -> JobResult:
    """Join the raw JSON from both services into ``raw_games`` and list the ``unenriched`` games.

    If the pages yield no listings, the job fails without writing, leaving any existing raw table intact.
    Set ``parquet_copy`` to also write the raw table as Parquet so downstream jobs can skip CSV parsing.
    """
    pages_df = read_table(spark, pages, schemas.STATS_PAGES)
    responses_df = read_table(spark, responses, schemas.STORE_RESPONSES)
    index_df = checkpoint(page_plans.build_page_index(pages_df))
    joined_df = checkpoint(collection.join_sources(pages_df, index_df, responses_df))
    row_counts = {
        row.step_name: row.row_count
        for row in collection.collection_funnel(index_df, joined_df).collect()
    }
    raw_df = collection.raw_games(joined_df)
    if not row_counts["listings"]:
        return JobResult(
            {"raw_games": raw_df},
            {"rows_after": row_counts},
            failure=f"No page counts in {pages}.",
        )

    if parquet_copy:
        write_parquet(collection.to_raw_schema(raw_df), parquet_copy)
    price_stats = Observation()
    observed_df = raw_df.observe(
        price_stats, F.min("price").alias("lowest"), F.max("price").alias("highest")
    )
    tables = deliver(
        spark,
        output,
        raw_games=observed_df,
        unenriched=collection.unenriched(joined_df, responses_df),
    )
    return JobResult(
        tables,
        {
            "rows_after": row_counts,
            "price_range": (price_stats.get["lowest"], price_stats.get["highest"]),
        },
    )
