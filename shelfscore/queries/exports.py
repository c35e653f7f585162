"""Queries that write or read CSV files."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.jobs import exports as jobs
from shelfscore.plans import exports
from shelfscore.plans.selection import Selection
from shelfscore.session import create_work_dir
from shelfscore.sources import csv_text
from shelfscore.sources.catalog import location, table

MID_PRICED_THINKING_GAMES = Selection(
    years=(2023, 2024, 2025), price_min=5, price_max=30, genres=("puzzle", "tactics")
)


def filtered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detail table of recent puzzle and tactics games priced $5 to $30, by descending score."""
    release_path = location(data_dir, "published_games")
    result = jobs.export_selection(
        spark, release_path, create_work_dir(spark), MID_PRICED_THINKING_GAMES
    )
    return result.tables["selected_games"]


def search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the ranked results of each saved search by name pattern or developer."""
    input_paths = location(data_dir, "published_games"), location(
        data_dir, "saved_filters"
    )
    hits = jobs.export_searches(spark, *input_paths, create_work_dir(spark)).tables[
        "hits"
    ]
    display_columns = [
        "appid",
        "name",
        "developer",
        "price",
        "year",
        "total_ratings",
        "rating_ratio",
        "wilson_score",
    ]
    return hits.select("filter_id", "row_no", "rank_no", *display_columns)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full release to CSV, read it back and return columns covering every data type."""
    result = jobs.export_release(
        spark, location(data_dir, "published_games"), create_work_dir(spark)
    )
    id_columns = ["row_no", "appid", "name", "release_date", "developer", "publisher"]
    value_columns = [
        "price",
        "wilson_score",
        "owners_min",
        "owners_min_known",
        "genres",
        "genre_arcade",
    ]
    return result.tables["release_csv"].select(*id_columns, *value_columns)


def scan_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exported CSV files with schema drift into a single typed table."""
    return jobs.scan_exports(
        spark, location(data_dir, "export_files"), create_work_dir(spark)
    ).tables["records"]


def verify_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exported file's checksum and size, and validate its header against the published layout."""
    return exports.verify_files(
        csv_text.summaries(table(spark, data_dir, "export_files"))
    ).drop("file_name")
