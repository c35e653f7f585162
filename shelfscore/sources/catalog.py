"""Catalog of tables stored as ``NAME.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore import schemas
from shelfscore.sources import files
from shelfscore.sources.tables import read_release

TABLE_SCHEMAS = {
    "stats_pages": schemas.STATS_PAGES,
    "store_responses": schemas.STORE_RESPONSES,
    "stats_readings": schemas.STATS_READINGS,
    "raw_games": schemas.RAW_GAMES,
    "export_files": schemas.EXPORT_FILES,
    "saved_filters": schemas.SAVED_FILTERS,
    "column_docs": schemas.COLUMN_DOCS,
}


def location(data_dir: str, table_name: str) -> str:
    """Return the table's Parquet path."""
    return files.join_path(data_dir, f"{table_name}.parquet")


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        location(data_dir, table_name)
    )


def release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``published_games`` table."""
    return read_release(spark, location(data_dir, "published_games"))
