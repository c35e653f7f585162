"""Utilities for reading landing folders as streams and upserting streams into tables."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfscore.operators.reshape import literal_table
from shelfscore.schemas import ColumnTypes, to_ddl, get_column_types
from shelfscore.session import temporary_setting
from shelfscore.sources import files
from shelfscore.sources.csv_files import stream_csv
from shelfscore.sources.tables import validate_columns, detect_format
from shelfscore.streaming.keyed_table import KeyedTable

# State grows with the number of games, so by default it is kept on disk rather than on the heap.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# By default, Spark silently skips files more than a week older than the newest file it has seen.
ANY_FILE_AGE = "36500d"


@dataclass(frozen=True)
class IngestionOptions:
    """Options for ingesting files from a landing folder.

    If ``follow_seconds`` is set, the stream polls for files at that interval; otherwise it processes the
    available files and stops. Empty folders default to Parquet unless ``file_format`` is set.
    """

    files_per_batch: int = 1000
    follow_seconds: int | None = None
    file_format: str | None = None

    def read(
        self, spark: SparkSession, location: str, schema: ColumnTypes
    ) -> DataFrame:
        """Read the files at a location as a stream with an explicit schema."""
        location = files.resolve_table_location(spark, location)
        file_format = self.file_format or detect_format(spark, location)
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=ANY_FILE_AGE
        )
        # The file source only accepts a single file if its path is written as a glob pattern.
        source_path = (
            location
            if files.is_folder(spark, location)
            else re.sub(r"([^/]+)$", r"{\1}", location)
        )
        stored_columns = validate_columns(spark, location, file_format, schema)
        if file_format == "csv":
            return stream_csv(reader, source_path, schema, stored_columns)
        return reader.load(source_path, file_format, to_ddl(schema)).select(*schema)


DEFAULT_INGESTION_OPTIONS = IngestionOptions()


def upsert_stream(
    updates_df: DataFrame,
    output: str,
    table_name: str,
    keys: Sequence[str],
    options: IngestionOptions,
    **side_outputs: DataFrame,
) -> DataFrame:
    """Upsert a streaming aggregation into ``table_name`` under ``output`` and return that table.

    Each stream in ``side_outputs`` runs concurrently and appends to a Parquet folder of the same name.
    Checkpoints are also stored in ``output``, so a rerun with the same output resumes exactly where this run stopped.
    """
    spark = updates_df.sparkSession
    table = KeyedTable(files.join_path(output, table_name), keys)
    writers = {
        table_name: updates_df.writeStream.outputMode("update").foreachBatch(
            table.upsert
        )
    }
    for side_name, side_df in side_outputs.items():
        writers[side_name] = side_df.writeStream.format("parquet").option(
            "path", files.join_path(output, side_name)
        )
    _run_streams(spark, writers, files.join_path(output, "_checkpoints"), options)
    try:
        return table.read(spark)
    except files.MissingInputError:
        return literal_table(spark, [], get_column_types(updates_df))


def _run_streams(
    spark: SparkSession,
    writers: dict[str, DataStreamWriter],
    checkpoint_dir: str,
    options: IngestionOptions,
) -> None:
    interval = options.follow_seconds
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        with temporary_setting(
            spark,
            STATE_STORE_SETTING,
            spark.conf.get(STATE_STORE_SETTING, ROCKSDB_STATE_STORE),
        ):
            for name, writer in writers.items():
                active_queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=files.join_path(checkpoint_dir, name)
                    )
                )
        # Poll each query with a short timeout so that a failure in any of them is raised.
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
