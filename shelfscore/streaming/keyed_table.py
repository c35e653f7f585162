"""A Parquet table with one current row per key, upserted from streaming micro-batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfscore.operators.ordering import last_per_key
from shelfscore.sources import files
from shelfscore.sources.tables import write_parquet

MAX_PARTS = 50


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as a snapshot plus one delta per subsequent batch.

    Each batch writes only its changed rows, regardless of table size. Deltas are compacted into a new
    snapshot once they reach the size of the previous one, which bounds read and write amplification.
    Folders that sort before the latest snapshot are no longer read.
    """

    location: str
    keys: Sequence[str]

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Replaying a batch after a restart is idempotent."""
        spark = batch_df.sparkSession
        delta_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        write_parquet(
            delta_df, files.join_path(self.location, f"{batch_id:012d}-changes")
        )
        base_size, *delta_sizes = (
            files.get_content_summary(spark, path).size_bytes
            for path in self._parts(spark)
        )
        if sum(delta_sizes) >= base_size or len(delta_sizes) >= MAX_PARTS:
            write_parquet(
                self._merged(spark),
                files.join_path(self.location, f"{batch_id:012d}-snapshot"),
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(spark).drop("batch_id")

    def _merged(self, spark: SparkSession) -> DataFrame:
        paths = self._parts(spark)
        if not paths:
            raise files.MissingInputError(
                f"No batch has been stored at {self.location}."
            )
        df = spark.read.parquet(*paths)
        return (
            df
            if len(paths) == 1
            else last_per_key(df, self.keys, ["batch_id"]).select(*df.columns)
        )

    def _parts(self, spark: SparkSession) -> list[str]:
        names = sorted(files.entries(spark, self.location))
        latest_snapshot = max(
            (name for name in names if name.endswith("-snapshot")), default=""
        )
        return [
            files.join_path(self.location, name)
            for name in names
            if name >= latest_snapshot
        ]
