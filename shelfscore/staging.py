"""Materialization of intermediate tables as Parquet in the shared folder.

Like a checkpoint, a materialized table truncates lineage and survives executor loss. Unlike a
checkpoint, it is compressed, supports column pruning and gives the optimizer size statistics.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfscore.session import create_work_dir, get_shared_dir, temporary_setting
from shelfscore.sources import files

# Read batches never span row groups, so small row groups bound the memory used by long strings.
ROW_GROUP_BYTES = 16 * 1024 * 1024

Stage = Callable[[DataFrame], DataFrame]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it as a table that is kept until the application exits."""
    return _write_and_reload(df, create_work_dir(df.sparkSession))


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose tables are deleted when the block exits."""
    folder = files.ScratchFolder(spark, get_shared_dir(spark))
    try:
        yield lambda df: _write_and_reload(df, folder.location)
    finally:
        folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes delete their shuffle files on completion instead of at garbage collection."""
    return temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    location = files.join_path(folder, uuid.uuid4().hex)
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
