"""Spark session setup and the shared directory for checkpoints and intermediate data."""

import atexit
import posixpath
import tempfile
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from shelfscore.sources.files import create_scratch_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods above this size, which codegen can exceed with many genres or filters.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column operation doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_shared_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfscore").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, initializing it if needed.

    In local mode, an unset config falls back to a temporary directory that is deleted on exit.
    On a cluster the config is required, because executors cannot access a driver-local directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _shared_dir_lock:
        current_dir = sc.getCheckpointDir() or ""
        if (
            configured_dir
            and posixpath.normpath(urlparse(configured_dir).path or "/")
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="shelfscore-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            sc.setCheckpointDir(temp_dir.name)
        return sc.getCheckpointDir()


def create_work_dir(spark: SparkSession) -> str:
    """Create a working directory under the shared directory for the lifetime of the application."""
    return create_scratch_folder(spark, get_shared_dir(spark))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    # toDF assigns new expression IDs, avoiding ambiguous columns when the result is joined back to its source.
    return df.toDF(*df.columns).checkpoint()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def case_sensitive_columns(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable case-sensitive column resolution within a ``with`` block.

    Column names derived from data may differ only in case, such as ``genre_RPG`` and ``genre_rpg``.
    """
    return temporary_setting(spark, "spark.sql.caseSensitive", "true")
