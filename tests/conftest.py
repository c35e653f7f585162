"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from shelfscore.queries.shared_sql import FILTER_MATCHES
from shelfscore.session import CHECKPOINT_DIR_KEY, build_session
from tests import made_up
from tests.helpers import open_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # AQE would otherwise coalesce small tables into one partition, hiding bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    folders = {"sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")}
    for name, tables in {
        "awkward": made_up.awkward(),
        "uniform": made_up.uniform(),
        "empty": {},
    }.items():
        folders[name] = made_up.write_data_folder(tmp_path_factory.mktemp(name), tables)
    return folders


@pytest.fixture(scope="session", params=["sample", "awkward", "uniform", "empty"])
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    """Parametrize tests over the realistic, edge-case, identical-row and empty datasets."""
    return data_dirs[request.param]


@pytest.fixture(scope="session")
def sql(data_dir: str) -> duckdb.DuckDBPyConnection:
    return open_tables(data_dir)


@pytest.fixture(scope="session")
def slices(sql: duckdb.DuckDBPyConnection) -> dict[int, pd.DataFrame]:
    """Return the games matching each saved filter, keyed by filter id."""
    matches = sql.sql(f"WITH {FILTER_MATCHES} FROM matches").df()
    filters = sql.sql("SELECT filter_id FROM saved_filters").fetchall()
    return {
        filter_id: matches[matches.filter_id == filter_id] for (filter_id,) in filters
    }
