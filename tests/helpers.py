"""Test helpers for comparing results and evaluating column expressions on Python values."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscore.operators.reshape import literal_table


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a relative tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _cells_match(*cells, tolerance)
            for cells in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def evaluate(
    spark: SparkSession,
    func: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = literal_table(
        spark, list(enumerate(values)), {"no": "int", "value": data_type}
    ).repartition(2)
    return [
        result
        for _, result in df.select("no", func(col("value"))).orderBy("no").collect()
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_cells = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_float_cells, [cell for cell in row if isinstance(cell, float)]


def _cells_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected
