"""Running Python over Arrow batches, with only a few rows unpacked at a time."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

BATCH_SIZE = 256


def map_values(
    values: Column, prepare: Callable[[], Callable], result_type: str
) -> Column:
    """Apply to each value the function that ``prepare`` builds once per task."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for batch in batches:
            yield pa.array([function(value.as_py()) for value in batch], arrow_type)

    # The mark keeps the optimizer from evaluating the function a second time in a pushed-down filter.
    return arrow_udf(apply, data_type).asNondeterministic()(values)


def map_rows(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Pass the rows of each partition through a generator. Large output rows call for few ``batch_rows``."""
    struct = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(function(_iter_rows(batches)))
        while rows := list(islice(results, batch_rows)):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    apply.__name__ = getattr(function, "func", function).__name__
    return df.mapInArrow(apply, struct)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_SIZE):
            yield from zip(
                *(
                    values.to_pylist()
                    for values in batch.slice(start, BATCH_SIZE).columns
                )
            )
