"""Deduplication for streams with at-least-once delivery."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_deliveries(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each delivery id across all micro-batches.

    Streaming ``dropDuplicates`` has no partial aggregation and would send every duplicate of a row to
    one task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch.column(id_column).to_numpy(zero_copy_only=False),
                return_index=True,
            )
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )
