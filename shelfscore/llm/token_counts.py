"""Exact token counting, with very large documents chunked across tasks.

Splitting a text changes the tokens near the split, so chunks overlap. Adjacent chunks are spliced
at a restart point shared by both encodings, far enough from either chunk boundary. The first chunk
is correct up to that offset and the second from there on, so by induction the total is exact. If
an overlap contains no such offset, the document is retried with a larger overlap.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    every,
    isnotnull,
    isnull,
    lead,
    lit,
    make_valid_utf8,
    map_keys,
    octet_length,
    try_element_at,
    when,
)

from shelfscore.llm.rows import pack_rows, row_key, text_or_empty, unpack_rows
from shelfscore.llm.tokenizer_files import ENCODERS_BY_SUFFIX, Encoder
from shelfscore.staging import materialize
from shelfscore.tasks import map_rows, map_values

OVERLAP_GROWTH_FACTOR = 8
ENCODED_CHUNK_SCHEMA = (
    "key binary, start int, tokens bigint, head map<int, int>, tail map<int, int>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text excluding BOS and EOS tokens.

    The tokenizer file is read on the driver and broadcast to the executors. Null text has zero
    tokens, and invalid UTF-8 is replaced with U+FFFD. Documents that fit in one chunk are not
    shuffled. A document whose words are too long for any overlap falls back to a single chunk.
    """
    path = Path(tokenizer_file)
    if path.suffix not in ENCODERS_BY_SUFFIX or not 0 < overlap_chars <= chunk_chars:
        raise ValueError(
            "The tokenizer must be a .json or .model file, and the overlap between 1 and chunk_chars."
        )
    content = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    encoder_cls = ENCODERS_BY_SUFFIX[path.suffix]

    def load() -> Encoder:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return encoder_cls(content.value)

    df = pack_rows(
        docs,
        key=row_key(id_column, text_column),
        text=make_valid_utf8(text_or_empty(text_column)),
    )
    is_long = coalesce(
        octet_length(col("row")[text_column]) > chunk_chars + overlap_chars, lit(False)
    )
    short_df = df.filter(~is_long).withColumn(
        "tokens", map_values(col("text"), lambda: load().count, "bigint")
    )

    pending_df = df.filter(is_long).select("key", "text")
    count_dfs = []
    while True:
        counts_df = materialize(
            _count_chunked_tokens(
                pending_df, load, max(chunk_chars, overlap_chars), overlap_chars
            )
        )
        count_dfs.append(counts_df.filter("aligned"))
        failed_df = counts_df.filter("NOT aligned")
        if failed_df.isEmpty():
            break
        pending_df = materialize(pending_df.join(failed_df, "key", "left_semi"))
        overlap_chars = overlap_chars * OVERLAP_GROWTH_FACTOR

    long_df = (
        df.filter(is_long)
        .join(reduce(DataFrame.union, count_dfs), "key")
        .select("row", "tokens")
    )
    return reduce(
        DataFrame.union,
        (
            unpack_rows(part_df, n_tokens=col("tokens"))
            for part_df in (short_df, long_df)
        ),
    )


def _count_chunked_tokens(
    docs: DataFrame, load: Callable[[], Encoder], step: int, overlap: int
) -> DataFrame:
    """Return ``tokens`` per key. The count is valid only if all of the key's chunks are ``aligned``."""
    chunks = map_rows(
        docs,
        partial(_chunk_documents, step=step, overlap=overlap),
        "key binary, start int, text string",
        64,
    )
    deduped_df = chunks.dropDuplicates(["key", "start"])
    encoded_df = map_rows(
        deduped_df,
        partial(_encode_chunks, load=load, step=step, overlap=overlap),
        ENCODED_CHUNK_SCHEMA,
    )

    pairs_df = encoded_df.withColumn(
        "next_head", lead("head").over(Window.partitionBy("key").orderBy("start"))
    )
    splice_offset = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    # Count tokens up to the splice, minus the next chunk's tokens before it, to avoid double counting.
    net_tokens = try_element_at("tail", splice_offset) - try_element_at(
        "next_head", splice_offset
    )
    net_df = pairs_df.select(
        "key",
        when(isnull("next_head"), col("tokens")).otherwise(net_tokens).alias("share"),
    )
    return net_df.groupBy("key").agg(
        F.sum("share").alias("tokens"), every(isnotnull("share")).alias("aligned")
    )


def _chunk_documents(docs: Iterator[tuple], step: int, overlap: int) -> Iterator[tuple]:
    for key, text in docs:
        for start in range(0, max(1, len(text) - overlap), step):
            yield key, start, text[start : start + step + overlap]


def _encode_chunks(
    chunks: Iterator[tuple], load: Callable[[], Encoder], step: int, overlap: int
) -> Iterator[tuple]:
    """Yield each chunk's token count and only the restart points in its two overlaps, keyed by document offset."""
    encoder = None
    for key, start, text in chunks:
        encoder = encoder or load()
        num_tokens, restarts = encoder.restarts(text)
        spans = (
            range(offset + encoder.margin, offset + overlap - encoder.margin)
            for offset in (0, step)
        )
        yield key, start, num_tokens, *(
            {start + i: restarts[i] for i in span if i in restarts} for span in spans
        )
