"""Byte-exact deduplication of long repeated substrings in a corpus (Lee et al. 2022).

The suffix index finds anchors that share their leading bytes. Identical contexts, as in duplicate
documents and inside long repeats, are matched by their 128-bit digests alone. Only the contexts at
the boundaries of a repeat are reread and fully sorted to find where it starts and ends.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    every,
    first,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfscore.functions.logic import column
from shelfscore.llm.rows import utf8_bytes, pack_rows, row_key, salted_join, unpack_rows
from shelfscore.llm.spans import SPANS_SCHEMA, merge_spans, remove_spans
from shelfscore.llm.suffix_index import SuffixIndex
from shelfscore.session import get_shared_dir
from shelfscore.sources.files import ScratchFolder
from shelfscore.staging import Stage, materialize, staging_area
from shelfscore.tasks import map_rows, map_values

# Schema of a context split at its anchor. Both halves read outward from the anchor, so ``before`` is reversed.
HALVES = "doc binary, anchor int, before binary, after binary"
BYTES_PER_BLOCK = 4_000_000


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    batches: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build a temporary suffix index in ``batches`` and remove repeated spans as described in ``cut_repeats``.

    The result does not depend on ``batches``; more batches reduce peak shuffle space.
    """
    spark = docs.sparkSession
    scratch_dir = ScratchFolder(spark, get_shared_dir(spark))
    try:
        index = SuffixIndex(
            spark, scratch_dir.location, min_bytes, depth=max(8, min_bytes // 6)
        )
        for batch in range(batches):
            index.add(
                docs.filter(pmod(xxhash64(column(id_column)), batches) == batch),
                id_column,
                text_column,
            )
        return cut_repeats(docs, index, id_column, text_column)
    finally:
        scratch_dir.remove()


def cut_repeats(
    docs: DataFrame,
    index: SuffixIndex,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``index.min_bytes`` bytes that occurs more than once.

    ``docs`` must be the full set of indexed documents. Substrings never cross documents, but may repeat
    within one and overlap themselves. All occurrences are removed, including those in duplicate rows. Adds
    ``removed_spans``, the maximal removed ranges as offsets into the UTF-8 text; ``kept_bytes``, the
    remaining bytes; and ``kept_text``, in which split characters are replaced with U+FFFD. A null or short
    text has no spans.
    """
    rows = pack_rows(
        docs, doc=row_key(id_column, text_column), data=utf8_bytes(text_column)
    )
    with staging_area(docs.sparkSession) as stage:
        duplicate_spans, boundary_contexts = _match_by_digest(index.matches(), stage)
        spans = duplicate_spans.union(
            _match_by_bytes(boundary_contexts, rows.select("doc", "data"), index, stage)
        )
        spans_by_doc = materialize(
            spans.groupBy("doc").agg(collect_set(array("start", "end")).alias("spans"))
        )

    data = coalesce(col("row")[text_column], lit("")).cast("binary")
    doc_with_spans = when(isnotnull("spans"), struct(data.alias("data"), "spans"))
    joined = rows.drop("data").join(spans_by_doc.hint("shuffle_hash"), "doc", "left")
    deduplicated = joined.withColumn(
        "cut",
        map_values(
            doc_with_spans,
            lambda: _remove_document_spans,
            f"struct<spans: {SPANS_SCHEMA}, rest: binary>",
        ),
    )
    kept_bytes = coalesce("cut.rest", data)
    return unpack_rows(
        deduplicated,
        removed_spans=col("cut.spans"),
        kept_bytes=kept_bytes,
        kept_text=make_valid_utf8(kept_bytes.cast("string")),
    )


def _remove_document_spans(doc: dict | None) -> tuple:
    if doc is None:
        return [], None
    spans = merge_spans(doc["spans"])
    return spans, remove_spans(doc["data"], spans)


def _match_by_digest(matches: DataFrame, stage: Stage) -> tuple[DataFrame, DataFrame]:
    """Return the spans of all duplicate contexts, and one occurrence of each context that needs byte comparison."""
    position = struct("batch", "serial", "start")
    contexts = stage(
        matches.groupBy("context").agg(
            count("*").alias("group_size"),
            (F.min(position) != F.max(position)).alias("twice"),
            first(struct("suffix", "doc", "start", "anchor", "end")).alias("example"),
        )
    )
    duplicate_contexts = contexts.filter("twice").select("context", "group_size")
    duplicate_spans = salted_join(
        matches, duplicate_contexts, "context", position
    ).select("doc", "start", "end")

    examples = contexts.select("twice", "example.*")
    suffixes = examples.groupBy("suffix").agg(
        count("*").alias("group_size"), every("twice").alias("settled")
    )
    return duplicate_spans, salted_join(
        examples,
        stage(suffixes.filter("NOT settled")),
        "suffix",
        struct("doc", "start"),
    )


def _match_by_bytes(
    contexts: DataFrame, texts: DataFrame, index: SuffixIndex, stage: Stage
) -> DataFrame:
    """Return the spans of windows that repeat among the contexts, regardless of how many share a suffix.

    After sorting by the text following the anchor, equal windows fall in one block unless their right half
    is also a prefix of the block's first or last row. Those windows are reversed and sorted again by
    their left half. The few that fall on a block boundary in both passes are counted directly.
    """
    offsets_by_doc = contexts.groupBy("doc").agg(
        collect_list(array("start", "anchor", "end"))
    )
    split_contexts = map_rows(
        texts.join(offsets_by_doc.hint("shuffle_hash"), "doc"),
        _split_at_anchors,
        HALVES,
    )
    scan = partial(_scan_blocks, min_bytes=index.min_bytes, depth=index.depth)
    spans_by_pass = []
    split_contexts = stage(split_contexts)
    for _ in ("forwards", "mirrored"):
        sorted_rows = split_contexts.repartitionByRange(
            "after", "before", "doc"
        ).sortWithinPartitions("after")
        scanned = stage(map_rows(sorted_rows, scan, f"{HALVES}, start int, end int"))
        spans_by_pass.append(
            scanned.filter(isnotnull("start")).select("doc", "start", "end")
        )
        split_contexts = scanned.filter(isnull("start")).drop("start", "end")

    windows = map_rows(
        split_contexts,
        partial(_iter_windows, min_bytes=index.min_bytes),
        "doc binary, start int, content binary",
    )
    window_counts = windows.withColumn(
        "count", count("*").over(Window.partitionBy("content"))
    )
    remaining_spans = window_counts.filter(col("count") > 1).select(
        "doc", "start", col("start") + index.min_bytes
    )
    return (
        spans_by_pass[0]
        .union(spans_by_pass[1].select("doc", -col("end"), -col("start")))
        .union(remaining_spans)
    )


def _split_at_anchors(docs: Iterator[tuple]) -> Iterator[tuple]:
    for doc, data, offsets in docs:
        for start, anchor, end in offsets:
            yield doc, anchor, data[start:anchor][::-1], data[anchor:end]


def _iter_windows(contexts: Iterator[tuple], min_bytes: int) -> Iterator[tuple]:
    for doc, anchor, before, after in contexts:
        content = before[::-1] + after
        for offset in range(len(content) - min_bytes + 1):
            yield doc, anchor - len(before) + offset, content[
                offset : offset + min_bytes
            ]


def _scan_blocks(
    contexts: Iterator[tuple], min_bytes: int, depth: int
) -> Iterator[tuple]:
    """Yield spans that repeat within a block, and a reversed copy of each distinct part that may repeat outside it."""
    while block := list(islice(contexts, max(2, BYTES_PER_BLOCK // min_bytes))):
        docs, anchors, left_halves, right_halves = zip(*block)
        lcp = _build_lcp_array(right_halves, min_bytes)
        is_repeated = _find_repeated_windows(left_halves, right_halves, lcp, min_bytes)
        rows, transitions = np.nonzero(
            np.diff(is_repeated, axis=1, prepend=False, append=False)
        )
        for row, run_start, run_end in zip(
            rows[::2].tolist(), transitions[::2].tolist(), transitions[1::2].tolist()
        ):
            yield docs[row], None, None, None, anchors[row] - run_end + 1, anchors[
                row
            ] - run_start + min_bytes

        lcp_with_first = np.minimum.accumulate([min_bytes, *lcp[1:]])
        lcp_with_last = np.minimum.accumulate([min_bytes, *lcp[:0:-1]])[::-1]
        unresolved = {
            (before, after[:prefix_len]): (doc, anchor)
            for (doc, anchor, before, after), prefix_len in zip(
                block, np.maximum(lcp_with_first, lcp_with_last).tolist()
            )
            if len(before) + prefix_len >= min_bytes
        }
        for (before, after), (doc, anchor) in unresolved.items():
            yield doc, -anchor - depth, after[depth:], after[:depth][
                ::-1
            ] + before, None, None


def _find_repeated_windows(
    left_halves: Sequence[bytes],
    right_halves: Sequence[bytes],
    right_lcp: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Return a mask of windows that also occur in another row, indexed by row and start offset before the anchor."""
    order = sorted(range(len(left_halves)), key=left_halves.__getitem__)
    left_lcp = _build_lcp_array([left_halves[row] for row in order], min_bytes)
    rank = np.argsort(order)
    max_offsets = _lengths(left_halves)
    min_offsets = min_bytes - _lengths(right_halves)
    is_repeated = np.zeros((len(left_halves), max_offsets.max() + 1), bool)
    for offset in range(min_offsets.min(), max_offsets.max() + 1):
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        left_ids = np.cumsum(left_lcp < offset)[rank[rows]]
        right_ids = np.cumsum(right_lcp < min_bytes - offset)[rows]
        _, group_ids, counts = np.unique(
            right_ids * (len(left_halves) + 1) + left_ids,
            return_inverse=True,
            return_counts=True,
        )
        is_repeated[rows, offset] = counts[group_ids] > 1
    return is_repeated


def _build_lcp_array(sorted_strings: Sequence[bytes], width: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each string and its predecessor."""
    padded = (
        np.array(sorted_strings, f"S{width}")
        .view(np.uint8)
        .reshape(len(sorted_strings), width)
    )
    mismatches = padded[1:] != padded[:-1]
    lengths = _lengths(sorted_strings)
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return np.concatenate([[0], np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1]))])


def _lengths(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))
