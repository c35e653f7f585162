"""Exact deduplication with a two-pass Bloom filter, using only native Spark expressions.

Texts are compared after collapsing each run of ASCII whitespace to a single space. The first pass
sets a few bits per row in a blocked Bloom filter and tracks which bits are set at least twice.
A row with any bit set only once is guaranteed unique and skips the shuffle in the second pass.
Only the remaining candidates are shuffled and compared by SHA-256.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    when,
)

from shelfscore.functions.logic import column
from shelfscore.llm.rows import (
    WHITESPACE_CHARS,
    pack_rows,
    salted_join,
    text_or_empty,
    unpack_rows,
)
from shelfscore.staging import materialize

# Each row sets one bit in each 16-bit lane of a single 64-bit word.
LANES, LANE_BITS = 4, 16
ROWS_PER_WORD = 2
MAX_FILTER_WORDS = 1 << 21


def find_duplicate_groups(
    docs: DataFrame,
    max_filter_words: int = MAX_FILTER_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group exact duplicates and return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row per group is kept, even among identical rows: the one with the smallest id, nulls
    last. Null text is treated as empty. The broadcast filter is capped at ``max_filter_words``; an
    undersized filter shuffles more rows but does not change the result.
    """
    columns = (
        column(id_column),
        _hash_normalized_text(text_column),
        monotonically_increasing_id(),
    )
    hashed = materialize(docs.select(*columns).toDF("id", "digest", "serial"))
    unique, candidates = _split_duplicate_candidates(
        hashed, hashed.count(), max_filter_words
    )

    rank = struct(isnull("id").alias("nameless"), "id", "serial")
    groups = materialize(
        candidates.groupBy("digest").agg(
            count("*").alias("group_size"), F.min(rank).alias("first")
        )
    )
    joined = salted_join(candidates, groups, "digest", col("serial"))
    annotated = joined.unionByName(
        unique.withColumns({"group_size": lit(1), "first": rank})
    )
    is_kept = col("serial") == col("first.serial")
    result = annotated.select("id", "first.id", "group_size", is_kept, "digest")
    return result.toDF(id_column, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    max_filter_words: int = MAX_FILTER_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the full rows that ``find_duplicate_groups`` keeps. Each task shuffles only one row per group."""
    hashed = pack_rows(
        docs, id=column(id_column), digest=_hash_normalized_text(text_column)
    )
    unique, candidates = _split_duplicate_candidates(
        hashed, docs.count(), max_filter_words
    )
    deduplicated = candidates.groupBy("digest").agg(
        min_by("row", struct(isnull("id"), "id")).alias("row")
    )
    return unpack_rows(unique).union(unpack_rows(deduplicated))


def _hash_normalized_text(text_column: str) -> Column:
    """Hash whitespace-normalized text. The regex skips single spaces, the common case, which need no replacement."""
    whitespace_pattern = rf"[\x09-\x0D][{WHITESPACE_CHARS}]*| [{WHITESPACE_CHARS}]+"
    return sha2(
        regexp_replace(text_or_empty(text_column), whitespace_pattern, " "), 256
    )


def _split_duplicate_candidates(
    df: DataFrame, n_rows: int, max_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``digest`` is guaranteed unique and candidate duplicates."""
    digest = col("digest")
    word_index = conv(substring(digest, 1, 15), 16, 10).cast("long") % (
        n_rows // ROWS_PER_WORD + 1
    )
    shifts = (
        conv(substring(digest, 16 + lane, 1), 16, 10).cast("int") + lane * LANE_BITS
        for lane in range(LANES)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts),
    )

    bloom = materialize(
        _build_duplicate_filter(
            df.select(word_index.alias("word"), mask.alias("mask")), max_words
        )
    )
    probed = df.withColumn("word", word_index % max_words).join(
        broadcast(bloom), "word", "left"
    )
    is_candidate = coalesce(col("twice"), lit(0)).bitwiseAND(mask) == mask
    return probed.filter(~is_candidate).select(*df.columns), probed.filter(
        is_candidate
    ).select(*df.columns)


def _build_duplicate_filter(probes: DataFrame, max_words: int) -> DataFrame:
    """Build the Bloom filter words that can match a row, merged by index modulo ``max_words``.

    Merging only adds bits, so it cannot introduce false negatives.
    """

    def insert(acc: Column, probe: Column) -> Column:
        repeated = when(probe.rows > 1, probe.mask).otherwise(
            acc.once.bitwiseAND(probe.mask)
        )
        return struct(
            acc.once.bitwiseOR(probe.mask).alias("once"),
            acc.twice.bitwiseOR(repeated).alias("twice"),
        )

    initial = struct(
        lit(0).cast("long").alias("once"), lit(0).cast("long").alias("twice")
    )
    mask_counts = probes.groupBy("word", "mask").agg(count("*").alias("rows"))
    repeated_bits = aggregate(
        collect_list(struct("mask", "rows")), initial, insert, lambda acc: acc.twice
    )
    words = mask_counts.groupBy("word").agg(repeated_bits.alias("twice"))
    lanes = (
        shiftrightunsigned("twice", lane * LANE_BITS).bitwiseAND(2**LANE_BITS - 1) != 0
        for lane in range(LANES)
    )
    matchable_words = words.filter(reduce(operator.and_, lanes))
    return matchable_words.groupBy((col("word") % max_words).alias("word")).agg(
        bit_or("twice").alias("twice")
    )
