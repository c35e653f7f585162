"""Queries that run each operator with production settings on a full table and return per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from shelfscore.llm import chat
from shelfscore.llm.decontamination import find_contamination
from shelfscore.llm.exact_duplicates import find_duplicate_groups
from shelfscore.llm.language import identify_language, train_dictionaries
from shelfscore.llm.mixing import MixConfig, plan_mix
from shelfscore.llm.near_duplicates import find_near_duplicate_groups
from shelfscore.llm.repeated_spans import remove_repeated_spans
from shelfscore.llm.rows import utf8_bytes
from shelfscore.llm.sharding import assign_shards
from shelfscore.llm.similarity_sketch import SimilarityConfig
from shelfscore.llm.token_counts import count_tokens
from shelfscore.llm.warc import read_warc, write_warc
from shelfscore.session import create_work_dir
from shelfscore.sources import catalog, files

MIX_CONFIG = MixConfig(weights=(5, 2, 1), scale=1.5, max_epochs=2)
SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(catalog.location(data_dir, name))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, and a digest of the rest."""
    deduplicated = remove_repeated_spans(
        table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=400
    )
    return deduplicated.select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text selected by the loss mask."""
    # A digest needs all segments of its conversation, so one shuffle by conversation serves both steps.
    formatted = chat.format_chats(turns.repartition("conv_id")).withColumn(
        "turns", chat.parse_turns(col("text"))
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    span_texts = chat.extract_loss_texts(col("text"), col("loss_spans"))
    segment = struct(
        isnull("segment"),
        "segment",
        array_join(lines, "").alias("turns"),
        array_join(span_texts, "").alias("loss"),
    )
    conversations = formatted.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("text")).alias("formatted_chars"),
        F.sum("n_messages").alias("n_messages"),
        sort_array(collect_list(segment)).alias("segments"),
    )
    loss_text = array_join("segments.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("segments.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read the records back."""
    archive_dir = files.join_path(create_work_dir(spark), "archives")
    write_warc(table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching items."""
    contamination = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 over five-word shingles."""
    return find_near_duplicate_groups(
        table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from dictionary training."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = identify_language(
        docs, train_dictionaries(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words taken from each document for a mix of 150% of the corpus with round-robin weights 5, 2, 1."""
    return plan_mix(table(spark, data_dir, "documents"), MIX_CONFIG)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the context length. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", _text_bytes().alias("n_bytes")
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return count_tokens(docs, tokenizer_path).select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and flag the one to keep per group."""
    return find_duplicate_groups(table(spark, data_dir, "documents"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards of nearly equal byte size, keeping duplicates adjacent."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", crc32(utf8_bytes("text")).alias("text_crc32")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(docs, SHARDS, keep_copies_together=True)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def _text_bytes() -> Column:
    return length(utf8_bytes("text")).cast("long")
