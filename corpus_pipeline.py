"""Corpus pipeline: language filtering, near-deduplication, decontamination, source mixing and sharding.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. An empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shelfscore.llm.decontamination import decontaminate
from shelfscore.llm.language import identify_language, train_dictionaries
from shelfscore.llm.mixing import mix_sources
from shelfscore.llm.near_duplicates import drop_near_duplicates
from shelfscore.llm.queries import MIX_CONFIG, SHARDS, table
from shelfscore.llm.rows import pack_rows, unpack_rows
from shelfscore.llm.sharding import assign_shards
from shelfscore.staging import materialize, staging_area


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language dictionaries on the labelled documents and drop documents with no confident match.

    Texts that are null or contain no letters are dropped. Unlabelled documents can be retained, but
    if no document is labelled there is no training data and all of them are dropped.
    """
    identified_df = identify_language(
        pack_rows(docs, text=col("text")), train_dictionaries(docs)
    )
    return unpack_rows(identified_df.filter(~col("rejected")))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document with the lowest id per near-duplicate cluster (5-word shingles, 0.8 similarity threshold)."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove the overlapping passages from the rest."""
    return _recompute_text_lengths(
        decontaminate(docs, table(spark, sf_dir, "benchmark"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its word budget. Repeated documents keep their original id."""
    packed_df = pack_rows(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    return _recompute_text_lengths(
        unpack_rows(mix_sources(packed_df, MIX_CONFIG), text=col("text"))
    )


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards of similar byte size, adding ``size``, ``shard`` and ``slot``.

    Copies of an upsampled document are identical rows, so they get adjacent slots.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_to_target_weights),
    ("sharding", deal_to_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_transform) = STAGES
    with staging_area(spark) as stage:
        for _, transform in intermediate_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir))


def _recompute_text_lengths(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, since the text may have been shortened."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
