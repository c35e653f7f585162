"""Language identification by compression (Benedetto et al. 2002).

A text compresses best when the compressor has just seen text in the same language. The model is
therefore just a sample of each language, used as a Zstandard raw-content dictionary.
"""

import string
from collections import defaultdict
from collections.abc import Callable, Mapping

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from shelfscore.functions.logic import column
from shelfscore.llm.rows import utf8_bytes, pack_rows, text_or_empty, unpack_rows
from shelfscore.operators.joins import lookup_join
from shelfscore.operators.ordering import top_k
from shelfscore.staging import staging_area
from shelfscore.tasks import map_values

UNDETERMINED = "und"
PREDICTION_SCHEMA = "struct<language: string, margin: double>"
EXCERPT_CHARS = 384
COMPRESSION_LEVEL = 5
# Compress in independent chunks; otherwise a long text would mostly reference itself, not the dictionary.
CHUNK_BYTES = 4096
FRAME_OVERHEAD_BYTES = 9
# Normalization drops ASCII characters with little language signal and maps other whitespace to spaces.
IGNORED_BYTES = (string.digits + string.punctuation).encode()
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def train_dictionaries(
    docs: DataFrame,
    samples_per_language: int = 512,
    max_samples: int = 65_536,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> dict[str, bytes]:
    """Build a compression dictionary for each language, ordered from most to least common.

    Only rows with a language label and at least one letter in their text are used. Each dictionary
    holds excerpts of ``EXCERPT_CHARS`` characters from up to ``samples_per_language`` documents, sampled
    by hash for reproducibility. ``max_samples`` is split evenly across languages to bound the model size.
    """
    text = text_or_empty(text_column)
    labelled = docs.select(
        column(language_column).alias("language"),
        text.alias("text"),
        xxhash64(column(id_column), text).alias("ticket"),
    ).filter(isnotnull("language") & col("text").rlike(r"\p{L}"))

    with staging_area(docs.sparkSession) as stage:
        counts = stage(
            labelled.groupBy("language").agg(
                approx_count_distinct("ticket").alias("documents")
            )
        )
        sample_size = min(samples_per_language, max_samples // max(1, counts.count()))
        if not sample_size:
            raise ValueError("max_samples must allow one sample for each language.")
        # Downsample first so the exact top-k runs on few rows, even for a language that dominates the corpus.
        fraction = (2 * sample_size + 32) / col("documents")
        downsampled = lookup_join(labelled, counts, ["language"]).filter(
            col("ticket") / 2.0**64 + 0.5 <= fraction
        )
        start = (
            pmod(xxhash64("text"), greatest(length("text") - EXCERPT_CHARS + 1, lit(1)))
            + 1
        )
        excerpt = (
            substring("text", start.cast("int"), EXCERPT_CHARS)
            .cast("binary")
            .alias("excerpt")
        )
        candidates = downsampled.groupBy("language", "documents", excerpt).agg(
            F.min("ticket").alias("ticket")
        )
        samples = top_k(
            candidates, sample_size, ["ticket", "excerpt"], by=["language"]
        ).collect()

    excerpts = defaultdict(list)
    for row in sorted(
        samples, key=lambda row: (-row.documents, row.language, row.rank_no)
    ):
        excerpts[row.language].append(
            _normalize_text(row.excerpt.decode(errors="replace"))
        )
    return {language: b" ".join(parts) for language, parts in excerpts.items()}


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based only on each document's full text.

    ``lang_pred`` is the language whose dictionary compresses the text best; ties go to the earlier one.
    ``score`` is its margin: the fraction of bytes saved over the runner-up, which may be the no-dictionary
    baseline. A margin below ``min_margin`` is ``rejected``. If the text is null or has no letters, or
    there are no dictionaries, the prediction is ``und`` with score 0 and is rejected.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    prediction = map_values(
        utf8_bytes(text_column),
        lambda: _build_classifier(dictionaries_bc.value),
        PREDICTION_SCHEMA,
    )
    language = col("guess.language")
    margin = col("guess.margin")
    return unpack_rows(
        pack_rows(docs, guess=prediction),
        lang_pred=coalesce(language, lit(UNDETERMINED)),
        score=margin,
        rejected=language.isNull() | (margin < min_margin),
    )


def _build_classifier(
    dictionaries: Mapping[str, bytes],
) -> Callable[[bytes], tuple[str | None, float]]:
    compressors = {
        language: _build_compressor(content)
        for language, content in dictionaries.items()
    }
    baseline = zstandard.ZstdCompressor(COMPRESSION_LEVEL, write_content_size=False)

    def classify(data: bytes) -> tuple[str | None, float]:
        text = data.decode(errors="replace")
        if not compressors or not any(map(str.isalpha, text)):
            return None, 0.0
        normalized = _normalize_text(text)
        sizes = {
            language: _compressed_size(normalized, compressor)
            for language, compressor in compressors.items()
        }
        language = min(sizes, key=sizes.get)
        best_size = sizes.pop(language)
        runner_up_size = min([*sizes.values(), _compressed_size(normalized, baseline)])
        return language, max(0.0, 1 - best_size / runner_up_size)

    return classify


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_content_size=False
    )


def _compressed_size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    chunks = (
        data[start : start + CHUNK_BYTES] for start in range(0, len(data), CHUNK_BYTES)
    )
    return sum(
        len(compressor.compress(chunk)) - FRAME_OVERHEAD_BYTES for chunk in chunks
    )


def _normalize_text(text: str) -> bytes:
    return text.lower().encode().translate(WHITESPACE_TABLE, IGNORED_BYTES)
