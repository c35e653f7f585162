"""Detect and remove test set contamination in training text.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching
ignores ASCII case, spacing and punctuation. The corpus is scanned against a suffix automaton of the
test items, and no shuffle is needed as long as the items fit in one automaton.
"""

import math
import re
from collections.abc import Callable
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from shelfscore.llm.rows import (
    utf8_bytes,
    pack_rows,
    row_key,
    text_or_empty,
    unpack_rows,
)
from shelfscore.llm.spans import SPANS_SCHEMA, merge_spans, remove_spans
from shelfscore.llm.suffix_automaton import SuffixAutomaton
from shelfscore.staging import materialize
from shelfscore.tasks import map_values

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Lowercases word bytes and replaces all other bytes with spaces, preserving byte offsets.
NORMALIZATION_TABLE = bytes(
    code if re.match(WORD_PATTERN, chr(code)) else ord(" ") for code in range(256)
).lower()
WINDOWS_PER_CHUNK = 2048
CONTAMINATION_SCHEMA = (
    f"struct<n_words: bigint, n_hit: bigint, longest_match: int, hit_spans: {SPANS_SCHEMA}, "
    "item_ids: array<string>, rest: binary>"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    automaton_bytes: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag the words in ``docs`` covered by an n-gram from any of the test ``items`` (``item_id``, ``text``).

    An n-gram is any ``window`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``, ``n_hit``, ``hit_spans`` (word positions), ``longest_match`` (in words; 0 if nothing
    matches), ``item_ids`` (distinct, as sorted strings), ``clean_text`` (the text with matched spans
    removed) and ``contaminated`` (whether matches cover at least ``max_coverage`` of the words).

    Null text has no words and stays null. An item with no words matches nothing; an item with a null
    id still matches but is omitted from ``item_ids``. Items are indexed in shards of about
    ``automaton_bytes`` of text, each using roughly 100 times that much memory per Python worker.
    Each additional shard requires another pass over the corpus.
    """
    chunks = _chunk_items(items, window)
    n_shards = max(
        1,
        math.ceil(
            (chunks.agg(F.sum(length("words"))).first()[0] or 0) / automaton_bytes
        ),
    )

    def match_shard(shard: int, prior_hits: Column) -> Column:
        shard_rows = chunks.filter(
            pmod(xxhash64("item", "words"), n_shards) == shard
        ).collect()
        automaton = SuffixAutomaton.of(
            [(item, bytes(words).lower().split()) for item, words in shard_rows], window
        )
        broadcast_automaton = docs.sparkSession.sparkContext.broadcast(vars(automaton))

        def setup() -> Callable:
            return partial(
                _scan_document, automaton=SuffixAutomaton(**broadcast_automaton.value)
            )

        return map_values(
            struct("data", prior_hits.alias("earlier")), setup, CONTAMINATION_SCHEMA
        ).alias("found")

    rows, prior_hits = pack_rows(
        docs, key=row_key(id_column, text_column), data=utf8_bytes(text_column)
    ), lit(False)
    if n_shards > 1:
        shard_results = (
            rows.select("key", match_shard(shard, prior_hits))
            for shard in range(1, n_shards)
        )
        hits = reduce(
            DataFrame.union,
            (materialize(df.filter("found.n_hit > 0")) for df in shard_results),
        )
        hits_by_key = hits.groupBy("key").agg(
            collect_set(col("found").dropFields("rest")).alias("earlier")
        )
        rows, prior_hits = rows.join(hits_by_key, "key", "left"), col("earlier")

    scan = col("found")
    threshold = Fraction(str(max_coverage))
    return unpack_rows(
        rows.select("row", match_shard(0, prior_hits)),
        **{
            name: scan[name]
            for name in ("n_words", "n_hit", "hit_spans", "longest_match", "item_ids")
        },
        clean_text=coalesce(scan.rest.cast("string"), col("row")[text_column]),
        contaminated=(scan.n_hit > 0)
        & (scan.n_hit * threshold.denominator >= scan.n_words * threshold.numerator),
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, text_column: str = "text", **options: object
) -> DataFrame:
    """Drop documents that ``find_contamination`` flags as contaminated and remove matched spans from the rest."""
    rows = pack_rows(docs, text=docs[text_column])
    annotated = find_contamination(rows, items, id_column="text", **options)
    return unpack_rows(
        annotated.filter(~col("contaminated")), **{text_column: col("clean_text")}
    )


def _chunk_items(items: DataFrame, window: int) -> DataFrame:
    """Tokenize items into chunks of space-separated words. Chunks of a long item overlap so no n-gram is lost."""
    words = regexp_extract_all(text_or_empty("text"), lit(WORD_PATTERN), 0)
    tokenized = items.select(
        col("item_id").cast("string").alias("item"), words.alias("words")
    )
    starts = sequence(
        lit(1), greatest(size("words") - window + 1, lit(1)), lit(WINDOWS_PER_CHUNK)
    )
    texts = transform(
        starts,
        lambda pos: array_join(
            F.slice("words", pos, WINDOWS_PER_CHUNK + window - 1), " "
        ),
    )
    chunks = tokenized.select("item", explode(texts).alias("words")).filter(
        col("words") != ""
    )
    return chunks.withColumn("words", col("words").cast("binary")).distinct()


def _scan_document(doc: dict, automaton: SuffixAutomaton) -> tuple:
    normalized = doc["data"].translate(NORMALIZATION_TABLE)
    words, spans, states, longest = normalized.split(), [], set(), 0
    for end, state, match_length in automaton.occurrences(words):
        spans.append((end - automaton.windows[state][0], end))
        states.add(state)
        longest = max(longest, match_length)
    item_ids = set().union(*(automaton.windows[state][1] for state in states))
    for prior_hit in doc["earlier"] or ():
        spans += [(span["start"], span["end"]) for span in prior_hit["hit_spans"]]
        item_ids.update(prior_hit["item_ids"])
        longest = max(longest, prior_hit["longest_match"])
    if not spans:
        return len(words), 0, 0, [], [], None

    spans, word_offsets = merge_spans(spans), [
        word.span() for word in re.finditer(b"[^ ]+", normalized)
    ]
    cleaned = remove_spans(
        doc["data"],
        [(word_offsets[start][0], word_offsets[end - 1][1]) for start, end in spans],
    )
    return (
        len(words),
        sum(end - start for start, end in spans),
        longest,
        spans,
        sorted(item_ids - {None}),
        cleaned,
    )
