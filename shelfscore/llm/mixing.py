"""Mix sources to target weights with exact word counts, using only Spark expressions.

Each source gets a word budget, filled first with full epochs and then with documents in
seeded hash order. Finding the cutoff for that final partial epoch takes a range sort and prefix
sums over hashes and sizes only. Each row is then compared with its source's cutoff
independently, so the texts are never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    regexp_substr,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from shelfscore.functions.logic import column
from shelfscore.llm.rows import WHITESPACE_CHARS, pack_rows, text_or_empty, unpack_rows
from shelfscore.operators.joins import lookup_join
from shelfscore.operators.ordering import with_row_numbers
from shelfscore.staging import Stage, materialize, staging_area


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, with at most ``max_epochs`` per source.

    ``weights`` maps sources to weights; None is the null source and unlisted sources get 0. A sequence
    is instead assigned round-robin to the sources in code point order, with the null source last.
    A capped source's shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, ``size``, ``source_size``, source ``target`` and number of words ``taken``.

    Sizes count words delimited by ASCII whitespace; a null text has none. The words taken from a
    source sum to its rounded target. Null is treated as a regular source, and duplicate rows
    count as separate documents.
    """
    rows = _prepare_mix_rows(docs, config, id_column, text_column, source_column)
    projected = materialize(
        rows.withColumn("row", struct(col("row")[id_column].alias(id_column)))
    )
    allocated = _allocate_words(projected, _compute_source_cutoffs(projected, config))
    return unpack_rows(
        allocated,
        **{name: col(name) for name in ("size", "source_size", "target", "taken")},
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build the mix described by ``plan_mix``, with one row for each zero-based ``epoch`` a document appears in.

    At most one row per source is truncated, after the last word of the budget.
    Documents without words contribute nothing to a budget and are dropped.
    """
    rows = _prepare_mix_rows(docs, config, id_column, text_column, source_column)
    with staging_area(docs.sparkSession) as stage:
        cutoffs = _compute_source_cutoffs(stage(rows.drop("row")), config)
    epochs = when(col("taken") > 0, sequence(lit(0), expr("int((taken - 1) div size)")))
    exploded = _allocate_words(rows, cutoffs).withColumn("epoch", explode(epochs))
    text = col("row")[text_column]
    remaining = col("taken") - col("epoch") * col("size")
    first_words = regexp_substr(
        text,
        format_string(
            f"^(?:[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]++){{%d}}+", remaining
        ),
    )
    truncated = when(remaining < col("size"), first_words).otherwise(text)
    return unpack_rows(exploded, **{text_column: truncated}, epoch=col("epoch"))


def _prepare_mix_rows(
    docs: DataFrame,
    config: MixConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    text = text_or_empty(text_column)
    return pack_rows(
        docs,
        source=_source_key(column(source_column)),
        ticket=xxhash64(lit(config.seed), column(id_column), text),
        size=regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")).cast("long"),
    )


def _source_key(source: Column) -> Column:
    """Return a non-null key that preserves the source sort order, with nulls last."""
    return coalesce(concat(lit("+"), source.cast("string")), lit("-"))


def _compute_source_cutoffs(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's ``target``, full ``epochs``, cutoff hash (``cut``) and budget remaining there (``rest``)."""
    with staging_area(rows.sparkSession) as stage:
        partitioned = rows.select("source", "ticket", "size").repartitionByRange(
            "source", "ticket"
        )
        sorted_rows = stage(
            partitioned.sortWithinPartitions("source", "ticket").withColumn(
                "slice", spark_partition_id()
            )
        )
        partition_sizes = stage(
            sorted_rows.groupBy("source", "slice").agg(F.sum("size").alias("size"))
        )
        budgets = stage(
            _compute_source_budgets(
                partition_sizes.groupBy("source").agg(
                    F.sum("size").alias("source_size")
                ),
                config,
                stage,
            )
        )

        # Prefix sums over partition totals locate the cutoff partition; prefix sums within it locate the document.
        cutoff_partitions = _find_cutoff_buckets(
            partition_sizes.join(budgets.select("source", "rest"), "source"), "slice"
        )
        candidates = lookup_join(sorted_rows, cutoff_partitions, ["source", "slice"])
        sizes_by_hash = candidates.groupBy("source", "rest", "ticket").agg(
            F.sum("size").alias("size")
        )
        cutoffs = _find_cutoff_buckets(sizes_by_hash, "ticket").withColumnRenamed(
            "ticket", "cut"
        )
        return materialize(budgets.drop("rest").join(cutoffs, "source", "left"))


def _find_cutoff_buckets(buckets: DataFrame, order_column: str) -> DataFrame:
    """Return the bucket in which each source's ``rest`` budget runs out, and the budget remaining for that bucket."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_column)
    ) - col("size")
    remaining = buckets.withColumn("rest", col("rest") - preceding_size)
    return remaining.filter((col("rest") >= 0) & (col("rest") < col("size"))).select(
        "source", order_column, "rest"
    )


def _compute_source_budgets(
    sources: DataFrame, config: MixConfig, stage: Stage
) -> DataFrame:
    sources = stage(_assign_source_weights(sources, config.weights))
    cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")

    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight, capped_count = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight,
            (config.scale * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_capped_count = capped_count

    target = least(cap, weight * words_per_weight)
    budgeted = sources.withColumns(
        {"target": target, "budget": least(floor(target + 0.5), floor(cap))}
    )
    divisor = "greatest(source_size, 1)"
    return budgeted.selectExpr(
        "source",
        "source_size",
        "target",
        f"budget div {divisor} AS epochs",
        f"budget % {divisor} AS rest",
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError(
            "There must be weights, and they must be finite and not negative."
        )
    if isinstance(weights, Mapping):
        keys = array(*(_source_key(lit(source)) for source in weights))
        configured_weight = try_element_at(map_from_arrays(keys, lit(values)), "source")
        return sources.withColumn("weight", coalesce(configured_weight, lit(0.0)))
    numbered = with_row_numbers(sources, "place", ["source"])
    return numbered.withColumn(
        "weight", get(lit(values), ((col("place") - 1) % len(values)).cast("int"))
    )


def _allocate_words(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the ``taken`` word count. Duplicate rows share a hash, so ties at the cutoff are broken by row number."""
    joined = lookup_join(rows, cutoffs, ["source"])
    size = col("size")
    at_cutoff = col("ticket").eqNullSafe(col("cut"))
    other_rows = joined.filter(~at_cutoff).withColumn(
        "extra", when(col("ticket") < col("cut"), size).otherwise(0)
    )
    tied = materialize(
        joined.filter(at_cutoff).withColumn("serial", monotonically_increasing_id())
    )
    remaining = col("rest") - (col("turn") - 1) * size
    cutoff_rows = with_row_numbers(tied, "turn", ["serial"], by=["source"])
    cutoff_rows = cutoff_rows.withColumn(
        "extra", greatest(lit(0), least(size, remaining))
    ).drop("serial", "turn")
    return other_rows.unionByName(cutoff_rows).withColumn(
        "taken", col("epochs") * size + col("extra")
    )
