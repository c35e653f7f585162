"""Validate incremental readings of individual games and upsert them into a release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from shelfscore.functions.games import (
    cents_to_dollars,
    price_group,
    rating_ratio,
    wilson_score,
)
from shelfscore.functions.logic import (
    all_of,
    column,
    is_not_true,
    first_matching_label,
    is_true,
    alias_columns,
)
from shelfscore.functions.numeric import nan_to_null
from shelfscore.operators.ordering import first_per_key, last_per_key
from shelfscore.plans.curation import build_rating_rules

RECENCY_COLUMNS = ("fetched_at", "reading_id")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep each game's first reading by arrival order, with its values unchanged, and count the dropped rows."""
    rows_dropped = (count("*") - 1).alias("rows_dropped")
    return first_per_key(
        readings.drop("fetched_at"), ["appid"], ["reading_id"], rows_dropped
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid price and enough ratings."""
    return readings.filter(all_of(build_rating_rules().values()))


def filter_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return distinct invalid readings, with the first validation rule they fail as ``reason``."""
    reason = first_matching_label(
        {name: is_not_true(rule) for name, rule in build_rating_rules().items()}
    )
    return (
        readings.withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .distinct()
    )


def derive_rating_columns(
    positive: Column, negative: Column, price_cents: Column
) -> dict[str, Column]:
    """Build all release columns derived from a reading's rating counts and list price."""
    return {
        "positive_ratings": positive,
        "negative_ratings": negative,
        "rating_ratio": rating_ratio(positive, negative),
        "wilson_score": wilson_score(positive, negative),
        "price": cents_to_dollars(price_cents),
        "is_free": (price_cents == 0).cast("int"),
        "price_group": price_group(cents_to_dollars(price_cents)),
    }


def prepare_merge_target(games: DataFrame) -> DataFrame:
    """Convert a release to a merge target by keeping each game's first row and adding initial merge metadata."""
    first_rows = first_per_key(
        games.filter(col("appid").isNotNull()), ["appid"], ["row_no"]
    )
    return first_rows.drop("row_no").withColumns(
        {
            **{
                name: nan_to_null(column(name))
                for name, data_type in games.dtypes
                if data_type == "double"
            },
            "merge_action": lit("kept"),
            "reading_id": lit(None).cast("bigint"),
            "fetched_at": lit(None).cast("timestamp_ntz"),
        }
    )


def merge(target: DataFrame, readings: DataFrame) -> DataFrame:
    """Upsert each game's latest valid reading, unless the target already has the same or a newer one.

    ``merge_action`` is kept, updated or inserted relative to the original release. The merge is
    therefore idempotent and independent of how the readings are batched or ordered.
    """
    fields = ["appid", *RECENCY_COLUMNS, "name", "positive", "negative", "initialprice"]
    latest_readings = last_per_key(
        filter_valid_readings(readings).select(*fields), ["appid"], RECENCY_COLUMNS
    )
    joined = target.join(
        latest_readings.select("appid", struct(*fields).alias("reading")),
        "appid",
        "full",
    )

    reading = col("reading")
    should_upsert = reading.isNotNull() & (
        struct(*(reading[name].alias(name) for name in RECENCY_COLUMNS))
        > struct(*RECENCY_COLUMNS)
    )
    in_original_release = is_true(col("merge_action") != "inserted")
    updates = {
        **derive_rating_columns(
            reading["positive"], reading["negative"], reading["initialprice"]
        ),
        **{name: reading[name] for name in RECENCY_COLUMNS},
        "name": when(in_original_release, col("name")).otherwise(reading["name"]),
        "merge_action": when(in_original_release, "updated").otherwise("inserted"),
    }
    columns = {name: column(name) for name in target.columns}
    for name in columns.keys() & updates.keys():
        columns[name] = when(should_upsert, updates[name]).otherwise(columns[name])
    return joined.select(*alias_columns(columns))
