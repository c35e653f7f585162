"""Build each game's price and discount history (SCD Type 2) from repeated readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    when,
    zeroifnull,
)

from shelfscore.functions.games import cents_to_dollars
from shelfscore.functions.logic import all_of, is_not_true, first_matching_label
from shelfscore.operators.ordering import with_run_numbers
from shelfscore.plans.curation import build_rating_rules
from shelfscore.plans.readings import RECENCY_COLUMNS

PRICE_COLUMNS = ("initialprice", "discount")
RATING_COUNT_COLUMNS = ("positive", "negative")


def build_price_rules() -> dict[str, Column]:
    """Build the validation rules for price readings. Unlike scores, prices require no minimum rating count."""
    rating_rules = build_rating_rules()
    return {
        "valid_price": rating_rules["valid_price"],
        "valid_discount": col("discount").between(0, 100),
        "valid_counts": rating_rules["valid_counts"],
    }


def price_history(readings: DataFrame) -> DataFrame:
    """Return each game's numbered periods of constant price and discount, with ratings gained until the next period.

    Readings are deduplicated and ordered by fetch time; invalid readings never close a period. The last period
    has a null ``valid_to`` and counts gains up to its last reading. A game's readings may span multiple tasks.
    """
    valid_readings = (
        readings.filter(all_of(build_price_rules().values()))
        .select("appid", *RECENCY_COLUMNS, *PRICE_COLUMNS, *RATING_COUNT_COLUMNS)
        .distinct()
    )
    next_reading = col("successor")
    rating_deltas = {
        f"{name}_gained": zeroifnull(F.sum(next_reading[name] - col(name)))
        for name in RATING_COUNT_COLUMNS
    }
    periods = with_run_numbers(
        valid_readings, PRICE_COLUMNS, RECENCY_COLUMNS, ["appid"]
    ).groupBy("appid", col("run_no").alias("period_no"), *PRICE_COLUMNS)
    return periods.agg(
        F.min("fetched_at").alias("valid_from"),
        F.max(when(col("changes"), next_reading["fetched_at"])).alias("valid_to"),
        cents_to_dollars(col("initialprice")).alias("price"),
        count("*").alias("readings"),
        *(delta.alias(name) for name, delta in rating_deltas.items()),
    ).select(
        "appid",
        "period_no",
        "valid_from",
        "valid_to",
        "price",
        "discount",
        "readings",
        *rating_deltas,
    )


def count_invalid_readings(readings: DataFrame) -> DataFrame:
    """Count distinct invalid readings, grouped by the first validation rule they fail."""
    reason = first_matching_label(
        {name: is_not_true(rule) for name, rule in build_price_rules().items()}
    )
    invalid_readings = readings.select(reason.alias("reason"), "reading_id").filter(
        isnotnull("reason")
    )
    return invalid_readings.groupBy("reason").agg(
        count_distinct("reading_id").alias("readings")
    )
