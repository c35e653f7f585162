"""Streaming aggregations whose updates are upserted into output tables.

No watermarks are set, because late data must never be dropped. The state store holds one entry
per result key and, where deliveries are counted, one per delivery id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    struct,
    when,
)

from shelfscore import study
from shelfscore.functions.games import cents_to_dollars, wilson_score
from shelfscore.functions.logic import is_not_true
from shelfscore.operators.ordering import first_per_key, last_per_key
from shelfscore.operators.reshape import aggregate_to_rows
from shelfscore.operators.rules import status
from shelfscore.plans import (
    collection,
    curation,
    exploration,
    pages,
    readings,
    responses,
)
from shelfscore.streaming.deliveries import deduplicate_deliveries


def first_listings(pages_df: DataFrame) -> DataFrame:
    """Return each game's listing from the earliest valid page, with the number of distinct pages that list it."""
    fields = ["name", "developer", "owners", "positive", "negative"]
    valid_df = deduplicate_deliveries(
        pages.parse_pages(pages_df, fields).filter(pages.is_valid_page()).drop("body"),
        "page_id",
    )
    listings_df = (
        pages.listings(valid_df)
        .filter(col("appid").isNotNull())
        .select("appid", "fetched_at", "page_id", *fields)
    )
    times_listed = F.count("*").alias("times_listed")
    return first_per_key(
        listings_df, ["appid"], ["fetched_at", "page_id"], times_listed
    ).drop("fetched_at")


def enriched_listings(pages_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Enrich each eligible game's first listing with its first usable response, or mark it ``pending`` until one arrives.

    A stream-stream join could neither emit pending games nor update a match. Instead, the streams are
    unioned into one aggregation that keeps the earliest row from each side per game.
    """
    listings_df = pages.listings(
        pages.parse_pages(pages_df, ["name", "developer"]).filter(pages.is_valid_page())
    )
    usable_responses_df = responses.parse_responses(responses_df).filter("usable")
    listing_side_df = listings_df.select(
        "appid", struct("fetched_at", "page_id", "name", "developer").alias("listing")
    )
    store_side_df = usable_responses_df.select(
        "appid",
        struct("fetched_at", "response_id", "developer", "store_price").alias("store"),
    )
    union_df = listing_side_df.unionByName(store_side_df, allowMissingColumns=True)
    earliest_per_side = (F.min(side).alias(side) for side in ("listing", "store"))
    games_df = (
        union_df.filter(collection.is_eligible_game_id())
        .groupBy("appid")
        .agg(*earliest_per_side)
    )
    return games_df.filter(col("listing").isNotNull()).select(
        "appid",
        "listing.page_id",
        "store.response_id",
        when(col("store").isNull(), "pending").otherwise("enriched").alias("status"),
        "listing.name",
        coalesce("store.developer", "listing.developer").alias("developer"),
        "store.store_price",
    )


def genre_scores(raw_df: DataFrame) -> DataFrame:
    """Compute game count, total ratings, weighted score and average price for genres with enough cleaned games."""
    return (
        curation.curate(raw_df)
        .withColumn("genre", explode(array_distinct("genres")))
        .groupBy("genre")
        .agg(
            *exploration.build_aggregations(
                "games", "total_ratings", "weighted_wilson", "avg_price"
            )
        )
        .filter(col("games") >= study.MIN_GENRE_GAMES)
    )


def latest_ratings(readings_df: DataFrame) -> DataFrame:
    """Return each game's ratings, price and score from its latest valid reading, with its valid reading count."""
    valid_df = readings.filter_valid_readings(readings_df).select(
        "appid", *readings.RECENCY_COLUMNS, "positive", "negative", "initialprice"
    )
    deduplicated_df = deduplicate_deliveries(valid_df, "reading_id")
    return last_per_key(
        deduplicated_df,
        ["appid"],
        readings.RECENCY_COLUMNS,
        F.count("*").alias("valid_readings"),
    ).select(
        "appid",
        "reading_id",
        curation.rating_count().alias("total_ratings"),
        cents_to_dollars(col("initialprice")).alias("price"),
        wilson_score(col("positive"), col("negative")).alias("wilson_score"),
        "valid_readings",
    )


def daily_quality(readings_df: DataFrame) -> DataFrame:
    """Return the distinct reading count, violation count and PASS or FAIL status per fetch date and rule."""
    rating_rules = curation.build_rating_rules()
    violation_conditions = {
        "price": is_not_true(rating_rules["valid_price"]),
        "counts": is_not_true(rating_rules["valid_counts"]),
        "min_ratings": curation.rating_count() < study.MIN_RATINGS,
        "discount": ~col("discount").between(0, 100),
        "name": is_not_true(col("name") != ""),
    }
    flagged_df = readings_df.select(
        "reading_id",
        col("fetched_at").cast("date").alias("fetch_date"),
        *(condition.alias(rule) for rule, condition in violation_conditions.items()),
    )
    violation_counts = {rule: count_if(rule) for rule in violation_conditions}
    rows = (
        {
            "rule_name": rule,
            "readings": F.count("*"),
            "violations": count,
            "status": status(count),
        }
        for rule, count in violation_counts.items()
    )
    return aggregate_to_rows(
        deduplicate_deliveries(flagged_df, "reading_id"), rows, ["fetch_date"]
    )
