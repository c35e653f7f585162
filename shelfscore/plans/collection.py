"""Build the raw games table from landed listings and store responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    trim,
    year,
    zeroifnull,
)

from shelfscore import schemas, study
from shelfscore.functions.games import in_study_period
from shelfscore.functions.list_literals import to_list_literal
from shelfscore.functions.logic import is_not_true, first_matching_label
from shelfscore.functions.parsing import parse_integer, number, store_date
from shelfscore.operators.ordering import first_per_key
from shelfscore.operators.reshape import build_funnel
from shelfscore.plans import pages, responses


def is_eligible_game_id() -> Column:
    """Return whether ``appid`` is recent enough to be requested from the store."""
    return col("appid") >= study.MIN_APPID


def join_sources(
    landed_pages: DataFrame,
    page_index: DataFrame,
    landed_responses: DataFrame,
    listing_fields: Sequence[str] = tuple(pages.LISTING_SCHEMA),
    store_fields: Sequence[str] = responses.DETAIL_COLUMNS,
) -> DataFrame:
    """Left join each key's earliest listing to its earliest usable store response.

    The response is returned in the ``store`` struct, which is only populated for eligible games.
    Both sides are deduplicated before the join, so duplicate keys cannot cause skew.
    """
    listings = pages.listings(
        pages.parse_pages(
            pages.filter_before_first_failure(landed_pages, page_index), listing_fields
        )
    )
    first_listings = first_per_key(
        listings.drop("crawl_id", "page_no"), ["app_key"], ["fetched_at", "page_id"]
    )

    usable_responses = responses.parse_responses(landed_responses).filter(
        is_eligible_game_id() & col("usable")
    )
    first_response = min_by(
        struct("response_id", *store_fields), struct("fetched_at", "response_id")
    )
    return first_listings.join(
        usable_responses.groupBy("app_key").agg(first_response.alias("store")),
        "app_key",
        "left",
    )


def raw_games(joined: DataFrame) -> DataFrame:
    """Build the raw table from both sources for games released in the study period.

    ``price`` has mixed units: it is the store price in dollars, falling back to the unconverted
    listing price in cents. Cleaning therefore uses ``initialprice`` instead.
    """
    store = col("store")
    with_release_date = joined.withColumn(
        "release_date", store_date(store["date_text"])
    )
    games = with_release_date.filter(in_study_period(year("release_date"))).withColumns(
        {
            "developer_x": col("developer"),
            "publisher_x": col("publisher"),
            **{
                name: parse_integer(col(name))
                for name in ("score_rank", "initialprice", "discount")
            },
            "price": coalesce(store["store_price"], number(trim("price")), lit(0.0)),
            **{name: store[name] for name in ("store_name", "genres", "is_free")},
            "developer_y": store["developer"],
            "publisher_y": store["publisher"],
            "year": year("release_date").cast("bigint"),
        }
    )
    return games.select(*(name for name in schemas.RAW_GAMES if name != "row_no"))


def to_raw_schema(games: DataFrame) -> DataFrame:
    """Cast collected games to the raw table schema, which stores dates and genre lists as strings."""
    serialized = games.withColumn("genres", to_list_literal(col("genres")))
    return serialized.select(
        *(
            col(name).try_cast(schemas.RAW_GAMES[name]).alias(name)
            for name in games.columns
        )
    )


def unenriched(joined: DataFrame, landed_responses: DataFrame) -> DataFrame:
    """Return eligible games that have no usable response, with the reason, so they can be retried."""
    request_stats = landed_responses.groupBy("app_key").agg(
        count_distinct("response_id").alias("attempts"),
        max_by("http_status", struct("fetched_at", "response_id")).alias("last_status"),
    )
    reason = first_matching_label(
        {
            "not_requested": col("attempts").isNull(),
            "http_error": is_not_true(col("last_status") == 200),
        },
        otherwise="no_data",
    )
    pending = joined.filter(is_eligible_game_id() & col("store").isNull()).join(
        request_stats, "app_key", "left"
    )
    return pending.select(
        "appid",
        zeroifnull("attempts").alias("attempts"),
        "last_status",
        reason.alias("reason"),
    )


def collection_funnel(page_index: DataFrame, joined: DataFrame) -> DataFrame:
    """Count the rows remaining after each step from listings to raw games."""
    step_counts = {
        "listings": zeroifnull(F.sum("members")),
        "unique_keys": F.count("app_key"),
        "recent_ids": count_if(is_eligible_game_id()),
        "enriched": F.count("store"),
        "dated": F.count("release_date"),
        "in_period": count_if(in_study_period(year("release_date"))),
    }
    with_release_date = joined.withColumn(
        "release_date", store_date(col("store.date_text"))
    )
    page_sizes = pages.filter_before_first_failure(page_index, page_index).select(
        "members"
    )
    keys_and_pages = with_release_date.unionByName(page_sizes, allowMissingColumns=True)
    return build_funnel(
        keys_and_pages,
        {step: {"row_count": count} for step, count in step_counts.items()},
    )
