"""Parse pages crawled from the statistics service. Each page is a JSON object mapping app keys to listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    map_keys,
    posexplode_outer,
    size,
    struct,
    when,
)

from shelfscore.functions.logic import is_not_true
from shelfscore.functions.parsing import (
    parse_integer,
    parse_json_document,
    parse_unsigned_integer,
)
from shelfscore.operators.joins import lookup_join
from shelfscore.schemas import to_ddl
from shelfscore.session import checkpoint

# Listing fields. The service sends prices, discounts and ranks as strings.
LISTING_SCHEMA = {
    "name": "string",
    "developer": "string",
    "publisher": "string",
    "score_rank": "string",
    "positive": "bigint",
    "negative": "bigint",
    "userscore": "bigint",
    "owners": "string",
    "average_forever": "bigint",
    "average_2weeks": "bigint",
    "median_forever": "bigint",
    "median_2weeks": "bigint",
    "price": "string",
    "initialprice": "string",
    "discount": "string",
    "ccu": "bigint",
}

EMPTY_BODY_PATTERN = r"^[ \t\r\n]*+(?:\{[ \t\r\n]*+\}|\[[ \t\r\n]*+\])[ \t\r\n]*+\z"


def parse_pages(pages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Parse each page body into a ``listings`` map and set ``problem`` to null, failed, empty or malformed.

    Only the requested listing fields are materialised. If none are given, one cheap field is used as a placeholder.
    """
    listing_ddl = to_ddl(
        {field: LISTING_SCHEMA[field] for field in fields or ["positive"]}
    )
    parsed = pages.withColumn(
        "listings",
        parse_json_document(col("body"), f"map<string, struct<{listing_ddl}>>"),
    )
    request_failed = is_not_true(col("http_status") == 200)
    has_no_listings = is_not_true(size("listings") > 0)
    no_listings_reason = when(col("body").rlike(EMPTY_BODY_PATTERN), "empty").otherwise(
        "malformed"
    )
    return parsed.withColumn(
        "problem",
        when(request_failed, "failed").when(has_no_listings, no_listings_reason),
    )


def is_valid_page() -> Column:
    """Check whether a parsed page has HTTP status 200 and a non-empty JSON object as its body."""
    return col("problem").isNull()


def build_page_index(pages: DataFrame) -> DataFrame:
    """Return distinct landed pages without the body, adding ``problem`` and the listing count ``members``."""
    return (
        parse_pages(pages)
        .withColumn("members", size("listings"))
        .drop("body", "listings")
        .distinct()
    )


def bad_pages(pages: DataFrame) -> DataFrame:
    """Return the distinct landed pages that fail validation."""
    return build_page_index(pages).filter(~is_valid_page()).drop("members")


def filter_before_first_failure(pages: DataFrame, page_index: DataFrame) -> DataFrame:
    """Keep the pages before each crawl's first invalid page in ``page_index``, which marks the end of the crawl."""
    first_failures = (
        page_index.filter(~is_valid_page())
        .groupBy("crawl_id")
        .agg(F.min("page_no").alias("stop_page_no"))
    )
    is_before_failure = is_not_true(col("page_no") >= col("stop_page_no"))
    return (
        lookup_join(pages, first_failures, ["crawl_id"], "left")
        .filter(is_before_failure)
        .drop("stop_page_no")
    )


def listings(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages into one row per listing.

    ``appid`` is parsed from the map key because the listing's own ``appid`` field is unreliable.
    """
    page_columns = ["page_id", "crawl_id", "page_no", "fetched_at"]
    exploded = parsed_pages.select(
        *page_columns, explode("listings").alias("app_key", "listing")
    )
    return exploded.select(
        *page_columns,
        "app_key",
        parse_unsigned_integer(col("app_key")).alias("appid"),
        "listing.*",
    )


def extract_listings(pages: DataFrame, invalid_pages: DataFrame) -> DataFrame:
    """Extract listings from the deduplicated pages before each crawl's first failure.

    Prices and discounts are parsed as integers in the service's own units.
    """
    passthrough_columns = [
        "name",
        "developer",
        "publisher",
        "owners",
        "positive",
        "negative",
    ]
    usage_columns = ["average_forever", "median_forever", "ccu"]
    price_columns = ["price", "initialprice", "discount"]
    parsed = parse_pages(
        filter_before_first_failure(pages, invalid_pages),
        passthrough_columns + usage_columns + price_columns,
    )
    return listings(parsed.dropDuplicates(["page_id"])).select(
        "page_id",
        "app_key",
        "crawl_id",
        "page_no",
        "appid",
        *passthrough_columns,
        *usage_columns,
        *(parse_integer(col(name)).alias(name) for name in price_columns),
    )


def crawl_status(pages: DataFrame) -> DataFrame:
    """Summarize each crawl: pages landed, the first failure and its reason, and page and listing counts before it."""
    landed_pages = checkpoint(
        parse_pages(pages).drop("body").dropDuplicates(["page_id"])
    )
    first_failure = F.min(
        when(~is_valid_page(), struct("page_no", "page_id", "problem"))
    )
    crawls = landed_pages.groupBy("crawl_id").agg(
        count("*").alias("pages_landed"),
        first_failure["page_no"].alias("stop_page_no"),
        first_failure["problem"].alias("stop_reason"),
    )
    is_before_failure = is_not_true(col("page_no") >= col("stop_page_no"))
    app_keys = lookup_join(landed_pages, crawls, ["crawl_id"]).select(
        *crawls.columns,
        posexplode_outer(when(is_before_failure, map_keys("listings"))).alias(
            "place", "app_key"
        ),
    )
    return app_keys.groupBy(*crawls.columns).agg(
        count_if(col("place") == 0).alias("pages_used"),
        count("app_key").alias("listings"),
        count_distinct("app_key").alias("distinct_keys"),
    )
