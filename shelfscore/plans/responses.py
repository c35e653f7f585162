"""Parse store responses, which contain one nested JSON document per game request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    from_json,
    get,
    size,
    try_element_at,
    when,
    year,
)

from shelfscore.functions.games import cents_to_dollars
from shelfscore.functions.logic import any_of, is_true
from shelfscore.functions.parsing import (
    parse_json_document,
    store_date,
    detect_store_date_format,
    parse_unsigned_integer,
)
from shelfscore.schemas import to_ddl

# Fields needed from a response's data object; long text fields such as the game description are skipped.
RESPONSE_DATA_SCHEMA = {
    "name": "string",
    "is_free": "boolean",
    "developers": "array<string>",
    "publishers": "array<string>",
    "price_overview": "struct<final: bigint>",
    "genres": "array<struct<description: string>>",
    "release_date": "struct<date: string>",
}

DETAIL_COLUMNS = (
    "store_name",
    "date_text",
    "genres",
    "developer",
    "publisher",
    "store_price",
    "is_free",
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into ``DETAIL_COLUMNS`` and a ``usable`` flag.

    A usable response has HTTP status 200 and valid JSON whose entry for the requested key reports success and has data.
    """
    document = parse_json_document(
        col("body"),
        f"map<string, struct<success: boolean, data: struct<{to_ddl(RESPONSE_DATA_SCHEMA)}>>>",
    )
    parsed = responses.withColumn("answer", document).withColumn(
        "answer", _get_app_entry(col("answer"))
    )
    data = col("answer.data")
    return parsed.select(
        "response_id",
        "app_key",
        parse_unsigned_integer(col("app_key")).alias("appid"),
        "fetched_at",
        "http_status",
        is_true(
            (col("http_status") == 200)
            & is_true(col("answer.success"))
            & _is_non_empty_object(data)
        ).alias("usable"),
        data["name"].alias("store_name"),
        data["release_date"]["date"].alias("date_text"),
        coalesce(data["genres"]["description"], array()).alias("genres"),
        get(data["developers"], 0).alias("developer"),
        get(data["publishers"], 0).alias("publisher"),
        cents_to_dollars(data["price_overview"]["final"]).alias("store_price"),
        is_true(data["is_free"]).alias("is_free"),
    )


def details(responses: DataFrame) -> DataFrame:
    """Extract game details from usable responses, deduplicating repeated deliveries."""
    return (
        parse_responses(responses)
        .filter("usable")
        .select("response_id", "appid", *DETAIL_COLUMNS)
        .distinct()
    )


def summarize_release_date_strings(responses: DataFrame) -> DataFrame:
    """Count usable responses per release date string, with the detected format and parsed date where parseable."""
    date_text = col("date_text")
    dated_responses = parse_responses(responses).filter(
        col("usable") & date_text.isNotNull()
    )
    counts = dated_responses.groupBy(date_text).agg(
        count_distinct("response_id").alias("responses")
    )
    return counts.withColumn("release_date", store_date(date_text)).select(
        date_text,
        "responses",
        when(
            col("release_date").isNotNull(), detect_store_date_format(date_text)
        ).alias("layout"),
        "release_date",
        year("release_date").cast("bigint").alias("year"),
    )


def _get_app_entry(document: Column) -> Column:
    return try_element_at(document, col("app_key"))


def _is_non_empty_object(data: Column) -> Column:
    """Check whether ``data`` is a non-empty JSON object.

    Typed parsing cannot distinguish ``{}`` from an object containing only unknown fields, so the
    body is parsed again, but only when all known fields are null.
    """
    untyped_document = from_json(
        "body", "map<string, struct<data: map<string, string>>>"
    )
    return any_of(data[field].isNotNull() for field in RESPONSE_DATA_SCHEMA) | (
        size(_get_app_entry(untyped_document)["data"]) > 0
    )
