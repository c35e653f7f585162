"""Find mismatches between the statistics service and the store in raw game records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lower,
    rint,
    struct,
    trim,
    when,
)

from shelfscore.functions.logic import first_matching_label, alias_columns
from shelfscore.functions.numeric import is_finite

# Maps each text field to its (statistics service, store) column names.
TEXT_FIELDS = {
    "name": ("name", "store_name"),
    "developer": ("developer_x", "developer_y"),
    "publisher": ("publisher_x", "publisher_y"),
}


def findings(raw_games: DataFrame) -> DataFrame:
    """Return one row per raw row and ``field`` with a ``finding``, with both values as strings. Requires no shuffle.

    For ``price``, ``stats_value`` is the discounted list price in cents and ``store_value`` is the
    current price as collected. For ``is_free``, they are the list price in cents and the store's flag.
    """
    price = col("price")
    list_price_cents = col("initialprice")
    is_free = col("is_free")
    expected_cents = list_price_cents * (100 - col("discount").cast("double")) / 100
    text_columns = {
        field: tuple(map(col, names)) for field, names in TEXT_FIELDS.items()
    }
    comparisons = {
        **{
            field: (_classify_text_mismatch(*values), *values)
            for field, values in text_columns.items()
        },
        "price": (
            _classify_price_mismatch(price, expected_cents),
            expected_cents,
            price,
        ),
        "is_free": (
            when(is_free != (list_price_cents == 0), "conflict"),
            list_price_cents,
            is_free,
        ),
    }
    records = array(
        *(_record(field, *comparison) for field, comparison in comparisons.items())
    )
    mismatches = raw_games.select("row_no", "appid", inline(records)).filter(
        isnotnull("finding")
    )
    return mismatches.select(
        "row_no", "field", "appid", "finding", "stats_value", "store_value"
    )


def finding_counts(mismatches: DataFrame) -> DataFrame:
    """Count raw rows per field and finding."""
    return mismatches.groupBy("field", "finding").agg(count("*").alias("rows"))


def _classify_text_mismatch(stats_value: Column, store_value: Column) -> Column:
    """Classify a text mismatch, or return null if the values match.

    Differences only in case or surrounding spaces are labelled ``spelling``. Empty strings do not count as missing.
    """
    conditions = {
        "both_missing": stats_value.isNull() & store_value.isNull(),
        "stats_missing": stats_value.isNull(),
        "store_missing": store_value.isNull(),
        None: stats_value == store_value,
        "spelling": lower(trim(stats_value)) == lower(trim(store_value)),
    }
    return first_matching_label(conditions, otherwise="conflict")


def _classify_price_mismatch(price: Column, expected_cents: Column) -> Column:
    """Classify a price mismatch, ignoring rounding differences of less than a cent.

    A price that matches only without unit conversion was left in cents and is labelled ``cents``.
    """
    conditions = {
        None: F.abs(rint(100 * price) - expected_cents) < 1,
        "cents": F.abs(price - expected_cents) < 1,
    }
    return when(
        is_finite(price) & expected_cents.isNotNull(),
        first_matching_label(conditions, otherwise="conflict"),
    )


def _record(
    field: str, finding: Column, stats_value: Column, store_value: Column
) -> Column:
    values = {
        "stats_value": stats_value.cast("string"),
        "store_value": store_value.cast("string"),
    }
    return struct(*alias_columns({"field": field, "finding": finding, **values}))
