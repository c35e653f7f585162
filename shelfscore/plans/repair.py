"""Restore the column types of a release that was stored as strings."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, get, lower, transform, trim

from shelfscore.functions.logic import column, first_matching_label, is_true
from shelfscore.functions.parsing import iso_date_or_time, number, whole_number
from shelfscore.schemas import FLAG_PREFIX, stored_name

INTEGER_COLUMNS = (
    "year",
    "discount",
    "positive_ratings",
    "negative_ratings",
    "total_ratings",
    "owners_min",
    "owners_max",
    "owners_midpoint",
    "ccu",
)


def repair_types(release: DataFrame) -> DataFrame:
    """Parse known columns to their expected types. Unparseable values become null, or 0 for genre flags.

    Known columns may be absent, other columns pass through, and column order is preserved.
    Values are not range-checked or recomputed, and the operation is idempotent.
    """
    columns_by_parser = defaultdict(list)
    for name in release.columns:
        if parser := _get_column_parser(stored_name(name)):
            columns_by_parser[parser].append(name)

    # Transform columns that share a parser as one array, so each parser appears only once in the query plan.
    repaired = release
    for parser, names in columns_by_parser.items():
        raw_values = array(*(trim(column(name).cast("string")) for name in names))
        repaired = repaired.withColumn("_cells", transform(raw_values, parser))
        repaired = repaired.withColumns(
            {name: get("_cells", i) for i, name in enumerate(names)}
        )
    return repaired.drop("_cells")


def _get_column_parser(name: str) -> Callable[[Column], Column] | None:
    if name.startswith(FLAG_PREFIX):
        return _parse_genre_flag
    if name in INTEGER_COLUMNS:
        return whole_number
    return {
        "price": number,
        "is_free": _parse_boolean_flag,
        "release_date": iso_date_or_time,
    }.get(name)


def _parse_genre_flag(text: Column) -> Column:
    """Parse a genre flag as 0 or 1, skipping numeric parsing for the common value "0"."""
    return is_true((text != "0") & (number(text) >= 1)).cast("int")


def _parse_boolean_flag(text: Column) -> Column:
    lowercase_text = lower(text)
    return first_matching_label(
        {1: lowercase_text == "true", 0: lowercase_text == "false"},
        otherwise=(number(text) != 0).cast("int"),
    )
