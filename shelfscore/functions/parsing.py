"""Parse string columns into numbers, dates and JSON values, returning null for invalid input."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    map_contains_key,
    regexp_extract,
    repeat,
    size,
    substring_index,
    trim,
    try_parse_json,
    try_to_date,
    when,
)

from shelfscore.functions.logic import first_matching_label, let
from shelfscore.functions.numeric import finite_or_null

# Capture groups: sign, integer part, fractional part, exponent.
DECIMAL = r"^([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\z"
YEAR = r"(?!0000)\d{4}"
ISO_DATE = rf"{YEAR}-\d\d-\d\d"
TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Date formats used by the store, as (validation regex, Spark datetime pattern) pairs.
STORE_DATE_FORMATS = {
    "day_first": (rf"^\d\d? [A-Za-z]{{3}}, {YEAR}\z", "d MMM, yyyy"),
    "month_first": (rf"^[A-Za-z]{{3}} \d\d?, {YEAR}\z", "MMM d, yyyy"),
    "iso": (rf"^{YEAR}-\d\d?-\d\d?\z", "yyyy-M-d"),
}

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}


def parse_unsigned_integer(text: Column) -> Column:
    """Parse a digits-only string as a 64-bit integer."""
    return when(text.rlike(r"^\d+\z"), text.try_cast("bigint"))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return when(text.rlike(r"^-?\d+\z"), text.try_cast("bigint"))


def number(text: Column) -> Column:
    """Parse a decimal such as ``12.0`` or ``2e3`` as a finite double. Unlike a cast, reject ``3d`` and ``nan``."""
    return when(text.rlike(DECIMAL), finite_or_null(text.try_cast("double")))


def whole_number(text: Column) -> Column:
    """Parse an integer-valued decimal string, such as ``347.0`` or ``2e3``, if it fits in a 64-bit integer."""
    plain_integer = when(
        text.rlike(r"^-?\d+(?:\.0*)?\z"), substring_index(text, ".", 1)
    )
    return plain_integer.when(
        text.rlike(DECIMAL), let(text, _to_integer_string)
    ).try_cast("bigint")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format."""
    return when(text.rlike(rf"^{ISO_DATE}\z"), text.try_cast("date"))


def iso_date_or_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` as a date, discarding the time."""
    return when(text.rlike(rf"^{ISO_DATE}(?: {TIME_OF_DAY})?\z"), text.try_cast("date"))


def store_date(text: Column) -> Column:
    """Parse a date in any of the store's formats, ignoring case and surrounding spaces."""
    text = trim(text)
    return coalesce(
        *(
            when(text.rlike(regex), try_to_date(text, fmt))
            for regex, fmt in STORE_DATE_FORMATS.values()
        )
    )


def detect_store_date_format(text: Column) -> Column:
    """Return the name of the store date format that the text matches, even if the date itself is invalid."""
    return first_matching_label(
        {
            name: trim(text).rlike(regex)
            for name, (regex, _) in STORE_DATE_FORMATS.items()
        }
    )


def parse_json_document(text: Column, data_type: str) -> Column:
    """Return a single-row generator that parses JSON as the map type ``data_type``, yielding null if malformed.

    Spark ignores trailing content after a document's first value. To detect it, the text is parsed
    as the first element of a two-element array. The array and its sentinel element use a random key
    so that the input cannot spoof them. A type mismatch in one field only affects that field.

    The generator acts as an optimizer barrier. Without it, Spark would repeat the parsing in
    every filter on the result.
    """
    sentinel = f"mark_{uuid.uuid4().hex}"
    wrapped = concat(lit(f'{{"{sentinel}":['), text, lit(f',{{"{sentinel}":null}}]}}'))
    parsed = from_json(
        wrapped, f"{sentinel} array<{data_type}>, suspect string", STRICT_JSON_OPTIONS
    )

    def extract_document(result: Column) -> Column:
        items = result[sentinel]
        is_valid = (
            result["suspect"].isNull() | try_parse_json(result["suspect"]).isNotNull()
        )
        return when(
            (size(items) == 2) & map_contains_key(get(items, 1), sentinel) & is_valid,
            get(items, 0),
        )

    return explode(array(let(parsed, extract_document)))


def _to_integer_string(decimal: Column) -> Column:
    """Convert a decimal string to a plain integer string, or null if it is fractional or its exponent is too large.

    The decimal point is shifted with string operations because casting through a double would
    lose precision for integers above 2^53 and round away tiny fractional parts.
    """
    sign, int_part, frac_part, exponent = (
        regexp_extract(decimal, DECIMAL, group) for group in (1, 2, 3, 4)
    )
    digits = regexp_extract(concat(int_part, frac_part), r"^\d*[1-9]", 0)
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    trailing_zeros = shift + length(int_part) - length(digits)
    padded = concat(sign, digits, repeat(lit("0"), trailing_zeros.cast("int")))
    return when(digits == "", "0").when(trailing_zeros.between(0, 18), padded)
