"""Parse and serialize the Python list literals used in CSV releases, e.g. ``['arcade', "kids' corner"]``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    create_map,
    decode,
    length,
    lit,
    lpad,
    regexp_extract_all,
    replace,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

HEX_ESCAPE = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4})"
OCTAL_ESCAPE = r"\\[0-7]{1,3}"
ESCAPE = rf"{HEX_ESCAPE}|{OCTAL_ESCAPE}|\\[^xuUN]"

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long inputs.
QUOTED_STRING = rf"""(?:'(?:[^'\\\r\n]++|{ESCAPE})*+'|"(?:[^"\\\r\n]++|{ESCAPE})*+")"""
STRING = rf"{QUOTED_STRING}(?:\s*+{QUOTED_STRING})*+"
PLAIN_STRING = r"'([^'\\\r\n]*+)'"

# Python's single-character escape sequences, mapped to their decoded values.
SIMPLE_ESCAPES = {
    "\\\\": "\\",
    "\\'": "'",
    '\\"': '"',
    "\\a": "\a",
    "\\b": "\b",
    "\\f": "\f",
    "\\n": "\n",
    "\\r": "\r",
    "\\t": "\t",
    "\\v": "\v",
    "\\\n": "",
}

# Characters to escape in single-quoted strings. The backslash must come first to avoid double escaping.
NEEDS_ESCAPE = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "\0": "\\x00"}


def parse_list_literal(text: Column, allow_none: bool = False) -> Column:
    """Parse a Python list literal of strings into an array, preserving order. Return null for any other input.

    If ``allow_none`` is set, ``None`` elements are parsed as nulls.
    """
    element_pattern = f"(?:{STRING}|None)" if allow_none else STRING
    values = transform(
        regexp_extract_all(text, lit(element_pattern), 0), _parse_element
    )
    # Fast path: nearly all lists contain only plain strings, which need no per-element parsing.
    plain_values = regexp_extract_all(text, lit(PLAIN_STRING), 1)
    return when(_is_list_of(text, PLAIN_STRING), plain_values).when(
        _is_list_of(text, element_pattern), values
    )


def to_list_literal(labels: Column) -> Column:
    """Serialize a string array as a list literal that both ``parse_list_literal`` and Python can parse."""
    return concat(
        lit("["), array_join(transform(labels, _quote), ", ", "None"), lit("]")
    )


def _quote(label: Column) -> Column:
    for character, escape in NEEDS_ESCAPE.items():
        label = replace(label, lit(character), lit(escape))
    return concat(lit("'"), label, lit("'"))


def _is_list_of(text: Column, element: str) -> Column:
    return text.rlike(rf"^\s*+\[\s*+(?:{element}\s*+(?:,\s*+|(?=\])))*+\]\s*+\z")


def _parse_element(element: Column) -> Column:
    """Parse one list element, concatenating adjacent string literals as Python does."""
    literals = regexp_extract_all(element, lit(QUOTED_STRING), 0)
    return when(element != "None", array_join(transform(literals, _unquote), ""))


def _unquote(quoted: Column) -> Column:
    content = substring(quoted, 2, length(quoted) - 2)
    tokens = regexp_extract_all(content, lit(rf"{ESCAPE}|[^\\]++"), 0)
    return array_join(transform(tokens, _unescape), "")


def _unescape(piece: Column) -> Column:
    escape_map = create_map(
        *(lit(text) for pair in SIMPLE_ESCAPES.items() for text in pair)
    )
    code_point = coalesce(
        when(piece.rlike(HEX_ESCAPE), substring(piece, 3, 8)),
        when(piece.rlike(OCTAL_ESCAPE), conv(substring(piece, 2, 3), 8, 16)),
    )
    # The decoder strips a leading byte order mark (BOM), so prepend one to preserve a U+FEFF in the data.
    character = decode(
        unhex(concat(lit("0000FEFF"), lpad(code_point, 8, "0"))), "UTF-32"
    )
    return coalesce(try_element_at(escape_map, piece), character, piece)
