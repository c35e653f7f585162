"""Table schemas, declared as ordered mappings of column name to Spark SQL type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

ColumnTypes = Mapping[str, str]

FLAG_PREFIX = "genre_"

# Unicode private-use character that separates a duplicate column name from its index suffix.
DUPLICATE_NAME_MARKER = "\ue000"

# Marks a ``row_no`` that is derived from row position rather than stored, so it changes with the file layout.
POSITIONAL_METADATA = {"positional": True}

STATS_PAGES = {
    "page_id": "bigint",
    "crawl_id": "bigint",
    "page_no": "int",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

STORE_RESPONSES = {
    "response_id": "bigint",
    "app_key": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

STATS_READINGS = {
    "reading_id": "bigint",
    "appid": "bigint",
    "fetched_at": "timestamp_ntz",
    "name": "string",
    "positive": "bigint",
    "negative": "bigint",
    "owners": "string",
    "initialprice": "bigint",
    "discount": "bigint",
    "ccu": "bigint",
}

# Developer and publisher columns ending in _x come from the statistics service; those ending in _y, from the store.
RAW_GAMES = {
    "row_no": "bigint",
    "appid": "bigint",
    "name": "string",
    "developer_x": "string",
    "publisher_x": "string",
    "score_rank": "bigint",
    "positive": "bigint",
    "negative": "bigint",
    "userscore": "bigint",
    "owners": "string",
    "average_forever": "bigint",
    "average_2weeks": "bigint",
    "median_forever": "bigint",
    "median_2weeks": "bigint",
    "price": "double",
    "initialprice": "bigint",
    "discount": "bigint",
    "ccu": "bigint",
    "store_name": "string",
    "release_date": "string",
    "genres": "string",
    "developer_y": "string",
    "publisher_y": "string",
    "is_free": "boolean",
    "year": "bigint",
}

# A release contains these columns, followed by one integer flag column per genre, sorted by name.
RELEASE_CORE = {
    "appid": "bigint",
    "name": "string",
    "release_date": "date",
    "year": "bigint",
    "developer": "string",
    "publisher": "string",
    "price": "double",
    "is_free": "int",
    "discount": "bigint",
    "price_group": "string",
    "positive_ratings": "bigint",
    "negative_ratings": "bigint",
    "rating_ratio": "double",
    "wilson_score": "double",
    "owners_min": "bigint",
    "owners_max": "bigint",
    "owners_midpoint": "bigint",
    "owners_min_known": "boolean",
    "ccu": "bigint",
    "genres": "array<string>",
}

EXPORT_FILES = {"file_id": "bigint", "file_name": "string", "content": "string"}

SAVED_FILTERS = {
    "filter_id": "bigint",
    "years": "array<bigint>",
    "price_min": "double",
    "price_max": "double",
    "genres": "array<string>",
    "chart_year": "bigint",
    "name_pattern": "string",
    "developer": "string",
}

COLUMN_DOCS = {
    "entry_no": "bigint",
    "column_name": "string",
    "doc_type": "string",
    "origin": "string",
    "storage": "string",
    "description": "string",
    "qa_rule": "string",
}


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier; names derived from genre labels may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def disambiguate_column_names(stored_names: Iterable[str]) -> list[str]:
    """Make column names unique, ignoring case, by appending an index suffix where needed.

    Spark treats ``genre_rpg`` and ``genre_RPG`` as the same column, and files may contain duplicate names.
    """
    unique_names, seen = [], {""}
    for index, name in enumerate(stored_names):
        unique_names.append(
            f"{name}{DUPLICATE_NAME_MARKER}{index}"
            if name.lower() in seen or DUPLICATE_NAME_MARKER in name
            else name
        )
        seen.add(name.lower())
    return unique_names


def stored_name(name: str) -> str:
    """Strip any suffix added by ``disambiguate_column_names`` to get the name used in files and reports."""
    return name.rsplit(DUPLICATE_NAME_MARKER, 1)[0]


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{quote(name)} {data_type}" for name, data_type in schema.items())


def get_column_types(df: DataFrame) -> ColumnTypes:
    """Return a DataFrame's schema as a mapping of column name to type."""
    return dict(df.dtypes)


def resolve_release_schema(stored_schema: ColumnTypes) -> ColumnTypes:
    """Map a release's columns to their declared types; undeclared columns keep their stored type."""
    declared_schema = {"row_no": "bigint", "total_ratings": "bigint", **RELEASE_CORE}
    return {
        name: (
            "int"
            if name.startswith(FLAG_PREFIX)
            else declared_schema.get(stored_name(name), stored_type)
        )
        for name, stored_type in stored_schema.items()
    }
