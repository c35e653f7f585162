"""Load CSV exports of other releases, tolerating schema drift in their headers, and verify them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    concat,
    lit,
    lower,
    size,
    sort_array,
    split,
    substring,
    when,
)

from shelfscore.functions.list_literals import parse_list_literal
from shelfscore.functions.logic import first_matching_label
from shelfscore.functions.parsing import parse_integer, parse_iso_date, number
from shelfscore.schemas import FLAG_PREFIX, RELEASE_CORE


def read_typed_records(read_records: Callable[[Sequence[str]], DataFrame]) -> DataFrame:
    """Read string columns with ``read_records`` and parse them to their types. Invalid values become null."""
    boolean_text = lower("owners_min_known")
    columns = {
        "appid": parse_integer(col("appid")),
        "name": col("name"),
        "developer": col("developer"),
        "release_date": parse_iso_date(col("release_date")),
        "price": number(col("price")),
        "positive_ratings": parse_integer(col("positive_ratings")),
        "owners_min_known": first_matching_label(
            {True: boolean_text == "true", False: boolean_text == "false"}
        ),
        "genres": parse_list_literal(col("genres")),
    }
    return read_records(list(columns)).withColumns(columns)


def verify_files(file_summaries: DataFrame) -> DataFrame:
    """Report each file's checksum and size, and whether its header is the core columns followed by sorted flags."""
    header = col("header")
    first_line = col("first_line")
    core_columns = lit(list(RELEASE_CORE))
    flag_columns = F.filter(header, lambda name: name.startswith(FLAG_PREFIX))
    extra_columns = F.filter(
        header,
        lambda name: ~name.startswith(FLAG_PREFIX)
        & ~array_contains(core_columns, name),
    )
    column_names = when(first_line == "", array()).otherwise(split(first_line, ","))
    return file_summaries.withColumn("header", column_names).select(
        "file_id",
        "file_name",
        substring("sha256", 1, 16).alias("checksum"),
        "size_bytes",
        size(header).alias("column_count"),
        array_except(core_columns, header).alias("missing_columns"),
        extra_columns.alias("extra_columns"),
        (header == concat(core_columns, sort_array(flag_columns))).alias("layout_ok"),
    )
