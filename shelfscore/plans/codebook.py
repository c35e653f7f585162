"""Build the codebook and compare it with a release's actual schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, lit, lower, when

from shelfscore.functions.logic import is_not_true, first_matching_label
from shelfscore.operators.ordering import first_per_key
from shelfscore.operators.profiling import get_type_category
from shelfscore.operators.reshape import literal_table
from shelfscore.schemas import COLUMN_DOCS, FLAG_PREFIX, stored_name

# The entry with this name prefix is the fallback for flag columns that have no entry of their own.
FLAG_PLACEHOLDER = f"{FLAG_PREFIX}X"

# Type categories and the keyword that identifies each in a documented type, in order of precedence.
TYPE_CATEGORY_LABELS = {
    "int": "int",
    "float": "float",
    "bool": "bool",
    "date": "date",
    "string": "categorical",
    "list": "list",
}

# Columns of a cleaned release: name, type, origin, description and QA rule.
DEFAULT_ENTRIES = (
    (
        "appid",
        "int",
        "statistics service",
        "The key under which the game is listed.",
        "above 0, never repeated",
    ),
    (
        "name",
        "string",
        "statistics service",
        "The game's title.",
        "present, at most 255 characters",
    ),
    (
        "release_date",
        "date",
        "store",
        "The day the game came out.",
        "within the study period",
    ),
    (
        "year",
        "int",
        "computed",
        "The year the game came out, kept for filtering.",
        "that of release_date",
    ),
    (
        "developer",
        "string",
        "both services",
        "Who made the game; the store's word counts first.",
        "present",
    ),
    (
        "publisher",
        "string",
        "both services",
        "Who sells the game; the store's word counts first.",
        "may be null",
    ),
    (
        "price",
        "float",
        "computed",
        "The list price in dollars, without any discount.",
        "0 or more",
    ),
    ("is_free", "int", "computed", "Whether the list price is 0.", "1 if so, else 0"),
    (
        "discount",
        "int",
        "statistics service",
        "Percent off when the game was crawled.",
        "null, or 0 to 100",
    ),
    (
        "price_group",
        "categorical",
        "computed",
        "The band of the list price.",
        "one of the four bands",
    ),
    (
        "positive_ratings",
        "int",
        "statistics service",
        "Ratings in favour.",
        "0 or more",
    ),
    (
        "negative_ratings",
        "int",
        "statistics service",
        "Ratings against.",
        "0 or more; 100 ratings in all",
    ),
    ("rating_ratio", "float", "computed", "The share of ratings in favour.", "0 to 1"),
    (
        "wilson_score",
        "float",
        "computed",
        "That share, marked down for few ratings.",
        "0 to 1",
    ),
    (
        "owners_min",
        "int",
        "computed",
        "The lower end of the estimated owners.",
        "null in the lowest range",
    ),
    (
        "owners_max",
        "int",
        "computed",
        "The upper end of the estimated owners.",
        "owners_min or more",
    ),
    (
        "owners_midpoint",
        "int",
        "computed",
        "Half way between both ends, rounded down.",
        "null if an end is",
    ),
    (
        "owners_min_known",
        "bool",
        "computed",
        "False where the lower end is no measurement.",
        "present",
    ),
    (
        "ccu",
        "int",
        "statistics service",
        "The most players at one time; 0 if untracked.",
        "null, or 0 or more",
    ),
    (
        "genres",
        "list",
        "store",
        "The game's genre labels, in the store's order.",
        "agrees with the flags",
    ),
    (
        FLAG_PLACEHOLDER,
        "int",
        "computed",
        "Whether the game has the genre in the column's name.",
        "0 or 1",
    ),
)


def build_default_codebook(spark: SparkSession) -> DataFrame:
    """Build the codebook used when a release does not provide its own."""
    rows = [
        (entry_no, *entry[:3], "stored", *entry[3:])
        for entry_no, entry in enumerate(DEFAULT_ENTRIES, start=1)
    ]
    return literal_table(spark, rows, COLUMN_DOCS)


def build_data_dictionary(games: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one entry per column with its ``type_status``: match, mismatch or undocumented.

    If a column has duplicate codebook entries, the first one is used.
    """
    dtypes = {stored_name(name): data_type for name, data_type in games.dtypes}
    schema_df = literal_table(
        games.sparkSession,
        [
            (name, column_no, get_type_category(data_type))
            for column_no, (name, data_type) in enumerate(dtypes.items(), start=1)
        ],
        {"column_name": "string", "column_no": "int", "actual_kind": "string"},
    )
    name = col("column_name")
    flag_cols = [flag for flag in dtypes if flag.startswith(FLAG_PREFIX)]
    target_cols = when(
        name.startswith(FLAG_PLACEHOLDER), array(name, *map(lit, flag_cols))
    ).otherwise(array(name))
    candidates_df = docs.withColumn("target", explode(target_cols)).withColumn(
        "borrowed", col("target") != name
    )
    entries_df = first_per_key(
        candidates_df.filter(col("target").isin(list(dtypes))),
        ["target"],
        ["borrowed", "entry_no"],
    )

    doc_type = lower("doc_type")
    doc_category = first_matching_label(
        {
            category: doc_type.contains(keyword)
            for category, keyword in TYPE_CATEGORY_LABELS.items()
        },
        doc_type,
    )
    type_status = first_matching_label(
        {
            "undocumented": is_not_true(doc_type != ""),
            "match": doc_category == col("actual_kind"),
        },
        otherwise="mismatch",
    )
    lookup_df = broadcast(entries_df.drop("column_name"))
    return schema_df.join(lookup_df, name == col("target"), "left").select(
        *schema_df.columns,
        "doc_type",
        "origin",
        "description",
        "qa_rule",
        type_status.alias("type_status"),
    )
