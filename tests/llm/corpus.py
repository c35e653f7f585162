"""Small test corpora and shared test helpers. All texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfscore.operators.reshape import literal_table

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "id",
    "data",
    "doc",
    "count",
    "found",
    "digest",
    "ticket",
    "piece",
    "_salt",
    "a.b",
)
SYLLABLES = {
    "aa": ("ka", "ru", "mi", "to", "sen", "yo", "na", "shi"),
    "bb": ("brö", "zwel", "pfad", "icht", "urg", "äss", "dorf", "lew"),
    "cc": ("жи", "ло", "вра", "ны", "сто", "ме", "пу", "да"),
}


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, and duplicate texts, rows and IDs."""
    return [
        (1, None, "aa", "web"),
        (2, "", None, "web"),
        (3, " \t\r\n", "aa", None),
        (4, "one", "aa", "books"),
        (5, generate_text(5, 120), "aa", "web"),
        (5, generate_text(5, 120), "aa", "web"),
        (6, generate_text(5, 120).replace(" ", "\n\t ", 3), "aa", "books"),
        (7, generate_text(7, 90, "bb"), "bb", None),
        (7, generate_text(8, 90, "bb"), "bb", "web"),
        (None, generate_text(9, 80, "cc"), "cc", "Zines"),
        (None, generate_text(7, 90, "bb"), "bb", "web"),
        (-8, "\0 😀 é" * 150, None, ""),
        (9, generate_text(10, 30_000), "aa", "web"),
        (10, "12 345 !!!", "aa", "books"),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from rows null-padded to ``DOCUMENTS_SCHEMA``, plus conflicting extra columns."""
    padded_rows = [(*row, *[None] * (len(DOCUMENTS_SCHEMA) - len(row))) for row in rows]
    df = literal_table(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_extra_columns_unchanged(rows: Sequence) -> None:
    """Assert that the conflicting columns added by ``documents`` are unchanged."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, before adaptive query execution changes it."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python, pandas or Arrow UDFs."""
    assert not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
