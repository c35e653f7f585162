"""Vocabulary extraction and one-hot encoding for array columns of labels."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    explode,
    from_json,
    lit,
    transform,
)

from shelfscore.functions.logic import is_true
from shelfscore.schemas import disambiguate_column_names, quote


def count_labels(df: DataFrame, labels: Column) -> DataFrame:
    """Return each ``label`` with the ``count`` of rows that contain it at least once."""
    return (
        df.select(explode(array_distinct(labels)).alias("label"))
        .dropna()
        .groupBy("label")
        .count()
    )


def vocabulary(df: DataFrame, labels: Column) -> list[str]:
    """Return the distinct labels in code point order, collected to the driver for use as column names."""
    return sorted(
        row.label for row in count_labels(df, labels).select("label").collect()
    )


def one_hot_encode(labels: Column, vocab: Sequence[str]) -> Column:
    """Return an array with a 0/1 flag per label in ``vocab``, as a single expression regardless of vocabulary size."""
    vocab_array = from_json(lit(json.dumps(list(vocab))), "array<string>")
    return transform(
        vocab_array, lambda label: is_true(array_contains(labels, label)).cast("int")
    )


def with_flag_columns(
    df: DataFrame, flags_col: str, vocab: Sequence[str], prefix: str
) -> DataFrame:
    """Expand the ``one_hot_encode`` array in ``flags_col`` into one column per label, named ``prefix + label``."""
    col_names = disambiguate_column_names(prefix + label for label in vocab)
    expanded = df.selectExpr(
        "*", *(f"{quote(flags_col)}[{i}]" for i in range(len(vocab)))
    )
    return expanded.toDF(*df.columns, *col_names)
