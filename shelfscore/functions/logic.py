"""Small building blocks for conditions, labels and named columns."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, get, lit, transform, when

from shelfscore.schemas import quote


def column(name: str) -> Column:
    """The column with exactly this name, whatever characters it holds."""
    return col(quote(name))


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Columns or constants, each under its key as name."""
    return [lit(value).alias(name) for name, value in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it.

    The body is also kept out of generated code. That matters for long, rarely taken branches,
    since the JVM never compiles a method that has grown beyond 8 KB.
    """
    return get(transform(array(value), body), 0)


def is_true(condition: Column) -> Column:
    """True where the condition is true, and false where it is false or null."""
    return condition.eqNullSafe(True)


def is_not_true(condition: Column) -> Column:
    """True where the condition is false or null: a missing value does not meet a requirement."""
    return ~is_true(condition)


def all_of(conditions: Iterable[Column]) -> Column:
    """Conjunction; true without conditions."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Disjunction; false without conditions."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(
    conditions: Mapping[object, Column], otherwise: object = None
) -> Column:
    """The key of the first condition that is true."""
    (label, condition), *rest = conditions.items()
    chain = when(condition, label)
    for label, condition in rest:
        chain = chain.when(condition, label)
    return chain.otherwise(otherwise)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """The keys of all conditions that are true, in the mapping's order."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return array_compact(labels.cast("array<string>"))


def bucketize_inclusive(value: Column, upper_limits: Mapping[object, float]) -> Column:
    """The first key whose limit ``value`` does not exceed; null for null and NaN."""
    return first_matching_label(
        {label: value <= limit for label, limit in upper_limits.items()}
    )


def bucketize_exclusive(value: Column, upper_limits: Mapping[str, float]) -> Column:
    """The first key whose limit ``value`` stays strictly below; null for null and NaN."""
    return first_matching_label(
        {label: value < limit for label, limit in upper_limits.items()}
    )
