"""Arithmetic and aggregate expressions that return null instead of NaN or an error when undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    lit,
    nanvl,
    shiftright,
    sqrt,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)


def is_finite(value: Column) -> Column:
    """Check whether a value is finite, propagating nulls. NaN is false because Spark orders it above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value.cast("double"))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that comparisons do not treat it as the largest number."""
    return nanvl(value, lit(None))


def clip(value: Column, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def floor_midpoint(a: Column, b: Column) -> Column:
    """Compute ``floor((a + b) / 2)`` for two integers without risking overflow."""
    return a.bitwiseAND(b) + shiftright(a.bitwiseXOR(b), 1)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute a group's weighted mean over rows with a finite value and a positive weight."""
    valid_weight = when(is_finite(value) & (weight > 0), weight.cast("double"))
    return F.sum(valid_weight * value) / F.sum(valid_weight)


def varies(value: Column) -> Column:
    """Check whether a group has at least two distinct values. Rounding error makes variance unreliable for this."""
    return F.min(value) < F.max(value)


def sample_variance(value: Column) -> Column:
    """Compute a group's sample variance: exactly 0 for constant values, and null for fewer than two values."""
    return when(varies(value), var_samp(value)).when(count(value) > 1, 0.0)


def sample_std(value: Column) -> Column:
    """Compute a group's sample standard deviation as the square root of ``sample_variance``."""
    return sqrt(sample_variance(value))


def finite_pair(x: Column, y: Column) -> tuple[Column, Column]:
    """Return both values as doubles if both are finite, otherwise two nulls."""
    both_finite = is_finite(x) & is_finite(y)
    return when(both_finite, x.cast("double")), when(both_finite, y.cast("double"))


def correlation(x: Column, y: Column) -> Column:
    """Compute a group's Pearson correlation over finite pairs. Return null unless both variables vary."""
    x, y = finite_pair(x, y)
    r = finite_or_null(try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
    return when(varies(x) & varies(y), clip(r, -1.0, 1.0))
