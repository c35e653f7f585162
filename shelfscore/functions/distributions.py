"""Tail probability and quantile functions that Spark SQL does not provide.

The Python functions run once per test or group, on pre-aggregated rows.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, lit, pandas_udf, signum, struct

SIGNIFICANCE = 0.05
MIN_P_VALUE = 1e-300

# Coefficients of Hart's (1968) rational approximation of the normal tail, highest degree first.
NORMAL_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
NORMAL_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF, accurate to about 1e-15."""
    abs_z = least(F.abs(z), lit(40.0))
    ratio = _evaluate_polynomial(NORMAL_TAIL_NUMERATOR, abs_z) / _evaluate_polynomial(
        NORMAL_TAIL_DENOMINATOR, abs_z
    )
    return 0.5 + signum(z) * (0.5 - exp(-abs_z * abs_z / 2) * ratio)


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a z-score, or null for null input.

    This stays accurate much further into the tails than ``normal_cdf``.
    """
    return _apply_scalar_udf(normal_tails, z)


def f_p_value(f: Column, between_dof: Column, within_dof: Column) -> Column:
    """Return the upper-tail p-value of an F statistic, or null if any argument is null."""
    return _apply_scalar_udf(f_tail, f, between_dof, within_dof)


def t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic, or null if any argument is null."""
    return f_p_value(t * t, lit(1), dof)


def t_critical_value(confidence: Column, dof: Column) -> Column:
    """Return the two-sided critical t value for a confidence level, or null if any argument is null."""
    return _apply_scalar_udf(t_critical, confidence, dof)


def normal_tails(z: float) -> float:
    """Compute P(|Z| > |z|), returning 0 if it is below ``MIN_P_VALUE``."""
    p_value = math.erfc(abs(z) / math.sqrt(2))
    return 0.0 if p_value < MIN_P_VALUE else p_value


def f_tail(f: float, between_dof: float, within_dof: float) -> float:
    """Compute P(F > f) via the regularised incomplete beta function, returning 0 if it is below ``MIN_P_VALUE``."""
    if math.isnan(f) or not (between_dof > 0 and within_dof > 0):
        return math.nan
    odds = f * between_dof / within_dof
    if odds <= 0:
        return 1.0
    if math.isinf(odds):
        return 0.0
    a, b = within_dof / 2, between_dof / 2
    x, y = 1 / (1 + odds), odds / (1 + odds)
    scale = math.exp(b * math.log(y) - a * math.log1p(odds) - _log_beta(a, b))
    if y > (b + 1) / (a + b + 2):
        p_value = scale / _beta_continued_fraction(a, b, x, y)
    else:
        p_value = 1 - scale / _beta_continued_fraction(b, a, y, x)
    return p_value if p_value >= MIN_P_VALUE else 0.0


def t_critical(confidence: float, dof: float) -> float:
    """Find the two-sided Student's t critical value by bisection on the tail probability."""
    if not (0 < confidence < 1 and dof > 0):
        return math.nan
    low, high = 0.0, 1.0
    while f_tail(high * high, 1, dof) > 1 - confidence:
        low, high = high, 2 * high
    while high - low > 1e-15 * high:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if f_tail(mid * mid, 1, dof) > 1 - confidence else (low, mid)
        )
    return high


def _log_beta(a: float, b: float) -> float:
    """Compute log B(a, b), using Stirling's series for large arguments to avoid cancellation between log-gammas."""
    smaller, larger = sorted((a, b))
    if larger < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    log_gamma_ratio = (a + b - 0.5) * math.log1p(smaller / larger) + smaller * (
        math.log(larger) - 1
    )
    return math.lgamma(smaller) - log_gamma_ratio + smaller / (12 * larger * (a + b))


def _beta_continued_fraction(a: float, b: float, x: float, y: float) -> float:
    """Evaluate the DiDonato and Morris (1992) continued fraction; ``y = 1 - x`` is passed in to avoid rounding."""

    def denominator(m: int) -> float:
        last_term = (a + m) * (a * y - b * x + 1 + m * (1 + y)) / (a + 2 * m + 1)
        return m + m * (b - m) * x / (a + 2 * m - 1) + last_term if m else last_term

    remainder = 0.0
    for m in range(100 + 2 * math.isqrt(int(min(a, b))), 0, -1):
        numerator = (
            (a + m - 1) * (a + b + m - 1) * m * (b - m) * (x / (a + 2 * m - 1)) ** 2
        )
        remainder = numerator / (denominator(m) + remainder)
    return denominator(0) + remainder


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(lambda acc, coefficient: acc * x + coefficient, coefficients)


def _apply_scalar_udf(func: Callable[..., float], *cols: Column) -> Column:
    @pandas_udf("double")
    def apply(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [func(*row) for row in batch.itertuples(index=False)], dtype="float64"
        )

    return apply(struct(*(col.cast("double") for col in cols)))
