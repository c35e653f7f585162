"""Shapiro-Wilk normality test for a sample of limited size, using Royston's approximation (1995, AS R94)."""

import math
from statistics import NormalDist

import numpy as np

MAX_SAMPLE_SIZE = 5000

# Royston's polynomial coefficients, highest degree first: corrections to the two outermost weights,
# and the mean and log standard deviation of the transformed statistic for n <= 11 and n > 11.
OUTER_WEIGHT_CORRECTIONS = (
    (-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0.0),
    (-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0.0),
)
SMALL_SAMPLE_LIMIT = (0.459, -2.273)
SMALL_SAMPLE_MEAN = (-0.0006714, 0.025054, -0.39978, 0.5440)
SMALL_SAMPLE_LOG_STD = (-0.0020322, 0.062767, -0.77857, 1.3822)
LARGE_SAMPLE_MEAN = (0.0038915, -0.083751, -0.31082, -1.5861)
LARGE_SAMPLE_LOG_STD = (0.0030302, -0.082676, -0.4803)


def shapiro_wilk(sample: np.ndarray) -> tuple[float, float]:
    """Return the W statistic and its p-value, or NaNs if the sample is constant or has fewer than three values."""
    n = len(sample)
    if n < 3 or sample.min() == sample.max():
        return math.nan, math.nan
    centred = (np.sort(sample) - sample.mean()) / np.ptp(sample)
    w = float((_weights(n) @ centred) ** 2 / (centred @ centred))
    return (w, _p_value(w, n)) if w < 1 else (1.0, 1.0)


def _weights(n: int) -> np.ndarray:
    normal_scores = np.array(
        [NormalDist().inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)]
    )
    weights = normal_scores / np.linalg.norm(normal_scores)
    if n == 3:
        return weights
    corrections = OUTER_WEIGHT_CORRECTIONS[: 2 if n > 5 else 1]
    outer_weights = np.array(
        [
            weights[-1 - i] + np.polyval(coeffs, n**-0.5)
            for i, coeffs in enumerate(corrections)
        ]
    )
    inner_weights = weights[len(outer_weights) : -len(outer_weights)]
    inner_weights = inner_weights * math.sqrt(
        (1 - 2 * outer_weights @ outer_weights) / (inner_weights @ inner_weights)
    )
    return np.concatenate([-outer_weights, inner_weights, outer_weights[::-1]])


def _p_value(w: float, n: int) -> float:
    if n == 3:
        return max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3))
    if n <= 11:
        statistic = -math.log(np.polyval(SMALL_SAMPLE_LIMIT, n) - math.log1p(-w))
        mean = np.polyval(SMALL_SAMPLE_MEAN, n)
        log_std = np.polyval(SMALL_SAMPLE_LOG_STD, n)
    else:
        statistic, log_n = math.log1p(-w), math.log(n)
        mean = np.polyval(LARGE_SAMPLE_MEAN, log_n)
        log_std = np.polyval(LARGE_SAMPLE_LOG_STD, log_n)
    return math.erfc((statistic - mean) / math.exp(log_std) / math.sqrt(2)) / 2
