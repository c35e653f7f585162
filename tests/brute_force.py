"""In-memory reference statistics. Distributions come from Apache Commons Math, which ships with Spark."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession


def _get_distribution_package():
    return SparkSession.getActiveSession()._jvm.org.apache.commons.math3.distribution


def t_p_value(t: float, dof: float) -> float:
    return 2 * _get_distribution_package().TDistribution(
        float(dof)
    ).cumulativeProbability(-abs(float(t)))


def t_quantile(probability: float, dof: float) -> float:
    return (
        _get_distribution_package()
        .TDistribution(float(dof), 1e-13)
        .inverseCumulativeProbability(probability)
    )


def f_p_value(f: float, between_dof: float, within_dof: float) -> float:
    return (
        _get_distribution_package()
        .FDistribution(float(within_dof), float(between_dof))
        .cumulativeProbability(1 / float(f))
    )


def varies(values: pd.Series) -> bool:
    return values.nunique() > 1


def welch(games: pd.DataFrame) -> tuple:
    """Run Welch's t-test and return free and paid counts, t, degrees of freedom, p, Cohen's d and its label."""
    free, paid = (games.w[games.is_free.isin([flag])].dropna() for flag in (1, 0))
    if min(len(free), len(paid)) < 30 or not (varies(free) or varies(paid)):
        return len(free), len(paid), 0.0, None, 1.0, 0.0, "N/A"
    se_squared = np.array([sample.var() / len(sample) for sample in (free, paid)])
    t = (paid.mean() - free.mean()) / math.sqrt(se_squared.sum())
    dof = se_squared.sum() ** 2 / (se_squared**2 / [len(free) - 1, len(paid) - 1]).sum()
    d = (paid.mean() - free.mean()) / pd.concat(
        [free - free.mean(), paid - paid.mean()]
    ).std(ddof=2)
    label = ["SMALL", "MEDIUM", "LARGE"][np.digitize(abs(d), [0.5, 0.8])]
    return len(free), len(paid), t, dof, t_p_value(t, dof), d, label


def compute_anova(games: pd.DataFrame, factor: str) -> tuple:
    """Run a one-way ANOVA and return row and group counts, both sums of squares, F, p, eta squared and its label."""
    games = games.dropna(subset=["w", factor])
    groups = games.groupby(factor).w
    n, k = len(games), groups.ngroups
    if k < 2 or groups.size().min() < 2 or groups.nunique().max() < 2:
        return n, k, None, None, 0.0, 1.0, 0.0, "N/A"
    group_means = groups.transform("mean")
    ss_between = ((group_means - games.w.mean()) ** 2).sum()
    ss_within = ((games.w - group_means) ** 2).sum()
    f = (ss_between / (k - 1)) / (ss_within / (n - k))
    eta_squared = ss_between / (ss_between + ss_within)
    label = ["SMALL", "MEDIUM", "LARGE"][np.digitize(eta_squared, [0.06, 0.14])]
    return (
        n,
        k,
        ss_between,
        ss_within,
        f,
        f_p_value(f, k - 1, n - k),
        eta_squared,
        label,
    )


def pearson(x: pd.Series, y: pd.Series) -> tuple:
    """Return the number of complete pairs, Pearson's r and the p-value."""
    pairs = pd.DataFrame({"x": x, "y": y}).dropna().astype(float)
    n = len(pairs)
    if n < 3 or not (varies(pairs.x) and varies(pairs.y)):
        return n, 0.0, 1.0
    r = pairs.x.corr(pairs.y)
    return (
        n,
        r,
        t_p_value(r * math.sqrt((n - 2) / (1 - r * r)), n - 2) if abs(r) < 1 else 0.0,
    )


def compute_popularity_correlations(games: pd.DataFrame) -> list[tuple]:
    """Return result rows for the Pearson (on log owners) and Spearman correlations between owners and score."""
    has_known_owners = games.owners_min_known.isin([True]) & (games.owners_midpoint > 0)
    valid_games = games[has_known_owners.fillna(False)].dropna(subset=["w"])
    owners = valid_games.owners_midpoint.astype(float)
    return [
        ("pearson_log", *pearson(np.log10(owners), valid_games.w)),
        ("spearman", *pearson(owners.rank(), valid_games.w.rank())),
    ]


def ks_distance(values: np.ndarray) -> float:
    """Return the Kolmogorov-Smirnov distance to the fitted normal distribution."""
    z = (np.sort(values) - values.mean()) / values.std(ddof=1)
    normal_cdf = np.array([math.erfc(-score / math.sqrt(2)) / 2 for score in z])
    empirical_cdf = np.arange(len(values) + 1) / len(values)
    return max(
        (normal_cdf - empirical_cdf[:-1]).max(), (empirical_cdf[1:] - normal_cdf).max()
    )
