"""Hypothesis tests of how price and popularity relate to the Wilson score."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, log10, lower, when

from shelfscore.functions.distributions import SIGNIFICANCE
from shelfscore.functions.games import facet_labels, known_owners, tier_no
from shelfscore.functions.logic import alias_columns
from shelfscore.functions.numeric import is_finite
from shelfscore.operators import inference
from shelfscore.operators.inference import MIN_GROUP_SIZE
from shelfscore.operators.reshape import with_empty_groups, explode_facets
from shelfscore.operators.sampling import bootstrap_means
from shelfscore.operators.two_samples import pairwise_mann_whitney
from shelfscore.plans.distributions import BY_FACET, explode_scores_by_facet

CONFIDENCE_LEVELS = (90, 95, 99)


def compare_paid_and_free(
    games: DataFrame, by: Sequence[str] = (), min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Run Welch's t-test on the difference in mean score (paid minus free)."""
    paid_score, free_score = (
        when(col("is_free") == flag, col("wilson_score")) for flag in (0, 1)
    )
    results = inference.welch_test(games, paid_score, free_score, by, min_group_size)
    counts = col("n_second").alias("n_free"), col("n_first").alias("n_paid")
    return results.select(
        *by, *counts, "t_stat", "dof", "p_value", "cohens_d", "effect"
    )


def run_price_group_anova(games: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run a one-way ANOVA of score across the stored price groups."""
    results = inference.one_way_anova(
        games, col("wilson_score"), col("price_group"), by
    )
    return results.drop("ss_between", "ss_within")


def run_tier_anova_by_year(games: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of score across popularity tiers for each release year."""
    scored = games.filter(col("year").isNotNull() & is_finite(col("wilson_score")))
    return run_tier_anova(scored, ["year"])


def run_tier_anova(games: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run a one-way ANOVA of score across popularity tiers."""
    return inference.one_way_anova(games, col("wilson_score"), tier_no(), by)


def run_pairwise_rank_tests(games: DataFrame) -> DataFrame:
    """Run pairwise Mann-Whitney U tests between price groups and between tiers, without assuming normal scores."""
    return pairwise_mann_whitney(
        explode_scores_by_facet(games, "price_group", "tier"), ["facet"]
    )


def price_correlation(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Pearson correlation between price and score."""
    return inference.pearson_test(games, col("price"), col("wilson_score"), by)


def popularity_correlation(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the correlation between owner count and score.

    Uses Pearson on a log scale and Spearman, because owner counts span many orders of magnitude.
    """
    score = col("wilson_score")
    tests = {
        "pearson_log": inference.pearson_test(games, log10(known_owners()), score, by),
        "spearman": inference.spearman_test(games, known_owners(), score, by),
    }
    results = (
        test.select(
            *by,
            lit(name).alias("test_name"),
            "n",
            col("r").alias("coefficient"),
            "p_value",
        )
        for name, test in tests.items()
    )
    return reduce(DataFrame.unionByName, results)


def trend_lines(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit trend lines of score on price (overall and per price group) and on log owner count.

    Without ``by``, both overall lines are always returned. With ``by``, lines with no data points are omitted.
    """
    line_labels = {
        "price": lit("all"),
        "price_by_group": col("price_group"),
        "log_owners": lit("all"),
    }
    x, score = col("x"), col("wilson_score")
    points = explode_facets(games, line_labels.items()).select(
        *by,
        col("facet").alias("line_name"),
        "label",
        when(col("facet") == "log_owners", log10(known_owners()))
        .otherwise(col("price"))
        .alias("x"),
        score,
    )
    keys = ["line_name", "label"]
    required_groups = [("price", "all"), ("log_owners", "all")]
    points = points.filter(is_finite(x) & is_finite(score))
    return inference.fit_trend_line(
        points if by else with_empty_groups(points, keys, required_groups),
        x,
        score,
        [*by, *keys],
    )


def compute_mean_intervals(
    games: DataFrame,
    confidence_pcts: Sequence[int] = CONFIDENCE_LEVELS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean score with t confidence intervals for each price group and for free and paid games."""
    scores = explode_scores_by_facet(games, "price_group", "is_free", by=by)
    return inference.mean_confidence_intervals(
        scores, col("value"), [*by, *BY_FACET], confidence_pcts
    )


def compute_bootstrap_intervals(games: DataFrame) -> DataFrame:
    """Compute the mean score with a 95% bootstrap confidence interval for each price group and tier."""
    return bootstrap_means(
        explode_scores_by_facet(games, "price_group", "tier"), BY_FACET, "row_no"
    )


def summary(games: DataFrame, min_group_size: int = MIN_GROUP_SIZE) -> DataFrame:
    """Summarize the four main tests, each with its effect size and a one-sentence interpretation."""
    return summarize_with_effect_labels(games, min_group_size).drop("effect")


def summarize_with_effect_labels(
    games: DataFrame, min_group_size: int = MIN_GROUP_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``summary`` for each group, with the conventional effect size label in ``effect``."""
    welch = compare_paid_and_free(games, by, min_group_size).withColumn(
        "n", col("n_free") + col("n_paid")
    )
    welch_message = when(col("t_stat") > 0, "Paid games score higher").otherwise(
        "Free games score higher"
    )
    pearson = price_correlation(games, by).withColumnRenamed("strength", "effect")
    pearson_message = format_string(
        "Price and score are related: %s, %s", "direction", lower("effect")
    )

    # Keep games with a missing label or score so that groups containing only such games still get test results.
    labels = facet_labels("price_group", "tier")
    scores = games.select(*by, "wilson_score", *alias_columns(labels)).unpivot(
        [*by, "wilson_score"], list(labels), *BY_FACET
    )
    if not by:
        scores = with_empty_groups(scores, ["facet"], [(facet,) for facet in labels])
    anovas = inference.one_way_anova(
        scores, col("wilson_score"), col("label"), [*by, "facet"]
    )
    anova_name = when(col("facet") == "tier", "anova_popularity").otherwise(
        "anova_price"
    )
    anova_message = format_string(
        "Scores differ by %s; the effect is %s", "facet", lower("effect")
    )
    summaries = [
        welch.select(
            *by,
            *_build_summary_columns(lit("welch"), "t_stat", "cohens_d", welch_message),
        ),
        pearson.select(
            *by,
            *_build_summary_columns(lit("pearson"), "r", "r_squared", pearson_message),
        ),
        anovas.select(
            *by,
            *_build_summary_columns(anova_name, "f_stat", "eta_squared", anova_message),
        ),
    ]
    return reduce(DataFrame.unionByName, summaries)


def _build_summary_columns(
    test_name: Column,
    statistic_col: str,
    effect_size_col: str,
    significant_message: Column,
) -> list[Column | str]:
    is_significant = col("p_value") < SIGNIFICANCE
    fallback_message = when(
        col(statistic_col) == 0, "Too few games, or too alike, to tell"
    ).otherwise("Within chance")
    return [
        test_name.alias("test_name"),
        "n",
        col(statistic_col).alias("statistic"),
        "p_value",
        col(effect_size_col).alias("effect_size"),
        "effect",
        is_significant.alias("significant"),
        when(is_significant, significant_message)
        .otherwise(fallback_message)
        .alias("interpretation"),
    ]
