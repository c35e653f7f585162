"""Hypothesis tests and models of the factors associated with score, across all published games."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.jobs import analysis
from shelfscore.plans import hypotheses, models
from shelfscore.session import create_work_dir
from shelfscore.sources.catalog import location, release


def statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job and return the summary of its four tests."""
    return analysis.run_statistics(
        spark, location(data_dir, "published_games"), create_work_dir(spark)
    ).tables["tests"]


def anova_popularity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ANOVA table of score across popularity tiers for each release year."""
    return hypotheses.run_tier_anova_by_year(release(spark, data_dir))


def pairwise_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Holm-adjusted pairwise Mann-Whitney tests of score between price groups and between tiers."""
    return hypotheses.run_pairwise_rank_tests(release(spark, data_dir))


def popularity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-scale and rank correlations between owner count and score."""
    return hypotheses.popularity_correlation(release(spark, data_dir))


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regression lines of score on price and on owner count for the scatter plots."""
    return hypotheses.trend_lines(release(spark, data_dir))


def mean_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean scores with 90%, 95% and 99% t confidence intervals, by price group and free vs. paid."""
    return hypotheses.compute_mean_intervals(release(spark, data_dir))


def bootstrap_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean scores with 95% bootstrap confidence intervals, by price group and by popularity tier."""
    return hypotheses.compute_bootstrap_intervals(release(spark, data_dir))


def genre_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre flag's variance inflation factor (VIF) to measure multicollinearity."""
    return models.genre_vif(release(spark, data_dir))


def price_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress score on price, controlling for release year and genres."""
    return models.fit_price_regression(release(spark, data_dir))


def predict_wilson_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's actual score and its out-of-sample prediction."""
    result = analysis.predict(
        spark, location(data_dir, "published_games"), create_work_dir(spark)
    )
    return result.tables["predictions"].drop("baseline")
