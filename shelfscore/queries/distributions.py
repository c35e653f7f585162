"""Distribution queries for the numeric columns of the published release."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.plans import distributions
from shelfscore.sources.catalog import release


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return distributions.describe_variables(release(spark, data_dir))


def describe_free_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of free and paid game scores to accompany the t-test."""
    return distributions.describe_free_and_paid(release(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin price histogram for games under $60."""
    return distributions.compute_price_histogram(release(spark, data_dir))


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of the rating ratio and the Wilson score."""
    return distributions.compute_histograms(
        release(spark, data_dir), distributions.SCORE_COLUMNS, bins=50
    )


def variable_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of rating ratio, price and score for a visual normality check."""
    return distributions.compute_histograms(release(spark, data_dir))


def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score box plot statistics by price group, free vs. paid and popularity tier."""
    return distributions.compute_score_box_stats(release(spark, data_dir))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score density curves for free and paid games."""
    return distributions.estimate_score_density(release(spark, data_dir))


def variable_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for rating ratio, price and score."""
    return distributions.estimate_variable_density(release(spark, data_dir))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for rating ratio, price and score."""
    return distributions.compute_qq_points(release(spark, data_dir))


def score_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the difference between the Wilson score and the rating ratio, overall and by rating count bucket."""
    return distributions.compute_score_divergence(release(spark, data_dir))


def moment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and kurtosis of the main variables."""
    return distributions.compute_moments(release(spark, data_dir))


def normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the main variables for normality using all rows."""
    return distributions.run_normality_tests(release(spark, data_dir))


def shapiro_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on a reproducible 3,000-row sample of each main variable."""
    return distributions.run_shapiro_tests(release(spark, data_dir))


def approx_genre_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of score, price and rating count per genre in a single scan."""
    return distributions.estimate_genre_quartiles(release(spark, data_dir))
