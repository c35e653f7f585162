"""Queries comparing all published games by genre, price group, popularity tier and developer."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.jobs.analysis import explore
from shelfscore.plans import exploration
from shelfscore.session import create_work_dir
from shelfscore.sources.catalog import location, release


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return price and score aggregates for each group of games."""
    return explore(
        spark, location(data_dir, "published_games"), create_work_dir(spark)
    ).tables["facets"]


def popularity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each game a popularity tier based on its estimated owner count."""
    return exploration.assign_popularity_tiers(release(spark, data_dir))


def price_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scores and prices by price group."""
    return exploration.summarize_price_groups(release(spark, data_dir))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most common genres."""
    return exploration.genre_counts(release(spark, data_dir))


def genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by score, weighted by rating count."""
    return exploration.rank_genres(release(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games in which each pair of genres co-occurs."""
    return exploration.genre_cooccurrence(release(spark, data_dir))


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute release count, market share, average price and score by genre and year."""
    return exploration.compute_genre_trends(release(spark, data_dir))


def developer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 top-rated developers with at least three games."""
    return exploration.rank_developers(release(spark, data_dir))
