"""Queries for profiling and cleaning the raw table."""

from pyspark.sql import DataFrame, SparkSession

from shelfscore.jobs import curation as jobs
from shelfscore.jobs.maintenance import repair
from shelfscore.plans import aliases, curation, diagnosis, exploration
from shelfscore.session import create_work_dir
from shelfscore.sources.catalog import location, table
from shelfscore.sources.csv_files import write_csv
from shelfscore.sources.files import join_path
from shelfscore.sources.tables import read_release


def diagnose_raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for the raw table's five known data quality issues."""
    return diagnosis.diagnose(table(spark, data_dir, "raw_games"))


def playtime_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize playtime and player counts by release year, flagging years where zeros mean untracked data."""
    return diagnosis.summarize_playtime_by_year(table(spark, data_dir, "raw_games"))


def parse_owner_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each owner range string into numeric bounds and count the games in that range."""
    return diagnosis.summarize_owner_ranges(table(spark, data_dir, "raw_games"))


def small_sample_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw games with fewer than ten ratings."""
    return diagnosis.find_small_sample_games(table(spark, data_dir, "raw_games"))


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reconciliation job and return each raw game's field-level mismatches between the two services."""
    findings = jobs.reconcile(
        spark, location(data_dir, "raw_games"), create_work_dir(spark)
    ).tables["findings"]
    return findings.drop("stats_value", "store_value")


def release_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in prices, ratings, scores and genres between newly cleaned games and the current release."""
    input_paths = location(data_dir, "raw_games"), location(data_dir, "published_games")
    return jobs.measure_drift(spark, *input_paths, create_work_dir(spark)).tables[
        "drift"
    ]


def curate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the core columns of the curated games."""
    return jobs.curate(
        spark, location(data_dir, "raw_games"), create_work_dir(spark)
    ).tables["games"]


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each filter of the cleaning job."""
    return curation.build_curation_funnel(table(spark, data_dir, "raw_games"))


def curation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job in strict mode and return the results of the checks that gate publishing."""
    return jobs.curate_strictly(
        spark, location(data_dir, "raw_games"), create_work_dir(spark)
    ).tables["gate"]


def rating_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw game's positive rating ratio and the Wilson bound that adjusts it for small samples."""
    return curation.compute_rating_scores(table(spark, data_dir, "raw_games"))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genre labels in the raw table."""
    return curation.build_genre_vocabulary(table(spark, data_dir, "raw_games"))


def genre_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each raw game's genres using the vocabulary of the whole table."""
    return jobs.encode_genres(
        spark, location(data_dir, "raw_games"), create_work_dir(spark)
    ).tables["flag_arrays"]


def top_developers_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 developers by cleaning, scoring and ranking in one pass over the raw table."""
    games = curation.curate(table(spark, data_dir, "raw_games"))
    return exploration.rank_developers(
        games, 15, ["games", "total_ratings", "weighted_wilson", "avg_price"]
    )


def resolve_developer_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each developer's name variants across the two services to one canonical name."""
    return aliases.resolve_developers(table(spark, data_dir, "raw_games"))


def repair_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repair job on a CSV working copy of the legacy release and return the rewritten table."""
    working_copy = join_path(create_work_dir(spark), "legacy_games")
    write_csv(
        read_release(spark, location(data_dir, "legacy_games"), keep_stored_types=True),
        working_copy,
    )
    return repair(spark, working_copy).tables["release"]
