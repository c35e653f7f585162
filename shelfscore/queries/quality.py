"""Data quality queries for the published release."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfscore.jobs import validation as jobs
from shelfscore.jobs.curation import review_quality
from shelfscore.operators import profiling
from shelfscore.plans import audit, codebook, diagnosis, validation
from shelfscore.plans.selection import apply_saved_filters
from shelfscore.session import create_work_dir
from shelfscore.sources.catalog import location, release, table
from shelfscore.sources.tables import read_release


def validate_published_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return the results of its ten checks."""
    games_path = location(data_dir, "published_games")
    docs_path = location(data_dir, "column_docs")
    return jobs.validate(spark, games_path, create_work_dir(spark), docs_path).tables[
        "checklist"
    ]


def release_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the release's columns are in the published order and that every game has an ID and a name."""
    return validation.run_integrity_checks(release(spark, data_dir)).drop("details")


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit job and return its findings."""
    games_path = location(data_dir, "published_games")
    docs_path = location(data_dir, "column_docs")
    report = jobs.audit(spark, games_path, create_work_dir(spark), docs_path).tables[
        "audit_report"
    ]
    return report.select(
        "category", "detail", "documented", "violations", "sample_json"
    )


def violation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first violating rows for each failed consistency rule."""
    return audit.violation_samples(release(spark, data_dir))


def codebook_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the release against the codebook constraints and return the quarantined rows."""
    result = jobs.enforce_code_book(
        spark, location(data_dir, "published_games"), create_work_dir(spark)
    )
    return result.tables["quarantined"].select("row_no", "appid", "failed")


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the release's data dictionary, comparing each documented type with the stored type."""
    games = read_release(
        spark, location(data_dir, "published_games"), keep_stored_types=True
    )
    return codebook.build_data_dictionary(
        games.drop("row_no"), table(spark, data_dir, "column_docs")
    )


def data_quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality review: missing raw values, prices before and after cleaning, and summary metrics."""
    input_paths = location(data_dir, "raw_games"), location(data_dir, "published_games")
    return review_quality(spark, *input_paths, create_work_dir(spark)).tables[
        "quality_overview"
    ]


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics before and after cleaning."""
    return diagnosis.price_boxes(
        table(spark, data_dir, "raw_games"), release(spark, data_dir)
    )


def quality_checks_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard's data quality checks on the games that match each saved filter."""
    filters = table(spark, data_dir, "saved_filters")
    return validation.run_slice_checks(
        apply_saved_filters(release(spark, data_dir), filters), ["filter_id"]
    )


def redundancy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that redundant columns were dropped and stored derived columns are consistent with their sources."""
    return validation.redundancy(release(spark, data_dir))


def genre_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games whose genre flags do not match their genre list."""
    return validation.find_flag_mismatches(release(spark, data_dir))


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with missing values, along with the cause and handling strategy for each."""
    return validation.missingness(release(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each release column: data type, non-null count, null rate and exact distinct count."""
    return validation.profile_release_columns(release(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for each raw column without shuffling column values."""
    return profiling.approximate_profile(table(spark, data_dir, "raw_games"))


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fingerprints of the raw and published tables, stable across copies or reruns with the same rows."""
    tables = {
        "raw_games": table(spark, data_dir, "raw_games"),
        "published_games": release(spark, data_dir),
    }
    fingerprints = (
        profiling.fingerprint(games.drop("row_no")).select(
            lit(name).alias("table_name"), "*"
        )
        for name, games in tables.items()
    )
    return reduce(DataFrame.unionByName, fingerprints)
