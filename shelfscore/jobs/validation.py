"""Jobs that validate a release. Failed checks are reported but do not fail the job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfscore import schemas
from shelfscore.jobs.results import JobResult, deliver, run_concurrently
from shelfscore.plans import audit as audit_plans
from shelfscore.plans import codebook, validation
from shelfscore.sources.files import join_path
from shelfscore.sources.tables import read_release, read_table, store_csv, write_parquet


def validate(
    spark: SparkSession, release: str, output: str, docs: str | None = None
) -> JobResult:
    """Run the checklist on a release, write its codebook and profile, and report an overall PASS or FAIL."""
    games = read_release(spark, release)
    as_stored = read_release(spark, release, keep_stored_types=True)
    column_docs = _load_codebook(spark, docs)
    describe_columns = partial(
        deliver,
        spark,
        output,
        profile=lambda: validation.profile_release_columns(games),
        code_book=lambda: codebook.build_data_dictionary(
            as_stored.drop("row_no"), column_docs
        ),
    )
    tables, reports = run_concurrently(
        spark, describe_columns, partial(validation.release_reports, games)
    )
    distinct_counts = {
        row.column_name: row.distinct_values for row in tables["profile"].collect()
    }
    tables |= deliver(
        spark,
        output,
        **validation.with_appid_check(reports, distinct_counts.get("appid", 0)),
    )
    checks = tables["checklist"].unionByName(tables["integrity"]).collect()
    failed_checks = [check.check_name for check in checks if check.violations]
    facts = {
        "verdict": "FAIL" if failed_checks else "PASS",
        "failed_checks": failed_checks,
        "checksum": tables["checksum"].first().fingerprint,
    }
    return JobResult(tables, facts)


def audit(
    spark: SparkSession, release: str, output: str, docs: str | None = None
) -> JobResult:
    """Write one ``audit_report`` of a release's type mismatches and inconsistent rows, with examples."""
    games = read_release(spark, release, keep_stored_types=True)
    findings = audit_plans.audit(games, _load_codebook(spark, docs))
    # Coalesce to a single file for readability. This is safe: there is at most one finding per column and rule.
    sorted_findings = findings.coalesce(1).sortWithinPartitions("category", "detail")
    return JobResult(
        {"audit_report": store_csv(sorted_findings, join_path(output, "audit_report"))}
    )


def enforce_code_book(spark: SparkSession, release: str, output: str) -> JobResult:
    """Split a release into unchanged ``accepted`` rows and ``quarantined`` rows with the constraints they violate."""
    accepted, quarantined = validation.split_by_constraints(
        read_release(spark, release)
    )
    tables = {
        "accepted": write_parquet(accepted, join_path(output, "accepted")),
        "quarantined": write_parquet(quarantined, join_path(output, "quarantined")),
    }
    return JobResult(
        tables, {f"{name}_rows": table.count() for name, table in tables.items()}
    )


def _load_codebook(spark: SparkSession, docs: str | None) -> DataFrame:
    return (
        read_table(spark, docs, schemas.COLUMN_DOCS)
        if docs
        else codebook.build_default_codebook(spark)
    )
