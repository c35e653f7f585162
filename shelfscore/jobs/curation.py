"""Jobs that profile the raw table and curate it into a release."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from shelfscore import schemas
from shelfscore.functions.games import flag_columns
from shelfscore.jobs.results import JobResult, deliver
from shelfscore.operators.profiling import missing_counts
from shelfscore.operators.rules import run_checks
from shelfscore.plans import curation, diagnosis, drift, reconciliation, validation
from shelfscore.plans.selection import SELECT_ALL, Selection
from shelfscore.sources.files import MissingInputError, join_path
from shelfscore.sources.tables import read_release, read_table, store_csv, write_parquet

PREVIEW_ROWS = 3


def diagnose(spark: SparkSession, raw: str, output: str) -> JobResult:
    """Write metrics and detail reports for the known data quality issues in the raw table."""
    raw_games = read_table(spark, raw, schemas.RAW_GAMES)
    tables = deliver(
        spark,
        output,
        diagnosis=lambda: diagnosis.diagnose(raw_games),
        playtime_by_year=lambda: diagnosis.summarize_playtime_by_year(raw_games),
        owner_ranges=lambda: diagnosis.summarize_owner_ranges(raw_games),
        small_samples=lambda: diagnosis.find_small_sample_games(raw_games),
    )
    return JobResult(tables)


def reconcile(spark: SparkSession, raw: str, output: str) -> JobResult:
    """Write mismatches between the two services to ``findings``, with both values, and count them per field."""
    raw_games = read_table(spark, raw, schemas.RAW_GAMES)
    findings = write_parquet(
        reconciliation.findings(raw_games), join_path(output, "findings")
    )
    tables = deliver(
        spark, output, finding_counts=reconciliation.finding_counts(findings)
    )
    counts = {
        f"{field}: {finding}": count
        for field, finding, count in sorted(tables["finding_counts"].collect())
    }
    return JobResult({"findings": findings, **tables}, {"rows": counts})


def measure_drift(
    spark: SparkSession, raw: str, release: str, output: str
) -> JobResult:
    """Report drift between the newly curated raw table and the release, including added and dropped flag columns."""
    curated = curation.curate(read_table(spark, raw, schemas.RAW_GAMES))
    baseline = read_release(spark, release)
    tables = deliver(
        spark, output, drift=drift.compute_release_drift(curated, baseline)
    )
    return JobResult(tables, drift.diff_flag_columns(tables["drift"], baseline))


def curate(spark: SparkSession, raw: str, output: str) -> JobResult:
    """Clean the raw table into a CSV ``release``, with its ``checks`` and a ``quarantine`` of corrupt rows.

    ``games`` holds the same data in Parquet, with the raw table's ``row_no`` instead of the flag columns.
    """
    cleaned = clean(spark, raw, output)
    release = store_csv(
        curation.to_release_schema(cleaned.tables["games"]),
        join_path(output, "release"),
    )
    flag_summaries = dict.fromkeys(
        map(schemas.stored_name, flag_columns(release)), "int, 0 null"
    )
    facts = {**cleaned.facts, "columns": cleaned.facts["columns"] | flag_summaries}
    return JobResult({**cleaned.tables, "release": release}, facts)


def clean(spark: SparkSession, raw: str, output: str) -> JobResult:
    """Run the genre-independent steps of ``curate``, writing ``games``, ``quarantine`` and ``checks``."""
    raw_games = read_table(spark, raw, schemas.RAW_GAMES)
    games = write_parquet(curation.curate(raw_games), join_path(output, "games"))
    tables = deliver(
        spark,
        output,
        quarantine=lambda: curation.quarantined(raw_games),
        checks=lambda: run_checks(games, validation.build_core_checks(games)),
        columns=lambda: missing_counts(games.drop("row_no")),
    )
    column_stats = tables["columns"].collect()
    facts = {
        "rows": column_stats[0].rows,
        "columns": {
            stats.column_name: f"{stats.kind}, {stats.missing} null"
            for stats in column_stats
        },
        "checks": {
            check.check_name: check.status for check in tables["checks"].collect()
        },
    }
    return JobResult({"games": games, **tables}, facts)


def curate_strictly(spark: SparkSession, raw: str, output: str) -> JobResult:
    """Curate the raw table only if no row has an invalid price or rating share; otherwise write nothing."""
    check_results = curation.gate(read_table(spark, raw, schemas.RAW_GAMES))
    quality_gate = spark.createDataFrame(check_results.toArrow())
    failed = [
        f"{row.check_name} ({row.violations} rows)"
        for row in quality_gate.collect()
        if not row.passed
    ]
    if failed:
        return JobResult(
            {"gate": quality_gate},
            failure=f"Nothing was published. Broken assertions: {', '.join(failed)}.",
        )
    curated = curate(spark, raw, output)
    return JobResult({"gate": quality_gate, **curated.tables}, curated.facts)


def encode_genres(spark: SparkSession, raw: str, output: str) -> JobResult:
    """Write each raw game's encoded genres to ``genre_flags`` and count the games without a genre.

    ``flag_arrays`` is the same table without the per-genre columns, so its schema does not depend on the data.
    """
    raw_games = read_table(spark, raw, schemas.RAW_GAMES)
    location = join_path(output, "genre_flags")
    encoded = write_parquet(curation.encode_genres(raw_games), location)
    fixed_schema = {
        name: data_type
        for name, data_type in encoded.dtypes
        if not name.startswith(schemas.FLAG_PREFIX)
    }
    flag_arrays = spark.read.schema(schemas.to_ddl(fixed_schema)).parquet(location)
    facts = {"games_without_genre": flag_arrays.filter(col("no_genre")).count()}
    return JobResult({"genre_flags": encoded, "flag_arrays": flag_arrays}, facts)


def review_quality(
    spark: SparkSession,
    raw: str,
    release: str,
    output: str,
    selection: Selection = SELECT_ALL,
) -> JobResult:
    """Compare the raw table with a release's selected games. If the raw table is missing, skip only its metrics."""
    games = selection.apply(read_release(spark, release))
    try:
        raw_games, warnings = read_table(spark, raw, schemas.RAW_GAMES), []
    except MissingInputError as error:
        raw_games, warnings = None, [f"{error} Only the release is described."]
    preview = (
        {}
        if raw_games is None
        else {"raw_preview": raw_games.orderBy("row_no").limit(PREVIEW_ROWS)}
    )
    tables = deliver(
        spark,
        output,
        quality_overview=lambda: diagnosis.quality_overview(raw_games, games),
        price_boxes=lambda: diagnosis.price_boxes(raw_games, games),
        **preview,
    )
    facts = {"column_count": len(games.drop("row_no").columns)}
    if preview:
        facts["first_raw_rows"] = [
            row.asDict() for row in tables["raw_preview"].collect()
        ]
    return JobResult(tables, facts, warnings)
