"""Jobs that update a stored release without rerunning data collection."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from shelfscore import schemas
from shelfscore.jobs.results import JobResult
from shelfscore.plans import readings as reading_plans
from shelfscore.plans.repair import repair_types
from shelfscore.sources import csv_folders, files
from shelfscore.sources.csv_files import read_exported_csv, read_header, write_csv
from shelfscore.sources.files import (
    MissingInputError,
    join_path,
    resolve_table_location,
)
from shelfscore.sources.tables import (
    read_release,
    read_table,
    write_parquet,
    detect_format,
)
from shelfscore.staging import staging_area


def repair(spark: SparkSession, table: str, output: str | None = None) -> JobResult:
    """Restore the column types of a CSV release and rewrite it in place, or to ``output`` if given.

    Column order is preserved, including duplicate names, and a single file becomes a directory of the
    same name. To avoid data loss, the job fails if any record has more fields than the header.
    An interrupted run leaves either the old or the new table intact.
    """
    source = resolve_table_location(spark, table)
    target = output or table
    if detect_format(spark, source) != "csv":
        raise MissingInputError(f"No CSV table is stored at {table}.")
    header = read_header(spark, source)
    names = schemas.disambiguate_column_names(header)
    n_fields = col("fields")
    with staging_area(spark) as stage:
        records = stage(csv_folders.read_table_cells(spark, source, header))
        first_long = F.min(
            when(n_fields > len(header), struct("file_name", "record_no"))
        )
        n_rows, n_short, long_row = records.agg(
            count("*"), count_if(n_fields < len(header)), first_long
        ).first()
        if long_row:
            failure = f"Nothing was changed. Record {long_row.record_no} of {long_row.file_name} has too many fields."
            return JobResult({}, failure=failure)
        write_csv(repair_types(records.select("cells.*").toDF(*names)), target)
    repaired = read_exported_csv(
        spark, target, schemas.resolve_release_schema(dict.fromkeys(names, "string"))
    )
    types = {
        schemas.stored_name(name): data_type for name, data_type in repaired.dtypes
    }
    warnings = (
        [f"{n_short} records had too few fields, and were filled up with empty ones."]
        if n_short
        else []
    )
    return JobResult(
        {"release": repaired},
        {"rows": n_rows, "column_count": len(header), "types": types},
        warnings,
    )


def refresh_ratings(
    spark: SparkSession, release: str, readings: str, output: str
) -> JobResult:
    """Merge the latest valid readings into ``refreshed`` and write invalid ones to ``invalid_readings``.

    The first run initializes the merge target from the release; later runs update it incrementally.
    Each release therefore needs its own ``output``, and reusing one from another release fails.
    """
    new_readings = read_table(spark, readings, schemas.STATS_READINGS)
    location = join_path(output, "refreshed")
    marker_dir = join_path(output, "_release")
    signature = files.compute_input_signature(spark, release)
    if set(files.entries(spark, marker_dir)) - {signature}:
        return JobResult(
            {},
            failure=f"{location} comes from another release than {release}. Choose a new output.",
        )
    files.touch(spark, join_path(marker_dir, signature))
    try:
        target = spark.read.parquet(resolve_table_location(spark, location))
    except MissingInputError:
        target = reading_plans.prepare_merge_target(read_release(spark, release))
    invalid = write_parquet(
        reading_plans.filter_invalid_readings(new_readings),
        join_path(output, "invalid_readings"),
    )
    refreshed = write_parquet(reading_plans.merge(target, new_readings), location)
    facts = {"games": dict(refreshed.groupBy("merge_action").count().collect())}
    return JobResult({"refreshed": refreshed, "invalid_readings": invalid}, facts)
