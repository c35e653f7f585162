"""Jobs that export user-facing CSV files and load them back."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from shelfscore import schemas
from shelfscore.jobs.results import JobResult
from shelfscore.operators.reshape import literal_table
from shelfscore.plans import dashboard, exports
from shelfscore.plans.selection import (
    SELECT_ALL,
    Selection,
    is_search_filter,
    selections,
)
from shelfscore.sources import csv_folders, csv_text
from shelfscore.sources.csv_files import write_csv
from shelfscore.sources.files import (
    MissingInputError,
    join_path,
    resolve_table_location,
)
from shelfscore.sources.tables import (
    read_release,
    read_table,
    store_csv,
    write_parquet,
    detect_format,
)

# Patterns must be literals in the query plan to be compiled only once, so searches are batched per scan.
SEARCHES_PER_SCAN = 256


def export_release(spark: SparkSession, release: str, output: str) -> JobResult:
    """Export every column of a release to ``release_csv``. Values round-trip without loss."""
    return JobResult(
        {
            "release_csv": store_csv(
                read_release(spark, release), join_path(output, "release_csv")
            )
        }
    )


def export_selection(
    spark: SparkSession, release: str, output: str, selection: Selection = SELECT_ALL
) -> JobResult:
    """Write the dashboard's detail table for one selection to ``selected_games``, sorted by descending score."""
    details = dashboard.build_detail_table(read_release(spark, release), selection)
    write_csv(details.drop("row_no", "rank_no"), join_path(output, "selected_games"))
    return JobResult({"selected_games": details})


def export_searches(
    spark: SparkSession, release: str, filters: str, output: str
) -> JobResult:
    """Write the hits of every saved search to ``hits/filter_id=N``. An invalid pattern only costs its own search."""
    games = read_release(spark, release)
    saved = read_table(spark, filters, schemas.SAVED_FILTERS)
    batch_hits, searched_ids, warnings = [], [], []
    for batch in map(
        selections,
        batched(saved.filter(is_search_filter()).toLocalIterator(), SEARCHES_PER_SCAN),
    ):
        errors = {
            key: error
            for key, selection in batch.items()
            if (error := selection.pattern_error(spark))
        }
        valid_searches = {
            key: selection for key, selection in batch.items() if key not in errors
        }
        batch_hits.append(dashboard.search(games, valid_searches))
        searched_ids += valid_searches
        warnings += [
            f"Filter {key} has an invalid name pattern: {error}."
            for key, error in errors.items()
        ]
    hits = reduce(DataFrame.union, batch_hits or [dashboard.search(games, {})])
    ids_without_hits = set(searched_ids) - {
        row.filter_id for row in hits.select("filter_id").distinct().collect()
    }
    write_csv(
        hits,
        join_path(output, "hits"),
        partition_by="filter_id",
        empty_parts=ids_without_hits,
    )
    return JobResult({"hits": hits}, {"searches": sorted(searched_ids)}, warnings)


def scan_exports(spark: SparkSession, source: str, output: str) -> JobResult:
    """Load a directory of CSV files, or a table of their contents, into one typed ``records`` table."""
    _, read_records, failure = _open_exports(spark, source)
    records = exports.read_typed_records(read_records)
    if failure:
        return JobResult({"records": records}, failure=failure)
    return JobResult({"records": write_parquet(records, join_path(output, "records"))})


def verify_exports(spark: SparkSession, source: str, output: str) -> JobResult:
    """Write a ``manifest`` with the checksum, size and header validation result of each exported file."""
    summaries, _, failure = _open_exports(spark, source)
    manifest = exports.verify_files(summaries)
    if failure:
        return JobResult({"manifest": manifest}, failure=failure)
    return JobResult({"manifest": store_csv(manifest, join_path(output, "manifest"))})


def _open_exports(
    spark: SparkSession, source: str
) -> tuple[DataFrame, Callable[[Sequence[str]], DataFrame], str | None]:
    """Return file summaries, a record reader and an optional error. A missing source gives no rows and an error."""
    try:
        location = resolve_table_location(spark, source)
    except MissingInputError as error:
        contents, failure = literal_table(spark, [], schemas.EXPORT_FILES), str(error)
    else:
        if detect_format(spark, location) == "csv":
            return (
                csv_folders.summarize_files(spark, location),
                partial(csv_folders.records, spark, location),
                None,
            )
        contents, failure = read_table(spark, location, schemas.EXPORT_FILES), None
    return csv_text.summaries(contents), partial(csv_text.records, contents), failure
