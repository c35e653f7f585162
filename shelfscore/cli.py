"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shelfscore.jobs import (
    analysis,
    collection,
    curation,
    exports,
    maintenance,
    panels,
    rebuild,
    validation,
)
from shelfscore.jobs.results import JobResult
from shelfscore.plans.selection import Selection
from shelfscore.queries.registry import get_all_queries
from shelfscore.session import build_session
from shelfscore.sources.files import MissingInputError, join_path
from shelfscore.sources.tables import store_csv
from shelfscore.streaming import jobs as streams
from shelfscore.streaming.runner import IngestionOptions


def answer_query(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> JobResult:
    """Run a named query against a directory of ``NAME.parquet`` tables and write the result as CSV."""
    result_df = store_csv(
        get_all_queries()[name](spark, data_dir), join_path(output, name)
    )
    return JobResult({name: result_df}, {"rows": result_df.count()})


JOBS: dict[str, Callable[..., JobResult]] = {
    "query": answer_query,
    "ingest-pages": collection.ingest_pages,
    "extract-details": collection.extract_details,
    "collect": collection.collect,
    "diagnose": curation.diagnose,
    "reconcile": curation.reconcile,
    "drift": curation.measure_drift,
    "curate": curation.curate,
    "curate-strictly": curation.curate_strictly,
    "encode-genres": curation.encode_genres,
    "review-quality": curation.review_quality,
    "repair": maintenance.repair,
    "refresh-ratings": maintenance.refresh_ratings,
    "validate": validation.validate,
    "audit": validation.audit,
    "enforce-code-book": validation.enforce_code_book,
    "rebuild": rebuild.rebuild,
    "dashboard": analysis.refresh_dashboard,
    "exploration-page": panels.exploration_page,
    "statistics-page": panels.statistics_page,
    "scatter-plots": panels.feed_scatter_plots,
    "developer-choices": panels.list_developers,
    "explore": analysis.explore,
    "charts": analysis.feed_charts,
    "statistics": analysis.run_statistics,
    "assumptions": analysis.check_assumptions,
    "predict": analysis.predict,
    "price-history": analysis.trace_prices,
    "export-release": exports.export_release,
    "export-selection": exports.export_selection,
    "export-searches": exports.export_searches,
    "scan-exports": exports.scan_exports,
    "verify-exports": exports.verify_exports,
    "stream-listings": streams.track_listings,
    "stream-enrichment": streams.enrich_listings,
    "stream-genre-scores": streams.score_genres,
    "stream-ratings": streams.track_ratings,
    "stream-quality": streams.monitor_quality,
}

# Job parameter types that are built from multiple CLI options.
OPTION_GROUPS = {
    Selection: {
        "years": {"type": int, "nargs": "+", "help": "release years to keep"},
        "price_min": {"type": float, "help": "lowest price in dollars"},
        "price_max": {"type": float, "help": "highest price in dollars"},
        "genres": {"nargs": "+", "help": "keep games with any of these genres"},
        "chart_year": {
            "type": int,
            "help": "narrow to one year, as a click on the year chart does",
        },
        "name_pattern": {
            "help": "a regular expression that the name must contain, in any case"
        },
        "developer": {"help": "the exact name of the developer"},
    },
    IngestionOptions: {
        "files_per_batch": {
            "type": int,
            "default": IngestionOptions.files_per_batch,
            "help": "most files in a micro-batch",
        },
        "follow_seconds": {
            "type": int,
            "help": "keep running, and look for new files this often",
        },
        "file_format": {
            "choices": ["parquet", "json"],
            "help": "needed if the landing folder is still empty",
        },
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its report as JSON. Return exit code 1 if the job fails or its inputs are invalid."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options["job"]]
    job_kwargs = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_job_parameters(job)
    }
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = job(spark, **job_kwargs)
    except (MissingInputError, AnalysisException, ValueError) as exc:
        result = JobResult({}, failure=str(exc).splitlines()[0])
    report = {
        "facts": result.facts,
        "warnings": list(result.warnings),
        "failure": result.failure,
    }
    json.dump(report, sys.stdout, indent=2, default=str)
    print()
    return 1 if result.failure else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfscore", description="Jobs on a game store's catalogue."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            for option, settings in _get_cli_options(parameter).items():
                job_parser.add_argument("--" + option.replace("_", "-"), **settings)
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:34}{inspect.getdoc(query)}" for name, query in get_all_queries().items()
    )
    return parser


def _get_job_parameters(job: Callable[..., JobResult]) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _get_cli_options(parameter: inspect.Parameter) -> dict[str, dict]:
    if parameter.annotation in OPTION_GROUPS:
        return OPTION_GROUPS[parameter.annotation]
    if parameter.name == "name":
        return {
            "name": {
                "choices": list(get_all_queries()),
                "required": True,
                "metavar": "QUERY",
            }
        }
    if parameter.annotation is int:
        return {
            parameter.name: {
                "type": int,
                "default": parameter.default,
                "help": f"default: {parameter.default}",
            }
        }
    return {
        parameter.name: {
            "metavar": "LOCATION",
            "required": parameter.default is parameter.empty,
        }
    }


def _resolve_argument(
    parameter: inspect.Parameter, options: dict[str, object]
) -> object:
    if parameter.annotation in OPTION_GROUPS:
        return parameter.annotation(
            **{name: options[name] for name in OPTION_GROUPS[parameter.annotation]}
        )
    return options[parameter.name]
