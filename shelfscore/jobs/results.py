"""The job result type and helpers for writing reports."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfscore.sources.files import join_path
from shelfscore.sources.tables import store_csv

log = logging.getLogger("shelfscore")


@dataclass(frozen=True)
class JobResult:
    """A job's output ``tables`` and summary metrics (``facts``). ``failure`` holds the error message if it failed."""

    tables: Mapping[str, DataFrame]
    facts: Mapping[str, object] = field(default_factory=dict)
    warnings: Sequence[str] = ()
    failure: str | None = None

    def __post_init__(self) -> None:
        for name, value in self.facts.items():
            log.info("%s: %s", name, value)
        for warning in self.warnings:
            log.warning(warning)
        if self.failure:
            log.error(self.failure)


def deliver(
    spark: SparkSession, output: str, **reports: DataFrame | Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Compute each report, write it as CSV to ``output/<name>``, and return the written tables by name.

    Reports are submitted concurrently so that executors do not sit idle during a report's small final stages.
    Pass a callable for any report that triggers Spark jobs while its plan is being built.
    """

    def write_report(name: str) -> DataFrame:
        report = reports[name]
        return store_csv(
            report if isinstance(report, DataFrame) else report(),
            join_path(output, name),
        )

    return dict(
        zip(
            reports,
            run_concurrently(spark, *(partial(write_report, name) for name in reports)),
        )
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in threads to submit their Spark jobs concurrently, and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
