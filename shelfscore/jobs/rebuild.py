"""End-to-end pipeline from landed JSON to an audited release."""

from pyspark.sql import SparkSession

from shelfscore import schemas
from shelfscore.jobs.collection import collect
from shelfscore.jobs.curation import clean
from shelfscore.jobs.results import JobResult
from shelfscore.jobs.validation import audit
from shelfscore.operators.reshape import literal_table
from shelfscore.plans.curation import to_release_schema
from shelfscore.plans.repair import repair_types
from shelfscore.sources import files
from shelfscore.sources.files import join_path
from shelfscore.sources.tables import read_release, store_csv, write_parquet


def rebuild(
    spark: SparkSession,
    pages: str,
    responses: str,
    output: str,
    docs: str | None = None,
) -> JobResult:
    """Collect, clean, repair and audit, writing ``raw_games``, ``release`` and ``audit_report`` to ``output``.

    Each stage writes a completion marker, so a rerun on the same input files resumes where the last run
    stopped. Intermediate tables are staged as Parquet in ``draft``; only the complete, repaired table is
    published as ``release``. It is read back once, so the audit and the result reflect what was written.
    """
    draft_dir = join_path(output, "draft")
    raw_path = join_path(draft_dir, "raw_games")
    copy_path = join_path(draft_dir, "release_as_written")

    def publish() -> JobResult:
        repaired = repair_types(
            to_release_schema(read_release(spark, join_path(draft_dir, "games")))
        )
        return JobResult(
            {
                "release": write_parquet(
                    store_csv(repaired, join_path(output, "release")), copy_path
                )
            }
        )

    stages = {
        "collect": lambda: collect(
            spark, pages, responses, output, parquet_copy=raw_path
        ),
        "curate": lambda: clean(spark, raw_path, draft_dir),
        "repair": publish,
        "audit": lambda: audit(spark, copy_path, output, docs),
    }
    marker_dir = _prepare_marker_dir(
        spark, output, files.compute_input_signature(spark, pages, responses, docs)
    )
    progress = dict.fromkeys(stages, "finished earlier")
    for name, stage in stages.items():
        if files.exists(spark, join_path(marker_dir, name)):
            continue
        if failure := stage().failure:
            empty_release = literal_table(spark, [], schemas.RELEASE_CORE)
            return JobResult(
                {"release": empty_release}, failure=f"Stage {name} failed. {failure}"
            )
        files.touch(spark, join_path(marker_dir, name))
        progress[name] = "ran"
    return JobResult({"release": read_release(spark, copy_path)}, {"stages": progress})


def _prepare_marker_dir(spark: SparkSession, output: str, signature: str) -> str:
    """Return the directory of stage completion markers, resetting it if the inputs changed since the last run."""
    marker_dir = join_path(output, "_finished")
    if not files.exists(spark, join_path(marker_dir, signature)):
        with files.replacing(spark, marker_dir) as new_dir:
            files.touch(spark, join_path(new_dir, signature))
    return marker_dir
