"""Check that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import time

import pandas as pd
import pytest

from shelfscore import schemas
from shelfscore.operators.reshape import literal_table
from shelfscore.queries import updates_sql
from shelfscore.streaming import jobs
from shelfscore.streaming.keyed_table import KeyedTable
from shelfscore.streaming.runner import IngestionOptions
from tests import made_up
from tests.helpers import assert_same_rows, open_tables

STREAMS = {
    "listings": (
        jobs.track_listings,
        ["stats_pages"],
        updates_sql.STREAM_FIRST_LISTINGS_SQL,
    ),
    "enrichment": (
        jobs.enrich_listings,
        ["stats_pages", "store_responses"],
        updates_sql.STREAM_ENRICH_LISTINGS_SQL,
    ),
    "genres": (
        jobs.score_genres,
        ["raw_games"],
        updates_sql.STREAM_CURATE_GENRE_SCORES_SQL,
    ),
    "ratings": (
        jobs.track_ratings,
        ["stats_readings"],
        updates_sql.STREAM_LATEST_RATINGS_SQL,
    ),
    "quality": (
        jobs.monitor_quality,
        ["stats_readings"],
        updates_sql.STREAM_QUALITY_MONITOR_SQL,
    ),
}


@pytest.mark.parametrize(
    ("job", "inputs", "statement"), list(STREAMS.values()), ids=list(STREAMS)
)
def test_matches_batch_result_after_restarts_and_late_data(
    spark, data_dirs, monkeypatch, tmp_path, job, inputs, statement
):
    rows = made_up.awkward()
    original_upsert = KeyedTable.upsert

    def write_input_files(*parts: int) -> None:
        for name in inputs:
            for part in parts:
                made_up.write_table(
                    tmp_path / name / f"{part}.parquet", name, rows[name][part::3]
                )

    def run_job() -> list:
        result = job(
            spark,
            *(str(tmp_path / name) for name in [*inputs, "out"]),
            IngestionOptions(files_per_batch=1),
        )
        (output_df,) = result.tables.values()
        return output_df.collect()

    def fail_before_commit(table, changes, batch_id):
        original_upsert(table, changes, batch_id)
        raise RuntimeError("made to stop")

    write_input_files(0)
    run_job()
    write_input_files(1, 2)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to stop"):
        patch.setattr(KeyedTable, "upsert", fail_before_commit)
        run_job()
    expected = open_tables(data_dirs["awkward"]).sql(statement).fetchall()
    assert expected and not spark.streams.active
    assert_same_rows(run_job(), expected)
    assert_same_rows(run_job(), expected)


def test_listing_stays_pending_until_store_response_arrives(spark, tmp_path):
    def run_enrichment() -> list:
        result = jobs.enrich_listings(
            spark, *(str(tmp_path / name) for name in ("pages", "responses", "out"))
        )
        return (
            result.tables["enriched_listings"].select("status", "developer").collect()
        )

    (tmp_path / "pages").mkdir()
    (tmp_path / "responses").mkdir()
    assert run_enrichment() == []
    made_up.write_table(
        tmp_path / "pages/0.parquet", "stats_pages", made_up.uniform()["stats_pages"]
    )
    assert run_enrichment() == [("pending", "Moth Works")]
    made_up.write_table(
        tmp_path / "responses/0.parquet",
        "store_responses",
        made_up.uniform()["store_responses"],
    )
    assert run_enrichment() == [("enriched", "Moth Works Ltd")]


def test_malformed_pages_are_quarantined_with_their_body(spark, tmp_path):
    pages = [
        made_up.make_page(0, "<html>"),
        made_up.make_page(1, {"5": made_up.listing()}),
    ]
    input_path = made_up.write_table(tmp_path / "pages.parquet", "stats_pages", pages)
    assert (
        jobs.track_listings(spark, input_path, str(tmp_path))
        .tables["first_listings"]
        .count()
        == 1
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "pages_set_aside"))
    assert quarantined_df.select("body", "problem").collect() == [
        ("<html>", "malformed")
    ]


def test_files_are_ingested_regardless_of_modification_time(spark, tmp_path):
    for reading_id, age_in_days in enumerate([0, 400]):
        rows = [made_up.reading(reading_id)]
        input_path = made_up.write_table(
            tmp_path / f"readings/{reading_id}.parquet", "stats_readings", rows
        )
        mtime = time.time() - age_in_days * 86_400
        os.utime(input_path, (mtime, mtime))
        result = jobs.track_ratings(
            spark, str(tmp_path / "readings"), str(tmp_path / "out")
        )
    assert result.tables["latest_ratings"].first().valid_readings == 2


def test_ingests_raw_games_from_csv(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    games = pd.DataFrame(
        made_up.uniform()["raw_games"], columns=list(schemas.RAW_GAMES)
    ).drop(columns="row_no")
    for file_no in (1, 2):
        games.to_csv(tmp_path / f"raw/{file_no}.csv", index=False)
        scores = jobs.score_genres(
            spark, str(tmp_path / "raw"), str(tmp_path / "out")
        ).tables["genre_scores"]
        assert scores.select("genre", "games").collect() == [("cozy", 30 * file_no)]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["key"])
    schema = {"key": "int", "value": "int"}
    batches = [
        [(key, 0) for key in range(3000)],
        [(1, 1), (-1, 1)],
        [(key, 2) for key in range(2, 9000)],
    ]
    expected = {}
    for batch_id, rows in enumerate(batches):
        table.upsert(literal_table(spark, rows, schema).coalesce(1), batch_id)
        expected.update(rows)
        assert_same_rows(table.read(spark), expected.items())
        assert len(list(tmp_path.glob("*-snapshot"))) == (batch_id == 2)
