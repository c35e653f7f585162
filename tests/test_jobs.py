"""Tests for job outputs and reports, including reruns, interruptions and invalid input.

All inputs, including the corrupted ones, are synthetic.
"""

import csv
import json
from datetime import timedelta
from pathlib import Path

import pytest

from shelfscore import cli, schemas
from shelfscore.jobs import (
    analysis,
    collection,
    curation,
    exports,
    maintenance,
    rebuild,
    validation,
)
from shelfscore.plans import dashboard, exploration, hypotheses
from shelfscore.plans.selection import Selection
from shelfscore.session import temporary_setting
from shelfscore.sources import files
from shelfscore.sources.catalog import location
from shelfscore.sources.tables import read_release
from tests import made_up
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def awkward(data_dirs) -> dict[str, str]:
    return {name: location(data_dirs["awkward"], name) for name in made_up.TABLES}


@pytest.fixture(scope="module")
def sound(data_dirs) -> dict[str, str]:
    return {name: location(data_dirs["uniform"], name) for name in made_up.TABLES}


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read all CSV records in a directory in file name order, independently of Spark."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def run_job(capsys, job: str, **options: object) -> tuple[int, dict]:
    """Run a job through the CLI and return its exit code and parsed JSON report."""
    exit_code = cli.main(
        [
            job,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )
    return exit_code, json.loads(capsys.readouterr().out)


def test_ingestion_reports_bad_pages_and_failed_responses(spark, tmp_path):
    pages = [
        made_up.make_page(0, {"5": {}}),
        made_up.make_page(1, "{}"),
        made_up.make_page(2, "<html>"),
        made_up.make_page(2, "<html>"),
    ]
    input_path = made_up.write_table(tmp_path / "p.parquet", "stats_pages", pages)
    ingest_result = collection.ingest_pages(spark, input_path, str(tmp_path))
    assert (
        ingest_result.facts == {"bad_pages": {"empty": 1, "malformed": 1}}
        and not ingest_result.failure
    )

    responses = [made_up.response(1, 5, made_up.make_store_data())] * 2 + [
        made_up.response(2, 5, {})
    ]
    input_path = made_up.write_table(
        tmp_path / "r.parquet", "store_responses", responses
    )
    extract_result = collection.extract_details(spark, input_path, str(tmp_path))
    assert extract_result.facts == {"usable_responses": 1, "failed_responses": 1}


def test_collection_writes_all_fields_and_overwrites_on_rerun(
    spark, tmp_path, awkward, sound
):
    collection.collect(
        spark, awkward["stats_pages"], awkward["store_responses"], str(tmp_path)
    )
    assert read_csv_rows(tmp_path / "unenriched")
    result = collection.collect(
        spark, sound["stats_pages"], sound["store_responses"], str(tmp_path)
    )
    (game,) = read_csv_rows(tmp_path / "raw_games")
    assert ["row_no", *game] == list(schemas.RAW_GAMES) and not read_csv_rows(
        tmp_path / "unenriched"
    )
    assert (game["discount"], game["genres"], game["release_date"]) == (
        "50",
        "['cozy']",
        "2023-03-05",
    )
    assert set(result.facts["rows_after"].values()) == {1} and result.facts[
        "price_range"
    ] == (4.99, 4.99)


def test_collection_without_enriched_games_has_no_price_range(spark, tmp_path, sound):
    empty_responses_path = made_up.write_table(
        tmp_path / "responses.parquet", "store_responses", []
    )
    result = collection.collect(
        spark, sound["stats_pages"], empty_responses_path, str(tmp_path)
    )
    assert result.facts["price_range"] == (None, None) and not result.failure
    assert (
        not read_csv_rows(tmp_path / "raw_games")
        and len(read_csv_rows(tmp_path / "unenriched")) == 1
    )


def test_collection_without_usable_pages_fails_and_writes_nothing(
    spark, capsys, tmp_path, sound
):
    pages = [
        made_up.make_page(0, None, http_status=None),
        made_up.make_page(1, {"1500000": made_up.listing()}),
    ]
    pages_path = made_up.write_table(tmp_path / "pages.parquet", "stats_pages", pages)
    exit_code, report = run_job(
        capsys,
        "collect",
        pages=pages_path,
        responses=sound["store_responses"],
        output=tmp_path / "out",
    )
    assert (
        exit_code == 1
        and "No page counts" in report["failure"]
        and not (tmp_path / "out").exists()
    )


def test_curation_writes_flags_quarantine_and_checks(spark, tmp_path):
    raw_games = [
        made_up.make_raw_game(1, genres="['rpg', 'v2.0']"),
        made_up.make_raw_game(2, genres="['RPG']", appid=1),
        made_up.make_raw_game(
            3, genres="['only here']", initialprice=None, negative=-1
        ),
        made_up.make_raw_game(4, positive=None),
    ]
    result = curation.curate(
        spark,
        made_up.write_table(tmp_path / "raw.parquet", "raw_games", raw_games),
        str(tmp_path),
    )
    first, second = read_csv_rows(tmp_path / "release")
    assert list(first) == [
        *schemas.RELEASE_CORE,
        "genre_RPG",
        "genre_rpg",
        "genre_v2.0",
    ]
    assert [list(row.values())[-3:] for row in (first, second)] == [
        ["0", "1", "1"],
        ["1", "0", "0"],
    ]
    (rejected,) = read_csv_rows(tmp_path / "quarantine")
    assert (rejected["row_no"], rejected["reason"]) == (
        "3",
        "bad_price, negative_count",
    )
    assert [
        name for name, status in result.facts["checks"].items() if status == "FAIL"
    ] == ["AppID Uniqueness"]
    assert (
        result.facts["rows"] == 2
        and result.facts["columns"]["publisher"] == "string, 2 null"
    )


def test_encoding_writes_one_column_per_genre_and_counts_games_without_genres(
    spark, tmp_path
):
    raw_games = [
        made_up.make_raw_game(1, genres="['v2.0', 'a, b']"),
        made_up.make_raw_game(2, genres="['cut of"),
    ]
    raw_path = made_up.write_table(tmp_path / "raw.parquet", "raw_games", raw_games)
    result = curation.encode_genres(spark, raw_path, str(tmp_path))
    flags_df = result.tables["genre_flags"].select(
        "row_no", "`genre_a, b`", "`genre_v2.0`"
    )
    assert_same_rows(flags_df, [(1, 1, 1), (2, 0, 0)])
    assert result.facts == {"games_without_genre": 1}


def test_strict_curation_preserves_previous_release_on_assertion_failure(
    spark, capsys, tmp_path, sound
):
    assert (
        run_job(
            capsys, "curate-strictly", raw=sound["raw_games"], output=tmp_path / "out"
        )[0]
        == 0
    )
    paths_before = sorted((tmp_path / "out").rglob("*"))
    invalid_path = made_up.write_table(
        tmp_path / "raw.parquet",
        "raw_games",
        [made_up.make_raw_game(1, initialprice=100_000)],
    )
    exit_code, report = run_job(
        capsys, "curate-strictly", raw=invalid_path, output=tmp_path / "out"
    )
    assert (
        exit_code == 1
        and "price_below_1000" in report["failure"]
        and "price_non_negative" not in report["failure"]
    )
    assert (
        sorted((tmp_path / "out").rglob("*")) == paths_before
        and len(read_csv_rows(tmp_path / "out/release")) == 30
    )


def test_quality_review_tolerates_missing_raw_table(spark, tmp_path, sound):
    full_result = curation.review_quality(
        spark, sound["raw_games"], sound["published_games"], str(tmp_path)
    )
    assert [row["row_no"] for row in full_result.facts["first_raw_rows"]] == [1, 2, 3]
    assert len(read_csv_rows(tmp_path / "price_boxes")) == 2
    assert (
        full_result.facts["column_count"] == len(made_up.TABLES["published_games"]) - 1
    )
    partial_result = curation.review_quality(
        spark, str(tmp_path / "absent"), sound["published_games"], str(tmp_path)
    )
    assert partial_result.warnings and {
        row["subject"] for row in read_csv_rows(tmp_path / "quality_overview")
    } == {"published"}


@pytest.mark.parametrize("renames_before_stop", [0, 1])
def test_repair_recovers_from_interruption_and_is_idempotent(
    spark, monkeypatch, tmp_path, renames_before_stop
):
    table_dir = tmp_path / "legacy"
    table_dir.mkdir()
    (table_dir / "games.csv").write_text(
        "note,ccu,is_free,genre_cozy,price\n as is ,2e3,False,2,1e-4\nx,12.5,yes,,$4\n"
    )
    original_rename = files._rename
    remaining_renames = iter(range(renames_before_stop))

    def rename_or_interrupt(*args):
        if next(remaining_renames, None) is None:
            raise KeyboardInterrupt
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "_rename", rename_or_interrupt)
        maintenance.repair(spark, str(table_dir))
    assert read_release(spark, str(table_dir)).count() == 2

    for _ in range(2):
        facts = maintenance.repair(spark, str(table_dir)).facts
        records = [list(row.values()) for row in read_csv_rows(table_dir)]
        assert records == [
            [" as is ", "2000", "0", "1", "1.0E-4"],
            ["x", "", "", "0", ""],
        ]
    assert (facts["rows"], facts["column_count"], facts["types"]["ccu"]) == (
        2,
        5,
        "bigint",
    )


def test_refresh_is_independent_of_batching_and_replays(spark, tmp_path, awkward):
    def refresh_in_batches(output_name: str, *batches: list[dict]) -> list:
        for batch in batches:
            readings_path = made_up.write_table(
                tmp_path / "readings.parquet", "stats_readings", batch
            )
            result = maintenance.refresh_ratings(
                spark,
                awkward["published_games"],
                readings_path,
                str(tmp_path / output_name),
            )
        return result.tables["refreshed"].collect()

    readings = made_up.awkward()["stats_readings"]
    assert_same_rows(
        refresh_in_batches("in parts", readings[200:], readings[:200], readings),
        refresh_in_batches("at once", readings),
        0,
    )


def test_refresh_recomputes_derived_columns_and_quarantines_invalid_readings(
    spark, tmp_path, sound
):
    next_day = made_up.BASE_TIMESTAMP + timedelta(days=1)
    readings = [
        made_up.reading(1, positive=300, negative=0, initialprice=3500),
        made_up.reading(2, negative=-1, fetched_at=next_day),
    ]
    readings_path = made_up.write_table(
        tmp_path / "readings.parquet", "stats_readings", readings
    )
    tables = maintenance.refresh_ratings(
        spark, sound["published_games"], readings_path, str(tmp_path)
    ).tables
    game = tables["refreshed"].filter("appid = 1").first()
    assert (game.price, game.is_free, game.price_group, game.rating_ratio) == (
        35.0,
        0,
        ">$30",
        1.0,
    )
    assert game.genre_puzzle == 1
    assert tables["invalid_readings"].select("reading_id", "reason").collect() == [
        (2, "valid_counts")
    ]


def test_rebuild_resumes_after_interruption_without_publishing_partial_release(
    spark, monkeypatch, tmp_path, sound
):
    def interrupt(*_):
        raise KeyboardInterrupt

    made_up.write_table(
        tmp_path / "pages/0.parquet",
        "stats_pages",
        [made_up.make_page(0, {"1500000": made_up.listing()})],
    )
    args = (
        spark,
        str(tmp_path / "pages"),
        sound["store_responses"],
        str(tmp_path / "out"),
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(rebuild, "repair_types", interrupt)
        rebuild.rebuild(*args)
    raw_files = sorted((tmp_path / "out/raw_games").iterdir())
    assert not (tmp_path / "out/release").exists()

    stages = rebuild.rebuild(*args).facts["stages"]
    assert [name for name, state in stages.items() if state == "ran"] == [
        "repair",
        "audit",
    ]
    assert sorted((tmp_path / "out/raw_games").iterdir()) == raw_files
    assert list(read_csv_rows(tmp_path / "out/release")[0]) == [
        *schemas.RELEASE_CORE,
        "genre_cozy",
    ]
    assert [row["detail"] for row in read_csv_rows(tmp_path / "out/audit_report")] == [
        "All checks passed"
    ]

    made_up.write_table(
        tmp_path / "pages/1.parquet", "stats_pages", [made_up.make_page(1, {"9": {}})]
    )
    assert set(rebuild.rebuild(*args).facts["stages"].values()) == {"ran"}


def test_rebuild_invalidates_completed_stages_when_inputs_change(
    spark, tmp_path, sound
):
    input_paths = {}
    for name in ("Otter", "Heron"):
        pages = [made_up.make_page(0, {"1500000": made_up.listing(name=name)})]
        input_paths[name] = made_up.write_table(
            tmp_path / f"{name}.parquet", "stats_pages", pages
        )
    for name in ("Otter", "Heron", "Otter"):
        result = rebuild.rebuild(
            spark, input_paths[name], sound["store_responses"], str(tmp_path / "out")
        )
        assert result.tables["release"].first()["name"] == name


@pytest.mark.parametrize(
    ("tables", "verdict"), [("sound", "PASS"), ("awkward", "FAIL")]
)
def test_validation_writes_all_reports_on_pass_or_fail(
    spark, capsys, request, tmp_path, tables, verdict
):
    input_paths = request.getfixturevalue(tables)
    options = {
        "release": input_paths["published_games"],
        "docs": input_paths["column_docs"],
        "output": tmp_path,
    }
    exit_code, report = run_job(capsys, "validate", **options)
    assert (
        exit_code,
        report["facts"]["verdict"],
        len(report["facts"]["checksum"]),
    ) == (0, verdict, 16)
    for name in ("checklist", "profile", "code_book", "missingness", "redundancy"):
        assert (tmp_path / name / "_SUCCESS").exists()


def test_new_release_passes_validation_against_default_code_book(
    spark, tmp_path, sound
):
    curation.curate(spark, sound["raw_games"], str(tmp_path))
    assert (
        validation.validate(spark, str(tmp_path / "release"), str(tmp_path)).facts[
            "verdict"
        ]
        == "PASS"
    )
    type_statuses = {
        entry["column_name"]: entry["type_status"]
        for entry in read_csv_rows(tmp_path / "code_book")
    }
    assert type_statuses == dict.fromkeys(
        [*schemas.RELEASE_CORE, "genre_cozy"], "match"
    )


def test_audit_writes_single_file_with_type_mismatch_details(spark, tmp_path, awkward):
    validation.audit(
        spark, awkward["published_games"], str(tmp_path), awkward["column_docs"]
    )
    price = next(
        row
        for row in read_csv_rows(tmp_path / "audit_report")
        if row["detail"] == "price"
    )
    assert (price["actual"], price["documented"], price["description"]) == (
        "float",
        "floating point",
        'Entry "4"',
    )
    assert len(list((tmp_path / "audit_report").glob("*.csv"))) == 1


def test_every_row_is_either_accepted_or_quarantined(spark, tmp_path, awkward):
    tables = validation.enforce_code_book(
        spark, awkward["published_games"], str(tmp_path)
    ).tables
    combined_df = tables["accepted"].unionByName(tables["quarantined"].drop("failed"))
    release_df = read_release(spark, awkward["published_games"])
    assert (
        combined_df.count() == release_df.count()
        and release_df.exceptAll(combined_df).isEmpty()
    )


def test_missing_release_is_reported(spark, capsys, tmp_path, sound):
    options = {
        "release": tmp_path / "absent",
        "filters": sound["saved_filters"],
        "output": tmp_path,
    }
    exit_code, report = run_job(capsys, "dashboard", **options)
    assert exit_code == 1 and "absent" in report["failure"]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_schema_mismatch_fails_before_writing_output(
    spark, capsys, tmp_path, file_format
):
    spark.range(3).toDF("appid").write.save(
        str(tmp_path / "wrong"), file_format, header=True
    )
    for job in ("curate", "stream-genre-scores"):
        exit_code, report = run_job(
            capsys, job, raw=tmp_path / "wrong", output=tmp_path / "out"
        )
        assert (
            exit_code == 1
            and "lacks the columns name," in report["failure"]
            and not (tmp_path / "out").exists()
        )
    exit_code, report = run_job(
        capsys, "predict", release=tmp_path / "wrong", output=tmp_path / "out"
    )
    assert (
        exit_code == 1
        and "cannot be resolved" in report["failure"]
        and not (tmp_path / "out").exists()
    )


def test_exploration_reports_selection_row_count_and_ranges(
    spark, capsys, tmp_path, sound
):
    _, report = run_job(
        capsys,
        "explore",
        release=sound["published_games"],
        output=tmp_path,
        price_min=1,
        genres="puzzle",
    )
    assert report["facts"] == {
        "rows": 30,
        "year_range": [2023, 2023],
        "price_range": [9.99, 9.99],
    }
    _, report = run_job(
        capsys,
        "explore",
        release=sound["published_games"],
        output=tmp_path,
        chart_year=2024,
    )
    assert report["facts"]["rows"] == 0


@pytest.mark.parametrize(("job", "reports"), [("charts", 11), ("assumptions", 7)])
def test_chart_jobs_write_all_reports_or_none(
    spark, capsys, tmp_path, awkward, job, reports
):
    options = {"release": awkward["published_games"], "output": tmp_path}
    assert run_job(capsys, job, **options, years=1999)[0] == 1 and not list(
        tmp_path.iterdir()
    )
    assert run_job(capsys, job, **options, years=2023)[0] == 0
    assert sum(bool(read_csv_rows(folder)) for folder in tmp_path.iterdir()) == reports


def test_cli_runs_query_by_name(spark, capsys, tmp_path, data_dirs):
    _, report = run_job(
        capsys,
        "query",
        name="genre_counts",
        data_dir=data_dirs["uniform"],
        output=tmp_path,
    )
    assert report["facts"] == {"rows": len(made_up.GENRES)}
    assert read_csv_rows(tmp_path / "genre_counts")[0] == {
        "genre": "puzzle",
        "games": "61",
        "rank_no": "1",
    }


def test_statistics_job_applies_parameters_and_rejects_insufficient_data(
    spark, capsys, tmp_path, awkward
):
    options = {"release": awkward["published_games"], "output": tmp_path}
    assert run_job(capsys, "statistics", **options, confidence_pct=100)[
        0
    ] == 1 and not list(tmp_path.iterdir())
    assert (
        run_job(capsys, "statistics", **options, confidence_pct=80, min_group_size=500)[
            0
        ]
        == 0
    )
    assert {
        row["confidence_pct"] for row in read_csv_rows(tmp_path / "group_means")
    } == {"80"}
    assert (
        next(
            row
            for row in read_csv_rows(tmp_path / "tests")
            if row["test_name"] == "welch"
        )["p_value"]
        == "1.0"
    )
    assert all(
        row["skewness"] and row["is_normal"]
        for row in read_csv_rows(tmp_path / "normality")
    )
    exit_code, report = run_job(capsys, "statistics", **options, years=1999)
    assert exit_code == 1 and "Too little data" in report["failure"]


def test_predictions_are_out_of_fold_without_target_leakage(spark, tmp_path):
    def get_predictions(games: list[dict]) -> dict:
        release_path = made_up.write_table(
            tmp_path / "games.parquet", "published_games", games
        )
        result = analysis.predict(spark, release_path, str(tmp_path))
        assert set(result.facts) == {"labelled_rows", "model_rmse", "baseline_rmse"}
        return {
            row.row_no: (row.fold, row.predicted)
            for row in result.tables["predictions"].collect()
        }

    games = made_up.awkward()["published_games"]
    before = get_predictions(games)
    held_out = {row_no for row_no, (fold, _) in before.items() if fold == 0}
    rating_overrides = {
        "wilson_score": 0.0,
        "rating_ratio": 0.0,
        "positive_ratings": 1,
        "negative_ratings": 1,
    }
    after = get_predictions(
        [
            {**game, **rating_overrides} if game["row_no"] in held_out else game
            for game in games
        ]
    )
    assert {row_no for row_no in before if before[row_no] == after[row_no]} == held_out
    assert get_predictions([made_up.make_published_game(1)])[1][1] == 0.5


def test_selection_export_is_sorted_and_skips_missing_columns(spark, tmp_path, awkward):
    narrow_df = read_release(spark, awkward["published_games"]).drop(
        "developer", "negative_ratings"
    )
    narrow_df.write.parquet(str(tmp_path / "narrow"))
    exports.export_selection(
        spark, str(tmp_path / "narrow"), str(tmp_path), Selection(years=[2023])
    )
    rows = read_csv_rows(tmp_path / "selected_games")
    assert list(rows[0]) == [
        "name",
        "price",
        "price_group",
        "rating_ratio",
        "wilson_score",
        "year",
        "genres",
    ]
    scores = [float(row["wilson_score"] or "-inf") for row in rows]
    assert scores == sorted(scores, reverse=True) and {row["year"] for row in rows} == {
        "2023"
    }


def test_selection_export_accepts_search_options_from_cli(
    spark, capsys, tmp_path, awkward
):
    options = {
        "release": awkward["published_games"],
        "output": tmp_path,
        "developer": "moth works",
    }
    assert run_job(capsys, "export-selection", **options, name_pattern="OT+ER")[0] == 0
    hits = read_csv_rows(tmp_path / "selected_games")
    assert {(row["name"], row["developer"]) for row in hits} == {
        ("Tin Otter", "moth works")
    }
    exit_code, report = run_job(
        capsys, "export-selection", **options, name_pattern="(otter"
    )
    assert exit_code == 1 and "Unclosed group" in report["failure"]


def test_search_export_partitions_by_filter_and_reports_invalid_patterns(
    spark, tmp_path, awkward
):
    result = exports.export_searches(
        spark, awkward["published_games"], awkward["saved_filters"], str(tmp_path)
    )
    assert len(result.warnings) == 2 and any(
        "Unclosed group" in warning for warning in result.warnings
    )
    for filter_id, hit_count in (
        result.tables["hits"].groupBy("filter_id").count().collect()
    ):
        rows = read_csv_rows(tmp_path / f"hits/filter_id={filter_id}")
        assert len(rows) == hit_count and {
            *made_up.TABLES["published_games"],
            "total_ratings",
        } <= set(rows[0])


def test_export_jobs_read_directory_and_report_missing_path(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text('appid,name\n1,"Tin\nÖtter"\n', encoding="utf-8")
    (tmp_path / "in/b.csv").write_text("name,appid\nMoth,2\n")
    records_df = exports.scan_exports(
        spark, str(tmp_path / "in"), str(tmp_path)
    ).tables["records"]
    assert_same_rows(
        records_df.select("appid", "name"), [(1, "Tin\nÖtter"), (2, "Moth")]
    )
    manifest_df = exports.verify_exports(
        spark, str(tmp_path / "in"), str(tmp_path)
    ).tables["manifest"]
    assert_same_rows(
        manifest_df.select("file_name", "size_bytes"), [("a.csv", 26), ("b.csv", 18)]
    )
    assert (
        "absent"
        in exports.scan_exports(spark, str(tmp_path / "absent"), str(tmp_path)).failure
    )


def test_diagnosis_does_not_modify_raw_table(spark, capsys, tmp_path, awkward):
    original_bytes = Path(awkward["raw_games"]).read_bytes()
    assert (
        run_job(capsys, "diagnose", raw=awkward["raw_games"], output=tmp_path)[0] == 0
    )
    assert len({row["topic"] for row in read_csv_rows(tmp_path / "diagnosis")}) == 5
    assert Path(awkward["raw_games"]).read_bytes() == original_bytes


def test_genre_encoding_handles_thousands_of_labels(spark, tmp_path):
    labels = [f"label {i:04d}" for i in range(5001)]
    games = [
        made_up.make_raw_game(1, genres=repr(labels)),
        made_up.make_raw_game(2, genres=repr(labels[-1:])),
    ]
    raw_path = made_up.write_table(tmp_path / "raw.parquet", "raw_games", games)
    assert (
        len(curation.curate_strictly(spark, raw_path, str(tmp_path)).facts["columns"])
        == 5021
    )
    rows = read_csv_rows(tmp_path / "release")
    assert [
        [label for label in labels if row[f"genre_{label}"] == "1"] for row in rows
    ] == [labels, labels[-1:]]
    flag_arrays_df = curation.encode_genres(spark, raw_path, str(tmp_path)).tables[
        "flag_arrays"
    ]
    assert_same_rows(
        flag_arrays_df.select("flags"), [([1] * 5001,), ([0] * 5000 + [1],)]
    )


def test_labels_differing_only_in_case_remain_distinct(spark, tmp_path):
    games = [
        made_up.make_raw_game(i, genres=repr([label]))
        for i, label in enumerate(["RPG", "rpg", "rpg"], start=1)
    ]
    curation.curate(
        spark,
        made_up.write_table(tmp_path / "raw.parquet", "raw_games", games),
        str(tmp_path),
    )
    validation.enforce_code_book(spark, str(tmp_path / "release"), str(tmp_path))
    for table_path in (str(tmp_path / "release"), str(tmp_path / "accepted")):
        release_df = read_release(spark, table_path)
        assert_same_rows(
            exploration.genre_counts(release_df), [("rpg", 2, 1), ("RPG", 1, 2)]
        )
        assert Selection(genres=["rpg"]).apply(release_df).count() == 2
        report_df = validation.audit(spark, table_path, str(tmp_path)).tables[
            "audit_report"
        ]
        assert [row.detail for row in report_df.collect()] == ["All checks passed"]
    assert (
        validation.validate(spark, str(tmp_path / "release"), str(tmp_path)).facts[
            "verdict"
        ]
        == "PASS"
    )
    assert {"genre_RPG", "genre_rpg"} < {
        row["column_name"] for row in read_csv_rows(tmp_path / "profile")
    }


def test_new_release_samples_are_independent_of_file_layout(spark, tmp_path):
    games = [
        made_up.make_raw_game(i, name=f"Game {i % 150}", positive=200 + i % 150)
        for i in range(1, 201)
    ]
    results = []
    for num_files in (1, 5):
        for i in range(num_files):
            made_up.write_table(
                tmp_path / f"{num_files}/raw/{i}.parquet",
                "raw_games",
                games[i::num_files],
            )
        with temporary_setting(
            spark, "spark.sql.files.maxPartitionNum", str(num_files)
        ):
            curation.curate(
                spark,
                str(tmp_path / f"{num_files}/raw"),
                str(tmp_path / str(num_files)),
            )
            release_df = read_release(spark, str(tmp_path / f"{num_files}/release"))
            sample_df, intervals_df = dashboard.sample_scatter_points(
                release_df, 30
            ), hypotheses.compute_bootstrap_intervals(release_df)
            results.append(
                [
                    sorted(df.drop("row_no", "mean").collect())
                    for df in (sample_df, intervals_df)
                ]
            )
    assert results[0] == results[1]


def test_search_export_runs_in_batches_and_writes_files_for_empty_results(
    spark, monkeypatch, tmp_path, sound
):
    monkeypatch.setattr(exports, "SEARCHES_PER_SCAN", 2)
    patterns = [".", "no such name", ".", "(", ".", *[None] * 2001]
    saved_filters = [
        {"filter_id": i, "name_pattern": pattern} for i, pattern in enumerate(patterns)
    ]
    filters_path = made_up.write_table(
        tmp_path / "filters.parquet", "saved_filters", saved_filters
    )
    result = exports.export_searches(
        spark, sound["published_games"], filters_path, str(tmp_path)
    )
    assert result.facts == {"searches": [0, 1, 2, 4]} and len(result.warnings) == 1
    assert [
        len(read_csv_rows(tmp_path / f"hits/filter_id={i}")) for i in (0, 1, 2, 4)
    ] == [61, 0, 61, 61]
    headers = {
        path.parent.name: path.read_text().splitlines()[0]
        for path in tmp_path.glob("hits/*/*.csv")
    }
    assert len(headers) == 4 and len(set(headers.values())) == 1


def test_repair_preserves_quoted_newlines_and_duplicate_columns(spark, tmp_path):
    (tmp_path / "games.csv").write_bytes(
        b'name,note,ccu,note\r\n"a\r\nb",x,2e3,y\r\n"",z\r\n'
    )
    result = maintenance.repair(spark, str(tmp_path / "games.csv"))
    (output_file,) = (tmp_path / "games.csv").glob("*.csv")
    assert (
        output_file.read_bytes() == b'name,note,ccu,note\n"a\r\nb",x,2000,y\n"",z,,\n'
    )
    assert (
        result.facts["column_count"] == 4
        and len(result.warnings) == 1
        and result.tables["release"].count() == 2
    )


def test_repair_rejects_record_with_extra_field(spark, tmp_path):
    csv_text = "name,ccu\na,1\nb,2,surplus\n"
    (tmp_path / "games.csv").write_text(csv_text)
    assert (
        "Record 2 of games.csv"
        in maintenance.repair(spark, str(tmp_path / "games.csv")).failure
    )
    assert (tmp_path / "games.csv").read_text() == csv_text


def test_export_jobs_include_subdirectories_and_empty_files(spark, tmp_path):
    for day, csv_text in enumerate(["appid\n1\n", "appid\n1\n", ""]):
        (tmp_path / f"in/day={day}").mkdir(parents=True)
        (tmp_path / f"in/day={day}/games.csv").write_text(csv_text)
    records_df = exports.scan_exports(
        spark, str(tmp_path / "in"), str(tmp_path)
    ).tables["records"]
    assert records_df.select("file_id", "record_no").distinct().count() == 2
    manifest_df = exports.verify_exports(
        spark, str(tmp_path / "in"), str(tmp_path)
    ).tables["manifest"]
    expected_sizes = [
        (f"day={day}/games.csv", size) for day, size in enumerate([8, 8, 0])
    ]
    assert_same_rows(manifest_df.select("file_name", "size_bytes"), expected_sizes)


def test_validation_reports_stored_column_type(spark, tmp_path, sound):
    games_df = read_release(spark, sound["published_games"])
    games_df.withColumn("ccu", games_df.ccu.cast("string")).write.parquet(
        str(tmp_path / "texts")
    )
    code_book_df = validation.validate(
        spark, str(tmp_path / "texts"), str(tmp_path)
    ).tables["code_book"]
    mismatches_df = code_book_df.filter("type_status = 'mismatch'").select(
        "column_name", "actual_kind"
    )
    assert_same_rows(mismatches_df, [("ccu", "string")])


def test_refresh_rejects_different_release_for_same_output(
    spark, tmp_path, awkward, sound
):
    common_args = sound["stats_readings"], str(tmp_path)
    assert not maintenance.refresh_ratings(
        spark, sound["published_games"], *common_args
    ).failure
    assert (
        "another release"
        in maintenance.refresh_ratings(
            spark, awkward["published_games"], *common_args
        ).failure
    )


def test_ingestion_reports_json_injection_as_malformed(spark, tmp_path):
    bodies = [
        '{"1500000":{"positive":1}},null],"x":[1',
        '1],"items":[{"1500000":{}}',
        '{"1500000":{}}]}',
    ]
    pages = [made_up.make_page(i, body) for i, body in enumerate(bodies)]
    pages_path = made_up.write_table(tmp_path / "p.parquet", "stats_pages", pages)
    assert collection.ingest_pages(spark, pages_path, str(tmp_path)).facts == {
        "bad_pages": {"malformed": 3}
    }
