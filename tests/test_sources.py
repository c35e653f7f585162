"""Tests for reading and overwriting stored tables. All test data is synthetic."""

import math
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, xxhash64

from shelfscore import schemas, session
from shelfscore.operators.reshape import literal_table
from shelfscore.sources import csv_folders, csv_text, files, tables
from shelfscore.staging import materialize, staging_area
from tests import made_up
from tests.helpers import assert_same_rows
from tests.test_functions import SPECIAL_CHARACTERS


def test_csv_round_trip_preserves_strings_and_arrays(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *("".join(rng.choices(SPECIAL_CHARACTERS + "#", k=i % 5)) for i in range(3000)),
    ]
    rows = [
        (
            text,
            i,
            rng.choice([None, [], rng.sample(texts, 2), [None]]),
            rng.choice(texts),
        )
        for i, text in enumerate(texts)
    ]
    schema = {
        "first": "string",
        "no": "int",
        'a.`b`, "c"': "array<string>",
        " la\rst ": "string",
    }
    df = literal_table(spark, rows, schema)
    reloaded_df = tables.store_csv(df.repartition(3), str(tmp_path / "once"))
    assert_same_rows(reloaded_df, rows)
    assert_same_rows(tables.store_csv(reloaded_df, str(tmp_path / "twice")), rows)


def test_csv_round_trip_preserves_numbers_and_dates(spark, tmp_path):
    rows = [
        (0.1 + 0.2, 2**63 - 1, date(1, 1, 1), True),
        (5e-324, -(2**63), date(9999, 12, 31), False),
        (-math.inf, 0, None, None),
    ]
    schema = {"x": "double", "n": "bigint", "day": "date", "yes": "boolean"}
    df = literal_table(spark, [*rows, (math.nan, None, None, None)], schema)
    assert set(map(tuple, tables.store_csv(df, str(tmp_path / "table")).collect())) == {
        *rows,
        (None,) * 4,
    }


def test_externally_written_release_is_read_with_declared_types(spark, tmp_path):
    text = (
        "appid,owners_min,owners_min_known,release_date,genres,genre_cozy,note,note\r\n"
    )
    text += "7,20000.0,True,2023-03-05 00:00:00,\"['cozy', 'x']\",1,a,b\r\n"
    (tmp_path / "release.csv").write_bytes(text.encode())
    release = tables.read_release(spark, str(tmp_path / "release.csv"))
    assert release.collect() == [
        (0, 7, 20_000, True, date(2023, 3, 5), ["cozy", "x"], 1, "a")
    ]


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("appid,ccu\n1,2\n")
    (tmp_path / "b.csv").write_text("ccu,appid\n2,1\n")
    with pytest.raises(Exception, match="header"):
        tables.read_release(spark, str(tmp_path)).collect()


def test_csv_file_without_header_is_rejected(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("\n")
    with pytest.raises(files.MissingInputError, match="no header"):
        tables.read_table(spark, str(tmp_path), schemas.RAW_GAMES)


def test_csv_folder_and_text_readers_return_same_records_and_summaries(spark, tmp_path):
    large_csv = "note,appid\n" + "".join(f"{'x' * 500},{i}\n" for i in range(10_000))
    texts = [
        large_csv,
        *(row["content"] or "" for row in made_up.awkward()["export_files"]),
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    rows = [(None, f"{i}.csv", text) for i, text in enumerate(texts)]
    files_df = literal_table(spark, rows, schemas.EXPORT_FILES).withColumn(
        "file_id", xxhash64("file_name")
    )
    columns = ["appid", "name", "genres"]
    assert_same_rows(
        csv_folders.records(spark, str(tmp_path), columns),
        csv_text.records(files_df, columns).collect(),
    )
    assert_same_rows(
        csv_folders.summarize_files(spark, str(tmp_path)),
        csv_text.summaries(files_df).collect(),
    )


def test_quoted_newlines_are_preserved_in_crlf_files(spark, tmp_path):
    (tmp_path / "release.csv").write_bytes(
        b'name,developer\r\n"a\r\nb\nc",""\r\n\r\n,"d\r"\r\n'
    )
    release = tables.read_release(spark, str(tmp_path))
    assert_same_rows(release.drop("row_no"), [("a\r\nb\nc", ""), (None, "d\r")])


def test_reads_json_lines_partitioned_by_day(spark, tmp_path):
    partition_dir = tmp_path / "day=2026-06-01"
    partition_dir.mkdir()
    (partition_dir / "pages.jsonl").write_text(
        '{"page_id": 1, "fetched_at": "2026-06-01T23:59:00", "body": "{}"}\n'
    )
    pages = tables.read_table(spark, str(tmp_path), schemas.STATS_PAGES)
    assert pages.collect() == [(1, None, None, made_up.BASE_TIMESTAMP, None, "{}")]


def test_failed_write_preserves_existing_table(spark, tmp_path):
    table_path = str(tmp_path / "table")
    tables.write_parquet(spark.range(3), table_path)
    with pytest.raises(Exception, match="made to fail"):
        tables.write_parquet(
            spark.range(9).filter(assert_true(col("id") < 8, "made to fail").isNull()),
            table_path,
        )
    assert spark.read.parquet(table_path).count() == 3


def test_missing_table_error_includes_path(spark, tmp_path):
    with pytest.raises(files.MissingInputError, match="nowhere"):
        tables.read_release(spark, str(tmp_path / "nowhere"))


def test_work_dir_is_created_under_checkpoint_dir(spark):
    assert spark.conf.get(session.CHECKPOINT_DIR_KEY) in session.create_work_dir(spark)


def test_staging_area_cleans_up_only_its_own_tables(spark):
    materialized_df = materialize(spark.range(3))
    with staging_area(spark) as stage:
        (staged_uri,) = stage(spark.range(0, 2, numPartitions=1)).inputFiles()
        assert Path.from_uri(staged_uri).is_relative_to(
            spark.conf.get(session.CHECKPOINT_DIR_KEY)
        )
        assert Path.from_uri(staged_uri).exists()
    assert not Path.from_uri(staged_uri).exists() and materialized_df.count() == 3


class UnconfiguredContext:
    """Stub for a SparkContext started without a checkpoint directory."""

    def __init__(self, master: str):
        self.master, checkpoint_dirs = master, [None]
        self.getCheckpointDir = lambda: checkpoint_dirs[-1]
        self.setCheckpointDir = checkpoint_dirs.append


def test_cluster_session_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(sparkContext=UnconfiguredContext("yarn"), conf={})
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(cluster_session)
    cluster_session.conf[session.CHECKPOINT_DIR_KEY] = "hdfs:///shared"
    assert session.get_shared_dir(cluster_session) == "hdfs:///shared"


def test_local_session_creates_and_reuses_shared_dir():
    local_session = SimpleNamespace(
        sparkContext=UnconfiguredContext("local[2]"), conf={}
    )
    shared_dir = session.get_shared_dir(local_session)
    assert (
        Path(shared_dir).is_dir()
        and session.get_shared_dir(local_session) == shared_dir
    )
