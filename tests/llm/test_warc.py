"""Exact round-trip tests for WARC files. All pages defined here are synthetic, and some embed decoy WARC records."""

import base64
import gzip
import hashlib
from collections import defaultdict

import pytest
from pyspark.errors import PythonException

from shelfscore.llm import queries
from shelfscore.llm.warc import read_warc, write_warc
from shelfscore.llm.warc_records import encode_record
from shelfscore.operators.reshape import literal_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import generate_text, read_rows

PAGES_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "payload": "string",
}
DATE = "2020-01-01T00:00:00Z"
DECOY_RECORD = encode_record(666, "http://impostor.example/", b"not a page", None, DATE)


def build_expected_records(pages, min_revisit_bytes=0):
    page_ids_by_html = defaultdict(list)
    for page_id, _, html in pages:
        page_ids_by_html[html or ""] += [] if page_id is None else [page_id]
    for page_id, _, html in pages:
        payload = (html or "").encode()
        response_page_id = max(page_ids_by_html[html or ""], default=None)
        is_revisit = page_id != response_page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", response_page_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        yield page_id, len(payload), digest, *record_fields


def make_pages_df(spark, pages):
    return literal_table(
        spark, [(*page, "extra") for page in pages], PAGES_SCHEMA
    ).repartition(2)


def test_query_matches_input_pages(spark, sample_dir):
    expected = build_expected_records(
        read_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    assert_same_rows(
        queries.warc_round_trip(spark, sample_dir), [record[:-1] for record in expected]
    )


@pytest.mark.parametrize(("compress", "min_revisit_bytes"), [(False, 0), (True, 3)])
def test_edge_case_pages_round_trip_with_small_splits(
    spark, tmp_path, compress, min_revisit_bytes
):
    pages = [
        *(
            (page_id, f"http://a.example/{page_id}", "a popular page")
            for page_id in range(100, 250)
        ),
        (1, None, None),
        (2, "http://a.example/a b\r\nWARC-Type: x", ""),
        *[(3, "http://a.example/é", "😀\r\n\r\n")] * 2,
        (None, "", "😀\r\n\r\n"),
        (None, "", "alone"),
        (4, "http://a.example/nested", "\r\n\r\n" + DECOY_RECORD.decode() * 80),
        (5, "http://a.example/long", generate_text(1, 8000)),
    ]
    output_path = str(tmp_path / "odd archives")
    write_warc(make_pages_df(spark, pages), output_path, compress, min_revisit_bytes)
    records = read_warc(spark, output_path, split_bytes=9001).collect()
    compared_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_same_rows(
        [[row[name] for name in compared_columns] for row in records],
        build_expected_records(pages, min_revisit_bytes),
    )
    assert {row.url for row in records if row.page_id == 2} == {
        "http://a.example/a%20b%0D%0AWARC-Type:%20x"
    }
    response_record_ids = {
        row.headers["warc-record-id"]
        for row in records
        if row.record_type == "response"
    }
    assert all(
        row.headers["warc-refers-to"] in response_record_ids
        for row in records
        if row.record_type == "revisit"
    )


def test_gzip_members_inside_payload_are_not_parsed_as_records(spark, tmp_path):
    outer_record = encode_record(
        1, "http://a.example/", gzip.compress(DECOY_RECORD) * 5, None, DATE
    )
    warcinfo_record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n line\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(
        gzip.compress(warcinfo_record)
        + gzip.compress(outer_record, 0)
        + gzip.compress(warcinfo_record)
    )
    records = (
        read_warc(spark, str(tmp_path), split_bytes=700).orderBy("offset").collect()
    )
    assert [row.record_type for row in records] == ["warcinfo", "response", "warcinfo"]
    assert records[0].payload == b"hi" and records[0].headers["x-note"] == "folded line"


def test_reports_truncated_archive(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        DECOY_RECORD + encode_record(1, None, DECOY_RECORD, None, DATE)[:-3]
    )
    with pytest.raises(
        PythonException, match=f"No whole record starts at byte {len(DECOY_RECORD)}"
    ):
        read_warc(spark, str(tmp_path)).collect()
    lenient_df = read_warc(spark, str(tmp_path), strict=False).select(
        "offset", "record_type"
    )
    assert_same_rows(lenient_df, [(0, "response"), (len(DECOY_RECORD), "damaged")])


def test_handles_empty_input(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).isEmpty()
