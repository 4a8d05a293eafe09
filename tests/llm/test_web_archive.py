"""Archive round trips, with payloads that hold record openings and whole records."""

from __future__ import annotations

import base64
import hashlib

import pytest

from shelfwise.llm import web_archive
from shelfwise.session import run_folder

SCHEMA = "page_id long, url string, html string, record_type string, file string"
RECORD = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 4\r\n\r\nfake\r\n\r\n"
# Invented payloads: repeats, empty ones, openings at each place, and records inside payloads.
PAGES = {
    1: "<p>a</p>", 2: "<p>a</p>", 3: "", 4: None, 5: "WARC/1.0\r\n", 6: f"<pre>{RECORD}</pre>", 7: RECORD * 3, 8: "é\r\n\r\nWARC/1.0\r\nx: 1\r\n\r\n",
    9: "y" * 3_000_000 + RECORD + "z" * 200_000, 10: "<p>a</p>", 11: "WARC/1.0\r\nContent-Length: 100000\r\n\r\n", 12: RECORD * 3, 13: "last",
}


def expected(pages: dict) -> set:
    rows = set()
    for i, html in pages.items():
        holder = max(j for j, other in pages.items() if (other or "") == (html or ""))
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.add((i, len(payload), digest, "response" if i == holder else "revisit", None if i == holder else holder))
    return rows


@pytest.mark.parametrize("split_bytes", ["128m", "70k", "500"])
def test_round_trip_at_any_split(spark, split_bytes):
    pages = {i: h for i, h in PAGES.items() if split_bytes != "500" or i != 9}
    table = spark.createDataFrame([(i, "http://x/\n1", h, "t", "f") for i, h in pages.items()], SCHEMA).coalesce(2)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, split_bytes)
        found = web_archive.archive_pages(table, run_folder(spark, "archive_test"))
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(pages), key=str)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_empty_and_unkeyed_tables(spark):
    assert web_archive.archive_pages(spark.createDataFrame([], SCHEMA), run_folder(spark, "archive_test")).count() == 0
    rows = [(None,) * 5, (1, None, "x", None, None), (1, None, "x", None, None)]
    found = web_archive.archive_pages(spark.createDataFrame(rows, SCHEMA), run_folder(spark, "archive_test")).collect()
    assert [(r.page_id, r.payload_bytes, r.record_type) for r in sorted(found, key=str)] == [(1, 1, "response"), (1, 1, "response"), (None, 0, "response")]
