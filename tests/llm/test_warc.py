"""Archives: what is written is what is read, whatever the payloads hold."""

from __future__ import annotations

import base64
import hashlib
import re

from pyspark.sql import functions as F

from windrose.llm import warc

RECORD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [
    (1, "http://a", "<p>one</p>"),
    (2, "http://b\r\nX: y", "<p>one</p>"),
    (3, None, None),
    (4, "http://d", ""),
    (5, "http://e", f"about {RECORD} and {RECORD}{RECORD}"),  # whole records inside a payload
    (6, "http://f", "ends with WARC/1.1\r\n"),
    (7, "http://g", "WARC/1.1\r\nContent-Length: 99999\r\n\r\n"),
    (8, "http://h", "ü漢 " * 50_000),
    (9, "http://i", "ü漢 " * 50_000),
    (9, "http://i", "ü漢 " * 50_000),
    (None, "http://k", "<p>one</p>"),
    (None, "http://l", "only without an id"),
    *[(100 + i, f"http://{i}", f"page {i % 150}") for i in range(300)],
]


def expected():
    latest = {}
    for page_id, _, html in PAGES:
        if page_id is not None:
            latest[html or ""] = max(latest.get(html or "", page_id), page_id)
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        top = latest.get(html or "")
        again = top is not None and page_id != top
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        yield page_id, len(data), digest, "revisit" if again else "response", top if again else None


def test_round_trip_over_small_splits(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.write_pages(pages.selectExpr("*", "1 as digest", "2 as latest"), str(tmp_path / "w"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "5000b", "20000b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = [tuple(r) for r in warc.page_records(spark, str(tmp_path / "w")).collect()]
            assert sorted(got, key=str) == sorted(expected(), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_no_pages(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert warc.page_records(spark, str(tmp_path / "w")).collect() == []


def test_records_have_the_fields_that_the_standard_requires(spark, tmp_path):
    rows = [(1, "http://a", "x", "2024-05-06 07:08:09"), (2, "http://b", "x", None), (3, "http://c", "y", "2024-12-31 23:59:59")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, seen string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")  # nine hours ahead
    try:
        warc.write_pages(pages, str(tmp_path / "w"), date=F.to_timestamp("seen"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = "".join(p.read_bytes().decode() for p in (tmp_path / "w").glob("part-*"))
    records = [dict(line.split(": ", 1) for line in r.split("\r\n\r\n")[0].splitlines()) for r in text.split(warc.MAGIC)[1:]]
    found = {r["WARC-Record-ID"]: r for r in records}
    for r in records:
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(r)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r["WARC-Date"])
        assert ("WARC-Profile" in r) == ("WARC-Refers-To" in r) == (r["WARC-Type"] == "revisit")
    assert [found[f"<urn:page:{i}>"]["WARC-Date"] for i in (1, 3)] == ["2024-05-05T22:08:09Z", "2024-12-31T14:59:59Z"]
