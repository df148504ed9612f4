"""Archives: exact round trips, and files as other tools write them."""

from __future__ import annotations

import gzip
import hashlib
import os

from ridelens.llm.queries import page_archive
from ridelens.llm.warc import assemble_captures, read_records, records, write_archive

LONG = "<p>héllo\r\n\r\nWARC/1.1\r\n</p>" * 10
SCHEMA = "page_id long, url string, html string, type string"


def odd_pages(spark):
    rows = [
        (7, "http://a.example/1", LONG, None),
        (3, "http://a.example/2\r\nX: y", LONG, "x"),
        (5, None, LONG, "x"),
        (9, "http://b.example", "short", "x"),
        (8, "http://b.example", "short", "x"),
        (1, "http://c.example", None, "x"),
        (2, "http://c.example", "", "x"),
        (None, "http://d.example", LONG, "x"),
        (11, "http://e.example", "<b>漢字</b>" * 60000, "x"),
        (12, "http://f.example", LONG + "\r\n\r\n", "x"),
        (13, "http://g.example", "twice" * 30, "x"),
        (13, "http://g.example", "twice" * 30, "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_pages_come_back_as_they_were(spark, tmp_path):
    pages = odd_pages(spark).repartition(3)
    write_archive(pages, f"{tmp_path}/archive")
    captures = assemble_captures(read_records(spark, f"{tmp_path}/archive")).collect()
    assert len(captures) == pages.count()
    found = sorted((c.record_id, c.response.type, c.response.refers_to, bytes(c.response.payload)) for c in captures if c.response.type == "response")
    urn = lambda i: f"<urn:capture:response:{'' if i is None else i}>"
    assert found == sorted((urn(r.page_id), "response", None, (r.html or "").encode()) for r in pages.collect() if r.page_id not in (5, 7))
    revisits = {c.record_id: c.response for c in captures if c.response.type == "revisit"}
    assert set(revisits) == {urn(5), urn(7)}
    for response in revisits.values():
        assert response.refers_to == urn(3) and response.payload_bytes == 0 and response.http_length == len(LONG.encode())
        assert response.payload_digest == "sha256:" + hashlib.sha256(LONG.encode()).hexdigest()
    for capture in captures:
        assert capture.request.type == "request" and capture.metadata.type == "metadata"
        assert capture.request.target_uri == capture.response.target_uri


def test_no_pages(spark, tmp_path):
    write_archive(odd_pages(spark).limit(0), f"{tmp_path}/archive")
    assert assemble_captures(read_records(spark, f"{tmp_path}/archive")).collect() == []


def test_records_compressed_one_by_one(spark, tmp_path):
    block = os.urandom(100_000) + b"a" * 300_000
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    whole = [record % (i, i * 100_000, block[: i * 100_000]) for i in range(5)]
    for data in (b"".join(whole), gzip.compress(b"".join(whole)), b"".join(map(gzip.compress, whole))):
        found = list(records(memoryview(data)))
        assert [b for _, b in found] == [block[: i * 100_000] for i in range(5)]
        assert [h["warc-record-id"] for h, _ in found] == [f"<urn:x:{i}>" for i in range(5)]


def test_captures_without_requests_keep_their_row(spark):
    columns = "type string, record_id string, concurrent_to string"
    rows = [("response", "a", None), ("request", "b", "a"), ("request", "c", "a"), ("response", "d", None), ("metadata", "e", "gone")]
    found = {r.record_id: r for r in assemble_captures(spark.createDataFrame(rows, columns)).collect()}
    assert set(found) == {"a", "d"} and found["a"].request.record_id == "b"
    assert found["d"].request is None and found["d"].metadata is None


def test_listed_captures_of_all_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    first = {}
    for page in sorted(pages):
        first.setdefault(page.html, page.page_id)
    expected = set()
    for page in pages:
        data = (page.html or "").encode()
        again = len(data) >= 100 and first[page.html] != page.page_id
        digest = hashlib.sha256(data).hexdigest()
        expected.add((page.page_id, len(data), digest, "revisit" if again else "response", first[page.html] if again else None))
    assert {tuple(r)[:5] for r in page_archive(spark, sf001).collect()} == expected
