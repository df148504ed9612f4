"""Web archives: writing pages as WARC records, and reading captures back."""

from __future__ import annotations

import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.session import checkpointed as saved

END = "\r\n"
#: Payloads shorter than this are always written in full.
LEAST_REVISIT_BYTES = 100
#: Captures in one archive file at most.
FILE_CAPTURES = 5000

#: One row per record: the headers that matter here, the length that its HTTP headers state, and its payload.
RECORD = {
    "type": "string",
    "record_id": "string",
    "concurrent_to": "string",
    "refers_to": "string",
    "target_uri": "string",
    "date": "string",
    "payload_digest": "string",
    "http_length": "long",
    "payload_bytes": "long",
    "payload_sha256": "string",
    "payload": "binary",
}
_HEADERS = (
    "warc-type",
    "warc-record-id",
    "warc-concurrent-to",
    "warc-refers-to",
    "warc-target-uri",
    "warc-date",
    "warc-payload-digest",
)
_ARROW = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[k]) for n, k in RECORD.items()])


# Writing


def _record(kind: str, record_id: Column, uri: Column, date: Column, block: Column, mime: str, *more: Column) -> Column:
    """A record without the two line ends that follow every record; headers that are null are left out."""
    header = F.concat_ws(
        END,
        F.lit("WARC/1.1"),
        F.lit(f"WARC-Type: {kind}"),
        F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        *more,
        F.lit(f"Content-Type: {mime}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return F.concat(header, F.lit(END * 2), block)


def _urn(kind: str, id_: Column) -> Column:
    return F.concat(F.lit(f"<urn:capture:{kind}:"), F.coalesce(id_.cast("string"), F.lit("")), F.lit(">"))


def _one_line(text: Column) -> Column:
    """``text`` fit for a header: without line ends."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\r\n]+", " ")


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write three records per page to WARC files below ``path``: a response, its request, and metadata.

    The response holds the page in UTF-8.  Of pages with equal content of at
    least 100 bytes, the one with the smallest id is written in full; the others
    become revisit records that refer to it.  ``path`` must not exist.  Files
    are compressed as a whole; ``read_records`` also reads files from elsewhere,
    compressed record by record.

    A null page is empty, a null address too.  Rows that repeat an id are each
    written, under the same record id; pages without an id are written in full.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    page = pages.select(
        F.col(id_col).alias("id"), _one_line(F.col(url_col)).alias("uri"), html.alias("html"), F.sha2(html, 256).alias("sha")
    )
    digests = saved(page.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).where("id is not null").select("id", "sha").distinct())
    copied = saved(digests.groupBy("sha").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    revisits = digests.join(copied.select("sha", "first"), "sha").where("id <> first")
    page = page.join(revisits, ["id", "sha"], "left")
    id_, uri, at = F.col("id"), F.col("uri"), F.lit(date)
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(END * 2),
    )
    digest = F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("sha"))
    response = _record("response", _urn("response", id_), uri, at, F.concat(http, "html"), "application/http; msgtype=response", digest)
    revisit = _record(
        "revisit",
        _urn("response", id_),
        uri,
        at,
        http,
        "application/http; msgtype=response",
        digest,
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Refers-To: "), _urn("response", F.col("first"))),
    )
    beside = F.concat(F.lit("WARC-Concurrent-To: "), _urn("response", id_))
    get = F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{END * 2}"))
    request = _record("request", _urn("request", id_), uri, at, get, "application/http; msgtype=request", beside)
    about = F.concat(F.lit("charset-detected: utf-8"), F.lit(END))
    metadata = _record("metadata", _urn("metadata", id_), uri, at, about, "application/warc-fields", beside)

    between = F.lit(END * 2)
    capture = F.concat(F.when(F.col("first").isNull(), response).otherwise(revisit), between, request, between, metadata)
    writer = page.select(capture.alias("value")).write.option("lineSep", END * 2).option("maxRecordsPerFile", FILE_CAPTURES)
    writer.option("compression", "gzip").text(path)


# Reading


class _Unpacked(io.RawIOBase):
    """The content of a file that may be gzip members one after the other, unpacked as it is read."""

    def __init__(self, data: memoryview) -> None:
        self.data, self.at = data, 0
        self.packed = bytes(data[:2]) == b"\x1f\x8b"
        self.member = zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        out = b""
        while not out and self.at < len(self.data):
            part = self.data[self.at : self.at + min(len(buffer), 1 << 16)]
            self.at += len(part)
            if self.packed:
                if self.member.eof:
                    self.member = zlib.decompressobj(31)
                out = self.member.decompress(part, len(buffer))
                self.at -= len(self.member.unused_data if self.member.eof else self.member.unconsumed_tail)
            else:
                out = part
        if self.packed and not out and not self.member.eof:
            out = self.member.decompress(b"", len(buffer))  # what the last call had no room for
        buffer[: len(out)] = out
        return len(out)


def records(data: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers in lower case, block) of every record of a WARC file."""
    file = io.BufferedReader(_Unpacked(data), 1 << 16)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record below ``path`` with the columns of ``RECORD``.

    ``payload`` is what follows the HTTP headers, or the whole block where there
    are none; without ``payloads`` it is null and only its length and digest are
    kept.  ``http_length`` is the length that the HTTP headers state.
    """

    def row(headers: dict[str, str], block: bytes) -> tuple:
        length, payload = None, block
        if headers.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            for line in head.lower().split(b"\r\n"):
                if line.startswith(b"content-length:"):
                    length = int(line.partition(b":")[2])
        digest = hashlib.sha256(payload).hexdigest()
        return (*map(headers.get, _HEADERS), length, len(payload), digest, payload if payloads else None)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

    def parse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for file in part.column(0):
                rows, size = [], 0
                for headers, block in records(memoryview(file.as_buffer())):
                    rows.append(row(headers, block))
                    size += 200 + payloads * len(block)
                    if size > 1 << 23:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(map(" ".join, RECORD.items())))


def assemble_captures(found: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, its request and its metadata.

    Requests and metadata are joined to the response that their concurrent-to
    identifier names.  A response without them keeps its row, with nulls.  Of
    several requests or metadata records of one response, the one with the
    smallest id is taken.
    """
    columns = found.columns
    response = found.where(F.col("type").isin("response", "revisit")).select("record_id", F.struct(*columns).alias("response"))
    captures = response
    for kind in ("request", "metadata"):
        beside = found.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
        one = beside.groupBy(F.col("concurrent_to").alias("record_id")).agg(
            F.min(F.struct("record_id", *(c for c in columns if c != "record_id"))).alias(kind)
        )
        captures = captures.join(one, "record_id", "left")
    return captures
