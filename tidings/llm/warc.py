"""Web captures as WARC archives: writing pages, and assembling captures from archives.

A capture is a request, a response and a metadata record. Payloads that occur
several times are stored once: one capture has the response, the others have
revisit records that refer to it. When archives are read, records are put
together by their ``WARC-Concurrent-To`` identifiers, whichever of them names
the other, and revisits get what the response they refer to has.

Spark's own text writer produces the archives. A WARC record ends in two empty
lines, which serve as the line separator, and each file is one gzip stream.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.joins import bounded_broadcast
from tidings.llm.storage import stored

VERSION = "WARC/1.1"
END = "\r\n"
#: Records of a file, which bounds what one task reads at a time.
FILE_RECORDS = 60_000
#: Payload bytes after which a batch of records is passed on.
BATCH_BYTES = 16 * 1024**2
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digits of Spark's base 32 and of RFC 4648.
DIGITS = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

RECORDS = pa.schema([("kind", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string()),
                     ("refers_to", pa.string()), ("target", pa.string()), ("fields", pa.map_(pa.string(), pa.string())),
                     ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
RECORD_SCHEMA = ("kind string, record_id string, concurrent_to string, refers_to string, target string, "
                 "fields map<string, string>, payload binary, payload_bytes long, payload_digest string")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives name it."""
    sha1 = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha1, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), *DIGITS)


def _uri(kind: str, name: Column) -> Column:
    """A record identifier made from a name that no other record of its kind has."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(F.concat(F.lit(kind), name)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: str, headers: dict[str, Column], block: Column) -> Column:
    """One record without its end; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(END)) for name, value in headers.items()]
    return F.concat(F.lit(f"{VERSION}{END}WARC-Type: {kind}{END}"), *(F.coalesce(line, F.lit("")) for line in lines),
                    F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END + END), block)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: datetime | None = None) -> None:
    """Write a capture of each page to archives in the new folder ``path``.

    Among pages of equal payload the one with the largest key is the response
    (each of them if several rows have that key) and the others revisit it. A
    null payload is an empty one. A null key is the smallest and stays null; a
    page without a URL has records without a target. Spaces and controls in
    URLs are percent-encoded. ``date`` is the time of the captures, by default now.
    """
    captured = F.lit(f"{(date or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    rows = pages.select(F.col(key).cast("string").alias("key"), F.col(key).alias("rank"), F.col(url).alias("url"),
                        F.coalesce(html, F.lit("")).alias("html")).withColumn("digest", payload_digest(F.col("html")))
    repeated = stored(rows.groupBy("digest").agg(F.max("rank").alias("latest"), F.count("*").alias("n")).where("n > 1")
                      .select(F.col("digest").alias("of"), "latest"), "repeated")
    named = (rows.join(bounded_broadcast(repeated), F.col("digest") == F.col("of"), "left")
             .withColumn("revisit", F.col("of").isNotNull() & ~F.col("rank").eqNullSafe(F.col("latest")))
             .withColumn("name", F.uuid()))
    encoded = F.regexp_replace("url", r"\s", "%20")
    encoded = F.regexp_replace(encoded, r"\p{Cntrl}", "%00")
    request, response = _uri("request", F.col("name")), _uri("response", F.col("digest"))
    shared = {"WARC-Target-URI": encoded, "WARC-Date": captured}
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    reply = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                     F.octet_length("html").cast("string"), F.lit(END + END))
    host = F.coalesce(F.try_parse_url(encoded, F.lit("HOST")), F.lit(""))
    place = F.coalesce(F.regexp_extract(encoded, "^[^:]+://[^/?#]*([^#]*)", 1), F.lit(""))
    place = F.when(place.startswith("/"), place).otherwise(F.concat(F.lit("/"), place))
    http = F.lit("application/http; msgtype=response")
    records = F.array(
        _record("request", {"WARC-Record-ID": request, **shared, "Content-Type": F.lit("application/http; msgtype=request")},
                F.concat(F.lit("GET "), place, F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(END + END))),
        F.when(F.col("revisit"), _record(
            "revisit", {"WARC-Record-ID": _uri("revisit", F.col("name")), "WARC-Concurrent-To": request, **shared,
                        "WARC-Profile": F.lit(IDENTICAL), "WARC-Refers-To": response, "WARC-Payload-Digest": digest,
                        "Content-Type": http}, reply))
        .otherwise(_record("response", {"WARC-Record-ID": response, "WARC-Concurrent-To": request, **shared,
                                        "WARC-Payload-Digest": digest, "Content-Type": http}, F.concat(reply, "html"))),
        _record("metadata", {"WARC-Record-ID": _uri("metadata", F.col("name")), "WARC-Concurrent-To": request, **shared,
                             "Content-Type": F.lit("application/warc-fields")},
                F.coalesce(F.concat(F.lit("page-id: "), "key", F.lit(END)), F.lit(""))))
    (named.select(F.explode(records)).write.option("lineSep", END + END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _fields(lines: bytes) -> dict[str, str]:
    """Named fields as archives and HTTP headers list them, names in lower case."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of an archive, compressed or not, as rows of ``RECORDS``.

    ``fields`` are the HTTP headers of a request, response or revisit, or the
    fields of a metadata record. Digests are those of the payloads as read;
    only revisits, which have none, keep the digest they state. A damaged
    archive gives the records before the damage and then one of the kind
    ``damaged``.
    """
    file = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    try:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("no record where one should start")
            head = bytearray()
            while (line := file.readline()).strip():
                head += line
            head = _fields(bytes(head))
            block = file.read(int(head["content-length"]))
            if len(block) < int(head["content-length"]):
                raise EOFError("the last record is cut short")
            kind, payload = head.get("warc-type"), block
            fields = {}
            if head.get("content-type", "").startswith("application/http"):
                lines, _, payload = block.partition(b"\r\n\r\n")
                fields = _fields(lines.partition(b"\r\n")[2])
            elif head.get("content-type") == "application/warc-fields":
                fields = _fields(block)
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if kind == "revisit":
                payload, size, digest = None, None, head.get("warc-payload-digest", "").removeprefix("sha1:")
            yield (kind, head.get("warc-record-id"), head.get("warc-concurrent-to"), head.get("warc-refers-to"),
                   head.get("warc-target-uri"), list(fields.items()), payload, size, digest)
    except (OSError, EOFError, KeyError, ValueError, zlib.error) as damage:
        yield ("damaged", None, None, None, None, [("error", str(damage))], None, None, None)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), RECORDS.types)],
                                          schema=RECORDS)

    for files in batches:
        for content in files.column("content"):
            for row in parse_archive(content.as_py()):
                rows.append(row)
                size += len(row[6] or b"") + 1000
                if size > BATCH_BYTES:
                    yield batch()
                    rows, size = [], 0
    if rows:
        yield batch()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder (``RECORD_SCHEMA``)."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture.

    ``capture_id`` is the record that the others of a capture name as
    concurrent. ``request``, ``response`` (a response or a revisit, see its
    ``kind``) and ``metadata`` are structs, null where the archives have no
    such record. Records of other kinds are left out. A capture with several
    responses has a row for each.
    """
    named = records.withColumn("capture_id", F.coalesce("concurrent_to", "record_id"))

    def part(name: str, *kinds: str) -> DataFrame:
        rest = [c for c in records.columns if c != "concurrent_to"]
        return named.where(F.col("kind").isin(*kinds)).select("capture_id", F.struct(*rest).alias(name))

    return (part("response", "response", "revisit").join(part("request", "request"), "capture_id", "full")
            .join(part("metadata", "metadata"), "capture_id", "full"))


def captured_pages(found: DataFrame) -> DataFrame:
    """Page, type and full payload of each capture that has a response, revisits resolved.

    ``page_id`` is what the metadata states, ``record_type`` is ``response`` or
    ``revisit``, and ``refers_to`` is the page whose response a revisit refers
    to. A revisit of a response that the archives lack keeps the digest it
    states, with null ``payload_bytes``.
    """
    pages = found.where("response is not null").select(
        F.col("metadata.fields").getItem("page-id").cast("long").alias("page_id"),
        F.col("response.kind").alias("record_type"), F.col("response.payload_bytes").alias("own_bytes"),
        F.col("response.payload_digest").alias("own_digest"),
        F.coalesce("response.refers_to", "response.record_id").alias("answered_by"))
    pages = stored(pages, "captured_pages")
    answers = stored(pages.where("record_type = 'response'").groupBy("answered_by").agg(
        F.max("page_id").alias("answer"), F.max("own_bytes").alias("bytes"), F.max("own_digest").alias("digest")), "answers")
    return pages.join(answers, "answered_by", "left").select(
        "page_id", F.coalesce("bytes", "own_bytes").alias("payload_bytes"),
        F.coalesce("digest", "own_digest").alias("payload_digest"), "record_type",
        F.when(F.col("record_type") == "revisit", F.col("answer")).alias("refers_to"))
