"""Web captures as WARC archives: writing them, and assembling them again.

Each capture is three records: the request, the response (or a revisit, where another
capture has the same payload) and metadata about it.  Request and metadata name their
response in WARC-Concurrent-To, which is how a reader puts a capture together.

Archives are written by Spark's text writer, a record per line of its own separator, and
compressed; reading parses records by their Content-Length, so payloads may contain anything.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.session import written

CRLF = "\r\n"
MIN_REVISIT_BYTES = 100  # shorter payloads are always stored
RECORDS_PER_FILE = 6_000  # bounds an archive's size, which a reader holds as a whole while it is compressed
BATCH_BYTES = 8 << 20  # payload bytes a reader hands on at once

RECORDS = "record_id string, record_type string, concurrent_to string, refers_to string, uri string, payload_digest string, content binary"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null; line breaks in the value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(CRLF)), F.lit(""))


def _record(kind: Column | str, record_id: Column, content: Column, **fields: Column) -> Column:
    """One record as text: version, header, an empty line, content."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    names = {"refers_to": "WARC-Refers-To", "concurrent_to": "WARC-Concurrent-To", "uri": "WARC-Target-URI", "digest": "WARC-Payload-Digest", "mime": "Content-Type"}
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", record_id),
        _field("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        *[_field(names[k], v) for k, v in fields.items()],
        _field("Content-Length", F.octet_length(content).cast("string")),
        F.lit(CRLF),
        content,
    )


def record_name(capture: Column, part: str = "") -> Column:
    """The record id of a part of a capture, a struct of ``page_id`` and ``hash``."""
    page = F.coalesce(capture["page_id"].cast("string"), F.lit("none"))
    return F.concat(F.lit("<urn:capture:"), page, F.lit(":"), F.hex(capture["hash"]), F.lit(f"{part}>"))


def page_id(record_id: Column) -> Column:
    """The page id that a record's name holds, or null."""
    return F.regexp_extract(record_id, "<urn:capture:(-?[0-9]+):", 1).try_cast("long")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a capture of each row of ``pages`` (page_id, url, html) to archives below ``path``.

    Of captures with equal payloads of at least MIN_REVISIT_BYTES bytes, the one with the smallest id
    is stored and the others become revisits of it.  A null html is an empty payload; a null url
    leaves out the target.  Rows without an id are always stored.  Other columns are not written.
    Record ids name the page and a hash of its url and html, so pages that share an id are captures of their own.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        "page_id", F.col("url").cast("string").alias("url"), payload.alias("html"),
        F.sha2(payload.cast("binary"), 256).alias("digest"), F.octet_length(payload).alias("bytes"),
    ).withColumn("own", F.struct("page_id", F.xxhash64("url", "digest").alias("hash")))
    shared = rows.where((F.col("bytes") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull()).groupBy("digest")
    firsts = written(shared.agg(F.min("own").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    rows = rows.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("page_id").isNotNull() & (F.col("own") > F.col("first")), F.lit(False))
    own, url, mime = record_name(F.col("own")), F.col("url"), F.lit("application/http")
    digest = F.concat(F.lit("sha256:"), F.col("digest"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"), F.when(revisit, "").otherwise(F.col("html")))
    get = F.concat(F.lit("GET "), F.regexp_replace(F.coalesce("url", F.lit("/")), r"\s", "%20"), F.lit(f" HTTP/1.1{CRLF}{CRLF}"))
    about = F.concat(F.lit("payload-bytes: "), F.col("bytes").cast("string"), F.lit(CRLF))
    records = F.array(
        _record("request", record_name(F.col("own"), ":request"), get, concurrent_to=own, uri=url, mime=mime),
        _record(
            F.when(revisit, "revisit").otherwise("response"), own, http,
            refers_to=F.when(revisit, record_name(F.col("first"))), uri=url, digest=digest, mime=mime,
        ),
        _record("metadata", record_name(F.col("own"), ":metadata"), about, concurrent_to=own, uri=url, mime=F.lit("application/warc-fields")),
    )
    lines = rows.select(F.explode(records).alias("value"))
    lines.write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive, compressed or not; one is unpacked at a time."""
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"),
            "uri": fields.get("warc-target-uri"),
            "payload_digest": fields.get("warc-payload-digest"),
            "content": stream.read(int(fields.get("content-length", 0))),
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder."""
    schema = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.string()) for c in RECORDS.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for archive in batch.column(0):
                for record in parse_records(archive.as_py()):
                    rows.append(record)
                    size += len(record["content"])
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response``, and arrays ``requests`` and ``metadata``.

    A capture is a response or revisit and all records concurrent to it.  Captures of which only
    requests or metadata are there have a null response.  Records of other types are left out.
    Each has all columns of ``records`` but ``concurrent_to``; what is not needed is best dropped before.
    """
    body = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    responses = records.where(F.col("record_type").isin("response", "revisit")).select(F.col("record_id").alias("capture_id"), body.alias("response"))
    joined = responses
    for kind, name in (("request", "requests"), ("metadata", "metadata")):
        own = records.where(F.col("record_type") == kind).groupBy(F.col("concurrent_to").alias("capture_id"))
        joined = joined.join(own.agg(F.collect_list(body).alias(name)), "capture_id", "full_outer")
    return joined


def payload_of(content: Column) -> Column:
    """The body of an HTTP message."""
    return F.substring(content, F.position(F.lit(CRLF * 2).cast("binary"), content) + 4, F.octet_length(content))


def payloads(records: DataFrame) -> DataFrame:
    """Each capture with its ``record_type``, ``refers_to``, and the length and SHA-256 of its payload as it was read back.

    A revisit has those of the response it refers to; they are null where that response is missing.
    Payloads are digested before captures are assembled, so that none is shuffled.
    """
    body = payload_of(F.col("content"))
    digested = records.select(
        "record_id", "record_type", "concurrent_to", "refers_to",
        F.octet_length(body).cast("long").alias("payload_bytes"), F.sha2(body, 256).alias("payload_digest"),
    )
    found = assemble_captures(digested).where("response is not null").select("capture_id", "response.*").drop("record_id")
    # Written first: very many captures may refer to one response, and are then split over tasks.
    found = written(found, "captures")
    stored = found.where("record_type = 'response'").select(F.col("capture_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = found.where("record_type = 'revisit'").select("capture_id", "record_type", "refers_to")
    revisits = revisits.join(stored.dropDuplicates(["refers_to"]), "refers_to", "left")
    return found.where("record_type = 'response'").unionByName(revisits)
