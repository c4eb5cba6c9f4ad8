"""Web pages as WARC archives, and archives as one nested row for each capture.

A capture is three records: the request, the response (or a revisit, which only
points to a response with the same payload) and metadata. The request and the
metadata name the response or revisit in WARC-Concurrent-To, which is how they
come together again. Records are gzip members of their own, so common WARC tools
can read the archives.

Tasks name their archives uniquely and only the ``manifest`` table makes them
part of the collection, so a repeated task leaves nothing that is read twice.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewise.llm.shared_files import create, open_file
from settlewise.session import cut_lineage

RECORD = ("record_id string, type string, concurrent_to string, refers_to string, url string, digest string, "
          "page_id long, payload binary")
RECORD_SCHEMA = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()),
                           ("refers_to", pa.string()), ("url", pa.string()), ("digest", pa.string()),
                           ("page_id", pa.int64()), ("payload", pa.binary())])
BATCH_BYTES = 8 << 20
DATE = "2024-01-01T00:00:00Z"  # written where the pages have no capture time


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(kind: str, key: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:{key}')}>"


def _record(kind: str, record_id: str, block: bytes, content_type: str, **fields: str | None) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": DATE}
    head |= {name.replace("_", "-"): value for name, value in fields.items() if value is not None}
    head |= {"Content-Type": content_type, "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 3, mtime=0)


def _capture(page_id: int | None, url: str | None, payload: bytes, key: str, original: str | None) -> Iterator[bytes]:
    """The records of one page; ``original`` is the key of the page that holds the payload, if not this one."""
    target = None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")
    path = "/" + (target or "").partition("://")[2].partition("/")[2].partition("#")[0]
    response = _record_id("response", key)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    digest = f"sha1:{payload_digest(payload)}"
    yield _record("request", _record_id("request", key), f"GET {path} HTTP/1.1\r\n\r\n".encode(),
                  "application/http;msgtype=request", WARC_Target_URI=target, WARC_Concurrent_To=response)
    if original is None:
        yield _record("response", response, http + payload, "application/http;msgtype=response",
                      WARC_Target_URI=target, WARC_Payload_Digest=digest)
    else:
        yield _record("revisit", response, http, "application/http;msgtype=response", WARC_Target_URI=target,
                      WARC_Payload_Digest=digest, WARC_Refers_To=_record_id("response", original),
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    fields = b"" if page_id is None else f"page-id: {page_id}\r\n".encode()
    yield _record("metadata", _record_id("metadata", key), fields, "application/warc-fields",
                  WARC_Target_URI=target, WARC_Concurrent_To=response)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives below ``folder``; returns the manifest.

    The payload is the html in UTF-8, a null one is empty. Of pages with equal
    payloads of at least ``least_revisit_bytes`` bytes, the one with the largest
    page_id is stored as response and the others revisit it. Equal rows are one
    capture. Pages without page_id are always responses. A null url has no target;
    line ends in a url are percent-encoded. Other columns are ignored.
    """
    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                          F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    key = F.concat_ws("/", F.coalesce(F.col("page_id").cast("string"), F.lit("-")), F.sha1(F.coalesce("url", F.lit("-"))),
                      "sha1")
    source = source.withColumn("sha1", F.sha1("payload")).withColumn("key", key)
    equal = (source.filter((F.length("payload") >= least_revisit_bytes) & F.col("page_id").isNotNull())
             .groupBy("sha1").agg(F.max(F.struct("page_id", "key")).alias("kept"), F.count("*").alias("n")))
    shared = cut_lineage(equal.filter("n > 1").select("sha1", F.col("kept.key").alias("original")))
    points = (F.col("original") != F.col("key")) & F.col("page_id").isNotNull() & (
        F.length("payload") >= least_revisit_bytes)
    rows = source.join(shared, "sha1", "left").select(
        "page_id", "url", "payload", "key", F.when(points, F.col("original")).alias("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
        with create(f"{folder}/{name}") as file:
            for batch in batches:
                for i in range(batch.num_rows):
                    for record in _capture(*(column[i].as_py() for column in batch.columns)):
                        file.write(record)
                        n += 1
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n], pa.int64())], ["name", "n_records"])

    rows.mapInArrow(run, "name string, n_records long").write.mode("errorifexists").parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def parse_records(file) -> Iterator[dict]:
    """The records of one opened archive, one at a time."""
    with gzip.open(file) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            head = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode().partition(":")
                head[name.lower()] = value.strip()
            block, kind = stream.read(int(head["content-length"])), head["warc-type"]
            fields = dict(x.split(": ", 1) for x in block.decode().splitlines()) if kind == "metadata" else {}
            payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
            digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
            if payload is not None and digest not in (None, payload_digest(payload)):
                raise ValueError(f"payload of {head['warc-record-id']} doesn't match its digest")
            yield {"record_id": head["warc-record-id"], "type": kind, "concurrent_to": head.get("warc-concurrent-to"),
                   "refers_to": head.get("warc-refers-to"), "url": head.get("warc-target-uri"), "digest": digest,
                   "page_id": int(fields["page-id"]) if "page-id" in fields else None, "payload": payload}


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives that the manifest below ``folder`` names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch.column("name").to_pylist()):
            rows, size = [], 0
            with open_file(f"{folder}/{name}") as file:
                for record in parse_records(file):
                    rows.append(record)
                    size += 500 + len(record["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    names = spark.read.parquet(f"{folder}/manifest").select("name")
    return names.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit: record_id, request, response and metadata (nested records).

    Requests and metadata join the record that their concurrent_to names;
    a capture may lack either, and those whose response is missing are left out.
    Of repeated records one stays.
    """
    nested = F.struct(*[c for c in records.columns if c != "concurrent_to"])

    def of(*kinds: str):
        return F.first(F.when(F.col("type").isin(*kinds), nested), ignorenulls=True)

    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("record_id"))
            .agg(of("request").alias("request"), of("response", "revisit").alias("response"),
                 of("metadata").alias("metadata")).filter("response is not null"))
