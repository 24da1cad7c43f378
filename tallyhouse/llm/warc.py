"""Web archives: writing pages as WARC records and assembling captures from them.

Each page becomes three records: the request, the response (or a revisit, where an
earlier page has the same payload) and a metadata record.  Requests and metadata
name their response as concurrent.  Records are written with Spark's text writer,
whose line separator is the separator of WARC records, so the files are valid
gzipped archives, written and committed by the usual distributed means.

Reading goes by content lengths, so a payload may hold anything.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..config import table_path, work_dir

LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000
BATCH_BYTES = 8 << 20
RECORD_SCHEMA = ("record_type string, record_id string, concurrent_to string, refers_to string, "
                 "uri string, payload_digest string, http_length long, content binary")


def record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]],
           content: Column) -> Column:
    """The text of one record without its end; headers with a null value are left out."""
    lines = [("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind), ("WARC-Record-ID", record_id),
             *headers, ("Content-Length", F.octet_length(content).cast("string"))]
    return F.concat(F.lit("WARC/1.1\r\n"),
                    F.concat_ws("\r\n", *(F.concat(F.lit(f"{name}: "), value) for name, value in lines)),
                    F.lit("\r\n\r\n"), content)


def record_name(page: Column, part: str) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(f":{part}>"))


def write_pages(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped archives in the new folder ``path``.

    The payload is the html in UTF-8; null counts as empty.  Of equal payloads of at
    least ``LEAST_REVISIT_BYTES`` that of the smallest page_id is stored, and the
    others are revisits that refer to it.  Line breaks and blanks in an address are
    written as %20; a null address gives no target.  Other columns are ignored.
    """
    page = F.col("page_id")
    body = pages.select("page_id", F.regexp_replace("url", r"\s", "%20").alias("uri"),
                        F.coalesce("html", F.lit("")).alias("payload"))
    body = body.withColumns({"bytes": F.octet_length("payload"),
                             "digest": F.sha2(F.encode("payload", "UTF-8"), 256)})
    firsts = (body.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    body = body.join(firsts, "digest", "left")
    revisit = F.coalesce(page != F.col("first"), F.lit(False))
    response = record_name(page, "response")
    common = [("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
              ("WARC-Target-URI", F.col("uri"))]
    linked = [*common, ("WARC-Concurrent-To", response)]
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    records = F.array(
        record("request", record_name(page, "request"),
               [*linked, ("Content-Type", F.lit("application/http; msgtype=request"))],
               F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))),
        record(F.when(revisit, "revisit").otherwise("response"), response,
               [*common, ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
                ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/"
                                                 "identical-payload-digest")),
                ("WARC-Refers-To", F.when(revisit, record_name(F.col("first"), "response"))),
                ("Content-Type", F.lit("application/http; msgtype=response"))],
               F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))),
        record("metadata", record_name(page, "metadata"),
               [*linked, ("Content-Type", F.lit("application/warc-fields"))],
               F.concat(F.lit("page-id: "), page.cast("string"), F.lit("\r\n"))))
    (body.select(F.explode(records).alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_headers(lines: bytes) -> dict[str, str]:
    fields = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace")
            for name, _, value in fields}


def records_in(archive: bytes) -> Iterator[tuple]:
    """The records of one archive file, gzipped as a whole, by record, or not at all."""
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        warc = parse_headers(b"".join(head).rstrip(b"\r\n"))
        length = int(warc["content-length"])
        content = stream.read(length)
        if len(content) < length:
            raise ValueError(f"record {warc.get('warc-record-id')} is cut off")
        http_length = None
        if warc.get("warc-type") in ("response", "revisit") and content.startswith(b"HTTP/"):
            lines, _, content = content.partition(b"\r\n\r\n")
            declared = parse_headers(lines).get("content-length", "")
            http_length = int(declared) if declared.isdigit() else None
        yield (warc.get("warc-type"), warc.get("warc-record-id"), warc.get("warc-concurrent-to"),
               warc.get("warc-refers-to"), warc.get("warc-target-uri"), warc.get("warc-payload-digest"),
               http_length, content)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, one row each.

    ``content`` is the record's block, for HTTP responses without their header, of
    which ``http_length`` keeps the declared content length.  A damaged archive
    fails the job.  Each file is read whole by one task.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_type", pa.string()), ("record_id", pa.string()),
                            ("concurrent_to", pa.string()), ("refers_to", pa.string()),
                            ("uri", pa.string()), ("payload_digest", pa.string()),
                            ("http_length", pa.int64()), ("content", pa.binary())])

        def batch(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

        for files in batches:
            for archive in files["content"]:
                rows, size = [], 0
                for row in records_in(archive.as_py()):
                    rows.append(row)
                    size += len(row[-1]) + 200
                    if size > BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with its request and metadata.

    Request and metadata records are found by the response they name as concurrent;
    a capture without one of them has null there.  Returns record_id, uri, response
    (type, refers_to, digest, bytes: all of the full payload, also for a revisit),
    request and metadata (each content as text).
    """
    digest = F.when(F.col("record_type") == "revisit", F.regexp_replace("payload_digest", "^sha256:", "")
                    ).otherwise(F.sha2("content", 256))
    size = F.when(F.col("record_type") == "revisit", F.col("http_length")).otherwise(F.octet_length("content"))
    responses = (records.where("record_type in ('response', 'revisit')")
                 .select("record_id", "uri",
                         F.struct(F.col("record_type").alias("type"), "refers_to", digest.alias("digest"),
                                  size.cast("long").alias("bytes")).alias("response")))
    text = F.decode("content", "UTF-8")
    others = (records.where("record_type in ('request', 'metadata')")
              .groupBy(F.col("concurrent_to").alias("record_id"))
              .agg(F.max(F.when(F.col("record_type") == "request", text)).alias("request"),
                   F.max(F.when(F.col("record_type") == "metadata", text)).alias("metadata")))
    return responses.join(others, "record_id", "left")


def archived_pages(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Archive the table ``pages``, read the archives back and describe every capture.

    ``path`` is a new folder for the archives; by default one in the session's shared
    folder.  Returns page_id, payload_bytes, payload_digest, record_type and
    refers_to, the page that a revisit repeats.
    """
    path = path or work_dir(spark, "warc")
    write_pages(spark.read.parquet(table_path(folder, "pages")), path)
    page = F.regexp_extract("metadata", r"page-id: (-?\d+)", 1).cast("long")
    return captures(read_records(spark, path)).select(
        page.alias("page_id"), F.col("response.bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        F.regexp_extract("response.refers_to", r"^<urn:page:(-?\d+):", 1).try_cast("long").alias("refers_to"))
