"""Web archives without repeated payloads.

Records with equal payloads are found by digest.  One keeps its payload as a response; the others become
revisit records that refer to it.  Archives are written and read by Spark, so any storage it knows will do.
"""

from __future__ import annotations

import gzip
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.staging import BATCH_BYTES, corpus_table, staging_path

CRLF = "\r\n"
ID = "urn:page:"
#: Size at which an archive is closed.  A task holds one compressed archive in memory, whether it writes or reads.
ARCHIVE_BYTES = 32 << 20
FIELDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 digest of a text's UTF-8 bytes in upper-case base32: each ten hex digits give eight."""
    digits = F.sha1(text)
    part = lambda i: F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0")
    return F.translate(F.concat(*map(part, (1, 11, 21, 31))), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``records`` (``page_id, payload_digest, payload_bytes, payload_sha256``, more) with ``record_type`` and ``refers_to``.

    Headers alone are shuffled by digest to find each payload's original, the record with the largest id.
    Only originals of several records are joined back.  Payloads under ``min_bytes`` are always kept, and so
    are those of which no record has an id.  Rows that repeat the original's id stay responses.  A second digest,
    ``payload_sha256``, tells apart payloads made to share their SHA-1.
    """
    same = ["payload_digest", "payload_bytes", "payload_sha256"]
    originals = (records.where(F.col("payload_bytes") >= min_bytes).groupBy(*same)
                 .agg(F.max("page_id").alias("_original"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    joined = records.join(originals, same, "left").drop("payload_sha256")
    again = F.col("_original").isNotNull() & ~F.col("_original").eqNullSafe(F.col("page_id"))
    return joined.withColumn("record_type", F.when(again, "revisit").otherwise("response")).withColumn("refers_to", F.when(again, F.col("_original"))).drop("_original")


def record_text(record: dict[str, Column]) -> Column:
    """One WARC record of a page, with fresh headers; a revisit has no payload, and a page without id a record id without number."""
    revisit = record["record_type"] == "revisit"
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(CRLF))
    number = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}"), line("Content-Type", F.lit("text/html; charset=utf-8")),
                    line("Content-Length", number(record["payload_bytes"])), F.lit(CRLF))
    block = F.concat(http, F.when(revisit, "").otherwise(record["payload"]))
    url = F.regexp_replace(F.coalesce(record["url"], F.lit("")), r"[\r\n]+", " ")
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"), line("WARC-Type", record["record_type"]), line("WARC-Record-ID", F.lit(f"<{ID}"), number(record["page_id"]), F.lit(">")),
        line("WARC-Date", now), line("WARC-Target-URI", url), line("WARC-Payload-Digest", F.lit("sha1:"), record["payload_digest"]),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.lit(f"<{ID}"), number(record["refers_to"]), F.lit(">")),
                                 line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", number(F.octet_length(block))), F.lit(CRLF), block)


def closing_record() -> bytes:
    """The compressed ``warcinfo`` record that ends each archive of one write."""
    about = "format: WARC File Format 1.1" + CRLF
    head = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid4().urn}>", "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "Content-Type": "application/warc-fields", "Content-Length": len(about)}
    return gzip.compress("".join([f"WARC/1.1{CRLF}", *(f"{k}: {v}{CRLF}" for k, v in head.items()), CRLF, about, CRLF * 2]).encode())


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files under ``path``, each payload once.

    Each record is compressed by itself, so readers can jump to it.  An archive is closed once it has ``archive_bytes``.
    Its name ends in ``.txt``, as Spark's text writer calls all its files.  Of repeated rows, each gets a record.
    A null html counts as empty; other columns are left out.  Line breaks in an url become blanks.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = bytearray()
        for batch in batches:
            for record in batch.column(0):
                archive += gzip.compress(record.as_py().encode() + 2 * CRLF.encode(), 6)
                if len(archive) >= archive_bytes:
                    yield pa.RecordBatch.from_pydict({"archive": [bytes(archive)]})
                    archive.clear()
        if archive:
            yield pa.RecordBatch.from_pydict({"archive": [bytes(archive)]})

    payload = F.coalesce("html", F.lit(""))
    records = resolve_revisits(pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("payload_digest"),
                                            F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_sha256")), min_bytes)
    text = record_text({c: F.col(c) for c in records.columns})
    archives = records.select(text.alias("record")).mapInArrow(pack, "archive binary")
    # The text writer stores a value's bytes as they are, then its line separator, here the closing record byte by byte.
    (archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1)
     .option("encoding", "ISO-8859-1").option("lineSep", closing_record().decode("ISO-8859-1")).text(path))


def _headers(file: BinaryIO) -> dict[str, str]:
    """Header fields up to the next empty line."""
    lines = iter(lambda: file.readline().decode().removesuffix(CRLF), "")
    return dict(line.split(": ", 1) for line in lines)


def parse_archive(file: BinaryIO) -> Iterator[dict]:
    """The pages' records in an uncompressed WARC file, one at a time.  A response's digest is taken from its payload, a revisit's from its header."""
    while file.readline():
        head = _headers(file)
        block = BytesIO(file.read(int(head["Content-Length"])))
        file.read(2 * len(CRLF))
        if head["WARC-Type"] == "warcinfo":
            continue
        block.readline()
        http, payload = _headers(block), block.read()
        revisit = head["WARC-Type"] == "revisit"
        number = lambda name: int(digits) if (digits := head[name].removeprefix(f"<{ID}").removesuffix(">")) else None
        yield {"page_id": number("WARC-Record-ID"), "url": head["WARC-Target-URI"], "record_type": head["WARC-Type"],
               "refers_to": number("WARC-Refers-To") if revisit else None,
               "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
               "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else b32encode(sha1(payload).digest()).decode(),
               "html": None if revisit else payload.decode()}


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of all archives under ``path``, with their html if ``payloads``; a revisit's html is null."""
    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
             ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), *[("html", pa.string())] * payloads]
    schema = pa.schema(kinds)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for record in parse_archive(gzip.open(BytesIO(content.as_py()))):
                    held.append(record if payloads else {**record, "html": None})
                    size += len(record["html"] or "") if payloads else 100
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, FIELDS + ", html string" * payloads)


def web_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Write ``pages`` as archives with each payload once, and read the records back."""
    path = staging_path(spark, "archives")
    write_archives(corpus_table(spark, root, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
