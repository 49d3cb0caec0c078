"""WARC archives in which repeated payloads are stored once and revisited by reference.

:func:`write_archive` turns web pages into WARC/1.1 records. Payload digests
are shuffled without their payloads to find, for every payload that occurs
again, the record that keeps it (the response); the other records become
revisits that name it. The archive is written by Spark's own text writer with
the record separator as line separator, so it lands in any store that Spark
can write, and each task writes one file. :func:`read_archive` parses archives
by their Content-Length headers, whatever the payloads contain.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfunnel.llm.tables import read_table
from tagfunnel.sources.store import work_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URI = "urn:x-page:"
RECORD_FIELDS = ("page_id long, target_uri string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload string")


def resolve_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``page_id, url, payload, payload_bytes, payload_digest, refers_to`` of every page.

    Pages are rows of ``page_id, url, html``; a null html is an empty payload.
    Of the pages whose payloads are equal and have at least ``min_bytes``
    bytes, the one with the largest ``page_id`` keeps the payload and the
    others refer to it; ``refers_to`` is null for all that keep their own.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    records = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long")
                           .alias("payload_bytes"), F.sha1(F.encode(payload, "UTF-8")).alias("payload_digest"))
    headers = pages.select(F.col("page_id").alias("id"), F.sha1(F.encode(payload, "UTF-8")).alias("payload_digest")) \
        .where(F.octet_length(payload) >= min_bytes)
    originals = headers.groupBy("payload_digest").agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1")
    revisits = headers.join(originals, "payload_digest").where("id < original") \
        .select(F.col("id").alias("page_id"), F.col("original").alias("refers_to"))
    return records.join(revisits, "page_id", "left")


def _record_text() -> F.Column:
    """One WARC record without its closing separator, built from the columns of resolve_revisits."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "")
    record_id = F.concat(F.lit(f"<{RECORD_URI}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_id,
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                               "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.when(uri == "", "").otherwise(F.concat(F.lit("\r\nWARC-Target-URI: "), uri)),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <{RECORD_URI}"),
                                 F.col("refers_to").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_archive(pages: DataFrame, path: str, min_bytes: int = 1000, compression: str = "gzip") -> None:
    """Write one record for each page to a new folder of WARC files."""
    resolve_revisits(pages, min_bytes).select(_record_text().alias("value")) \
        .write.option("lineSep", "\r\n\r\n").option("compression", compression).text(path)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of each record of a WARC file, gzipped or not."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, content[end + 4:at]


def _page_of(uri: str | None) -> int | None:
    """The page id in a record URI; null for records of other writers."""
    number = (uri or "").strip("<>").removeprefix(RECORD_URI)
    return int(number) if number.lstrip("-").isdigit() else None


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("target_uri", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.string())])
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for headers, block in parse_records(content.as_py()):
                if headers["warc-type"] not in ("response", "revisit"):
                    continue
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = headers["warc-type"] == "revisit"
                length = int(http.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0]) if revisit \
                    else len(payload)
                digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") if revisit \
                    else hashlib.sha1(payload).hexdigest()
                rows.append((_page_of(headers.get("warc-record-id")), headers.get("warc-target-uri"), headers["warc-type"],
                             _page_of(headers.get("warc-refers-to")), length, digest,
                             None if revisit else payload.decode(errors="replace")))
                held += len(block)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)],
                                                     schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)],
                                                 schema=schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit record of the WARC files in a folder.

    A response has its payload, with length and digest computed from it; a
    revisit has a null payload and the length and digest of the payload that
    it refers to. Files are read whole, one at a time in each task.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parsed, RECORD_FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` to a WARC archive, read it back and describe each record."""
    path = work_dir(spark, "llm", f"warc-{uuid.uuid4().hex}")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
