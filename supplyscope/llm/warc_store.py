"""Content-addressed web archive: payloads once, record headers apart, records rebuilt by joins.

``write_archive`` stores two tables in a folder: ``payloads`` holds every
distinct payload under its SHA-256 digest, ``headers`` the exact WARC header
block of every record with the digest of its payload. Records whose payload is
an earlier record's are written as revisits and hold no block of their own.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are always written as full responses.
MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "<urn:page:"

#: Control characters and line separators, which would break a header line.
_BREAKS = [chr(c) for c in (*range(32), *range(127, 160), 0x2028, 0x2029)]


def _header_safe(url: Column) -> Column:
    """``url`` with control characters and line separators percent-encoded."""
    safe = url
    for c in _BREAKS:
        safe = F.replace(safe, F.lit(c), F.lit("".join(f"%{b:02X}" for b in c.encode())))
    return F.when(url.rlike(r"[\x00-\x1F\x7F-\x{9F}\x{2028}\x{2029}]"), safe).otherwise(url)


def _header(record_type: Column, page_id: Column, url: Column, sha1: Column, length: Column, refers_to: Column, date: str) -> Column:
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    block = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", record_type),
        line("WARC-Record-ID", F.concat(F.lit(_RECORD_ID), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        F.when(url.isNotNull(), line("WARC-Target-URI", _header_safe(url))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1)),
        F.when(refers_to.isNotNull(), F.concat(
            line("WARC-Refers-To", F.concat(F.lit(_RECORD_ID), refers_to.cast("string"), F.lit(">"))),
            line("WARC-Profile", F.lit(_REVISIT_PROFILE)),
        )).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(refers_to.isNotNull(), F.lit(0)).otherwise(length).cast("string")),
        F.lit("\r\n"),
    )
    return block


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write the pages (page_id, url, html) as an archive into the new folder ``folder``.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes the
    one with the largest page_id is the response and the others revisit it. A
    null html is an empty payload, a null url leaves its header out, line breaks
    and control characters in a url are percent-encoded, and rows
    with a null page_id only count as the response where no other row holds
    the payload. Repeated rows give repeated records. An equal digest with
    different bytes stops the job. Pages carry no time of capture, so all
    records are dated with the time of this call.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), body.alias("payload"))
    records = records.withColumn("sha256", F.unhex(F.sha2("payload", 256))).withColumn("length", F.octet_length("payload").cast("long"))
    check = F.xxhash64("payload")
    payloads = records.groupBy("sha256").agg(
        F.first("payload").alias("payload"), F.min(check).alias("low"), F.max(check).alias("high")
    )
    payloads.select(
        "sha256",
        F.when(F.col("low") == F.col("high"), F.col("payload"))
        .otherwise(F.raise_error("two payloads share a SHA-256 digest").cast("binary"))
        .alias("payload"),
    ).write.parquet(f"{folder}/payloads")

    slim = records.select("page_id", "url", "sha256", "length", F.sha1("payload").alias("sha1"))
    owners = slim.where(F.col("length") >= min_revisit_bytes).groupBy("sha256").agg(F.max("page_id").alias("owner"))
    joined = slim.join(owners, "sha256", "left")
    refers_to = F.when(F.col("owner").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("owner")), F.col("owner"))
    kind = F.when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    joined.withColumn("refers_to", refers_to).select(
        _header(kind, F.col("page_id"), F.col("url"), F.col("sha1"), F.col("length"), F.col("refers_to"), date).alias("header"),
        "sha256",
    ).write.parquet(f"{folder}/headers")


def _field(name: str) -> Column:
    return F.regexp_extract("header", f"\r\n{name}: ([^\r\n]*)", 1)


def _page(column: Column) -> Column:
    return F.regexp_extract(column, f"^{_RECORD_ID}(-?[0-9]+)>$", 1).try_cast("long")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: page_id, payload_bytes, payload_digest, record_type and refers_to.

    All columns are read from the rebuilt records: types and references from
    their headers, size and digest from the block behind the header, or for a
    revisit from the payload it stands for. A record whose header names
    another digest than these bytes have stops the job.
    """
    head = F.substring_index(F.col("record").cast("string"), "\r\n\r\n", 1)
    parsed = read_records(spark, folder).withColumn("header", head).select(
        "page_id",
        "record",
        "payload",
        (F.octet_length("header") + 5).alias("start"),
        _field("Content-Length").cast("int").alias("length"),
        _field("WARC-Type").alias("record_type"),
        _page(_field("WARC-Refers-To")).alias("refers_to"),
        F.regexp_extract("header", "\r\nWARC-Payload-Digest: sha1:([0-9a-f]+)", 1).alias("named"),
    )
    block = F.substring("record", F.col("start"), F.col("length"))
    body = F.when(F.col("record_type") == "response", block).otherwise(F.col("payload"))
    found = parsed.select(
        "page_id", F.octet_length(body).cast("long").alias("payload_bytes"), F.sha1(body).alias("found"), "named", "record_type", "refers_to"
    )
    digest = F.when(F.col("named") == F.col("found"), F.col("found")).otherwise(
        F.raise_error("a record's payload differs from the digest in its header").cast("string")
    )
    return found.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as written to a WARC file: page_id, record (bytes) and the page's payload."""
    stored = spark.read.parquet(f"{folder}/payloads")
    headers = spark.read.parquet(f"{folder}/headers")
    block = F.when(_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(stored, "sha256").select(
        _page(_field("WARC-Record-ID")).alias("page_id"),
        F.concat(F.col("header").cast("binary"), block, F.lit(b"\r\n\r\n")).alias("record"),
        "payload",
    )
