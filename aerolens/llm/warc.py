"""A content-addressed WARC archive: payload bytes once, exact record headers apart, records by a join.

``payloads`` holds each distinct payload under its SHA-256. ``headers`` holds one row per record with the
record's header block exactly as it stands in a WARC file and the digest of its payload. Reading joins them
and checks every payload against the digest it is stored under.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
RECORD_ID = "urn:page:"
CAPTURED = "1970-01-01T00:00:00Z"  # stands in where the capture time is unknown


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1, as WARC headers write it: five hex digits make four letters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    """A header line; none for a null value. Line breaks in a value would end the line early and become blanks."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0, captured: str = CAPTURED) -> None:
    """Write a record per page: columns ``page_id``, ``url`` and ``html``, in UTF-8; null html is empty.

    Of equal payloads of at least ``min_revisit_bytes`` the one with the largest page id is the response and
    the others revisit it; smaller ones are all responses. Rows that repeat that id are responses too. A null
    id is smaller than any other.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    digested = rows.select("page_id", "url", F.sha2("payload", 256).alias("digest"), base32_sha1(F.col("payload")).alias("sha1"), F.length("payload").cast("long").alias("bytes"))
    rows.select(F.sha2("payload", 256).alias("digest"), "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    responses = digested.groupBy("digest").agg(F.max("page_id").alias("response"))
    revisit = (F.col("bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("response"))
    body_bytes = F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("bytes"), F.lit(CRLF * 2))
    header = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _line("WARC-Date", F.lit(captured)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{RECORD_ID}"), F.col("response").cast("string"), F.lit(">")))),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length(http) + body_bytes),
        F.lit(""),
        http,
    )
    digested.join(responses, "digest").select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/headers")


def _field(name: str, pattern: str) -> Column:
    value = F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, each as its header says.

    Columns: ``page_id``, ``header``, ``payload`` (a revisit's is that of the record it refers to),
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. Size and digest are taken from
    the stored bytes. A payload that doesn't match its digest raises an error.
    """
    whole = F.when(F.sha2("payload", 256) == F.col("digest"), F.length("payload").cast("long"))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest",
        "payload",
        F.coalesce(whole, F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("long")).alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select(
        "page_id",
        "header",
        "payload",
        "payload_bytes",
        "payload_digest",
        _field("WARC-Type", "([a-z]+)").alias("record_type"),
        _field("WARC-Refers-To", f"<{RECORD_ID}([0-9-]+)>").cast("long").alias("refers_to"),
    )


def record_bytes(records: DataFrame) -> DataFrame:
    """Each record as the bytes of a WARC file: ``page_id`` and ``record``. Revisits carry no payload."""
    payload = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select("page_id", F.concat(F.col("header").cast("binary"), payload, F.lit(CRLF * 2).cast("binary")).alias("record"))


def record_complete(records: DataFrame) -> DataFrame:
    """Rebuild each record and add ``complete``: whether as many bytes follow its header as Content-Length says."""
    rebuilt = record_bytes(records.withColumn("page_id", F.struct("*"))).select("page_id.*", "record")
    head = F.octet_length(F.substring_index("header", CRLF * 2, 1)) + len(CRLF * 2)
    stated = F.regexp_extract("header", r"\r\nContent-Length: ([0-9]+)\r\n", 1).cast("long")
    return rebuilt.withColumn("complete", F.octet_length("record") - head - len(CRLF * 2) == stated).drop("record")
