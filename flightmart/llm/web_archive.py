"""A content-addressed web archive: payload bytes stored once, record headers kept exactly.

The archive is two tables in one folder. ``payloads`` holds each different
payload once under its SHA-256 digest; ``records`` holds every record's WARC
header as text with that digest. Joining them gives the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.tables import keep
from flightmart.operators.joins import salted_join

#: Payloads of fewer bytes are always full responses.
MIN_REVISIT_BYTES = 1000
_RECORD_ID = "<urn:page:"


def _line(name: str, value: Column) -> Column:
    """A header line; nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _header(captured_at: str) -> Column:
    revisit = F.col("owner") != F.col("page_id")
    return F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit(_RECORD_ID), F.col("page_id").cast("string"), F.lit(">"))),
        _line("WARC-Date", F.lit(captured_at)),
        # A line end inside an address would begin a header line of its own.
        _line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit(_RECORD_ID), F.col("owner").cast("string"), F.lit(">")))),
        _line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("bytes").cast("string"))), F.lit("\r\n"))


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new ``folder``.

    A null ``html`` is an empty payload, a null ``url`` leaves its header
    line out. Among equal payloads of at least 1,000 bytes the record with
    the largest ``page_id`` is the response and the others revisit it. The
    responses are found from digests alone, pre-aggregated where the pages
    lie. Pages that share a very frequent payload, such as an empty one, meet
    its response in several tasks.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    (hashed.groupBy("sha256").agg(F.first("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))
    listed = keep(hashed.select("page_id", "url", "sha256", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("bytes")), "digests")
    owners = listed.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("sha256").agg(F.max("page_id").alias("owner"))
    (salted_join(listed, owners, "sha256", "left").withColumn("owner", F.coalesce("owner", "page_id"))
     .select("sha256", _header(captured_at).alias("header")).write.option("compression", "zstd").parquet(f"{folder}/records"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, each payload checked against its digest.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (SHA-1 of the payload as stored), ``header``,
    ``payload`` (for revisits that of the record they refer to) and
    ``record``, the original record's bytes. A payload that does not match
    its digest ends the job with an error. The records of a very frequent
    payload are spread over several tasks.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    right = F.sha2("payload", 256) == F.col("sha256")
    payloads = stored.select(
        "sha256", "payload", F.sha1("payload").alias("payload_digest"),
        F.when(right, F.octet_length("payload").cast("long")).otherwise(
            F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("sha256")))).alias("payload_bytes"))

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"\r\n{pattern}\r\n", 1), F.lit(""))

    return salted_join(spark.read.parquet(f"{folder}/records"), payloads, "sha256").select(
        field(rf"WARC-Record-ID: {_RECORD_ID}(-?\d+)>").cast("long").alias("page_id"),
        field(r"WARC-Type: (\w+)").alias("record_type"),
        field(rf"WARC-Refers-To: {_RECORD_ID}(-?\d+)>").cast("long").alias("refers_to"),
        "payload_bytes", "payload_digest", "header", "payload",
        F.concat(F.col("header").cast("binary"), F.when(field(r"WARC-Type: (\w+)") == "response", F.col("payload"))
                 .otherwise(F.lit(b"")), F.lit(b"\r\n\r\n")).alias("record"))
