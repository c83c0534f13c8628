"""A content-addressed web archive: each payload is kept once, and WARC record headers apart from it.

The archive is two tables. ``headers`` has the exact header bytes of every record and the SHA-256 digest
of its payload; ``payloads`` has each distinct payload once, under its digest. Reading joins the two,
after checking that every payload still has its digest, and gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import stored, text_bytes
from strata.session import new_location
from strata.sources.tables import read_table

REVISIT_FROM = 1000  # bytes from which a repeated payload is archived as a revisit
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(date: str) -> Column:
    """The header of a record, up to and with the empty line."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def record(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", record(F.col("refers_to"))), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n")).cast("binary")


def archive(pages: DataFrame, date: str, location: str | None = None, revisit_from: int = REVISIT_FROM) -> str:
    """Archive ``pages`` (page_id, url, html) as records of ``date`` (ISO time) and return the archive's folder.

    Of records with equal payloads of at least ``revisit_from`` bytes the one with the largest page_id is
    a response and the others revisit it; rows that tie for it are all responses, and a null page_id
    counts as the smallest. A null html is an empty payload.
    """
    location = location or new_location(pages.sparkSession, "warc")
    full = pages.select("page_id", "url", text_bytes("html").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    facts = full.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"), F.length("payload").alias("bytes"))
    repeated = stored(facts.groupBy("digest").agg(F.count("*").alias("copies"), F.max("page_id").alias("last"))
                      .filter("copies > 1").select("digest", "last"), "warc_repeated")
    revisits = (F.col("bytes") >= revisit_from) & F.coalesce(F.col("page_id") < F.col("last"), F.col("page_id").isNull())
    (facts.join(repeated, "digest", "left").withColumn("refers_to", F.when(revisits, F.col("last")))
     .select("page_id", "digest", _header(date).alias("header")).write.parquet(f"{location}/headers"))
    alone = full.join(repeated, "digest", "left_anti").select("digest", "payload")
    shared = full.join(repeated, "digest", "left_semi").groupBy("digest").agg(F.any_value("payload").alias("payload"))
    alone.union(shared).write.parquet(f"{location}/payloads")
    return location


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Every record: ``page_id``, ``header`` and its full ``payload``, that of the record it revisits included.

    A payload that has changed is an error.
    """
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("changed payload "), F.col("digest"))))
    payloads = spark.read.parquet(f"{location}/payloads").withColumn("payload", intact)
    return spark.read.parquet(f"{location}/headers").join(payloads, "digest").drop("digest")


def record_type() -> Column:
    """The type that a record's header states."""
    return F.regexp_extract(F.col("header").cast("string"), r"\r\nWARC-Type: (\w+)", 1)


def refers_to() -> Column:
    """The page_id of the record that a revisit's header names, else null."""
    return F.regexp_extract(F.col("header").cast("string"), r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("long")


def original_record() -> Column:
    """A record's original bytes, from its header and payload. A revisit has no content of its own."""
    return F.concat("header", F.when(record_type() == "revisit", F.lit(b"")).otherwise(F.col("payload")), F.lit(b"\r\n\r\n"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archive back, and return what its records say.

    ``record_bytes`` and ``record_sha256`` are the size and digest of the whole record as it would stand in a WARC file.
    """
    location = archive(read_table(spark, tables, "pages", ["page_id", "url", "html"]), "2026-01-01T00:00:00Z")
    records = read_archive(spark, location).withColumn("record", original_record())
    return records.select("page_id", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
                          record_type().alias("record_type"), refers_to().alias("refers_to"),
                          F.length("record").cast("long").alias("record_bytes"), F.sha2("record", 256).alias("record_sha256"))
