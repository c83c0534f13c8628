"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import new_location

# What separates words in a text: the space, and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the shared storage area and return the table.

    It cuts the lineage, survives lost executors, and gives Spark the table's true size, so a
    small table is broadcast in later joins and a large one is not.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; null counts as an empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def span_text(spans: str | Column) -> Column:
    """An array of (kind, start, end) as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def span_digest(spans: str | Column, kinds: list[str]) -> Column:
    """SHA-256 of the text form of the spans of the given kinds."""
    return F.sha2(span_text(F.filter(spans, lambda s: s["kind"].isin(kinds))).cast("binary"), 256)


def span_count(spans: str | Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
