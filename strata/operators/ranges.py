"""Overlap joins over half-open time ranges ``[lo, hi)`` without a nested loop.

A range join compares every pair of rows, which a cluster cannot afford.  Here
each range is cut into fixed bins (one row per bin it touches) and rows meet
on an equi-join of ``(key, bin)``; the exact overlap test then runs only on
rows that share a bin.  Each overlapping pair shares exactly one bin that
holds the later start, and only that bin emits the pair, so no ``distinct``
pass is needed.

An open-ended range (null ``hi``) is cut up to the last bin in which any
range starts, the last place a partner could begin; that bound is computed by
Spark as a scalar subquery.  An empty range (``hi <= lo``) overlaps nothing
and is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bin(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def non_empty(lo: Column, hi: Column) -> Column:
    """True for ranges that hold at least one instant (a null ``hi`` is unbounded)."""
    return lo.isNotNull() & (hi.isNull() | (hi > lo))


def overlaps(lo_a: Column, hi_a: Column, lo_b: Column, hi_b: Column) -> Column:
    """Half-open overlap: each starts before the other ends (a null end never ends)."""
    return (hi_b.isNull() | (lo_a < hi_b)) & (hi_a.isNull() | (lo_b < hi_a))


def binned(df: DataFrame, lo: str, hi: str, seconds: int) -> DataFrame:
    """One row per bin each non-empty range touches, in column ``_bin``."""
    ranges = df.filter(non_empty(F.col(lo), F.col(hi)))
    last_start = ranges.select(F.max(_bin(F.col(lo), seconds))).scalar()
    # the bin of the last instant inside [lo, hi)
    end_bin = F.when(F.col(hi).isNull(), F.greatest(last_start, _bin(F.col(lo), seconds))) \
        .otherwise(F.floor((F.unix_micros(F.col(hi)) - 1) / F.lit(seconds * 1_000_000)))
    return ranges.withColumn("_bin", F.explode(F.sequence(_bin(F.col(lo), seconds), end_bin)))


def overlap_pairs(df: DataFrame, key: str, ident: str, lo: str, hi: str, bin_seconds: int = 86400) -> DataFrame:
    """Every pair of rows with the same ``key`` whose ranges overlap, once, with
    ``ident_a < ident_b``, and the overlap ``[overlap_start, overlap_end)``
    (a null end when both ranges are open-ended)."""
    b = binned(df.select(key, ident, lo, hi), lo, hi, bin_seconds)
    a = b.select(key, "_bin", F.col(ident).alias("a_id"), F.col(lo).alias("a_lo"), F.col(hi).alias("a_hi"))
    c = b.select(key, "_bin", F.col(ident).alias("b_id"), F.col(lo).alias("b_lo"), F.col(hi).alias("b_hi"))
    start = F.greatest(F.col("a_lo"), F.col("b_lo"))
    pairs = a.join(c, [key, "_bin"]).filter(
        (F.col("a_id") < F.col("b_id"))
        & overlaps(F.col("a_lo"), F.col("a_hi"), F.col("b_lo"), F.col("b_hi"))
        & (F.col("_bin") == _bin(start, bin_seconds)))
    return pairs.select(key, F.col("a_id"), F.col("b_id"), start.alias("overlap_start"),
                        F.least(F.col("a_hi"), F.col("b_hi")).alias("overlap_end"))


def overlapping(df: DataFrame, lo: str, hi: str, win_lo: Column, win_hi: Column) -> DataFrame:
    """Rows whose non-empty range overlaps the window ``[win_lo, win_hi)``."""
    return df.filter(non_empty(F.col(lo), F.col(hi)) & overlaps(F.col(lo), F.col(hi), win_lo, win_hi))
