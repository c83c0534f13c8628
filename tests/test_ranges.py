"""Binned overlap join against an all-pairs brute force over made-up bookings."""

from __future__ import annotations

import datetime as dt
import random

from strata.operators.ranges import overlap_pairs, overlapping
from tests.oracle import canonical

T0 = dt.datetime(2026, 1, 1)


def _bookings(n=400, seed=3):
    # made-up bookings: short, multi-day, open-ended, empty and exactly adjacent ranges in a few rooms
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        room = rnd.choice([1, 1, 1, 2, 3])
        lo = T0 + dt.timedelta(minutes=30 * rnd.randrange(0, 24 * 2 * 20))
        kind = rnd.random()
        if kind < 0.05:
            hi = None
        elif kind < 0.08:
            hi = lo - dt.timedelta(hours=1)
        elif kind < 0.15:
            hi = lo + dt.timedelta(days=rnd.randrange(1, 6))
        else:
            hi = lo + dt.timedelta(minutes=30 * rnd.randrange(1, 8))
        rows.append((i, room, lo, hi))
    rows.append((n, 9, T0, T0 + dt.timedelta(hours=2)))
    rows.append((n + 1, 9, T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=3)))
    return rows


def _live(lo, hi):
    return hi is None or hi > lo


def _overlap(a, b):
    return (b[3] is None or a[2] < b[3]) and (a[3] is None or b[2] < a[3])


def test_overlap_pairs_equal_brute_force(spark):
    rows = _bookings()
    df = spark.createDataFrame(rows, "id long, room int, lo timestamp, hi timestamp")
    got = overlap_pairs(df, "room", "id", "lo", "hi", bin_seconds=86400).collect()
    want = []
    live = [r for r in rows if _live(r[2], r[3])]
    for a in live:
        for b in live:
            if a[1] == b[1] and a[0] < b[0] and _overlap(a, b):
                ends = [x for x in (a[3], b[3]) if x is not None]
                want.append((a[1], a[0], b[0], max(a[2], b[2]), min(ends) if ends else None))
    assert want and canonical(got) == canonical(want)


def test_window_overlap_equal_brute_force(spark):
    rows = _bookings()
    df = spark.createDataFrame(rows, "id long, room int, lo timestamp, hi timestamp")
    w_lo, w_hi = T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=3, hours=4)
    from pyspark.sql import functions as F

    got = {r.id for r in overlapping(df, "lo", "hi", F.lit(w_lo), F.lit(w_hi)).collect()}
    want = {r[0] for r in rows if _live(r[2], r[3]) and _overlap(r, (None, None, w_lo, w_hi))}
    assert got == want
