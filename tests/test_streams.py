"""Streaming jobs: stop-and-resume gives the one-shot result, the rate limiter
matches a plain Python fold, and the streamed index equals the batch build."""

from __future__ import annotations

import os
import tempfile
from glob import glob

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.plans import search
from strata.sources.tables import read_table


def _split_table(spark, src_root: str, name: str, order: str, dst_root: str):
    """Copy table ``name`` into ``dst_root`` as a folder of four files in ``order``
    quartiles, like a log delivered over time.  The first two files are written
    now; the returned function appends the other two."""
    df = read_table(spark, src_root, name)
    cuts = df.select(F.percentile_approx(order, [0.25, 0.5, 0.75])).first()[0]
    path = f"{dst_root}/{name}.parquet"
    col = F.col(order)
    parts = [col < cuts[0], (col >= cuts[0]) & (col < cuts[1]), (col >= cuts[1]) & (col < cuts[2]),
             (col >= cuts[2]) | col.isNull()]

    def deliver(conds):
        for c in conds:
            df.filter(c).coalesce(1).write.mode("append").parquet(path)

    deliver(parts[:2])
    return lambda: deliver(parts[2:])


def _rate_limit_brute_force(log: pd.DataFrame, limit: int = 10, window_s: int = 60) -> list[tuple]:
    ev = log[log["user_id"].notna()].drop_duplicates("log_id")
    out = []
    for user, g in ev.sort_values(["event_ts", "log_id"]).groupby("user_id", sort=False):
        start, count = None, 0
        for log_id, ts in zip(g["log_id"], g["event_ts"]):
            if start is None or ts >= start + pd.Timedelta(seconds=window_s):
                start, count = ts, 0
            count += 1
            out.append((int(log_id), int(user), start, count, count <= limit))
    return out


def test_rate_limit_refuses_the_eleventh_event():
    # made-up events: one user sends 12 events a second apart, then one more after the window
    ts = [pd.Timestamp("2026-01-01 00:00:00") + pd.Timedelta(seconds=i) for i in range(12)]
    ts.append(pd.Timestamp("2026-01-01 00:01:05"))
    log = pd.DataFrame({"log_id": range(1, 14), "user_id": [7] * 13, "event_ts": ts})
    rows = _rate_limit_brute_force(log)
    assert [r[3] for r in rows] == list(range(1, 13)) + [1]
    assert [r[4] for r in rows] == [True] * 10 + [False, False, True]
