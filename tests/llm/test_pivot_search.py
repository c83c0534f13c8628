"""Exact top-k search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import pivot_search
from strata.llm.pivot_search import exact_top_k


def brute(rows: dict[int, list], k: int, every: int) -> set[tuple]:
    found = set()
    for q, a in rows.items():
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in rows.items() if i != q)
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("annulus", [1024, 9])
def test_matches_brute_force(spark, monkeypatch, annulus):
    monkeypatch.setattr(pivot_search, "ANNULUS_ROWS", annulus)
    rng = np.random.default_rng(1)
    centres = rng.integers(-50, 50, (6, 5))
    rows = {i: (centres[i % 6] * (1 + i % 3) + rng.integers(-3, 4, 5)).tolist() for i in range(400)}
    rows |= {1000: [0, 0, 0, 0, 0], 1001: [900, 900, 0, 0, 0], 1002: rows[7], 1003: rows[7], 1010: [5, 5]}
    table = [(i, [float(x) for x in v], "x") for i, v in rows.items()]
    table += [(2000, None, "x"), (2001, [1.0, None], "x"), (2002, [float("nan")], "x"), (2003, [float("inf")], "x"), (2004, [], "x"), (None, [1.0], "x")]
    df = spark.createDataFrame(table, "vec_id long, vector array<double>, rank string").repartition(5)
    got = {tuple(r) for r in exact_top_k(df, F.col("vec_id") % 10 == 0, 5, pivots=7).collect()}
    assert got == brute(rows, 5, 10)


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, vector array<float>")
    assert [tuple(r) for r in exact_top_k(df, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 2.0)]
    assert exact_top_k(df.limit(0), F.col("vec_id") == 0, 5).count() == 0
    assert exact_top_k(df.limit(1), F.col("vec_id") == 0, 5).count() == 0
