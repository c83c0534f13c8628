"""Graph search: recall against brute force, exact scores, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.llm.small_world import near_neighbours


def test_recall(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(2500, 24)), rng.normal(size=(8, 24))[rng.integers(0, 8, 2500)] * 3 + rng.normal(size=(2500, 24)) * 0.3])
    points = points.astype(np.float32).astype(float)
    df = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)], "vec_id long, vector array<float>, shard string")
    got: dict[int, list] = {}
    for r in near_neighbours(df, F.col("vec_id") % 20 == 0, 20, shard_rows=2000).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - points[r.query_id] @ points[r.vec_id]) < 1e-9
    hits = 0
    for q, near in got.items():
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len(set(near) & set(np.argsort(-scores)[:20].tolist()))
        assert len(near) == 20 == len(set(near)) and q not in near
    assert len(got) == 250 and hits / 5000 >= 0.95


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (20, [1.0, 0.0]), (1, [2.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (None, [1.0, 1.0]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = near_neighbours(df, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 20, 1.0), (20, 1, 1, 2.0), (20, 2, 0, 1.0)]
    assert near_neighbours(df.limit(0), F.lit(True), 20).count() == 0
    assert near_neighbours(df.limit(1), F.lit(True), 20).count() == 0


def test_equal_vectors_give_the_smallest_ids(spark):
    rows = [(i, [1.0, 2.0]) for i in range(400)] + [(i, [float(i % 7), -1.0]) for i in range(400, 600)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(3)
    got: dict[int, list] = {}
    for r in near_neighbours(df, F.col("vec_id") % 100 == 0, 20, shard_rows=50).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    vectors = dict(rows)
    for query, found in got.items():
        scores = sorted((-sum(x * y for x, y in zip(vectors[query], v, strict=True)), i) for i, v in rows if i != query)
        assert found == [(i, -s) for s, i in scores[:20]]
    assert len(got) == 6
