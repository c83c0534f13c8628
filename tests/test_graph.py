"""Hop-limited reach against breadth-first search over a made-up graph with cycles and a hub."""

from __future__ import annotations

import random
from collections import deque

from pyspark.sql import functions as F

from strata.operators.graph import reach_by_hops


def _bfs(adj, src, hops):
    dist = {src: 0}
    q = deque([src])
    while q:
        u = q.popleft()
        if dist[u] == hops:
            continue
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return {(src, v, d) for v, d in dist.items() if v != src}


def test_reach_equals_bfs(spark):
    # made-up follow graph: random edges, a hub everyone follows, self-loops and 2-cycles
    rnd = random.Random(11)
    edges = {(rnd.randrange(60), rnd.randrange(60)) for _ in range(150)}
    edges |= {(u, 0) for u in range(1, 60, 3)} | {(0, u) for u in range(5, 60, 7)} | {(4, 4), (7, 8), (8, 7)}
    adj = {}
    for u, v in edges:
        if u != v:
            adj.setdefault(u, set()).add(v)
    want = set()
    for u in {u for u, _ in edges}:
        want |= _bfs(adj, u, 3)
    df = spark.createDataFrame(sorted(edges), "src long, dst long")
    got = {(r.src, r.dst, r.hops) for r in reach_by_hops(df, 3).collect()}
    assert want and got == want


def test_tasks_hold_a_limited_share(spark):
    # made-up graph: everyone follows two hubs and these follow everyone, so all pairs are within two hops
    edges = spark.range(2, 300).selectExpr("id as src", "explode(array(0L, 1L)) as dst")
    edges = edges.union(edges.select("dst", "src"))
    reach = reach_by_hops(edges, 3, pairs_a_task=2000)
    shares = [r["count"] for r in reach.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 300 * 299 and max(shares) < 8000
