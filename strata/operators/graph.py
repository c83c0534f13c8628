"""Directed graphs held as edge tables ``(src, dst)``.

Traversal is breadth-first and declarative: each hop is an equi-join of the
vertices reached so far with the edge table, and an aggregate keeps the
shortest distance of each ``(start, vertex)`` pair.  The pairs stay partitioned
by their start, in as many parts as their number calls for, so a task's share
doesn't grow with the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import materialised


def latest_state_edges(events: DataFrame, src: str, dst: str, order: list[Column], is_on: Column) -> DataFrame:
    """Edges whose latest event (greatest ``order``) switches them on.

    The latest event per pair is an aggregate (``max_by`` over the order), so
    it is combined map-side before the shuffle and a busy pair stays cheap.
    """
    latest = events.groupBy(src, dst).agg(F.max_by(is_on, F.struct(*order)).alias("_on"))
    return latest.filter(F.col("_on")).select(F.col(src).alias("src"), F.col(dst).alias("dst"))


def _pairs_at_most(step: DataFrame, hops: int) -> float:
    """An upper bound of the pairs within ``hops``: the walks from each vertex, but no more than there are edges."""
    edges = step.count()
    ends = step.groupBy("src").agg(F.count("*").cast("double").alias("walks"))
    for _ in range(hops - 1):
        ends = (step.join(ends.withColumnRenamed("src", "dst"), "dst", "left").groupBy("src")
                .agg(F.sum(F.coalesce("walks", F.lit(0.0)) + 1).alias("walks")))
    return ends.agg(F.sum(F.least("walks", F.lit(float(edges))))).first()[0] or 0.0


def reach_by_hops(edges: DataFrame, hops: int, pairs_a_task: int = 2_000_000) -> DataFrame:
    """``(src, dst, hops)`` for every vertex ``dst != src`` whose shortest path
    from ``src`` has ``hops`` edges, for 1..``hops``."""
    step = materialised(edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    parts = max(int(_pairs_at_most(step, hops) / pairs_a_task) + 1, step.sparkSession.sparkContext.defaultParallelism)
    # an edge from each vertex to itself keeps what is reached already
    stay = step.select("src").union(step.select("dst")).distinct().select("src", F.col("src").alias("dst"))
    both = materialised(step.unionByName(stay))
    reached = both.repartition(parts, "src").withColumn("hops", (F.col("src") != F.col("dst")).cast("int"))
    onward = both.select(F.col("src").alias("_from"), F.col("dst").alias("_to"))
    for hop in range(2, hops + 1):
        stays = F.col("_to") == F.col("dst")
        # a left join finds the same, as no vertex lacks an edge, and leaves the pairs where they are
        reached = (reached.join(onward, F.col("dst") == F.col("_from"), "left").filter(stays | (F.col("hops") == hop - 1))
                   .select("src", F.col("_to").alias("dst"), F.when(stays, F.col("hops")).otherwise(hop).alias("hops"))
                   .groupBy("src", "dst").agg(F.min("hops").alias("hops")))
    return reached.filter("hops > 0")
