"""Approximate nearest neighbours by a hierarchical navigable small-world graph for each shard.

Rows are dealt to shards by a hash of their id, and every shard builds its own graph in one task. A
graph's nodes are in order of their top layer, so a layer is a prefix of them, and its links are one
flat array of neighbour numbers. Nodes join a layer in batches, and queries search in batches: all of
them move through the graph in step. Each block of queries searches every shard, and the shards'
results are merged.

Vectors get one more component that makes all of a shard equally long, so that the nearest by distance
has the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import stored
from strata.llm.vectors import best, matrix, usable, visited
from strata.sources.tables import read_table

SHARD_ROWS = 8192
LINKS = 40  # neighbours of a node in a layer
BREADTH = 128  # nodes that a search keeps in view
LAYER_SHARE = 16  # each layer has one in so many nodes of the layer below
BATCH = 512
STEP = 4  # nodes that a search opens at once


class SmallWorld:
    """The graph over the rows of ``points``; ``layers[0]`` holds the neighbours of all nodes, -1 where there is none."""

    def __init__(self, points: np.ndarray, layers: list[np.ndarray] | None = None) -> None:
        longest = (points**2).sum(axis=1)
        rest = np.sqrt(np.maximum(longest.max() - longest, 0))
        scale = np.sqrt(longest.max()) or 1.0
        self.points = (np.column_stack([points, rest]) / scale).astype(np.float32)
        self.layers = layers or []
        if not layers:
            sizes = [len(points)]
            while sizes[-1] > BATCH:
                sizes.append(sizes[-1] // LAYER_SHARE)
            for size in reversed(sizes):  # from the top, so that upper layers lead the way
                self.layers.insert(0, np.full((size, LINKS), -1, np.int32))
                self._fill(size)

    def _fill(self, size: int) -> None:
        links = self.layers[0]
        at = min(size, len(self.layers[1]) if len(self.layers) > 1 else BATCH)
        self._join(links, np.arange(at), np.zeros((at, 0), np.int64))
        while at < size:
            batch = np.arange(at, min(size, at + min(BATCH, at)))
            found, _ = self._descend(self.points[batch], BREADTH // 2)
            self._join(links, batch, found)
            at = batch[-1] + 1

    def _join(self, links: np.ndarray, batch: np.ndarray, found: np.ndarray) -> None:
        """Link new nodes with those found for them and with each other, both ways."""
        near = self.points[batch] @ self.points[batch].T
        np.fill_diagonal(near, -np.inf)
        close = min(LINKS, len(batch) - 1)
        among = batch[np.argpartition(-near, close - 1, axis=1)[:, :close]] if close > 0 else np.zeros((len(batch), 0), np.int64)
        links[batch] = self._spread(batch, np.concatenate([found, among], axis=1))
        a, b = np.repeat(batch, LINKS), links[batch].ravel()
        a, b = a[b >= 0], b[b >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.points[a], self.points[b]), b))
        a, b = a[order], b[order]
        nodes, first, count = np.unique(b, return_index=True, return_counts=True)
        place = np.arange(len(b)) - np.repeat(first, count)
        new = np.full((len(nodes), 2 * LINKS), -1, np.int64)
        fits = place < new.shape[1]
        new[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = a[fits]
        links[nodes] = self._spread(nodes, np.concatenate([links[nodes], new], axis=1))

    def _spread(self, nodes: np.ndarray, options: np.ndarray) -> np.ndarray:
        """For each node the nearest options, first those that lie nearer to it than to any already chosen."""
        options = np.sort(options, axis=1)
        options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
        chosen = np.full((len(nodes), LINKS), -1, np.int32)
        for part in range(0, len(nodes), 256):  # bounds memory
            own, ids = nodes[part : part + 256], options[part : part + 256]
            near = np.einsum("ij,ikj->ik", self.points[own], self.points[ids])
            near[(ids < 0) | (ids == own[:, None])] = -np.inf
            order = np.argsort(-near, axis=1, kind="stable")
            ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
            vectors = self.points[ids]
            between = vectors @ vectors.transpose(0, 2, 1)
            kept = np.zeros(ids.shape, bool)
            for k in range(ids.shape[1]):
                kept[:, k] = np.where(kept, between[:, k], -np.inf).max(axis=1) < near[:, k]
            rank = np.argsort(np.where(np.isfinite(near), ~kept, 2), axis=1, kind="stable")[:, :LINKS]
            out = np.where(np.isfinite(np.take_along_axis(near, rank, 1)), np.take_along_axis(ids, rank, 1), -1)
            chosen[part : part + 256, : out.shape[1]] = out
        return chosen

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of one layer for all queries at once: nodes and nearness, the nearest first."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links)), bool)
        seen[rows, start] = True
        ids, near = start, np.einsum("ij,ikj->ik", queries, self.points[start])
        opened = np.zeros(ids.shape, bool)
        while True:
            ahead = np.where(opened, -np.inf, near)
            pick = np.argsort(-ahead, axis=1)[:, :STEP]
            live = np.isfinite(np.take_along_axis(ahead, pick, 1))
            if not live.any():
                break
            np.put_along_axis(opened, pick, True, 1)
            new = np.where(live[:, :, None], links[np.take_along_axis(ids, pick, 1)], -1).reshape(len(queries), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows, new]] = -1
            fresh = new >= 0
            seen[np.broadcast_to(rows, new.shape)[fresh], new[fresh]] = True
            score = np.full(new.shape, -np.inf, np.float32)
            which = np.nonzero(fresh)
            score[which] = np.einsum("ij,ij->i", queries[which[0]], self.points[new[which]])
            ids, near = np.concatenate([ids, new], 1), np.concatenate([near, score], 1)
            opened = np.concatenate([opened, ~fresh], 1)
            best_ = np.argsort(-near, axis=1, kind="stable")[:, :breadth]
            ids, near, opened = (np.take_along_axis(x, best_, 1) for x in (ids, near, opened))
        return np.where(np.isfinite(near), ids, -1), near

    def _descend(self, queries: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        found = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:0:-1]:
            found = np.maximum(self._walk(links, queries, found, 8)[0], 0)[:, :1]
        return self._walk(self.layers[0], queries, found, breadth)

    def search(self, queries: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
        """Nodes near each query by inner product, the nearest first; -1 where fewer were found."""
        flat = np.column_stack([queries, np.zeros(len(queries))])
        size = np.sqrt((flat**2).sum(axis=1, keepdims=True))
        return self._descend((flat / np.where(size > 0, size, 1)).astype(np.float32), breadth)[0]


def build_index(vectors: DataFrame, width: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard: its ids, vectors and the neighbour arrays of its layers."""
    shards = 1 + vectors.count() // shard_rows
    schema = "shard int, ids binary, points binary, layers array<binary>"

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")  # a random order, that says how high a node reaches
        points = matrix(rows["vector"], width)
        layers = [x.tobytes() for x in SmallWorld(points).layers]
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "ids": [rows["vec_id"].to_numpy("int64").tobytes()], "points": [points.tobytes()], "layers": [layers]})

    place = F.xxhash64("vec_id", "vector")
    dealt = vectors.select("vec_id", "vector", place.alias("place"), F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(shards)).cast("int").alias("shard"))
    return stored(dealt.groupBy("shard").applyInPandas(build, schema), "small_world")


def search_index(index: DataFrame, queries: DataFrame, width: int, k: int, keep_own: bool = False) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank, vec_id, score. Rows with its own id are left out, unless ``keep_own``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), 4 * BATCH):
                part = b.iloc[at : at + 4 * BATCH]
                yield pd.DataFrame({"asking": [part["vec_id"].to_numpy("int64").tobytes()], "questions": [matrix(part["vector"], width).tobytes()]})

    blocks = stored(queries.select("vec_id", "vector").coalesce(1 + queries.count() // (16 * BATCH))
                    .mapInPandas(pack, "asking binary, questions binary"), "small_world_queries")
    shards = index.agg(F.max("shard") + 1).first()[0]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graph = None
        for b in batches:
            for r in b.itertuples():
                if not r.asks:
                    ids, points = np.frombuffer(r.ids, np.int64), np.frombuffer(r.points).reshape(-1, width)
                    graph = SmallWorld(points, [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in r.layers])
                    continue
                if graph is None:  # a shard without rows
                    continue
                asking, questions = np.frombuffer(r.asking, np.int64), np.frombuffer(r.questions).reshape(-1, width)
                for at in range(0, len(asking), BATCH):
                    own, queries_ = asking[at : at + BATCH, None], questions[at : at + BATCH]
                    found = graph.search(queries_, max(BREADTH, 4 * k))
                    score = np.einsum("ij,ikj->ik", queries_, points[found])
                    score[(found < 0) | ((ids[found] == own) & (not keep_own))] = -np.inf
                    order = np.lexsort((ids[found], -score), axis=1)[:, :k]
                    score, near = np.take_along_axis(score, order, 1), np.take_along_axis(ids[found], order, 1)
                    real = np.isfinite(score)
                    yield pd.DataFrame({"query_id": np.repeat(own[:, 0], real.sum(axis=1)), "vec_id": near[real], "score": score[real]})

    return best(visited(index, blocks, shards).mapInPandas(search, "query_id long, vec_id long, score double"), k)


def near_neighbours(vectors: DataFrame, is_query: Column, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Build the index over all of ``vectors`` (vec_id, vector) and search it for the rows for which ``is_query`` holds.

    Null ids and vectors that are null, empty, zero or not finite take no part. Shorter vectors count as
    ending in zeros. Ties go to the smaller vec_id. Scores are inner products of the original vectors.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable("vector")).select(
        "vec_id", F.transform("vector", lambda x: x.cast("double")).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(F.exists("vector", lambda x: x != 0))
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return rows.selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score")
    # equal vectors share a node, named by the smallest vec_id, which stands for the first k + 1 of them
    place = Window.partitionBy("vector").orderBy("vec_id")
    first = (rows.select("vec_id", "vector").distinct().withColumns({"place": F.row_number().over(place)}).filter(F.col("place") <= k + 1)
             .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    nodes = stored(first.select(F.col("ids")[0].alias("vec_id"), "vector", "ids"), "distinct_vectors")
    found = search_index(build_index(nodes, width, shard_rows), rows.filter("asks").select("vec_id", "vector").distinct(), width, k + 1, keep_own=True)
    shared = found.join(nodes.select("vec_id", "ids"), "vec_id").select("query_id", F.explode("ids").alias("vec_id"), "score")
    return best(shared.filter("query_id != vec_id"), k)


def near_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours found for every twentieth embedding."""
    rows = read_table(spark, tables, "embeddings", ["vec_id", "embedding"]).withColumnRenamed("embedding", "vector")
    return near_neighbours(rows, F.col("vec_id") % 20 == 0, 20)
