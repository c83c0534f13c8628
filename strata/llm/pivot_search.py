"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more component that makes all of them equally long; then the largest inner product is
the smallest distance. Each vector is keyed by its nearest pivot and the distance to it, and the
vectors of a pivot are stored as annuli in order of distance. A query reads annuli from the nearest
outwards. By the triangle inequality an annulus holds nothing nearer than the gap between it and the
query's own distance to the pivot, so a query stops once that gap exceeds the distance of its k-th
best match so far. A first match list comes from the annulus in which the query itself lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import stored
from strata.llm.vectors import best, matrix, usable
from strata.sources.tables import read_table

PIVOTS = 64
ANNULUS_ROWS = 1024
QUERY_ROWS = 512
SLICE_ANNULI = 256  # annuli that one task reads for a block of queries
SLACK = 1e-6  # relative, for rounding in distances


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors, np.float64).reshape(len(numbers), -1)


def _distances(points: np.ndarray, pivots: np.ndarray, length2: float) -> np.ndarray:
    """Distances of rows to pivots after both are made as long as the longest vector."""
    rest = [np.sqrt(np.maximum(length2 - (x**2).sum(axis=1), 0)) for x in (points, pivots)]
    return np.sqrt(np.maximum(2 * length2 - 2 * (points @ pivots.T + np.outer(*rest)), 0))


def _reach(queries: np.ndarray, least: np.ndarray, length2: float) -> np.ndarray:
    """The distance within which a vector has an inner product of at least ``least`` with a query."""
    return np.sqrt(np.maximum((queries**2).sum(axis=1) + length2 - 2 * least, 0)) + SLACK * np.sqrt(length2)


def _query_distances(queries: np.ndarray, pivots: np.ndarray, length2: float) -> np.ndarray:
    """Distances of queries, whose added component is zero, to the pivots."""
    return np.sqrt(np.maximum((queries**2).sum(axis=1)[:, None] + length2 - 2 * queries @ pivots.T, 0))


def _scores(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.where(query_ids[:, None] == ids, -np.inf, queries @ points.T)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows with the highest inner product with each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id (long) and vector (array of numbers); the rows for which ``is_query`` holds are
    the queries, and rows with a query's own vec_id aren't its candidates. Ties go to the smaller
    vec_id; a query with fewer candidates gets all of them. Null ids and vectors that are null, empty or
    not finite take no part. Shorter vectors count as ending in zeros. Scores are exact for whole
    numbers below 2 ** 53.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable("vector")).select(
        "vec_id", F.transform("vector", lambda x: x.cast("double")).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    width, length2, n_rows, n_queries = rows.agg(
        F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), F.count("*"), F.count_if("asks")).first()
    if not n_queries:
        return rows.selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score").limit(0)
    centres = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(pivots).toPandas()["vector"], width)

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            far = _distances(matrix(b["vector"], width), centres, length2)
            yield b.assign(pivot=far.argmin(axis=1).astype("int32"), radius=far.min(axis=1))

    keyed = rows.mapInPandas(key, "vec_id long, vector array<double>, asks boolean, pivot int, radius double")
    parts = 1 + n_rows // (8 * ANNULUS_ROWS)
    ring = ["pivot", "radius", "vec_id"]

    def annuli(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for pivot, own in b.groupby("pivot"):
                for at in range(0, len(own), ANNULUS_ROWS):
                    c = own.iloc[at : at + ANNULUS_ROWS]
                    ids, points, asks = c["vec_id"].to_numpy(), matrix(c["vector"], width), c["asks"].to_numpy(bool)
                    least = np.full(asks.sum(), -np.inf)
                    if len(c) > k and asks.any():
                        least = np.partition(_scores(points[asks], ids[asks], points, ids), -k, axis=1)[:, -k]
                    yield pd.DataFrame({"pivot": pivot, "low": c["radius"].min(), "high": c["radius"].max(), "ids": [ids.tobytes()],
                                        "points": [points.tobytes()], "asking": [ids[asks].tobytes()],
                                        "questions": [points[asks].tobytes()], "least": [least.tobytes()]})

    index = stored(keyed.repartitionByRange(parts, *ring).sortWithinPartitions(*ring)
                   .mapInPandas(annuli, "pivot int, low double, high double, ids binary, points binary, asking binary, questions binary, least binary")
                   .withColumn("annulus", F.monotonically_increasing_id()), "pivot_index")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids, queries = _unpack(b"".join(b["asking"]), b"".join(b["questions"]))
            least = np.frombuffer(b"".join(b["least"]))
            for at in range(0, len(ids), QUERY_ROWS):
                part = slice(at, at + QUERY_ROWS)
                far, reach = _query_distances(queries[part], centres, length2), _reach(queries[part], least[part], length2)[:, None]
                windows = list(zip(range(len(centres)), (far - reach).min(axis=0), (far + reach).max(axis=0), strict=True))
                yield pd.DataFrame({"asking": [ids[part].tobytes()], "questions": [queries[part].tobytes()], "least": [least[part].tobytes()], "windows": [windows]})

    asked = stored(index.filter(F.length("asking") > 0).select("pivot", "low", "asking", "questions", "least")
                   .repartitionByRange(1 + n_queries // (16 * QUERY_ROWS), "pivot", "low").sortWithinPartitions("pivot", "low")
                   .mapInPandas(blocks, "asking binary, questions binary, least binary, windows array<struct<pivot:int,from:double,to:double>>")
                   .withColumn("block", F.monotonically_increasing_id()), "pivot_queries")
    slices = 1 + n_rows // (SLICE_ANNULI * ANNULUS_ROWS)
    middle = (F.col("from") + F.col("to")) / 2
    near = (asked.select("block", F.inline("windows")).join(index.select("annulus", "pivot", "low", "high"), "pivot")
            .filter((F.col("low") <= F.col("to")) & (F.col("high") >= F.col("from")))
            .select("block", "annulus", F.pmod("annulus", F.lit(slices)).alias("slice"),
                    F.greatest(F.col("low") - middle, middle - F.col("high")).alias("gap")))
    met = (near.join(index.select("annulus", "pivot", "low", "high", "ids", "points"), "annulus")
           .join(asked.select("block", "asking", "questions", "least"), "block"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for b in batches:
            for r in b.itertuples():
                if (r.block, r.slice) != current:
                    if state:
                        yield state.result()
                    current, state = (r.block, r.slice), _Search(r, centres, length2, k)
                state.read(r)
        if state:
            yield state.result()

    found = met.repartition("block", "slice").sortWithinPartitions("block", "slice", "gap").mapInPandas(
        search, "query_id long, vec_id long, score double")
    return best(found, k)


class _Search:
    """A block of queries with their best matches so far."""

    def __init__(self, row, pivots: np.ndarray, length2: float, k: int) -> None:
        self.ids, self.queries = _unpack(row.asking, row.questions)
        self.least = np.frombuffer(row.least).copy()
        self.far, self.length2, self.k = _query_distances(self.queries, pivots, length2), length2, k
        self.top_ids = np.zeros((len(self.ids), 0), np.int64)
        self.top = np.zeros((len(self.ids), 0))

    def read(self, row) -> None:
        """Score an annulus for the queries that it may still hold a match for."""
        far = self.far[:, row.pivot]
        gap = np.maximum(row.low - far, far - row.high)
        open_ = np.flatnonzero(gap <= _reach(self.queries, self.least, self.length2))
        if not len(open_):
            return
        ids, points = _unpack(row.ids, row.points)
        scores = np.full((len(self.ids), len(ids)), -np.inf)
        scores[open_] = _scores(self.queries[open_], self.ids[open_], points, ids)
        for_all = np.concatenate([self.top, scores], axis=1)
        all_ids = np.concatenate([self.top_ids, np.broadcast_to(ids, scores.shape)], axis=1)
        order = np.lexsort((all_ids, -for_all), axis=1)[:, : self.k]
        self.top, self.top_ids = np.take_along_axis(for_all, order, 1), np.take_along_axis(all_ids, order, 1)
        if self.top.shape[1] == self.k:
            self.least = np.maximum(self.least, self.top[:, -1])

    def result(self) -> pd.DataFrame:
        real = np.isfinite(self.top)
        return pd.DataFrame({"query_id": np.repeat(self.ids, real.sum(axis=1)), "vec_id": self.top_ids[real], "score": self.top[real]})


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 best matches, by inner product in steps of 1/256, of every fiftieth embedding."""
    rows = read_table(spark, tables, "embeddings", ["vec_id", "embedding"]).filter(usable("embedding"))
    steps = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return exact_top_k(steps, F.col("vec_id") % 50 == 0, 5).withColumn("score", F.col("score").cast("long"))
