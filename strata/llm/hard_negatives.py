"""Mine hard negatives: rows of another label that score almost as high with an anchor as its positives.

Vectors are kept by column. A scan reads the dimensions in order of how much the anchor puts on them, and
adds up scores dimension by dimension. What the dimensions still to come can add lies between bounds that
follow from the least and greatest value of each column, so a row whose score can't reach the range
asked for any more is dropped, and soon few rows are left. Scores of rows that last to the end are exact.

Anchors are scanned for positives first. The scores of these set the ranges in which negatives are sought.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import stored
from strata.llm.vectors import matrix, usable, visited
from strata.sources.tables import read_table

SHARD_ROWS = 1 << 15
BLOCK_ROWS = 512  # anchors that are sent together
STEP = 8  # dimensions between two looks at the bounds


class Columns:
    """Some vectors by column, with their ids and labels."""

    def __init__(self, row, width: int) -> None:
        self.ids, self.labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
        self.values = np.frombuffer(row.columns).reshape(width, -1)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, ranges: list[tuple[float, float]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that can be among the ``k`` highest scores in any of the ranges, and their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        rest_low, rest_high = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in ends)
        scores = np.zeros(len(rows))
        for at in range(0, len(order), STEP):
            dims = order[at : at + STEP]
            scores += anchor[dims] @ self.values[np.ix_(dims, rows)]
            done = min(at + STEP, len(order))
            low, high = scores + rest_low[done], scores + rest_high[done]
            alive = np.zeros(len(rows), bool)
            for least, most in ranges:
                sure = low[(low >= least) & (high <= most)]
                if len(sure) > k:
                    least = np.partition(sure, -k)[-k]
                alive |= (high >= least) & (low <= most)
            rows, scores = rows[alive], scores[alive]
        return rows, scores


def _shards(rows: DataFrame, width: int, shards: int) -> DataFrame:
    """The vectors by column, in shards of equal size."""

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [(b["vec_id"].to_numpy(np.int64), b["label"].to_numpy(np.int64), matrix(b["vector"], width)) for b in batches if len(b)]
        if held:
            ids, labels, points = (np.concatenate(x) for x in zip(*held, strict=True))
            yield pd.DataFrame({"shard": [TaskContext.get().partitionId()], "ids": [ids.tobytes()], "labels": [labels.tobytes()], "columns": [points.T.tobytes()]})

    return stored(rows.select("vec_id", "label", "vector").repartition(shards).mapInPandas(turn, "shard int, ids binary, labels binary, columns binary"), "vector_columns")


def _blocks(anchors: DataFrame, width: int) -> DataFrame:
    """Anchors in blocks of some hundred."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), BLOCK_ROWS):
                part = b.iloc[at : at + BLOCK_ROWS]
                yield pd.DataFrame({"anchors": [part[["anchor", "vec_id", "label"]].to_numpy(np.int64).tobytes()], "vectors": [matrix(part["vector"], width).tobytes()],
                                    "targets": [part["targets"].map(list).tolist()]})

    return anchors.mapInPandas(pack, "anchors binary, vectors binary, targets array<array<double>>")


def _search(index: DataFrame, anchors: DataFrame, width: int, shards: int, same: bool, k: int, between: Callable[[float], tuple[float, float]]) -> DataFrame:
    """For each target of each anchor the ``k`` highest scores ``between`` the bounds that follow from it: anchor, target, vec_id, score, rank.

    Sought are rows of the anchor's own label, or only of others.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = None
        for batch in batches:
            for row in batch.itertuples():
                if not row.asks:
                    columns = Columns(row, width)
                elif columns is not None:
                    found = [x for x in answers(columns, row)]
                    if found:
                        yield pd.concat(found)

    def answers(columns: Columns, row) -> Iterator[pd.DataFrame]:
        numbers, vectors = np.frombuffer(row.anchors, np.int64).reshape(-1, 3), np.frombuffer(row.vectors).reshape(-1, width)
        for (anchor, vec_id, label), vector, targets in zip(numbers, vectors, row.targets, strict=True):
            ranges = [between(t) for t in targets]
            rows = np.flatnonzero((columns.labels == label) == same)
            rows, scores = columns.scan(vector, rows[columns.ids[rows] != vec_id], ranges, k)
            ids = columns.ids[rows]
            order = np.lexsort((ids, -scores))
            ids, scores = ids[order], scores[order]
            for target, (least, most) in enumerate(ranges):
                inside = np.flatnonzero((scores >= least) & (scores <= most))[:k]
                if len(inside):
                    yield pd.DataFrame({"anchor": anchor, "target": target, "vec_id": ids[inside], "score": scores[inside]})

    found = visited(index, _blocks(anchors, width), shards).mapInPandas(search, "anchor long, target int, vec_id long, score double")
    order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and each of its ``positives`` best matches of the same label, the ``negatives`` best matches of other
    labels that score from ``least`` to ``most`` percent of the positive: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    ``vectors`` has vec_id (long), label (whole number) and vector (array of whole numbers); anchors are the rows for
    which ``is_anchor`` holds. The score is the inner product, exact below 2 ** 53. Ties go to the smaller vec_id. Rows with
    an anchor's own vec_id aren't its matches, an anchor that is there twice is answered twice, and rows with a null id,
    null label, or a vector that is null, empty or has null or infinite components take no part. Shorter vectors end in
    zeros. A positive that scores zero or less has only negatives of the very bounds, so mostly none.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("vector")).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.transform("vector", lambda x: x.cast("double")).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    width, count = rows.agg(F.max(F.size("vector")), F.count("*")).first()
    shards = 1 + count // SHARD_ROWS
    index = _shards(rows, width or 0, shards)
    anchors = stored(rows.filter("asks").withColumn("anchor", F.monotonically_increasing_id()).drop("asks"), "anchors")
    everything = anchors.withColumn("targets", F.array(F.lit(0.0)))
    near = stored(_search(index, everything, width or 0, shards, True, positives, lambda _: (-np.inf, np.inf)), "positives")
    scores = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("best")).select("anchor", F.col("best.score").alias("targets"))

    def between(score: float) -> tuple[float, float]:
        return -(-least * int(score) // 100), most * int(score) // 100

    found = _search(index, anchors.join(scores, "anchor"), width or 0, shards, False, negatives, between)
    near = near.select("anchor", (F.col("rank") - 1).alias("target"), F.col("vec_id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"))
    return (found.join(near, ["anchor", "target"]).join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score")))


def negative_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in steps of 1/256. Every seventh row has its label moved on by one, as wrong labels would."""
    rows = read_table(spark, tables, "embeddings", ["vec_id", "embedding", "label"]).filter(usable("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = rows.select("vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives(steps, F.col("vec_id") % 100 == 0)
