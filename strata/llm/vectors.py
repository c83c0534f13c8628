"""Reading vector columns for the search operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: str | Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows in double precision; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller vec_id, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def visited(index: DataFrame, queries: DataFrame, shards: int) -> DataFrame:
    """Each shard of an index, followed by every block of queries; ``asks`` tells the blocks from the shard.

    ``shard`` numbers the index's rows from 0 to below ``shards``. The index is shuffled once however many
    queries there are, and each shard has a partition of its own.
    """
    everywhere = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(True))
    rows = index.withColumn("asks", F.lit(False)).unionByName(everywhere, allowMissingColumns=True)
    return rows.repartitionById(shards, "shard").sortWithinPartitions("asks")
