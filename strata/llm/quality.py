"""Score text quality by logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates, which keep most weights at zero, on
a bounded sample of labelled documents; a document's score is the sparse dot product of its
features with the weights. Words and runs of punctuation are tokens of their own, and
every token also counts by its shape, so that unseen words still say something.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import stored
from strata.sources.tables import read_table

BITS = 18
TRAIN_ROWS = 12_000  # labelled documents that a model is trained on, at most
KEEP_FROM = 0.3
TOKEN = re.compile(r"\w+|[^\w\s]+")


def _shape(token: str) -> str:
    """Case and length class of a word, or the first character of anything else."""
    if not token[0].isalpha():
        return "0" if token[0].isalnum() else token[:2]
    case = "A" if token.isupper() else "a" if token.islower() else "Aa"
    return case + str(min(len(token) // 3, 5))


class _Hashes(dict):
    """The hash of each token seen, with that of its shape in the lower half; starts anew when it is full."""

    def __missing__(self, token: str) -> int:
        if len(self) >= 1 << 18:
            self.clear()
        self[token] = both = crc32(token.encode()) << 32 | crc32(_shape(token).encode(), 1)
        return both


HASHES = _Hashes()


def features(text: str | None, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1- and 2-grams of tokens and 1- to 3-grams of shapes: (indices, values), of length 1.

    Index 0 is the constant term; a null or empty text has only that.
    """
    both = np.fromiter(map(HASHES.__getitem__, TOKEN.findall(text or "")), np.uint64)
    words, shapes = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    mix = np.uint64(0x9E3779B97F4A7C15)
    grams = [words, shapes, words[:-1] * mix + words[1:], shapes[:-1] * mix + shapes[1:],
             (shapes[:-2] * mix + shapes[1:-1]) * mix + shapes[2:]]
    hashed = ((np.concatenate(grams) * mix) >> np.uint64(64 - bits)).astype(np.int64)
    index, count = np.unique(hashed, return_counts=True)
    value = np.sqrt(count)
    norm = np.sqrt((value**2).sum()) or 1.0
    return np.append(index[index > 0], 0), np.append(value[index > 0] / norm, 1.0)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, bits: int = BITS, epochs: int = 4,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression after ``epochs`` passes of per-coordinate FTRL-proximal updates."""
    z, n, w = np.zeros((3, 1 << bits))
    for _ in range(epochs):
        for (index, value), label in zip(rows, labels, strict=True):
            zi, ni = z[index], n[index]
            wi = np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))
            gradient = (1 / (1 + np.exp(-np.clip(wi @ value, -30, 30))) - label) * value
            more = ni + gradient**2
            z[index] = zi + gradient - (np.sqrt(more) - np.sqrt(ni)) / alpha * wi
            n[index] = more
    np.copyto(w, np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2)))
    return w.astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, bits: int = BITS) -> np.ndarray:
    """Train on at most ``rows`` documents that ``labels`` (doc_id, quality 0 or 1) covers, chosen by a hash of doc_id.

    One task trains on the sample and returns only the weights. Null labels and ids are left out. Without any
    label all weights are zero, and every score 0.5.
    """
    chosen = stored(labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality")
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows), "quality_labels")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` narrow rows
    ready = "indices array<int>, weights array<double>, quality int, place long"

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t, bits) for t in batch["text"]]
            yield pd.DataFrame({"indices": [i for i, _ in found], "weights": [v for _, v in found], "quality": batch["quality"], "place": batch["place"]})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, truth = [], []
        for batch in batches:
            seen += zip(batch["indices"], batch["weights"], strict=True)
            truth += batch["quality"].tolist()
        w = train_ftrl(seen, np.array(truth), bits)
        yield pd.DataFrame({"index": (i := np.flatnonzero(w)), "weight": w[i]})

    one = (sample.withColumn("place", F.xxhash64("doc_id", "text")).mapInPandas(featurise, ready)
           .repartition(1).sortWithinPartitions("place"))
    learnt = one.mapInPandas(fit, "index int, weight float").toPandas()  # 2 ** bits rows at most
    w = np.zeros(1 << bits, np.float32)
    w[learnt["index"]] = learnt["weight"]
    return w


def quality_score(weights: np.ndarray, text: str = "text") -> Column:
    """The probability, from 0 to 1, that a text is of good quality. Null counts as empty."""
    bits = len(weights).bit_length() - 1

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = (features(t, bits) for t in texts)
            yield pd.Series([float(1 / (1 + np.exp(-np.clip(weights[i] @ v, -30, 30)))) for i, v in found], dtype="float64")

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: the CRC-32 of its id's text is divisible by 5. Null ids aren't."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its score by a model that never saw the held-out fifth."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables, "labels", ["doc_id", "quality"]).filter(~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
