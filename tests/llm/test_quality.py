"""Quality scores: held-out accuracy on texts made by rule, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strata.llm.quality import held_out, quality_score, train


def made(rng: random.Random, good: bool) -> str:
    words = ["river", "stone", "walks", "under", "bridge", "slowly", "green", "hills"]
    if good:
        return " ".join(rng.choice(words) for _ in range(40)).capitalize() + "."
    return " ".join(rng.choice(words).upper() + "!!" for _ in range(40))


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    rows = [(i, made(rng, i % 3 > 0), i) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, 0), (601, "", 0), (602, "a" * 300_000, 0), (3, rows[3][1], 3)], "doc_id long, text string, quality long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, quality int")
    weights = train(docs, labels.filter(~held_out()))
    got = docs.select("doc_id", held_out().alias("h"), quality_score(weights).alias("s")).collect()
    assert len(got) == 604 and all(0 <= r.s <= 1 for r in got)
    kept_out = [r for r in got if r.h and r.doc_id < 600]
    assert len(kept_out) > 60 and all((r.s >= 0.3) == (r.doc_id % 3 > 0) for r in kept_out)
    assert (train(docs, labels.filter(~held_out())) == weights).all()


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    weights = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality_score(weights)).first()[0] == 0.5
    assert docs.limit(0).select(quality_score(weights), F.lit(1)).count() == 0
