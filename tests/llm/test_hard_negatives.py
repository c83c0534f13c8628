"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives as hn


def plain(rows: list[tuple], every: int) -> Counter:
    """(anchor, positive, rank, negative, scores) from rows of (vec_id, label, vector)."""
    rows = [(i, label, v) for i, label, v in rows if i is not None and label is not None and v and all(x is not None for x in v)]
    out = Counter()
    for a, label, v in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, other) for i, other, w in rows if i != a)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            good = [(-m, i) for m, i, other in scored if other != label and 30 * -minus <= 100 * -m <= 90 * -minus][:10]
            out.update((a, positive, rank, i, -minus, score) for rank, (score, i) in enumerate(good, 1))
    return out


@pytest.mark.parametrize("shard", [1 << 15, 150])
def test_matches_scoring_every_pair(spark, monkeypatch, shard):
    monkeypatch.setattr(hn, "SHARD_ROWS", shard)
    monkeypatch.setattr(hn, "BLOCK_ROWS", 7)
    rng = random.Random(6)
    centres = [[rng.randint(-60, 60) for _ in range(20)] for _ in range(4)]
    rows = []
    for i in range(700):
        centre = rng.choice(centres)
        rows.append((i, rng.choice([centres.index(centre), 9]), [x + rng.randint(-40, 40) for x in centre]))
    rows += [(1000 + i, i % 3, centres[0]) for i in range(60)]  # equal vectors under several labels
    rows += [(2000, 1, None), (None, 1, centres[0]), (2010, None, centres[0]), (2020, 1, []), (2030, 1, [None] * 20), (2040, 0, [0] * 20), (2050, 0, [500]), (2060, 77, centres[1])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, vector array<int>, anchor string").repartition(3)
    got = Counter(map(tuple, hn.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert got == plain(rows, 10) and len(got) > 1000
    assert hn.hard_negatives(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    rows = []
    for i, v, label in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label").collect():
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            rows.append((i, (label + 1) % 10 if i is not None and i % 7 == 0 else label, [math.floor(x * 256) for x in v]))
    assert Counter(map(tuple, hn.negative_embeddings(spark, tables).collect())) == plain(rows, 100)
