"""Source mixing: targets against a step-by-step share-out, and the taken words near them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strata.llm.mixing import WEIGHTS, mix_sources, plain_share, sampling_key, source_targets, take_copies

SCHEMA = "doc_id long, text string, source string, size string"


def shared_out(sizes: dict, share: float = 1.5, stop: float = 2.0) -> dict:
    """Share by weight; whoever is above the stop is held there and the excess shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    held, left = {}, share * sum(sizes.values())
    while free := [s for s in names if s not in held]:
        parts = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if parts[s] > stop * sizes[s]]
        if not above:
            return held | parts
        for s in above:
            held[s] = stop * sizes[s]
            left -= held[s]
    return held


def test_targets_match_repeated_sharing(spark):
    rng = random.Random(3)
    for n in (1, 2, 7, 20):
        sizes = {(f"s{i}" if i else None): rng.choice([0, 3, 50, 1000, 40_000]) for i in range(n)}
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        want = shared_out(sizes)
        assert all(abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source]) for r in rows)


def test_taken_words_come_near_the_targets(spark):
    rng = random.Random(5)
    rows = [(i, "wörd\t" * rng.randint(1, 30), rng.choice(["a", "a", "a", "b", "c", None]), "clash") for i in range(1500)]
    docs = spark.createDataFrame([*rows, (None, None, "a", None), (9001, "", None, None), (9001, "", None, None)], SCHEMA)
    mixed = mix_sources(docs)
    assert mixed.count() == 1503
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                         F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 15 and r.most <= 2
    assert sorted(mixed.collect(), key=str) == sorted(mix_sources(docs.repartition(7)).collect(), key=str)
    assert take_copies(mixed, docs.columns[:3]).count() == mixed.agg(F.sum("copies")).first()[0]


def test_documents_are_taken_in_key_order(spark):
    """Each source against sorting all its keys; one has numbers alone, so that all its keys are large."""
    rng = random.Random(9)
    rows = [(i, " ".join(str(rng.randint(0, 10**9)) for _ in range(rng.randint(1, 40))), "numbers", None) for i in range(1500)]
    rows += [(i, "some plain words " * rng.randint(1, 20), f"s{i % 3}", None) for i in range(1500, 3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    keyed = docs.select("doc_id", sampling_key(("doc_id", "text"), plain_share(F.col("text"))).alias("key"))
    groups: dict[str, list] = {}
    for r in mix_sources(docs).join(keyed, "doc_id").collect():
        groups.setdefault(r.source, []).append(r)
    for group in groups.values():
        whole, rest = divmod(group[0].target, group[0].source_size)
        total, longest = 0, max(r.size for r in group)
        for r in sorted(group, key=lambda r: r.key):
            total += r.size
            assert r.copies == whole + (total - r.size / 2 <= rest)
        assert abs(sum(r.size * r.copies for r in group) - group[0].target) <= longest


def test_better_documents_come_first(spark):
    rows = [(i, "plain words here" if i % 2 else "!!1 ##2 $$3", "a", None) for i in range(2000)]
    took = {r.odd: r.n for r in mix_sources(spark.createDataFrame(rows, SCHEMA), total_share=0.5)
            .groupBy((F.col("doc_id") % 2 == 1).alias("odd")).agg(F.sum("copies").alias("n")).collect()}
    assert took[True] > 2 * took[False]


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(i, "some words", "a", i * 5, "x") for i in range(40)], "doc_id long, text string, source string, epochs long, cut string")
    assert all(r.epochs == 5 * r.doc_id and r.cut == "x" for r in mix_sources(docs).collect())


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
