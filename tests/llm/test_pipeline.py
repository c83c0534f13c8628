"""The corpus pipeline: what each stage drops, changes and keeps. The credentials and texts added here are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm.mixing import word_count
from strata.llm.secrets import secret_spans


@pytest.fixture(scope="module")
def stages(spark, sf, tmp_path_factory):
    """The input of the first stage and the result of every stage."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    good = docs.join(labels.filter("quality = 1").select("doc_id"), "doc_id", "left_semi").select(docs.columns).orderBy("doc_id").limit(20)
    copies = good.withColumn("doc_id", F.col("doc_id") + 10_000_000)
    secret = good.limit(5).withColumn("doc_id", F.col("doc_id") + 20_000_000).withColumn("text", F.concat(F.reverse("text"), F.lit(" password=abcdefgh1234")))
    docs.unionByName(copies).unionByName(secret).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, results[-1], folder).write.parquet(f"{folder}/after_{i}")
        results.append(spark.read.parquet(f"{folder}/after_{i}"))
    return results, labels


def test_columns_pass_through(stages):
    results, _ = stages
    assert all(r.columns == results[0].columns for r in results[1:-1])


def test_bad_documents_go_and_good_ones_stay(stages):
    (docs, kept, *_), labels = stages
    for quality, least, most in ((1, 0.98, 1.0), (0, 0.0, 0.2)):  # these tables have few bad documents to learn from
        asked = labels.filter(F.col("quality") == quality).select("doc_id")
        assert least <= kept.join(asked, "doc_id", "left_semi").count() / docs.join(asked, "doc_id", "left_semi").count() <= most


def test_copies_go(stages):
    (_, good, distinct, *_), _ = stages
    assert distinct.filter("doc_id between 10000000 and 19999999").isEmpty()
    assert distinct.select("text").distinct().count() == distinct.count() < good.count()


def test_secrets_are_replaced(stages):
    (_, _, before, after, *_), _ = stages
    assert after.count() == before.count()
    assert not before.filter(F.size(secret_spans()) > 0).isEmpty()
    assert after.filter(F.size(secret_spans()) > 0).isEmpty()


def test_mix_repeats_documents_and_packing_keeps_all(stages):
    (*_, clean, mixed, packed), _ = stages
    words = [df.agg(F.sum(word_count(F.col("text")))).first()[0] for df in (clean, mixed)]
    assert 1.2 * words[0] < words[1] <= 2 * words[0]
    assert packed.filter("start = 0").count() == mixed.count()
    assert packed.filter(F.col("length") * 4 != F.length("ids")).isEmpty()
