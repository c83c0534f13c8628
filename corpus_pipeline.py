"""Prepare a training corpus: filter by quality, drop near-duplicates, redact secrets, mix sources, pack tokens.

Each stage reads all that the one before it kept. The stages pass on the columns of ``documents``; the
last returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import mixing, packing, quality, secrets, simhash
from strata.llm.shared import stored
from strata.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"]).filter(~quality.held_out())
    return docs.filter(quality.quality_score(quality.train(docs, labels)) >= quality.KEEP_FROM)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return docs.withColumn("text", secrets.redacted()).withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until each source has its share of words."""
    return mixing.take_copies(mixing.mix_sources(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences without padding."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", distinct_documents),
    ("secret scan", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
