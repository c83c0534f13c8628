"""Near-duplicate documents by SimHash fingerprints, found through pivot distance tables.

Each of the 64 fingerprint bits is the majority of that bit over the hashes of the document's word
shingles. Fingerprints link when they differ in few bits. To find the links, every fingerprint gets a
table of its Hamming distances to many reference fingerprints, kept apart for each segment of the
bits. Two fingerprints can't differ in fewer bits of a segment than their distances to any one
reference differ there. So when ``d`` bits may differ and there are ``d + 2`` segments, linked
fingerprints have equal distances in two whole segments, by which they are brought together; other
pairs are never formed. Within a group the largest differences of the distances rule out most of the
rest, and what survives is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import component_roots
from strata.llm.shared import stored, text_bytes
from strata.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
REFERENCES = np.random.default_rng(64).integers(0, 2**63, 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLOCK = 2048  # fingerprints compared in one go


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    ones = np.zeros(64, np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(words) - size + 1)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed 64-bit number. Null counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text_bytes(text))


def _segments(max_bits: int) -> list[int]:
    """Bit masks of ``max_bits + 2`` segments."""
    cuts = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    return [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _keys(prints: Column, max_bits: int) -> Column:
    """For each pair of segments, a key made of the distances to all references there."""
    tables = [[F.bit_count((prints.bitwiseXOR(F.lit(_signed(int(r))))).bitwiseAND(F.lit(_signed(m)))) for r in REFERENCES]
              for m in _segments(max_bits)]
    return F.array(*(F.xxhash64(F.lit(i), *one, *two) for i, (one, two) in enumerate(combinations(tables, 2))))


def _forest(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what linked fingerprints connect, at most one for each fingerprint."""
    masks = np.array(_segments(max_bits), np.uint64)
    table = np.bitwise_count((prints[:, None, None] ^ REFERENCES) & masks[:, None]).astype(np.int8)
    free, todo, links = np.arange(len(prints)), [], []
    while len(free) or todo:
        if not todo:
            todo, free = [free[0]], free[1:]
        at = todo.pop()
        apart = np.abs(table[free] - table[at]).max(axis=2).sum(axis=1)  # at most the bits that differ
        near = apart <= max_bits
        near[near] = np.bitwise_count(prints[free[near]] ^ prints[at]) <= max_bits
        links += [(at, x) for x in free[near]]
        todo += free[near].tolist()
        free = free[~near]
    ends = np.array(links, np.int64).reshape(-1, 2)
    return prints[ends[:, 0]].view(np.int64), prints[ends[:, 1]].view(np.int64)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values that differ in at most ``max_bits`` bits.

    A group of more than ``block`` fingerprints is cut into blocks, and every two blocks meet in a row
    of their own, so that no task holds a whole group. Each meeting returns fewer links than it has members.
    """
    keyed = prints.select("fingerprint", F.explode(_keys(F.col("fingerprint"), max_bits)).alias("key"))
    large = stored(keyed.groupBy("key").count().filter(F.col("count") > block)
                   .select("key", F.ceil(F.col("count") / block).cast("int").alias("parts")), "simhash_large")
    part = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    meetings = F.when(F.col("parts").isNull(), F.array(F.lit("0"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.concat_ws("-", F.least(i, part), F.greatest(i, part))))
    groups = (keyed.join(large, "key", "left").select("fingerprint", "key", F.explode(meetings).alias("meeting"))
              .groupBy("key", "meeting").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_forest(np.asarray(m, np.int64).view(np.uint64), max_bits) for m in batch["members"]]
            for a, b in [tuple(map(np.concatenate, zip(*found, strict=True)))] if found else []:
                yield pd.DataFrame({"a": a, "b": b})

    return groups.select("members").mapInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each document: ``doc_id``, ``fingerprint`` (signed number) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over linked fingerprints, the
    document's own included; null ids count only where a component has no other. Texts without words
    link like any others. Copies share a fingerprint and are compared once. An empty table gives an empty one.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """As ``near_duplicates``, with the ``root`` that tells groups apart even where documents share an id."""
    printed = stored(docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")), "simhash_prints")
    distinct = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash_distinct")
    roots = component_roots(near_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["a"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(firsts, "root").select("fingerprint", "root", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "root", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates.

    Of rows in a group that share the kept id one is kept. Different texts may share an id; each counts in
    its own group. Rows without an id can't be named and all stay.
    """
    found = stored(_grouped(docs, shingle_words, max_bits), "simhash_groups").filter("doc_id is not null")
    gone = stored(found.filter("doc_id != component_id").select("doc_id").distinct(), "simhash_gone")
    repeated = stored(found.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "simhash_repeated")
    kept = docs.join(gone, "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    # an id alone doesn't name these rows, so their fingerprints tell which group each is in
    firsts = found.filter("doc_id = component_id").select("doc_id", "fingerprint", "root").distinct()
    shared = docs.join(repeated, "doc_id", "left_semi").select("doc_id", simhash("text", shingle_words).alias("fingerprint"), F.struct(*docs.columns).alias("row"))
    once = shared.join(firsts, ["doc_id", "fingerprint"]).dropDuplicates(["root"]).select("row.*")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near-duplicates."""
    found = near_duplicates(read_table(spark, tables, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
