"""Merkle trees against a plain build of every tree."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from strata.llm.merkle import document_manifest, folded, merkle_tree, siblings


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over a list of nodes, and for each node its siblings to the left and right on every level."""
    paths, above = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for i, members in enumerate(above):
            run, at = runs[i // 16], i % 16
            for m in members:
                paths[m].append(("".join(run[:at]), "".join(run[at + 1 :])))
        above = [sum(above[i : i + 16], []) for i in range(0, len(above), 16)]
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], paths


def plain(rows: list[tuple]) -> list[tuple]:
    """(doc_id, source, leaf) with the proof's text, subroot and root."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = []
    for source in sources:
        group = sorted(groups[source], key=lambda r: (r[0] is None, r[0] or 0, r[2]))
        built.append((group, *climb([r[2] for r in group])))
    root, tops = climb([subroot for _, subroot, _ in built])
    return [(*row, "".join(a + b for a, b in path + top), subroot, root)
            for (group, subroot, paths), top in zip(built, tops, strict=True) for row, path in zip(group, paths, strict=True)]


def check(spark, rows: list[tuple]) -> None:
    df = spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)], "doc_id long, source string, leaf string, place string, width long").repartition(3)
    tree = merkle_tree(df)
    got = tree.select("doc_id", "source", "leaf", siblings().alias("proof"), "subroot", "root", "place", "width", folded("leaf").alias("again")).collect()
    # rows without a difference may stand for each other
    assert Counter((r.doc_id, r.source, r.leaf, r.proof, r.subroot, r.root) for r in got) == Counter(plain(rows))
    assert all(r.again == r.root and r.place == "x" for r in got) and {r.width for r in got} == set(range(len(rows)))


def test_matches_a_plain_build(spark):
    rows = [(i * 7, f"s{i % 3}", digest(str(i))) for i in range(900)]
    rows += [(i * 40_000 - 500_000, "far", digest(f"far{i}")) for i in range(40)]  # negative ids, and one to a bitmap
    rows += [(5, "alone", digest("alone")), (None, None, digest("none")), (2**62, "é", digest("big")), (3, "é", digest("small"))]
    check(spark, rows)


def test_repeated_and_missing_ids(spark):
    rows = [(i // 3, "a", digest(str(i // 2))) for i in range(120)] + [(None, "a", digest(str(i % 4))) for i in range(30)]
    check(spark, rows + [(i, "b", digest("same")) for i in range(17)])


@pytest.mark.parametrize("n", [1, 2, 16, 17, 256, 257])
def test_sizes_around_full_levels(spark, n):
    check(spark, [(i, "only", digest(str(i))) for i in range(n)])


def test_many_sources(spark):
    check(spark, [(i, f"source {i % 40}", digest(str(i))) for i in range(100)])


def test_empty_table(spark):
    assert merkle_tree(spark.createDataFrame([], "doc_id long, source string, leaf string")).count() == 0


def test_changed_documents_are_found(spark, data_dir):
    tables = os.path.join(data_dir, "odd")

    def leaf(row, text) -> str:
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, text)))

    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    rows, changed = [], {}
    for r in spark.read.parquet(f"{tables}/documents.parquet").collect():
        rows.append((r.doc_id, r.source, own := leaf(r, r.text)))
        if r.doc_id is not None and crc32(str(r.doc_id).encode()) % 5 == 0:
            changed[own] = leaf(r, r.text and r.text.translate(lower))
    got = document_manifest(spark, tables).collect()
    want = Counter((i, own, subroot, root, digest(proof), changed.get(own, own) == own) for i, _, own, proof, subroot, root in plain(rows))
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == want
    assert 0 < sum(not r.verified for r in got) < len(rows) / 5 + 50
