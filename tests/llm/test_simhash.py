"""SimHash near-duplicates against all-pairs comparison with a breadth-first search."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from strata.llm.components import component_roots
from strata.llm.simhash import fingerprint, near_duplicates, near_links, without_near_duplicates


def components(nodes: list[int], linked) -> dict[int, int]:
    root = {}
    for n in sorted(nodes):
        if n not in root:
            todo = [n]
            while todo:
                at = todo.pop()
                root[at] = n
                todo += [x for x in nodes if x not in root and linked(at, x)]
    return root


def plain_fingerprint(text: str) -> int:
    import re

    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    h = [xxhash.xxh64(" ".join(words[i : i + 3]), seed=42).intdigest() for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(60)}
    for base in list(values)[:12]:
        for _ in range(25):
            base ^= sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randint(1, 4))})
            values.add(base)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    want = components(signed, lambda a, b: (a ^ b).bit_count() <= 3 if (a ^ b) >= 0 else ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for block in (2048, 5):
        got = {r.a: r.root for r in component_roots(near_links(prints, block=block)).collect()}
        assert {v: got.get(v, v) for v in signed} == want


def test_documents(spark):
    rng = random.Random(6)
    vocabulary = [f"Wörd{i}" for i in range(300)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    texts += [t.replace("3 ", "3\t", 4) + " end" for t in texts[:30]] + texts[:10] + [None, "", " \n", "two words", "TWO  words", "a " * 200_000]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x"), (None, "alone at last, so far away", "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    prints = [plain_fingerprint(t or "") for _, t, _ in rows]
    assert prints == [int(np.int64(fingerprint((t or "").encode())).view(np.uint64)) for _, t, _ in rows]
    root = components(list(range(len(rows))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    least = {r: min((rows[i][0] for i in root if root[i] == r and rows[i][0] is not None), default=None) for r in set(root.values())}
    got = near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got if r.doc_id is not None) == sorted(
        (str(rows[i][0]), least[root[i]]) for i in root if rows[i][0] is not None)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == sorted({v for v in least.values() if v is not None})
    assert near_duplicates(docs.limit(0)).count() == 0 and near_duplicates(docs.select("*", F.lit(1).alias("root"))).count() == len(rows)


def test_texts_that_share_an_id(spark):
    rng = random.Random(9)
    a, b, c = (" ".join(f"{name}{rng.randrange(500)}" for _ in range(300)) for name in "abc")
    near_a, near_b = a + " ", b.upper()
    rows = [(5, a), (7, near_a), (5, b), (3, near_b), (5, c), (5, c), (7, near_b), (9, c), (None, c)]
    kept = without_near_duplicates(spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, root string"))
    assert kept.columns == ["text", "doc_id", "root"]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(5, a), (3, near_b), (5, c), (None, c)], key=str)
