"""Trigram similarity join against an all-pairs brute force in Python."""

from __future__ import annotations

import re

from strata.plans import search
from strata.sources.tables import read_table
from tests.oracle import canonical


def _trigrams(name: str) -> set[str]:
    out = set()
    for w in re.findall(r"[^\W_]+", name.strip().lower()):
        p = f"  {w} "
        out.update(p[i:i + 3] for i in range(len(p) - 2))
    return out


def test_best_match_equals_all_pairs(spark, sf):
    rows = read_table(spark, sf, "products", ["product_id", "product_name"]).collect()
    grams = {r.product_id: _trigrams(r.product_name) for r in rows if r.product_name is not None}
    grams = {k: v for k, v in grams.items() if v}
    ids = sorted(grams)
    best = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            inter = len(grams[a] & grams[b])
            sim = inter / (len(grams[a]) + len(grams[b]) - inter)
            if sim >= 0.3:
                for x, y in ((a, b), (b, a)):
                    cur = best.get(x)
                    if cur is None or (-sim, y) < (-cur[1], cur[0]):
                        best[x] = (y, sim)
    want = [(k, v[0], round(v[1], 6)) for k, v in best.items()]
    assert canonical(search.product_name_fuzzy(spark, sf).collect()) == canonical(want)
