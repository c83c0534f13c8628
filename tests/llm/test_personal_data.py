"""Personal data: patterns against plain searches, and what the random field adds. All data here are made up."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from strata.llm.personal_data import LABELS, Cover, RandomField, find_spans, pattern_spans, personal_spans, trained_field


def searched(text: str) -> list[tuple]:
    def luhn(d: str) -> bool:
        return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(m) -> str:
        return re.sub("[^0-9]", "", m[0])

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(k, *m.span()) for k, p, ok in rules for m in re.finditer(p, text) if ok(m)]


def test_patterns_match_plain_searches():
    rng = random.Random(7)
    parts = ["@", ".", "-", "a", "B9", "é", " ", "12", "255", "256", "1.2.3.4", "0001", "+1", "(", ")", "4387513035237269", "4111 1111 1111 1111", "x@y.z",
             "_", "%", "555", "0", "\n", "٣", "+49 30 1234 5678"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert pattern_spans(text) == searched(text), repr(text)


def test_field_adds_other_forms():
    field = trained_field()
    texts = ["please call me 415-555-0132 today", "ring (020) 555-0199, thanks", "in 2024 we sold 1,200,300 pieces on 2024-05-06", "",
             "mail a.b@c.org or +1 (988) 555-2485 now", "table 12 345 6789 12 3 of data", "password=7602ad27cf5550de1c was"]
    found = find_spans(texts, field)
    assert found[:2] == [[("phone", 15, 27, False)], [("phone", 5, 19, False)]]
    assert found[2:] == [[(*s, True) for s in searched(t)] for t in texts[2:]]


def test_cover_matches_all_comparisons():
    rng = random.Random(3)
    for _ in range(500):
        spans = [("ip", s := rng.randrange(40), s + rng.randrange(1, 12)) for _ in range(rng.randrange(6))]
        start = rng.randrange(40)
        end = start + rng.randrange(1, 9)
        assert Cover([(*s, True) for s in spans]).meets(start, end) == any(s < end and start < e for _, s, e in spans)


def test_decoding_matches_all_labellings():
    field, rng = trained_field(), np.random.default_rng(2)
    other = object.__new__(RandomField)
    other.words, other.moves = rng.normal(size=field.words.shape), rng.normal(size=field.moves.shape)
    chains = [rng.integers(0, 99, (n, 3)).tolist() for n in (1, 4, 2, 4, 3)]
    for chain, labels in zip(chains, other.decode(chains), strict=True):
        def total(y, chain=chain):
            return sum(other.words[f, b].sum() for f, b in zip(chain, y, strict=True)) + sum(other.moves[a, b] for a, b in zip((0, *y), (*y, 0), strict=True))
        assert tuple(labels.tolist()) == max(itertools.product(range(len(LABELS)), repeat=len(chain)), key=total)


def test_columns(spark):
    rows = [(1, None), (2, ""), (3, "é x@y.org"), (3, "é x@y.org"), (4, "a" * 200_000 + " " + "1" * 100_000 + " 8.8.8.8 " + "7 " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select(personal_spans().alias("s")).collect()
    assert [[tuple(x) for x in r.s] for r in got[:4]] == [[], [], [("email", 2, 9, True)], [("email", 2, 9, True)]]
    assert ("ip", 300_002, 300_009, True) in [tuple(x) for x in got[4].s]
    assert docs.limit(0).select(personal_spans()).count() == 0
