"""Removal of repeated text against a search of every string of the length."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.llm import repeated_text
from strata.llm.repeated_text import GRAM, SuffixLevels, without_repeated_text


def brute(rows: list[tuple], length: int) -> list[tuple]:
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if (part := data[i : i + length]) in seen:
                gone[i : i + length] = [True] * length
            seen.add(part)
        out.append((doc_id, len(data), sum(gone), bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize(("length", "chunk", "common"), [(100, 4 << 20, 1000), (100, 3000, 3), (20, 500, 5)])
def test_matches_brute_force(spark, monkeypatch, length, chunk, common):
    monkeypatch.setattr(repeated_text, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeated_text, "COMMON", common)
    rng = random.Random(length + chunk)
    words = ["the", "river", "bank", "éau", "of", "stone", "\n"]
    passages = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(90, 400))) for _ in range(6)]
    texts = [" ".join(rng.choice([*words, *passages[: 1 + i % 6], str(rng.random())]) for _ in range(rng.randint(0, 30))) for i in range(150)]
    texts += [texts[3], texts[3], "a" * 5000, "ab" * 700, "a" * 150, None, "", passages[0], passages[0][5:], passages[0][:99]]
    widest = length - min(GRAM, length) + 1  # the longest period at which all windows share one anchor
    texts += ["".join(chr(rng.randrange(0x21, 0x7F)) for _ in range(period)) * 20 for period in (widest - 1, widest, widest + 1)]
    rows = [(i * 2, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in [*rows, (None, passages[1])]], "doc_id long, text string, chunk string").repartition(3)
    got = without_repeated_text(docs, length).collect()
    for r in got:
        assert sum(s.end - s.start for s in r.removed) == r.n_bytes - len(r.kept)
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:], strict=False))
    assert sorted(((r.doc_id, r.n_bytes, r.n_bytes - len(r.kept), bytes(r.kept)) for r in got), key=str) == sorted(
        brute([*rows, (None, passages[1])], length), key=str)


def test_levels_stay_few():
    rng, index, seen = np.random.default_rng(1), SuffixLevels(), set()
    for _ in range(200):
        batch = rng.integers(0, 5000, 50, dtype=np.uint64)
        new = set(index.add(batch, batch + np.uint64(1)).tolist())
        for i, w in enumerate(batch.tolist()):
            assert (i in new) == (w not in seen)
            seen.add(w)
        assert len(index.levels) <= 14


def test_strings_with_one_fingerprint_are_told_apart():
    index = SuffixLevels()
    marks, checks = np.array([7, 7, 7, 8], np.uint64), np.array([1, 2, 1, 1], np.uint64)
    assert index.add(marks, checks).tolist() == [0, 1, 3]
    assert index.add(np.array([8, 8], np.uint64), np.array([1, 5], np.uint64)).tolist() == [1]


def test_empty_table(spark):
    assert without_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0
