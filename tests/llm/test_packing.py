"""Packing: pieces join to exactly the tokens of each document."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.packing import in_buckets, pack, piece_lengths, token_encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_lengths_are_powers_of_two():
    for n in [*range(1, 5000), 123_457]:
        lengths = piece_lengths(n)
        assert sum(lengths) == n and all(x & (x - 1) == 0 and x <= 2048 for x in lengths) and len(lengths) <= n // 2048 + 11


def test_ids_match_the_tokenizer():
    tokenizer, encoder, rng = Tokenizer.from_file(PATH), token_encoder(PATH), random.Random(8)
    parts = ["word", " ", "  ", "\n", "\t", "é", "'s", "don't", "12", "!?", " ", " ", "\x1c", "\x85", "<|endoftext|>", "日本", "a"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 20)))
        assert encoder.encode_to_numpy(text, allowed_special="all").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("most", [2048, 64])
def test_round_trip(spark, most):
    rows = [(1, "some words here " * 400, "x"), (2, None, "x"), (3, "", "x"), (None, "no id", "x"), (5, "long " * 100_000 + "a" * 50_000, "x"),
            (6, "wide" + " " * 1_200_000 + "gap", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    pieces = pack(docs, PATH, most).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.offset == 0 and 4 * p.length == len(p.ids) for p in pieces)
    assert [p.length for p in sorted(pieces, key=lambda p: p.sequence_id)] == sorted(p.length for p in pieces)
    back = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(back[p.doc_id])
        back[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(PATH)
    assert dict(back) == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    assert pack(docs.limit(0), PATH).count() == 0


def test_buckets_hold_one_length(spark, tmp_path):
    docs = spark.createDataFrame([(i, "some words here " * i) for i in range(40)] + [(None, None)], "doc_id long, text string")
    pieces = pack(docs, PATH, 64)
    written = in_buckets(pieces, f"{tmp_path}/pieces")
    a, b = written.drop("sequence_id"), pieces.drop("sequence_id")  # these ids hold the number of the task
    assert written.columns == pieces.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    longest = spark.read.parquet(f"{tmp_path}/pieces/length=64")
    assert longest.count() == pieces.filter("length = 64").count() > 0 and "length" not in longest.columns
    assert in_buckets(pieces.limit(0), f"{tmp_path}/none").isEmpty()
