"""Byte-pair encoding: the same tokens and texts as the tokenizers library gives."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from strata.llm.word_pairs import decoded, encoded, encoded_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(PATH)


def test_matches_the_library(spark, library):
    rng = random.Random(4)
    parts = ["The", "don'T", " ", "  ", "\n", "\x1c", "\x85", "　", "é", "é", "İ", "ΑΣ", "12", "!?", "日本語", "ᲊ", "😀", "<|endoftext|>", "<|EndOfText|>", "<", "unbelievable",
             "\x00", "'s", "ſ", "​"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    texts += [None, "", " ", "a" * 20_000, "ab" * 5000 + "!" * 5000, "word " * 50_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    got = docs.select("doc_id", encoded("text", PATH).alias("tokens")).select("doc_id", "tokens", decoded("tokens", PATH).alias("back")).collect()
    assert len(got) == len(texts)
    for r in got:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.tokens == want, repr(texts[r.doc_id])[:200]
        assert r.back == library.decode(want, skip_special_tokens=False)
    assert docs.limit(0).select(encoded("text", PATH)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_document(spark, data_dir, library, folder):
    tables = os.path.join(data_dir, folder)
    want = []
    for doc_id, text in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        want.append((doc_id, len(ids), *digests))
    assert sorted(map(tuple, encoded_documents(spark, tables).collect()), key=str) == sorted(want, key=str)
