"""Encode texts with a byte-pair vocabulary whose tokens know where words end, and decode them.

A word starts as one symbol for each of its bytes, the last of them marked as the end of the word. The
symbols form a doubly linked list, and a priority queue holds the pairs that a merge rule joins, those
of the earliest rule first and then from left to right. An entry whose pair has changed since is
skipped. So a word of n bytes takes n log n steps, however long it is. What lies between two spaces is
encoded once and then looked up.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.sources.tables import read_table

KNOWN_RUNS = 1 << 18  # runs of text between spaces whose tokens a worker remembers
KNOWN_LENGTH = 64  # longer runs are worked out each time
# where Python and the tokenizer may differ over white space or the case of letters
UNLIKE = re.compile("[\x1c-\x1f\u1c80-\u1c8f\ua640-\uabff\U00010000-\U0010ffff]")


def _plain(run: str) -> bool:
    """Whether a run of text is one word whose letters are their own byte letters."""
    return run.isascii() and run.isalpha()


class WordPairs(dict):
    """The tokens of each run of text between spaces, as 32-bit numbers; worked out when first asked for.

    ``path`` is a tokenizer file that turns white space into single spaces, lower-cases texts and splits
    them into words of byte letters, with a byte-pair model that marks the ends of words.
    """

    def __init__(self, path: str) -> None:
        rules = Tokenizer.from_file(path)
        self.normalized, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        self.vocabulary, self.end = told["model"]["vocab"], told["model"]["end_of_word_suffix"]
        self.older: dict[str, bytes] = {}
        self.others: dict[str, bytes] = {}
        special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.follow = {i: {} for i in [-1, *self.vocabulary.values()]}  # for each symbol, those that a rule joins to it, with the rule's rank
        for rank, (a, b) in enumerate(told["model"]["merges"]):
            self.follow[self.vocabulary[a]][self.vocabulary[b]] = rank
        self.joined = [self.vocabulary[a + b] for a, b in told["model"]["merges"]]  # what the rule of each rank makes
        self.signs = {sign: self.merged(sign) for sign in punctuation}
        self.special = {s: array("i", [i]).tobytes() for s, i in special.items()}
        self.special_tokens = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")

    def __missing__(self, run: str) -> bytes:
        if (sign := self.signs.get(run[-1:])) and run[:-1].isalpha():  # a word and a sign are looked up apart
            return self[run[:-1]] + sign
        found = self.older.get(run)
        if found is None:
            found = self.merged(run) if _plain(run) else b"".join([self[word] if _plain(word) else self.other(word) for word, _ in self.split(run)])
        if len(run) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_RUNS:  # runs that come again soon are kept
                self.older = dict(self)
                self.clear()
            self[run] = found
        return found

    def other(self, word: str) -> bytes:
        """The tokens of a word with signs or letters beyond ASCII, written in byte letters."""
        found = self.others.get(word)
        if found is None:
            found = self.merged(word)
            if len(self.others) >= KNOWN_RUNS:
                self.others.clear()
            if len(word) <= KNOWN_LENGTH:
                self.others[word] = found
        return found

    def merged(self, word: str) -> bytes:
        """The tokens of one word, written in byte letters: its symbols are joined until no rule fits."""
        count = len(word)
        symbols = [*map(self.vocabulary.__getitem__, word[:-1]), self.vocabulary[word[-1] + self.end], -1]  # no rule fits -1, which stands beyond both ends
        follow, joined = self.follow, self.joined
        before, after = [count, *range(count)], list(range(1, count + 2))
        bits = count.bit_length()  # an entry is the rank of a rule and, in these bits, the place of the pair's first symbol
        place = (1 << bits) - 1
        queue = [follow[a][b] << bits | at for at, (a, b) in enumerate(pairwise(symbols)) if b in follow[a]]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            at = entry & place
            right = after[at]
            if follow[symbols[at]].get(symbols[right]) != entry >> bits:
                continue  # one of the two has been joined with another since
            made = symbols[at] = joined[entry >> bits]
            symbols[right] = -1
            end, left = after[right], before[at]
            after[at], before[end] = end, at
            if (rank := follow[made].get(symbols[end])) is not None:
                heappush(queue, rank << bits | at)
            if (rank := follow[symbols[left]].get(made)) is not None:
                heappush(queue, rank << bits | left)
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def encode(self, text: str) -> bytes:
        """The tokens of a text."""
        found = []
        for i, part in enumerate(self.special_tokens.split(text)):
            if i % 2:  # every other part is a special token
                found.append(self.special[part])
            elif UNLIKE.search(part):
                found.extend(map(self.__getitem__, self.normalized(part).split(" ")))
            else:  # a capital sigma becomes the same letter at the end of a word as elsewhere
                found.extend(map(self.__getitem__, normalize("NFC", part).replace("Σ", "σ").lower().split()))
        return b"".join(found)


@cache
def word_pairs(path: str) -> WordPairs:
    """The vocabulary of a file, read once by each worker process."""
    return WordPairs(path)


@cache
def token_strings(path: str) -> pa.Array:
    """The text of every token in a vocabulary file, in order of their numbers."""
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    strings = {i: s for s, i in told["model"]["vocab"].items()} | {t["id"]: t["content"] for t in told["added_tokens"]}
    return pa.array([strings.get(i) for i in range(max(strings) + 1)], pa.string())


def _encode(pairs: WordPairs, texts: pa.Array) -> pa.ListArray:
    found = [pairs.encode(text.as_py() or "") for text in texts]
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))]))


def _decode(strings: pa.Array, tokens: pa.ListArray) -> pa.Array:
    words = pa.ListArray.from_arrays(tokens.offsets, strings.take(tokens.values), mask=tokens.is_null() if tokens.null_count else None)
    return pc.binary_join(words, " ")


def encoded(text: str | Column, tokenizer: str) -> Column:
    """The token ids of a text, as an array. A null text has none, like an empty one.

    ``tokenizer`` is a file that every executor can read; see :class:`WordPairs`.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_encode(word_pairs(tokenizer), batch) for batch in batches)

    return encode(text)


def decoded(ids: str | Column, tokenizer: str) -> Column:
    """The vocabulary's strings for token ids, special tokens included, joined by a space. Null gives null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode(token_strings(tokenizer), batch) for batch in batches)

    return decode(ids)


def round_trip(text: str | Column, tokenizer: str) -> Column:
    """Both at once, in one pass of one process: a text's token ``ids`` and the ``text`` decoded from them."""

    @F.arrow_udf("ids array<int>, text string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = _encode(word_pairs(tokenizer), batch)
            yield pa.StructArray.from_arrays([ids, _decode(token_strings(tokenizer), ids)], ["ids", "text"])

    return there_and_back(text)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the number and a digest of its tokens, and a digest of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables, "documents", ["doc_id", "text"]).select("doc_id", round_trip("text", tokenizer).alias("found")).select("doc_id", "found.*")
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
