"""Find personal data in texts: fixed patterns, and what a conditional random field recognises besides.

The patterns find e-mail addresses, IP addresses, payment cards and international phone numbers. A
linear-chain conditional random field over word shapes adds other forms, such as phone numbers without
a country code. It is trained from the small labelled table below. Only words with a digit or an at
sign can be part of such data, so the field's chains are the runs of these words, and the words around
them count as context. All chains of a batch are decoded by one Viterbi pass in numpy.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import span_count, span_digest, span_text
from strata.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
# Possessive repeats and look-behinds keep searches linear on very long runs of digits and letters.
AFTER_NAME = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        match = AFTER_NAME.match(text, at) if start < at else None
        done = match.end() if match else at + 1
        if match:
            yield start, done
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and then by start."""
    found = [("email", s, e) for s, e in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(d)]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15]


# The labelled table: text before, the marked words, text after, and their kind, or None for harmless ones.
# Each 9 stands for any digit and x for any letter. All of it is invented.
EXAMPLES = [
    ("call me at", "999-999-9999", "after work", "phone"), ("phone", "(999) 999-9999", "or write", "phone"),
    ("Tel:", "999.999.9999", "", "phone"), ("reach us on", "0999 999 9999", "today", "phone"), ("mobile", "09999 999999", "please", "phone"),
    ("the office", "+9 (999) 999-9999", "is open", "phone"), ("", "+99 99 9999 9999", "is mine", "phone"), ("fax", "999-999-9999,", "room", "phone"),
    ("words around", "(999) 999-9999", "other words", "phone"), ("words around", "999-999-9999", "other words", "phone"),
    ("write to", "xxxx.xx@xxxx.xxx", "soon", "email"), ("mail", "xxx99@xxxx.xx.xx", "or", "email"), ("from", "<xxxx@xxxx.xxx>", "sent", "email"),
    ("user", "xxxx.99@xxxx9.xxxxxxx.xxx", "has", "email"), ("host", "99.999.99.9", "answered", "ip"), ("from", "999.99.9.99:9999", "came", "ip"),
    ("address", "99.9.9.99", "of", "ip"), ("card", "9999 9999 9999 9999", "expires", "card"), ("paid with", "9999-9999-9999-9999", "in", "card"),
    ("number", "9999999999999999", "was", "card"), ("visa", "9999.9999.9999.9999", "ok", "card"),
    ("in the year", "2099", "there were", None), ("on", "2099-99-99", "we met", None), ("at", "99:99", "sharp", None), ("costs", "$99.99", "each", None),
    ("about", "9,999,999", "people", None), ("version", "9.99.9", "is out", None), ("order", "999999999", "was sent", None), ("id", "9999999999", "in table", None),
    ("password=", "xx99x9x9xx99x9x99x", "was", None), ("pages", "999-999", "of", None), ("row", "99 999 9999 99 9", "of data", None),
    ("values", "99.9 99.9 99.9 99.9", "mean", None), ("see", "@xxxxx", "there", None), ("isbn", "999-9-99-999999-9", "print", None),
    ("from", "999999999 999999999", "to", None), ("sum", "9999999999 9999999 99", "total", None), ("key", "9x99x9xx99x99x9", "end", None),
]
LABELS = ["", "email", "ip", "card", "+card", "phone", "+phone"]  # a plus: a further word of the same item
BUCKETS = 1 << 13
WORD_WITH_SIGN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*")
LAST_WORD, NEXT_WORD = re.compile(r"[^\x20\x09-\x0D]*\Z"), re.compile(r"[\x20\x09-\x0D]*([^\x20\x09-\x0D]{0,40})")
SHAPE = str.maketrans({**dict.fromkeys(map(str, range(10)), "9"), **{chr(c): "a" for c in range(97, 123)}, **{chr(c): "A" for c in range(65, 91)}})
LETTERS = re.compile(r"[aA]+")


def _shape(word: str) -> str:
    return LETTERS.sub("a", word[:40].translate(SHAPE))


def _features(text: str, words: list[tuple[int, int]]) -> list[list[int]]:
    """Hashed features of a run of words: their shapes, those of their neighbours, and the word before the run."""
    before = text[max(0, words[0][0] - 41) : words[0][0]].rstrip("\t\n\v\f\r ")
    shapes = [_shape(w := LAST_WORD.search(before)[0]), *(_shape(text[s:e]) for s, e in words), _shape(NEXT_WORD.match(text, words[-1][1])[1])]
    cue = w.lower().strip(":.,")
    rows = []
    for i, (start, end) in enumerate(words, 1):
        digits = sum(c == "9" for c in shapes[i])
        own = [shapes[i], "", f"{digits} {end - start > 40}", f"{shapes[i - 1]} {shapes[i]}", f"{shapes[i]} {shapes[i + 1]}", cue if i == 1 else "-", str(len(words))]
        rows.append([crc32(f"{k} {v}".encode()) % BUCKETS for k, v in enumerate(own)])
    return rows


def _runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words with a digit or an at sign that only white space parts."""
    runs, last = [], -2
    for m in WORD_WITH_SIGN.finditer(text):
        if last >= 0 and text[last : m.start()].isspace():
            runs[-1].append(m.span())
        else:
            runs.append([m.span()])
        last = m.end()
    return runs


class RandomField:
    """Weights of hashed features for each label, and of each label after another; chains begin and end next to label 0."""

    def __init__(self, chains: list[tuple[list[list[int]], list[int]]], rounds: int = 200, rate: float = 0.3, decay: float = 0.002) -> None:
        n, labels = max(len(y) for _, y in chains), len(LABELS)
        self.words, self.moves = np.zeros((BUCKETS, labels)), np.zeros((labels, labels))
        for label, name in enumerate(LABELS):  # a further word needs a first one before it
            if name.startswith("+"):
                self.moves[[i for i, x in enumerate(LABELS) if x.strip("+") != name[1:]], label] = -1e3
        # chains are filled up with words that are surely harmless
        x = np.zeros((len(chains), n, len(chains[0][0][0])), np.int64)
        real, truth = np.zeros((len(chains), n), bool), np.zeros((len(chains), n + 2), np.int64)
        for i, (rows, y) in enumerate(chains):
            x[i, : len(y)], real[i, : len(y)], truth[i, 1 : len(y) + 1] = rows, True, y
        steps = [np.full_like(self.words, 1e-8), np.full_like(self.moves, 1e-8)]
        one = np.eye(labels)
        for _ in range(rounds):
            score = np.where(real[:, :, None], self.words[x].sum(axis=2), np.where(np.arange(labels) > 0, -1e3, 0))
            ends = np.full((len(chains), 1, labels), -1e3)
            ends[:, :, 0] = 0
            score = np.concatenate([ends, score, ends], axis=1)
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, n + 2):
                ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1)
                back[:, -t - 1] = np.logaddexp.reduce(self.moves + (score[:, -t] + back[:, -t])[:, None], axis=2)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            miss = (one[truth] - np.exp(ahead + back - total))[:, 1:-1] * real[:, :, None]
            pairs = np.exp(ahead[:, :-1, :, None] + self.moves + (score + back)[:, 1:, None] - total[..., None])
            slopes = [np.zeros_like(self.words), (one[truth[:, :-1]][..., None] * one[truth[:, 1:]][:, :, None] - pairs).sum(axis=(0, 1))]
            np.add.at(slopes[0], x[real], miss[real][:, None])
            for weights, slope, step in zip((self.words, self.moves), slopes, steps, strict=True):
                slope -= decay * np.where(weights > -100, weights, 0)
                step += slope**2
                weights += rate * slope / np.sqrt(step)

    def decode(self, chains: list[list[list[int]]]) -> list[np.ndarray]:
        """The most likely labels of each chain. Chains of a batch advance together, the longest first."""
        if not chains:
            return []
        order = sorted(range(len(chains)), key=lambda i: -len(chains[i]))
        length = np.array([len(chains[i]) for i in order])
        offset = np.cumsum(length) - length
        score = self.words[np.array([row for i in order for row in chains[i]])].sum(axis=1)
        came, state = np.zeros(score.shape, np.int8), np.zeros(len(score), np.int8)
        value = self.moves[0] + score[offset]
        for t in range(1, length[0]):
            live = np.searchsorted(-length, -t)  # chains of more than t words
            paths = value[:live, :, None] + self.moves
            came[offset[:live] + t] = paths.argmax(axis=1)
            value[:live] = paths.max(axis=1) + score[offset[:live] + t]
        state[offset + length - 1] = (value + self.moves[:, 0]).argmax(axis=1)
        for t in range(length[0] - 1, 0, -1):
            at = offset[: np.searchsorted(-length, -t)] + t
            state[at - 1] = came[at, state[at]]
        labels: list = [None] * len(chains)
        for i, start, n in zip(order, offset, length, strict=True):
            labels[i] = state[start : start + n]
        return labels


@cache
def trained_field(copies: int = 12) -> RandomField:
    """The field trained on ``copies`` of each labelled example with digits and letters drawn anew."""
    rng, chains = np.random.default_rng(11), []
    for before, marked, after, kind in EXAMPLES * copies:
        item = "".join(str(rng.integers(10)) if c == "9" else chr(rng.integers(97, 123)) if c == "x" else c for c in marked)
        text = f"{before} {item} {after}"
        for run in _runs(text):
            names = [(kind or "") if i == 0 or kind is None else "+" + kind for i in range(len(run))]
            chains.append((_features(text, run), [LABELS.index(n) for n in names]))
    return RandomField(chains)


def _plausible(kind: str, item: str) -> bool:
    """An exact check of what the field has marked."""
    digits = NOT_DIGITS.sub("", item)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return bool(re.fullmatch(r"[^@]+@[^@]+\.[^@]+", item)) if kind == "email" else False


class Cover:
    """Tells whether a stretch of a text meets any of its spans, by one search among their starts."""

    def __init__(self, spans: list[tuple]) -> None:
        by_start = sorted((s, e) for _, s, e, _ in spans)
        self.starts = [s for s, _ in by_start]
        self.reach = list(accumulate((e for _, e in by_start), max))  # the farthest end so far

    def meets(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start


def find_spans(texts: list[str], field: RandomField) -> list[list[tuple]]:
    """All personal data of each text, by kind, then by start: (kind, start, end, whether a pattern found it).

    The field adds what overlaps no pattern's find.
    """
    runs = [(i, run) for i, text in enumerate(texts) for run in _runs(text)]
    labels = field.decode([_features(texts[i], run) for i, run in runs])
    found = [[(*s, True) for s in pattern_spans(t)] for t in texts]
    added: dict[int, list[tuple]] = {}
    covers = [Cover(spans) for spans in found]
    for (i, run), own in zip(runs, labels, strict=True):
        if not own.any():
            continue
        items: list[list] = []
        for (start, end), label in zip(run, own.tolist(), strict=True):
            if LABELS[label].startswith("+"):
                items[-1][2] = end
            elif label:
                items.append([LABELS[label], start, end])
        for kind, start, end in items:
            item = texts[i][start:end]
            start += len(item) - len(item.lstrip("<\"'[{,;:"))
            end -= len(item) - len(item.rstrip(">\"']}.,;:!?"))
            if _plausible(kind, texts[i][start:end]) and not covers[i].meets(start, end):
                added.setdefault(i, []).append((kind, start, end, False))
    for i, more in added.items():
        found[i] = sorted(found[i] + more, key=lambda x: (KINDS.index(x[0]), x[1]))
    return found


def personal_spans(text: str = "text") -> Column:
    """The personal data of a text column: array of (kind, start, end, fixed), by kind, then by start.

    ``fixed`` tells what the patterns found. Positions count characters; ``end`` is exclusive. A null or empty
    text has none.
    """
    field = trained_field()

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,fixed:boolean>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(find_spans(texts.tolist(), field), dtype=object)

    return spans(F.coalesce(text, F.lit("")))


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its numbers of items that the patterns find, and the places of all items."""
    found = read_table(spark, tables, "documents", ["doc_id", "text"]).select("doc_id", personal_spans().alias("found"))
    fixed = found.withColumn("base", F.filter("found", lambda s: s["fixed"]))
    counts = [span_count("base", k).alias(f"n_{k}") for k in KINDS]
    return fixed.select("doc_id", *counts, span_digest("base", KINDS).alias("base_sha256"), span_text("found").alias("spans"))
