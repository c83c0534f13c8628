"""Find credentials in texts with one automaton for all rules.

All rules are compiled into a single deterministic automaton that reads each text once, byte by
byte, and notes where a match of any rule ends. The start of a match is found by a small automaton
that reads backwards from there. A rule must end in a repeated set of bytes or in a fixed text, so that
the ends of one match lie side by side.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.automaton import Automaton
from strata.llm.shared import span_count, span_digest, span_text, text_bytes
from strata.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the match or of one of its groups."""

    kind: str
    pattern: bytes
    least: int = 1
    group: int = 0


ASSIGNED = Rule("assign", rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2)
ACCESS_KEY = Rule("access", rb"AKIA[A-Z0-9]+", 16)
HEX_STRING = Rule("hex", rb"[0-9a-f]{32,}")
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_STRING)
# public token formats with a fixed prefix
TOKEN_RULES = (
    Rule("github", rb"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", rb"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + TOKEN_RULES

Span = tuple[str, int, int]


class SecretScanner:
    """The compiled rules. ``spans`` gives a text's secrets as (kind, start, end) in characters."""

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        self.rules = rules
        self.forward = Automaton([r.pattern for r in rules])
        self.backward = [Automaton([r.pattern], anywhere=False, backwards=True) for r in rules]

    def _start(self, rule: int, data: bytes, limit: int, end: int) -> int:
        """The leftmost start from ``limit`` on of a match that ends at ``end``; -1 if there is none."""
        a, state, start = self.backward[rule], 0, -1
        dead = a.steps.reshape(len(a), -1)
        for at in range(end - 1, limit - 1, -1):
            state = int(a.steps[state + a.classes[data[at]]])
            if state >= a.accepting:
                start = at
            elif (dead[state // dead.shape[1]] == state).all():
                break
        return start

    def scan(self, texts: Iterator[bytes]) -> Iterator[list[Span]]:
        a = self.forward
        steps, accepting, found = a.steps.tolist(), a.accepting, a.found
        for data in texts:
            state, ends, states = 0, [], []
            for at, byte_class in enumerate(data.translate(a.classes), 1):
                state = steps[state + byte_class]
                if state >= accepting:
                    ends.append(at)
                    states.append(state)
            yield self._spans(data, ends, [found[s] for s in states]) if ends else []

    def _spans(self, data: bytes, ends: list[int], found: list[int]) -> list[Span]:
        spans = []
        at, bits = np.array(ends), np.array(found)
        for i, rule in enumerate(self.rules):
            own = at[bits >> i & 1 == 1]
            limit = 0
            for end in own[np.append(np.diff(own) > 1, True)].tolist() if len(own) else ():
                start = self._start(i, data, limit, end)
                if start >= 0:
                    limit = end
                    part = re.compile(rule.pattern).fullmatch(data, start, end)[rule.group] if rule.group else data[start:end]
                    if len(part) >= rule.least:
                        spans.append((start, i, end))
        if not data.isascii():  # from bytes to characters
            before = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
            spans = [(int(before[s]), i, int(before[e])) for s, i, e in spans]
        return [(self.rules[i].kind, s, e) for s, i, e in sorted(spans)]


def _on_texts(rules: Sequence[Rule], result: Callable, returns: str) -> Callable[[Column], Column]:
    scanner = SecretScanner(rules)

    @F.pandas_udf(returns)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([result(t, s) for t, s in zip(texts, scanner.scan(texts), strict=True)], dtype=object)

    return scan


def secret_spans(text: str = "text", rules: Sequence[Rule] = RULES) -> Column:
    """The secrets of a text column: array of (kind, start, end), by start, then in the order of the rules.

    Positions count characters; ``end`` is exclusive. A null or empty text has no secrets.
    """
    found = _on_texts(rules, lambda _, spans: spans, "array<struct<kind:string,start:long,end:long>>")
    return found(text_bytes(text))


def redacted(text: str = "text", rules: Sequence[Rule] = RULES) -> Column:
    """The text with every secret replaced by its kind in square brackets; overlapping ones by the first kind."""

    def redact(data: bytes, spans: list[Span]) -> str:
        whole, parts, done = data.decode(), [], 0
        for kind, start, end in spans:
            if start >= done:
                parts += [whole[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*parts, whole[done:]])

    return F.when(F.col(text).isNotNull(), _on_texts(rules, redact, "string")(text_bytes(text)))


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its numbers of secrets and their places."""
    found = read_table(spark, tables, "documents", ["doc_id", "text"]).select("doc_id", secret_spans().alias("found"))
    kinds = [r.kind for r in BASE_RULES]
    counts = [span_count("found", k).alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, span_digest("found", kinds).alias("base_sha256"), span_text("found").alias("spans"))
