"""Secret scans against plain regular-expression searches. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

from strata.llm.secrets import BASE_RULES, RULES, SecretScanner, redacted, secret_spans


def searched(text: str, rules=BASE_RULES) -> list[tuple]:
    data, spans = text.encode(), []
    for i, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, data):
            if len(m[rule.group]) >= rule.least:
                spans.append((len(data[: m.start()].decode()), i, len(data[: m.end()].decode())))
    return [(rules[i].kind, s, e) for s, i, e in sorted(spans)]


def test_scanner_matches_regular_expressions():
    scanner, rng = SecretScanner(), random.Random(1)
    parts = ["password", "PassWd", "secret", "token", "api_key", "apikey", "AKIA", "A1B2C3D4E5F6", "abcdef0123456789", "=", ":", " ", "  ",
             '"', "'", "é", "x", "abc.d/", "ghp_", "\n", "-", "9" * 20, "xoxb-1234567890-abcdefghijkl", "-----BEGIN RSA PRIVATE KEY-----"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(6000)]
    for text, spans in zip(texts, scanner.scan(t.encode() for t in texts), strict=True):
        assert spans == searched(text, RULES), text


def test_columns(spark):
    long = "word " * 200_000 + "token: abcdefgh12"
    rows = [(1, None), (2, ""), (3, "é password='hunter2hunter2' ok"), (3, "é password='hunter2hunter2' ok"), (4, long), (5, "token=short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select("doc_id", secret_spans().alias("s"), redacted().alias("r")).collect()
    assert [[tuple(x) for x in r.s] for r in got] == [searched(t or "") for _, t in rows]
    assert [r.r for r in got[:4]] == [None, "", "é [assign]' ok", "é [assign]' ok"]
    assert got[4].r == long[:1_000_000] + "[assign]"
    assert docs.limit(0).select(secret_spans()).count() == 0
