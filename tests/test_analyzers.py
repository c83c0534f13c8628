"""Terms of each analyzer against plain Python."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby

from strata.plans.search import article_analyzer_terms

NO_BREAK = "\u00a0\u2007\u202f"


def _runs(text: str, kinds: str) -> list[str]:
    return ["".join(g).lower() for ok, g in groupby(text, lambda c: unicodedata.category(c)[0] in kinds) if ok]


def _whitespace(text: str) -> list[str]:
    return ["".join(g) for space, g in groupby(text, lambda c: c.isspace() and c not in NO_BREAK) if not space]


def test_terms(spark, tiny):
    found, docs = Counter(), defaultdict(set)
    for r in spark.read.parquet(f"{tiny}/articles.parquet").dropDuplicates(["doc_id"]).collect():
        for field in ("title", "body"):
            text = r[field] or ""
            for analyzer, terms in (("standard", _runs(text, "LN")), ("simple", _runs(text, "L")), ("whitespace", _whitespace(text)), ("keyword", [text] if text else [])):
                for t in terms:
                    found[field, analyzer, t] += 1
                    docs[field, analyzer, t].add(r.doc_id)
    got = {(r.field, r.analyzer, r.term): (r.doc_freq, r.n_occurrences) for r in article_analyzer_terms(spark, tiny).collect()}
    assert got == {k: (len(docs[k]), n) for k, n in found.items()}


def test_terms_are_summed_over_articles(spark, tiny):
    plan = article_analyzer_terms(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)", plan)
    assert any("term#" in k for k in keys) and not any("term#" in k and "doc_id#" in k for k in keys)  # no row for each term of each article
