"""The reports over whole tables, against plain Python over the same rows."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha1, sha256

import pytest

from strata.llm.packing import packed_pieces
from strata.llm.personal_data import personal_data_report
from strata.llm.pivot_search import nearest_embeddings
from strata.llm.quality import document_quality
from strata.llm.repeated_text import repeated_text_report
from strata.llm.secrets import secret_report
from strata.llm.simhash import near_duplicate_report
from strata.llm.small_world import near_embeddings
from strata.llm.warc import archived_pages
from tests.llm import test_personal_data, test_pivot_search, test_repeated_text, test_secrets, test_simhash


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.exists(os.path.join(folder, "documents.parquet")):
        pytest.skip("no such tables")
    return folder


@pytest.fixture(scope="module")
def texts(spark, tables):
    return [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]


def digest(spans) -> str:
    return sha256(",".join(":".join(map(str, s)) for s in spans).encode()).hexdigest()


def same(rows, want) -> None:
    assert Counter(map(tuple, rows)) == Counter(want)


def test_secrets_found(spark, tables, texts):
    want = []
    for doc_id, text in texts:
        spans = test_secrets.searched(text or "")
        counts = Counter(s[0] for s in spans)
        want.append((doc_id, counts["assign"], counts["access"], counts["hex"], digest(spans)))
    same(secret_report(spark, tables).drop("spans").collect(), want)


def test_personal_data_found(spark, tables, texts):
    want = []
    for doc_id, text in texts:
        spans = test_personal_data.searched(text or "")
        counts = Counter(s[0] for s in spans)
        want.append((doc_id, *(counts[k] for k in ("email", "ip", "card", "phone")), digest(spans)))
    same(personal_data_report(spark, tables).drop("spans").collect(), want)


def test_repeats_removed(spark, tables, texts):
    if len({i for i, _ in texts}) < len(texts):
        pytest.skip("rows that share an id have no order to compare with")
    got = repeated_text_report(spark, tables).select("doc_id", "n_bytes", "n_removed", "kept_sha256").collect()
    same(got, [(i, n, gone, sha256(kept).hexdigest()) for i, n, gone, kept in test_repeated_text.brute(texts, 100)])


def test_fingerprints(spark, tables, texts):
    same(near_duplicate_report(spark, tables).select("doc_id", "fingerprint").collect(),
         [(i, f"{test_simhash.plain_fingerprint(t or ''):016x}") for i, t in texts])


def test_every_document_scored_and_packed(spark, tables, texts):
    same(document_quality(spark, tables).select("doc_id").collect(), [(i,) for i, _ in texts])
    pieces = packed_pieces(spark, tables)
    assert pieces.select("doc_id").distinct().count() == len({i for i, _ in texts})
    assert pieces.filter("offset != 0 or length > 2048").isEmpty()


def test_embeddings(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()]
    good = {i: [float(x // (1 / 256)) for x in v] for i, v in rows if i is not None and v and all(x is not None and abs(x) < 1e30 for x in v)}
    if len(good) == len({i for i, _ in rows}) == len(rows):
        same(nearest_embeddings(spark, tables).collect(), test_pivot_search.brute(good, 5, 50))
    found = near_embeddings(spark, tables)
    assert found.filter("query_id % 20 != 0 or query_id = vec_id or rank > 20").isEmpty()


def test_archive(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "html").collect()]
    same(archived_pages(spark, tables).select("page_id", "payload_bytes", "payload_digest").collect(),
         [(i, len((h or "").encode()), sha1((h or "").encode()).hexdigest()) for i, h in rows])
