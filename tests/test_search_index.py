"""Searches give the same rows from a written index as from a scan, and read only the postings of their terms."""

from __future__ import annotations

import pytest

from strata.plans import search
from tests.oracle import canonical

JOBS = [search.article_search_top10, search.article_match, search.article_score_explain, search.article_newest_matches, search.article_bool_search,
        search.article_bool_clauses, search.article_multi_match, search.article_search_all_fields, search.article_function_score, search.article_phrase]


@pytest.fixture(scope="module")
def index(spark, sf) -> str:
    return search.article_index(spark, sf, search.TEXT_FIELDS)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_index_gives_the_rows_of_a_scan(spark, sf, index, job):
    assert canonical(job(spark, sf, index=index).collect()) == canonical(job(spark, sf).collect())


def test_search_reads_only_its_terms(spark, sf, index):
    plan = search.article_match(spark, sf, "ener", index=index)._jdf.queryExecution().toString()
    assert "articles.parquet" not in plan
    assert "PushedFilters: [EqualTo(field,body), EqualTo(term,ener)" in plan.replace("IsNotNull(field), IsNotNull(term), ", "")


def test_phrase_with_a_repeated_word(spark, tmp_path):
    texts = [("a", "row by row by row"), ("b", "by row"), ("c", "row by"), ("d", None), ("e", "row row by row")]
    spark.createDataFrame([(i, "t", t) for i, t in texts], "doc_id string, title string, body string").write.parquet(f"{tmp_path}/articles.parquet")
    found = [search.article_phrase(spark, str(tmp_path), "row by row", index=i).collect() for i in (None, search.article_index(spark, str(tmp_path)))]
    assert sorted(found[0]) == sorted(found[1]) == [("a", 2), ("e", 1)]


@pytest.mark.parametrize("pattern", ["quabel", "qu", "e", "", "<p>", "x%y", "lala"])
def test_infix_search_with_and_without_trigrams(spark, tmp_path, tiny, pattern):
    made = spark.createDataFrame([("m1", "e"), ("m2", ""), ("m3", None), ("m4", "ax%yb"), ("m5", "alal"), ("m6", "lalala")], "doc_id string, body string")
    rows = spark.read.parquet(f"{tiny}/articles.parquet").select("doc_id", "body").union(made)
    rows.write.parquet(f"{tmp_path}/articles.parquet")
    want = {r.doc_id for r in rows.collect() if r.body is not None and pattern in r.body}
    table = search.article_trigrams(spark, str(tmp_path))
    for at in (None, table):
        assert {r.doc_id for r in search.article_infix_like(spark, str(tmp_path), pattern, at).collect()} == want
