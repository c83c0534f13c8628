"""Catalogue bulk jobs against a sequential Python replay of the same requests,
and the strict-mapping rules on small made-up documents."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest

from strata.functions.documents import check_document, document_of, field_paths, parse_object
from strata.plans import catalog
from strata.sources.tables import read_table
from tests.oracle import canonical

ACTIONS = ("index", "create", "update", "delete")


def _requests(spark, root):
    """Sequential reading of every request: (batch, action line, op, meta, doc line, doc text)."""
    rows = read_table(spark, root, "bulk_lines").toPandas().drop_duplicates(["batch_id", "line_no"])
    out = []
    for batch, g in rows.sort_values(["batch_id", "line_no"]).groupby("batch_id", sort=True):
        lines = [(int(n), str(t).strip()) for n, t in zip(g["line_no"], g["line"]) if t is not None and str(t).strip()]
        i = 0
        while i < len(lines):
            no, text = lines[i]
            obj = parse_object(text)
            if obj is None or len(obj) != 1 or next(iter(obj)) not in ACTIONS or not isinstance(next(iter(obj.values())), dict):
                i += 1
                continue
            op, meta = next(iter(obj.items()))
            if op == "delete":
                out.append((int(batch), no, op, meta, None, None))
                i += 1
            else:
                doc_no, doc = lines[i + 1] if i + 1 < len(lines) else (None, None)
                out.append((int(batch), no, op, meta, doc_no, doc))
                i += 2
    return out


def _replay(reqs):
    store, version = {}, defaultdict(int)
    for batch, no, op, meta, _, text in reqs:
        if meta.get("_index", "catalog") not in (None, "catalog"):
            continue
        doc_id = meta.get("_id")
        doc_id = None if doc_id is None else str(doc_id)
        if doc_id is None and op in ("index", "create"):
            doc_id = f"auto-{batch}-{no}"
        if doc_id is None:
            continue
        values = None
        if op != "delete":
            reason, _, values = check_document(document_of(op, text))
            if reason is not None:
                continue
        if op == "index" or (op == "create" and doc_id not in store):
            store[doc_id] = dict(values)
        elif op == "update" and doc_id in store:
            store[doc_id].update(values)
        elif op == "delete" and doc_id in store:
            del store[doc_id]
        else:
            continue
        version[doc_id] += 1
    return store, version


def test_bulk_index_matches_sequential_replay(spark, sf):
    store, version = _replay(_requests(spark, sf))
    want = []
    for doc_id, v in store.items():
        revs = v.get("reviews")
        want.append((doc_id, v.get("product_id"), v.get("name"), v.get("description"), v.get("price"),
                     v.get("category"), v.get("created_at"),
                     None if revs is None else [None if r is None else {k: r.get(k) for k in ("user", "rating", "comment")}
                                                for r in revs],
                     version[doc_id]))
    got = catalog.catalog_bulk_index(spark, sf).collect()
    assert canonical(got) == canonical(want)


def test_rejects_match_sequential_check(spark, sf):
    want = []
    for batch, _, op, _, doc_no, text in _requests(spark, sf):
        if doc_no is None:
            continue
        reason, field, _ = check_document(document_of(op, text))
        if reason:
            want.append((batch, doc_no, reason, field))
    assert canonical(catalog.catalog_rejects(spark, sf).collect()) == canonical(want)


def test_mapping_matches_sequential_walk(spark, sf):
    first, docs, conflicts = {}, defaultdict(int), defaultdict(int)
    seen = []
    for _, _, op, _, doc_no, text in _requests(spark, sf):
        if doc_no is None:
            continue
        doc = document_of(op, text)
        if doc is not None:
            seen.append(field_paths(doc))
    for paths in seen:
        for p, t in paths:
            first.setdefault(p, t)
    for paths in seen:
        by_path = defaultdict(set)
        for p, t in paths:
            by_path[p].add(t)
        for p, types in by_path.items():
            docs[p] += 1
            if any(t != first[p] and not (t == "integer" and first[p] == "float") for t in types):
                conflicts[p] += 1
    want = [(p, first[p], docs[p], conflicts[p]) for p in first]
    assert canonical(catalog.mapping_infer(spark, sf).collect()) == canonical(want)


# made-up catalogue documents exercising each mapping rule
@pytest.mark.parametrize("line,reason,field", [
    ('{"product_id": "P-1", "price": "12.5"}', None, None),
    ('{"product_id": "P-1", "price": "twelve"}', "bad_type", "price"),
    ('{"product_id": 7}', "bad_type", "product_id"),
    ('{"name": {"en": "x"}}', "bad_type", "name"),
    ('{"created_at": "2026/03/23 18:01:17"}', "bad_type", "created_at"),
    ('{"created_at": 1767225600000}', None, None),
    ('{"created_at": "2026-02-30"}', "bad_type", "created_at"),
    ('{"reviews": [{"user": "a", "rating": "five"}]}', "bad_type", "reviews.rating"),
    ('{"reviews": [{"user": "a", "rating": "4", "mood": "ok"}], "price": "x"}', "unknown_field", "reviews.mood"),
    ('{"zeta": 1, "alpha": 2}', "unknown_field", "alpha"),
    ('{"product_id": "P-1", "name": "trunc', "bad_json", None),
    ('[1, 2]', "bad_json", None),
    ('{"price": null, "reviews": null, "category": null}', None, None),
])
def test_strict_mapping_rules(line, reason, field):
    got_reason, got_field, _ = check_document(document_of("index", line))
    assert (got_reason, got_field) == (reason, field)


def test_conversions():
    _, _, v = check_document(document_of("update", json.dumps(
        {"doc": {"price": "10.005", "created_at": "2026-01-02T03:04:05.5+01:00", "reviews": [{"rating": " 3 "}]}})))
    assert v["price"] == Decimal("10.01")
    assert v["created_at"] == dt.datetime(2026, 1, 2, 2, 4, 5, 500000)
    assert v["reviews"][0]["rating"] == 3


def test_field_paths_see_through_arrays():
    doc = parse_object('{"a": [[1, 2.5]], "r": [{"u": "x"}, {"u": null}], "e": [], "n": null}')
    assert field_paths(doc) == [("a", "integer"), ("a", "float"), ("r", "object"), ("r.u", "string"), ("r", "object")]


def test_state_carries_across_requests(spark, tmp_path):
    # made-up requests: created in request 1, updated alone in request 2,
    # created again (refused) and deleted in request 3, updated after the delete in request 4
    reqs = [
        (1, 0, '{"index": {"_id": "X"}}'), (1, 1, '{"product_id": "X", "price": 1}'),
        (2, 0, '{"update": {"_id": "X"}}'), (2, 1, '{"doc": {"price": "2.50"}}'),
        (3, 0, '{"create": {"_id": "X"}}'), (3, 1, '{"product_id": "Y"}'),
        (3, 2, '{"update": {"_id": "X"}}'), (3, 3, '{"doc": {"name": "n"}}'),
        (4, 0, '{"index": {"_id": "Z"}}'), (4, 1, '{"product_id": "Z"}'),
        (5, 0, '{"delete": {"_id": "Z"}}'),
        (6, 0, '{"update": {"_id": "Z"}}'), (6, 1, '{"doc": {"name": "gone"}}'),
    ]
    spark.createDataFrame(reqs, "batch_id long, line_no int, line string").write.parquet(
        str(tmp_path / "bulk_lines.parquet"))
    rows = {r.doc_id: r for r in catalog.catalog_bulk_index(spark, str(tmp_path)).collect()}
    assert set(rows) == {"X"}
    assert rows["X"].version == 3 and float(rows["X"].price) == 2.5 and rows["X"].name == "n"
    assert rows["X"].product_id == "X"


def test_white_space_lines_are_skipped(spark, tmp_path):
    lines = ['{"index": {"_index": "catalog", "_id": "1"}}', "\t", ' \t{"product_id": "1", "name": "lamp"}\r', "\r"]
    spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)], "batch_id long, line_no int, line string").write.parquet(f"{tmp_path}/bulk_lines.parquet")
    assert catalog.catalog_rejects(spark, str(tmp_path)).count() == 0
    assert catalog.catalog_bulk_index(spark, str(tmp_path)).count() == 1
