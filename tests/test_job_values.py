"""Jobs that SQL can't state well, against plain Python or hand-made rows with known answers."""

from __future__ import annotations

import binascii
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from strata.plans import keyspace, mutate, search, shop, storage
from tests.oracle import canonical

# Published examples of the stemming rules.
STEMS = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat", "feed": "feed", "agreed": "agre",
    "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size",
    "hopping": "hop", "falling": "fall", "hissing": "hiss", "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat",
    "conditional": "condit", "valenci": "valenc", "digitizer": "digit", "operator": "oper", "feudalism": "feudal", "hopefulness": "hope",
    "formaliti": "formal", "triplicate": "triplic", "formative": "form", "electrical": "electr", "revival": "reviv", "allowance": "allow",
    "inference": "infer", "airliner": "airlin", "adjustable": "adjust", "replacement": "replac", "adoption": "adopt", "homologou": "homolog",
    "effective": "effect", "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
}


def test_english_terms_keep_positions(spark, tmp_path):
    rows = [("a", "The <b>cats</b> and the cat's hopping"), ("b", None), ("c", "to be or not")]
    spark.createDataFrame(rows, "doc_id string, body string").write.parquet(f"{tmp_path}/articles.parquet")
    got = {(r.doc_id, r.term): (r.tf, r.positions) for r in search.article_terms_english(spark, str(tmp_path)).collect()}
    assert got == {("a", "cat"): (2, [1, 4]), ("a", "s"): (1, [5]), ("a", "hop"): (1, [6])}


def test_emails_that_collide(spark, tmp_path):
    emails = ["josé@shop.example", "JOSE@shop.example  ", " jose@shop.example", "møller@a.example", "moller@a.example", "groß@a.example", "GROSS@a.example",
              None, None, "alone@a.example", "josé@shop.example"]
    spark.createDataFrame(list(enumerate(emails, 1)), "user_id long, email string").write.parquet(f"{tmp_path}/accounts.parquet")
    got = sorted(tuple(r) for r in mutate.caseless_email_lookup(spark, str(tmp_path)).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (4, 4, 2), (5, 4, 2), (6, 6, 2), (7, 6, 2), (11, 1, 3)]


def test_key_slots(spark, sf):
    commands = Counter(r.key for r in spark.read.parquet(f"{sf}/command_log.parquet").select("key").collect())
    owners, slots = defaultdict(lambda: [0, 0]), defaultdict(Counter)
    for key, n in commands.items():
        tag = re.match(r"[^{]*\{([^}]+)\}", key)
        slot = binascii.crc_hqx((tag[1] if tag else key).encode(), 0) % 16384
        owner = "n1" if 2499 <= slot <= 5460 else "n2" if 7962 <= slot <= 10922 else "n3"
        owners[owner][0] += 1
        owners[owner][1] += n
        slots[owner][slot] += 1
    want = [(o, *counts, max(slots[o].values())) for o, counts in owners.items()]
    assert canonical(keyspace.key_slot_report(spark, sf).collect()) == canonical(want)


def test_distinct_buyers_are_within_six_percent(spark, sf):
    orders = spark.read.parquet(f"{sf}/purchases.parquet").filter("order_date is not null and user_id is not null")
    exact = {r[0]: r[1] for r in orders.groupBy(F.to_date(F.date_trunc("week", "order_date"))).agg(F.count_distinct("user_id")).collect()}
    got = {r.week_start: r.buyers for r in shop.weekly_distinct_buyers_approx(spark, sf).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[w] - n) <= 0.06 * n for w, n in exact.items())
    together = shop.weekly_buyer_sketches(spark, sf).select(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0]
    total = orders.select("user_id").distinct().count()
    assert abs(together - total) <= 0.06 * total


# Made up for the test: documents with wrong types, other structures and broken text.
ATTRIBUTES = [
    '{"in_stock": true, "colors": ["teal", "red"], "dims": {"w": 3, "h": "4"}, "weight_g": "350 g", "x": 1}', '{"in_stock": "true", "colors": ["teal"]}',
    '{"in_stock": 1, "colors": ["teal"], "dims": null}', '{"in_stock": true, "colors": "teal", "weight_g": 12}', '{"in_stock": true, "colors": [1, "teal"]}',
    '{"in_stock": true, "colors": [["teal"]], "weight_g": "about 3"}', '[{"dims": 1}]', '"dims"', "{broken", "", None, "{}", '{"in": {"dims": 1}}']


@pytest.fixture(scope="module")
def products(spark, sf, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("products"))
    rows = spark.read.parquet(f"{sf}/products.parquet")
    made = spark.createDataFrame([(-i, a) for i, a in enumerate(ATTRIBUTES, 1)], "product_id long, attributes string")
    rows.unionByName(made, allowMissingColumns=True).write.parquet(f"{folder}/products.parquet")
    return folder


def _documents(spark, folder: str) -> dict:
    found = {}
    for r in spark.read.parquet(f"{folder}/products.parquet").collect():
        try:
            document = json.loads(r.attributes or "")
        except ValueError:
            document = None
        found[r.product_id] = (r, document if isinstance(document, dict) else None)
    return found


def test_attribute_documents(spark, products):
    def holds(d: dict) -> bool:
        return d.get("in_stock") is True and isinstance(d.get("colors"), list) and "teal" in d["colors"]

    want = [(i, "dims" in d, holds(d)) for i, (_, d) in _documents(spark, products).items() if d is not None]
    assert canonical(shop.product_attribute_match(spark, products).collect()) == canonical(want)


def test_catalogue_name_moves_to_each_new_version(spark, products):
    first = storage.catalog_reindex(spark, products, "catalogue_of_test")
    old_files = first.inputFiles()
    got = {r.product_id: r for r in storage.catalog_reindex(spark, products, "catalogue_of_test").collect()}
    assert not set(old_files) & set(spark.table("catalogue_of_test").inputFiles())
    assert spark.read.parquet(*old_files).count() == len(got)
    for i, (row, d) in _documents(spark, products).items():
        d = d or {}
        weight = d.get("weight_g")
        digits = re.match(r"\d+", weight) if isinstance(weight, str) else None
        assert got[i].weight_g == (int(digits[0]) if digits else int(weight) if isinstance(weight, (int, float)) else None)
        assert got[i].in_stock == (d["in_stock"] if isinstance(d.get("in_stock"), bool) else None)
        assert got[i].tags == sorted({t.lower() for t in row.tags or [] if t is not None})
        assert got[i].category == (row.category.strip(" ").lower() if row.category is not None else None)
    assert (got[-1].colors, got[-1].dim_w, got[-1].weight_g) == (["teal", "red"], 3, 350)


def test_clustered_blocks_do_not_overlap(spark, sf):
    blocks = sorted(storage.activity_clustered_write(spark, sf).collect(), key=lambda b: b.min_ts)
    log = spark.read.parquet(f"{sf}/activity_log.parquet").agg(F.count("*"), F.min("event_ts"), F.max("event_ts")).first()
    assert len(blocks) > 1 and all(a.max_ts <= b.min_ts for a, b in zip(blocks, blocks[1:], strict=False))
    assert (sum(b.n_rows for b in blocks), blocks[0].min_ts, blocks[-1].max_ts) == tuple(log)


@pytest.mark.parametrize("lo,hi", [("2026-01-10", "2026-01-20"), ("2026-01-31", "2026-03-02"), ("2025-06-01", "2026-01-02"), ("2026-03-30", "2027-01-01")])
def test_range_read_prunes_partitions_and_loses_no_row(spark, sf, tmp_path, lo, hi):
    orders = spark.read.parquet(f"{sf}/purchases.parquet")
    orders.withColumn("partition", storage.range_partition("order_date", storage.PURCHASE_MONTHS)).write.partitionBy("partition").parquet(f"{tmp_path}/p")
    want = orders.filter((F.col("order_date") >= lo) & (F.col("order_date") < hi)).count()
    assert storage.read_range(spark, f"{tmp_path}/p", "order_date", lo, hi).count() == want
