"""Written table versions can be changed again, and odd inputs don't fail a job."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.documents import check_documents
from strata.functions.text import decode_entities
from strata.operators.versions import parted_by_touch, read_version
from strata.plans import catalog, mutate, orders, storage
from tests.oracle import canonical


@pytest.fixture
def written(monkeypatch):
    """The folders of the versions that changes write, in order."""
    paths, write = [], mutate.write_changed
    monkeypatch.setattr(mutate, "write_changed", lambda *a: paths.append(write(*a)) or paths[-1])
    return paths


@pytest.mark.parametrize("change", [mutate.accounts_upsert, mutate.account_status_update])
def test_change_runs_on_its_own_output(spark, tiny, written, change):
    change(spark, tiny)
    first = read_version(spark, written[0])
    change(spark, tiny, accounts=written[0]).count()
    second = read_version(spark, written[1])
    assert first.columns == second.columns == spark.read.parquet(f"{tiny}/accounts.parquet").columns
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_changes_write_only_touched_files(spark, tiny, written, tmp_path):
    root = f"{tmp_path}/with space, 100%"
    for name in ("accounts", "purchases", "purchase_lines"):
        table = spark.read.parquet(f"{tiny}/{name}.parquet")
        table.repartitionByRange(6, table.columns[0]).write.parquet(f"{root}/{name}.parquet")
    accounts = spark.read.parquet(f"{root}/accounts.parquet").withColumn("file", F.input_file_name())
    one = accounts.filter("user_id is not null").orderBy("user_id").first()
    log = spark.read.parquet(f"{tiny}/row_changes.parquet").filter("tbl = 'accounts' and op = 'update' and node like '%a'").limit(1)
    log.withColumn("key", F.lit(one.user_id)).write.parquet(f"{root}/row_changes.parquet")
    before = set(accounts.inputFiles())

    got = mutate.accounts_upsert(spark, root)
    assert [r.user_id for r in got.filter("action != 'unchanged'").collect()] == [one.user_id]
    after = read_version(spark, written[0])
    assert before - set(after.inputFiles()) == {one.file}
    assert after.count() == got.count() == accounts.count()

    cond = F.col("user_id") == one.user_id
    old, kept = parted_by_touch(after, lambda rows: rows.filter(cond))
    assert old.filter(cond).count() == 1 and kept.filter(cond).isEmpty()
    last = read_version(spark, mutate.write_changed("accounts", old.filter(~cond), kept))
    assert last.exceptAll(after).isEmpty() and after.exceptAll(last).count() == 1


def test_cascade_leaves_no_trace(spark, sf, written):
    removed = {r.tbl: r.n_deleted for r in mutate.account_cascade_delete(spark, sf).collect()}
    accounts, purchases, lines = (read_version(spark, p) for p in written)
    assert accounts.filter("lower(trim(status)) = 'suspended'").isEmpty()
    for name, left in zip(("accounts", "purchases", "purchase_lines"), (accounts, purchases, lines), strict=True):
        assert spark.read.parquet(f"{sf}/{name}.parquet").count() == left.count() + removed[name]
    gone = spark.read.parquet(f"{sf}/purchases.parquet").join(purchases, "order_id", "left_anti")
    assert removed["purchases"] and lines.join(gone, "order_id", "left_semi").isEmpty()


def test_entities(spark):
    cases = {"&#65;&#x41;&#X0000000041;&#0000000000065;": "AAAA", "&#9999999;|&#xD800;|&#0;|&#99999999999999999999;|&#xFFFFFFFFFF;": "�|�|�|�|�",
             "&amp;lt; &#128512; &x;": "&lt; \U0001f600 &x;", None: None}
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "text string, want string")
    assert rows.filter(~decode_entities(F.col("text")).eqNullSafe(F.col("want"))).count() == 0


def test_far_dates(spark):
    docs = spark.createDataFrame([("index", '{"product_id": "p", "created_at": "3000-01-01"}'), ("index", "{")], "op string, text string")
    got = docs.select(check_documents("op", "text").alias("c")).select("c.reason", "c.created_at").collect()
    assert [tuple(r) for r in got] == [(None, dt.datetime(3000, 1, 1)), ("bad_json", None)]


def test_repeated_and_missing_ids_keep_their_rows(spark, tiny, tmp_path):
    accounts = spark.read.parquet(f"{tiny}/accounts.parquet")
    idle = {"status": F.lit("active"), "updated_at": F.lit("2025-01-01").cast("timestamp")}
    some = accounts.orderBy("user_id").limit(3).withColumns(idle)
    rows = some.union(some).union(some.withColumn("user_id", F.lit(None).cast("long")))
    rows.write.parquet(f"{tmp_path}/rows")
    assert [r.changed for r in mutate.account_status_update(spark, tiny, accounts=f"{tmp_path}/rows").collect()] == [True] * 9
    upserted = mutate.accounts_upsert(spark, tiny, accounts=f"{tmp_path}/rows")
    assert upserted.filter("action != 'inserted'").count() == 9


def test_archiving_again_keeps_the_archive(spark, tiny, tmp_path, monkeypatch):
    write = orders.M.write_version

    def write_both(session, df, name):
        df.write.parquet(f"{target}/{name}.parquet")
        return write(session, df, name)

    monkeypatch.setattr(orders.M, "write_version", write_both)
    target = tmp_path / "first"
    first = canonical(orders.orders_archive(spark, tiny).collect())
    source, target = target, tmp_path / "second"
    assert canonical(orders.orders_archive(spark, str(source)).collect()) == first and first
    for name in ("purchases", "purchase_lines", "purchases_archive", "purchase_lines_archive"):
        a, b = (canonical(spark.read.parquet(f"{t}/{name}.parquet").collect()) for t in (source, target))
        assert a == b


def test_snapshot_restores_its_rows(spark, tiny):
    storage.purchases_incremental_snapshot(spark, tiny)
    a, b = spark.table("purchases_restored"), spark.read.parquet(f"{tiny}/purchases.parquet")
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("job", [
    storage.purchases_range_partition, storage.accounts_list_partition, storage.commands_hash_partition, storage.activity_clustered_write,
    storage.purchases_incremental_snapshot, storage.activity_rollover, storage.activity_retention_tiers, storage.multi_index_scan,
    storage.schema_evolve_backfill, mutate.account_status_update, mutate.cancelled_orders_delete, mutate.accounts_upsert, mutate.accounts_insert_ignore,
    orders.orders_archive, catalog.catalog_bulk_index, catalog.catalog_rejects])
def test_empty_tables_give_empty_results(spark, tiny, tmp_path, job):
    for name in ("purchases", "purchase_lines", "accounts", "command_log", "activity_log", "row_changes", "bulk_lines"):
        spark.read.parquet(f"{tiny}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 0
