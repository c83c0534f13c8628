"""Keyspace jobs against a plain sequential replay of the same command log."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators import keyed as K
from strata.plans import keyspace as ks
from tests import replay


@pytest.fixture(scope="module")
def log(sf):
    return replay.load(os.path.join(sf, "command_log.parquet"))


def rows(df, cols=None):
    cols = cols or df.columns
    out = set()
    for r in df.collect():
        t = []
        for c in cols:
            v = r[c]
            if isinstance(v, float):
                v = round(v, 6)
            t.append(v)
        out.add(tuple(t))
    return out


def test_kv_latest(spark, sf, log):
    users = pd.read_parquet(os.path.join(sf, "accounts.parquet"))["user_id"].tolist()
    assert rows(ks.kv_latest(spark, sf)) == replay.kv_latest(log, users)


def test_kv_conditional_set(spark, sf, log):
    assert rows(ks.kv_conditional_set(spark, sf)) == replay.kv_conditional_set(log)


def test_kv_counter(spark, sf, log):
    assert rows(ks.kv_counter(spark, sf)) == replay.kv_counter(log)


def test_kv_expiry(spark, sf, log):
    assert rows(ks.kv_expiry(spark, sf)) == replay.kv_expiry(log, "2026-03-15 12:00:00")


def test_list_range(spark, sf, log):
    ls = replay.lists(log, "feed:", trims=True)
    want = {(k, i, v) for k, lst in ls.items() for i, v in enumerate(list(lst)[:20])}
    assert rows(ks.list_range(spark, sf)) == want


def test_list_pop(spark, sf, log):
    ls = replay.lists(log, "queue:jobs:", trims=False)
    want = {(k, i, v) for k, lst in ls.items() for i, v in enumerate(lst)}
    assert rows(ks.list_pop(spark, sf)) == want


def test_list_items_across_blocks(spark):
    rng = random.Random(5)  # made-up commands, among them many pops of empty lists
    ops = ["LPUSH", "RPUSH", "LPOP", "BLPOP", "RPOP"]
    log = [{"seq": i, "key": f"k{rng.choice([0, 0, 0, 1, 2])}", "op": rng.choices([*ops, "DEL", "GET"], [3, 4, 3, 1, 3, 0.1, 1])[0],
            "value": rng.choice([None, str(i)])} for i in range(1500)]
    want = {(k, i, v) for k, lst in replay.lists(log, "k", trims=False).items() for i, v in enumerate(lst)}
    commands = spark.createDataFrame([(r["seq"], r["key"], r["op"], r["value"]) for r in log], "seq long, key string, op string, value string")
    for block in (7, 400, 10_000):
        assert rows(K.list_items(commands, ks.DELETES, block)) == want
    assert want and K.list_items(commands.limit(0), ks.DELETES).isEmpty()


def test_plain_and_timed_counters(spark):
    # made-up commands; b starts from text that is no integer, d would leave 64 bits, e has expired before it counts
    commands = [("a", "SET", "007", None), ("a", "INCR", None, None), ("b", "SET", "x", None), ("b", "INCR", None, None), ("c", "INCRBY", "-5", None),
                ("c", "INCRBY", "1.5", None), ("d", "SET", str(2**63 - 1), None), ("d", "INCR", None, None), ("e", "SET", "9", 0), ("e", "INCR", None, None),
                ("f", "SET", "1", None), ("f", "DEL", None, None), ("g", "SET", "", None), ("g", "DECR", None, None), ("h", "SET", "008", None)]
    rows_ = [(i, dt.datetime(2026, 1, 1, 0, 0, i), k, op, None, v, ttl, None) for i, (k, op, v, ttl) in enumerate(commands)]
    log = spark.createDataFrame(rows_, "seq long, ts timestamp, key string, op string, field string, value string, ttl_s long, cond string")
    assert {r.key: (r.value, r.counted) for r in ks.string_keys(log).collect()} == {
        "a": ("8", True), "b": ("x", True), "c": ("-5", True), "d": (str(2**63 - 1), True), "e": ("1", True), "g": ("", True), "h": ("008", False)}


def test_list_capped(spark, sf, log):
    pushes = [r for r in log if r["key"].startswith("feed:") and r["op"] == "LPUSH"]
    by = {}
    for r in pushes:
        by.setdefault(r["key"], []).append(r)
    want = {(k, i, r["value"], r["seq"]) for k, rs in by.items()
            for i, r in enumerate(sorted(rs, key=lambda r: -r["seq"])[:100])}
    assert rows(ks.list_capped(spark, sf)) == want


def test_queue_match(spark, sf, log):
    assert rows(ks.queue_match(spark, sf)) == replay.queue_match(log)


def test_set_members(spark, sf, log):
    assert rows(ks.set_members(spark, sf)) == replay.set_members(log)


def test_online_sets(spark, sf, log):
    days = [f"online:2026-03-0{i}" for i in range(1, 8)]
    s = replay.sets_final(log, set(days))
    union = set().union(*[s[d] for d in days])
    inter = set.intersection(*[s[d] for d in days])
    diff = s[days[0]] - set().union(*[s[d] for d in days[1:]])
    assert rows(ks.online_union(spark, sf)) == {(m,) for m in union}
    assert rows(ks.online_intersect(spark, sf)) == {(m,) for m in inter}
    assert rows(ks.online_diff(spark, sf)) == {(m,) for m in diff}


def test_hash_fields(spark, sf, log):
    h = replay.hashes(log, "{user:")
    want = {(k, tuple(sorted(v.items()))) for k, v in h.items() if v}
    got = {(r["key"], tuple(sorted(r["fields"].items()))) for r in ks.hash_fields(spark, sf).collect()}
    assert got == want


def test_hash_increment(spark, sf, log):
    h = replay.hashes(log, "cart:")
    want = {(k, f, replay.as_int(v)) for k, d in h.items() for f, v in d.items()}
    assert rows(ks.hash_increment(spark, sf)) == want


def test_leaderboard(spark, sf, log):
    z = replay.zset(log)
    desc = sorted(z.items(), key=lambda kv: (-kv[1], [-b for b in kv[0].encode()] + [1]))
    want_top = {(i, m, round(s, 6)) for i, (m, s) in enumerate(desc[:10])}
    assert rows(ks.leaderboard_range(spark, sf)) == want_top
    asc = sorted(z.items(), key=lambda kv: (kv[1], kv[0].encode()))
    want_rank = {(m, round(s, 6), i) for i, (m, s) in enumerate(asc)}
    assert rows(ks.leaderboard_rank(spark, sf)) == want_rank


def test_bounded_increment(spark, sf, log):
    assert rows(ks.bounded_increment(spark, sf)) == replay.bounded_increment(log)


def test_compare_and_delete(spark, sf, log):
    assert rows(ks.compare_and_delete(spark, sf)) == replay.compare_and_delete(log)


def test_stale_reads(spark, sf, log):
    assert rows(ks.stale_reads(spark, sf)) == replay.stale_reads(log)
    assert rows(ks.stale_reads(spark, sf, block=70_000)) == replay.stale_reads(log)


def test_stale_reads_of_a_busy_key(spark, tmp_path):
    # made-up log of one key: each client reads and writes for a long while, so answers lie far behind the reads
    n = 400_000
    log = spark.range(n).select(
        F.col("id").alias("seq"), F.timestamp_seconds(F.col("id")).alias("ts"), F.concat(F.lit("c"), F.floor(F.col("id") / 1000) % 3).alias("client"),
        F.when(F.col("id") % 2 == 0, "GET").otherwise("SET").alias("cmd"), F.lit("user:1:nick").alias("key"))
    log.write.parquet(f"{tmp_path}/command_log.parquet")
    start = time.monotonic()
    found = ks.stale_reads(spark, str(tmp_path), block=50_000)
    right = F.when(F.col("read_seq") < n - 1000, (F.floor(F.col("read_seq") / 1000) + 1) * 1000 + 1)
    assert found.count() == n // 2 and found.filter(~F.col("write_seq").eqNullSafe(right)).isEmpty()
    assert time.monotonic() - start < 60  # comparing each read with all later commands takes many times that


def test_recency_retention(spark, sf, log):
    assert rows(ks.recency_retention(spark, sf), ["key", "size", "running_size"]) == replay.recency_retention(log)


def test_kv_scan(spark, sf, log):
    keys = sorted({r["key"] for r in log if r["key"].startswith("cart:1")}, key=lambda k: k.encode())
    assert rows(ks.kv_scan(spark, sf)) == {(k, i // 1000 + 1) for i, k in enumerate(keys)}


def test_key_slot_goldens(spark):
    from pyspark.sql import functions as F

    from strata.functions.hashing import cluster_slot
    got = spark.range(1).select(*[cluster_slot(F.lit(k)).alias(k) for k in
                                  ["mykey", "user:1:name", "user:1:age", "{user:1}:profile", "{user:1}:prefs"]]).first()
    assert list(got) == [14687, 12440, 13180, 10778, 10778]


def test_string_keys_match_a_sequential_replay(spark, sf, log):
    got = {r.key: (r.value, r.counted, r.expires_at and pd.Timestamp(r.expires_at)) for r in ks.string_keys(ks._log(spark, sf)).collect()}
    assert got == replay.string_state(log)


def test_state_rebuild_counters_and_expiries(spark, sf, log):
    left = replay.string_state(log).values()
    summary = {r["type"]: r for r in ks.kv_state_rebuild(spark, sf).collect()}
    assert summary["counters"]["n_keys"] == sum(counted for _, counted, _ in left)
    assert summary["expiries"]["n_keys"] == sum(end is not None for *_, end in left)
    assert set(summary) == {"strings", "counters", "hashes", "sets", "sorted_sets", "lists", "expiries"}
