"""Keyspace jobs: the final state of strings, counters, hashes, lists, sets and sorted
sets replayed from the command log, for all keys at once.

Command names compare ignoring case; keys compare exactly.  ``seq`` orders the
log.  See ``strata.operators.keyed`` for how each kind of command reduces.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.hashing import cluster_slot
from strata.functions.text import glob_to_like
from strata.operators import keyed as K
from strata.operators.relational import consecutive_ids, materialised, numbered_within, running_total
from strata.session import new_location
from strata.sources.tables import read_table


def _log(spark: SparkSession, root: str, key_filter=None) -> DataFrame:
    log = K.normalise(read_table(spark, root, "command_log"))
    return log.filter(key_filter) if key_filter is not None else log


def _prefix(p: str):
    return F.col("key").startswith(p)


DELETES = ["DEL", "UNLINK"]


# --------------------------------------------------------------------------- strings

def kv_latest(spark: SparkSession, root: str) -> DataFrame:
    """Multi-get of every account's nickname key: the last SET unless a delete follows it."""
    log = _log(spark, root, F.col("key").like("user:%:nick")).filter(F.col("op").isin("SET", *DELETES))
    last = K.last_per(log, ["key"], ["op", "value"])
    current = last.filter(F.col("last.op") == "SET").select("key", F.col("last.value").alias("value"))
    acc = read_table(spark, root, "accounts", ["user_id"]).select(
        "user_id", F.concat(F.lit("user:"), F.col("user_id").cast("string"), F.lit(":nick")).alias("key"))
    return acc.join(current, "key", "left").select("user_id", "key", "value")


def kv_conditional_set(spark: SparkSession, root: str) -> DataFrame:
    """SET with NX / XX: final value per nickname key and the counts of written and refused SETs.

    Presence before a SET is decided by the last plain SET, NX SET or delete
    before it (an XX SET never changes presence), found with a window.
    """
    keys = _log(spark, root, F.col("key").like("user:%:nick"))
    ev = keys.filter(F.col("op").isin("SET", *DELETES)).withColumn("c", F.upper("cond"))
    is_set = F.col("op") == "SET"
    presence = F.when(~is_set, F.lit(False)).when(F.col("c").isNull() | (F.col("c") != "XX"), F.lit(True))
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("p_ev", presence).withColumn(
        "before", F.coalesce(F.last("p_ev", ignorenulls=True).over(w), F.lit(False)))
    written = is_set & F.when(F.col("c") == "NX", ~F.col("before")).when(F.col("c") == "XX", F.col("before")) \
                        .otherwise(F.lit(True))
    ev = ev.withColumn("written", written)
    per = ev.groupBy("key").agg(
        F.count_if("written").alias("n_written"), F.count_if(is_set & ~F.col("written")).alias("n_refused"),
        F.max_by("p_ev", F.when(F.col("p_ev").isNotNull(), F.col("seq"))).alias("present"),
        F.max_by("value", F.when(F.col("written"), F.col("seq"))).alias("last_value"))
    all_keys = keys.select("key").distinct()
    j = all_keys.join(per, "key", "left")
    return j.select("key", F.when(F.col("present"), F.col("last_value")).alias("value"),
                    F.coalesce("n_written", F.lit(0)).alias("n_written"),
                    F.coalesce("n_refused", F.lit(0)).alias("n_refused"))


def kv_counter(spark: SparkSession, root: str) -> DataFrame:
    """INCR / DECR / INCRBY counters with SET resets and deletes, for page-view and rate-limit keys."""
    return _counter_values(_log(spark, root, _prefix("views:") | _prefix("ratelimit:")))


def _counters(log: DataFrame) -> DataFrame:
    """Final text of every key after its SETs, deletes and INCR / DECR / INCRBY, which leave text that is no integer as it is."""
    resets = log.filter(F.col("op").isin("SET", *DELETES)).select(
        "key", "seq", (F.col("op") == "SET").alias("present"), F.col("value").alias("base"))
    delta = (F.when(F.col("op") == "INCR", F.lit(1)).when(F.col("op") == "DECR", F.lit(-1))
             .when(F.col("op") == "INCRBY", K.as_int64(F.col("value"))))
    incs = log.filter(F.col("op").isin("INCR", "DECR", "INCRBY")).select("key", "seq", delta.cast("bigint").alias("delta")) \
              .filter(F.col("delta").isNotNull())
    st = K.counter_state(resets, None, incs, ["key"], ["key"]).filter("present")
    total = F.when(F.col("base").isNull(), F.col("total")).otherwise(K.as_int64(F.col("base")) + F.col("total"))
    return st.select("key", F.when(F.col("n_incr") > 0, F.coalesce(total.cast("string"), "base")).otherwise(F.col("base")).alias("value"))


def _counter_values(log: DataFrame) -> DataFrame:
    """Final integer value of every counter (null when its stored value is not an integer)."""
    return _counters(log).select("key", K.as_int64(F.col("value")).alias("value"))


class _ExpiryFold(K.Fold):
    """SET (optional deadline), EXPIRE on a present key, deletes; absent from the deadline on."""

    def __init__(self, now: pd.Timestamp):
        self.now = now

    def start(self, key):
        return {"present": False, "deadline": None}

    def _alive(self, st, ts):
        return st["present"] and (st["deadline"] is None or ts < st["deadline"])

    def step(self, st, row):
        ts = pd.Timestamp(row.ts)
        if row.op == "SET":
            st["present"] = True
            st["deadline"] = None if pd.isna(row.ttl_s) else ts + pd.Timedelta(seconds=int(row.ttl_s))
        elif row.op == "EXPIRE":
            if self._alive(st, ts):
                secs = row.ttl_s if not pd.isna(row.ttl_s) else K.py_int64(row.value)
                if secs is not None:
                    st["deadline"] = ts + pd.Timedelta(seconds=int(secs))
            else:
                st["present"] = False
        elif row.op in DELETES:
            st["present"] = False
        return ()

    def finish(self, key, st):
        if not self._alive(st, self.now):
            return [(key, -2)]
        if st["deadline"] is None:
            return [(key, -1)]
        return [(key, int((st["deadline"] - self.now).total_seconds() // 1))]


def kv_expiry(spark: SparkSession, root: str, now: str = "2026-03-15 12:00:00") -> DataFrame:
    """TTL of every session key at ``now``: seconds left, -1 without expiry, -2 when absent."""
    log = _log(spark, root, _prefix("session:")).filter(F.col("ts") <= F.lit(now).cast("timestamp"))
    rows = log.select("key", "seq", "ts", "op", "value", "ttl_s")
    return K.ordered_fold(rows, "key", _ExpiryFold(pd.Timestamp(now)), "key string, ttl bigint")


def kv_scan(spark: SparkSession, root: str, pattern: str = "cart:1*", page_size: int = 1000) -> DataFrame:
    """SCAN with a glob pattern: matching key names in key order, paged by 1000."""
    keys = read_table(spark, root, "command_log", ["key"]).filter(F.col("key").like(glob_to_like(pattern))).distinct()
    n = consecutive_ids(keys, [F.asc("key")], "_n")
    return n.select("key", (F.floor((F.col("_n") - 1) / page_size) + 1).cast("int").alias("page"))


# --------------------------------------------------------------------------- lists

class _ListFold(K.Fold):
    """Replays pushes, pops, trims and deletes of one list at a time."""

    def __init__(self, limit: int | None):
        self.limit = limit

    def start(self, key):
        return deque()

    def step(self, lst, row):
        op = row.op
        if op == "LPUSH":
            lst.appendleft(row.value)
        elif op == "RPUSH":
            lst.append(row.value)
        elif op in ("LPOP", "BLPOP"):
            if lst:
                lst.popleft()
        elif op == "RPOP":
            if lst:
                lst.pop()
        elif op in DELETES:
            lst.clear()
        elif op == "LTRIM":
            start, stop = K.py_int64(row.field), K.py_int64(row.value)
            if start is None or stop is None:
                return ()
            n = len(lst)
            if start < 0:
                start = max(n + start, 0)
            if stop < 0:
                stop = n + stop
            stop = min(stop, n - 1)
            if start > stop or start >= n:
                lst.clear()
            else:
                kept = list(lst)[start:stop + 1]
                lst.clear()
                lst.extend(kept)
        return ()

    def finish(self, key, lst):
        items = list(lst) if self.limit is None else list(lst)[: self.limit]
        return [(key, i, v) for i, v in enumerate(items)]


_LIST_OPS = ["LPUSH", "RPUSH", "LPOP", "BLPOP", "RPOP", "LTRIM", *DELETES]


def list_range(spark: SparkSession, root: str, stop: int = 19) -> DataFrame:
    """LRANGE 0 19 of every feed list after its pushes, trims, pops and deletes."""
    log = _log(spark, root, _prefix("feed:")).filter(F.col("op").isin(_LIST_OPS))
    rows = log.select("key", "seq", "op", "field", "value")
    return K.ordered_fold(rows, "key", _ListFold(limit=stop + 1), "key string, pos int, value string")


def list_pop(spark: SparkSession, root: str) -> DataFrame:
    """What remains in each job queue after its pushes and pops, with positions from the head."""
    return K.list_items(_log(spark, root, _prefix("queue:jobs:")), DELETES)


def list_capped(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """LPUSH then LTRIM 0 n-1: the newest n pushed entries of every feed."""
    log = _log(spark, root, _prefix("feed:")).filter(F.col("op") == "LPUSH")
    w = Window.partitionBy("key").orderBy(F.desc("seq"))
    ranked = log.select("key", "value", "seq", F.row_number().over(w).alias("r")).filter(F.col("r") <= n)
    return ranked.select("key", (F.col("r") - 1).cast("int").alias("pos"), "value", "seq")


def queue_match(spark: SparkSession, root: str) -> DataFrame:
    """Pair the n-th job pushed to each queue with its n-th blocking consumer, and the wait."""
    log = _log(spark, root, _prefix("queue:jobs:")).filter(F.col("op").isin("RPUSH", "BLPOP"))
    numbered = numbered_within(log.select("key", "op", "seq", "value", "client", "ts"), ["key", "op"], ["seq"], "n")
    msgs = numbered.filter(F.col("op") == "RPUSH").select("key", "n", F.col("value").alias("message"), F.col("ts").alias("m_ts"))
    cons = numbered.filter(F.col("op") == "BLPOP").select("key", "n", F.col("client").alias("consumer_client"), F.col("ts").alias("c_ts"))
    j = msgs.join(cons, ["key", "n"])
    return j.select("key", "n", "message", "consumer_client",
                    ((F.unix_micros("c_ts") - F.unix_micros("m_ts")) / F.lit(1e6)).alias("wait_seconds"))


# --------------------------------------------------------------------------- sets and hashes

def set_members(spark: SparkSession, root: str) -> DataFrame:
    """Every SISMEMBER on product tag sets, answered with the set's state just before it."""
    log = _log(spark, root, _prefix("tags:product:"))
    mem = log.filter(F.col("op").isin("SADD", "SREM", "SISMEMBER")).select(
        "key", F.col("field").alias("member"), "seq", "op")
    w_m = Window.partitionBy("key", "member").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    mem = mem.withColumn("_ev", F.when(F.col("op") != "SISMEMBER", F.struct("seq", (F.col("op") == "SADD").alias("add"))))
    mem = mem.withColumn("_last", F.last("_ev", ignorenulls=True).over(w_m)).filter(F.col("op") == "SISMEMBER")
    dels = log.filter(F.col("op").isin(*DELETES) | (F.col("op") == "SISMEMBER")).select("key", "seq", "op")
    w_k = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    dels = dels.withColumn("_del", F.max(F.when(F.col("op") != "SISMEMBER", F.col("seq"))).over(w_k)) \
               .filter(F.col("op") == "SISMEMBER").select("seq", "_del")
    j = mem.join(dels, "seq")
    is_member = F.coalesce(F.col("_last.add") & (F.col("_last.seq") > F.coalesce(F.col("_del"), F.lit(-1))), F.lit(False))
    return j.select("seq", "key", "member", is_member.alias("is_member"))


def _set_state(spark: SparkSession, root: str, key_filter) -> DataFrame:
    log = _log(spark, root, key_filter)
    ar = log.filter(F.col("op").isin("SADD", "SREM")).select(
        "key", F.col("field").alias("member"), "seq", (F.col("op") == "SADD").alias("is_add"))
    dels = log.filter(F.col("op").isin(*DELETES)).select("key", "seq")
    return K.membership(ar, dels, ["key", "member"], ["key"])


def _online_days(first: str = "2026-03-01", days: int = 7) -> list[str]:
    start = pd.Timestamp(first)
    return [f"online:{(start + pd.Timedelta(days=i)).date().isoformat()}" for i in range(days)]


def online_union(spark: SparkSession, root: str) -> DataFrame:
    """SUNION of the daily online sets of the first week of March 2026."""
    keys = _online_days()
    return _set_state(spark, root, F.col("key").isin(keys)).select("member").distinct()


def online_intersect(spark: SparkSession, root: str) -> DataFrame:
    """SINTER of the seven daily online sets: members present in every one."""
    keys = _online_days()
    st = _set_state(spark, root, F.col("key").isin(keys))
    return st.groupBy("member").agg(F.count_distinct("key").alias("n")).filter(F.col("n") == len(keys)).select("member")


def online_diff(spark: SparkSession, root: str) -> DataFrame:
    """SDIFF: members of the 1 March set in none of the following six days' sets."""
    keys = _online_days()
    st = _set_state(spark, root, F.col("key").isin(keys))
    first = st.filter(F.col("key") == keys[0]).select("member")
    others = st.filter(F.col("key").isin(keys[1:])).select("member")
    return first.join(others, "member", "left_anti").distinct()


def hash_fields(spark: SparkSession, root: str) -> DataFrame:
    """HGETALL of every user profile and preference hash."""
    log = _log(spark, root, _prefix("{user:"))
    ar = log.filter(F.col("op").isin("HSET", "HDEL")).select(
        "key", "field", "seq", (F.col("op") == "HSET").alias("is_add"), "value")
    dels = log.filter(F.col("op").isin(*DELETES)).select("key", "seq")
    st = K.membership(ar, dels, ["key", "field"], ["key"], ["value"])
    return st.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"))


def hash_increment(spark: SparkSession, root: str) -> DataFrame:
    """Shopping-cart hashes after HSET, HINCRBY, HDEL and deletes: one row per present field."""
    log = _log(spark, root, _prefix("cart:"))
    resets = log.filter(F.col("op").isin("HSET", "HDEL")).select(
        "key", "field", "seq", (F.col("op") == "HSET").alias("present"), F.col("value").alias("base"))
    dels = log.filter(F.col("op").isin(*DELETES)).select("key", "seq")
    incs = log.filter(F.col("op") == "HINCRBY").select("key", "field", "seq", K.as_int64(F.col("value")).alias("delta")) \
              .filter(F.col("delta").isNotNull())
    st = K.counter_state(resets, dels, incs, ["key", "field"], ["key"])
    base = K.as_int64(F.col("base"))
    value = F.when(F.col("base").isNull(), F.col("total")).when(base.isNotNull(), base + F.col("total"))
    return st.filter("present").select("key", "field", value.cast("bigint").alias("value"))


# --------------------------------------------------------------------------- sorted sets

def _zset_scores(spark: SparkSession, root: str, key: str = "leaderboard:global") -> DataFrame:
    """Final member scores of one sorted set: per member, its last ZADD or ZREM (or the
    key's last delete) plus the ZINCRBY deltas after it, all as aggregates."""
    log = _log(spark, root, F.col("key") == key)
    score = K.as_double(F.col("value"))
    resets = log.filter(((F.col("op") == "ZADD") & score.isNotNull()) | (F.col("op") == "ZREM")).select(
        "key", F.col("field").alias("member"), "seq", (F.col("op") == "ZADD").alias("present"), score.alias("base"))
    dels = log.filter(F.col("op").isin(*DELETES)).select("key", "seq")
    incs = log.filter((F.col("op") == "ZINCRBY") & score.isNotNull()).select(
        "key", F.col("field").alias("member"), "seq", score.alias("delta"))
    st = K.counter_state(resets, dels, incs, ["key", "member"], ["key"])
    return st.filter("present").select("member", (F.coalesce("base", F.lit(0.0)) + F.col("total")).alias("score"))


def leaderboard_range(spark: SparkSession, root: str, start: int = 0, stop: int = 9) -> DataFrame:
    """ZREVRANGE 0 9 WITHSCORES of the global leaderboard (ties by member, descending)."""
    order = [F.desc("score"), F.desc("member")]
    top = _zset_scores(spark, root).orderBy(*order).offset(start).limit(stop - start + 1)
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1 + start).cast("int").alias("rank"),
                      "member", "score")


def leaderboard_rank(spark: SparkSession, root: str) -> DataFrame:
    """ZRANK of every member: zero-based position by ascending score, ties by member."""
    scores = _zset_scores(spark, root)
    return consecutive_ids(scores, [F.asc("score"), F.asc("member")], "zrank", start=0).select(
        "member", "score", "zrank")


# --------------------------------------------------------------------------- scripts

class _BoundedIncrementFold(K.Fold):
    def start(self, key):
        return [0]

    def step(self, st, row):
        cap = K.py_int64(row.value)
        ok = cap is not None and st[0] < cap
        if ok:
            st[0] += 1
        return [(row.seq, row.key, st[0], ok)]


def bounded_increment(spark: SparkSession, root: str) -> DataFrame:
    """Guarded quota increments: add 1 only while the counter is below the call's cap."""
    log = _log(spark, root, _prefix("quota:")).filter((F.col("op") == "EVALSHA") & (F.col("field") == "incr_below"))
    rows = log.select("key", "seq", "value")
    return K.ordered_fold(rows, "key", _BoundedIncrementFold(), "seq bigint, key string, result bigint, accepted boolean")


class _LockFold(K.Fold):
    """SET honouring NX / XX with a TTL, deletes, and token-checked releases."""

    def start(self, key):
        return {"value": None, "deadline": None}

    @staticmethod
    def _present(st, ts):
        return st["value"] is not None and (st["deadline"] is None or ts < st["deadline"])

    def step(self, st, row):
        ts = pd.Timestamp(row.ts)
        present = self._present(st, ts)
        if not present:
            st["value"], st["deadline"] = None, None
        if row.op == "SET":
            cond = (row.cond or "").upper()
            if (cond == "NX" and present) or (cond == "XX" and not present):
                return ()
            st["value"] = row.value
            st["deadline"] = None if pd.isna(row.ttl_s) else ts + pd.Timedelta(seconds=int(row.ttl_s))
        elif row.op in DELETES:
            st["value"], st["deadline"] = None, None
        elif row.op == "EVALSHA" and row.field == "release_lock":
            if present and st["value"] == row.value:
                st["value"], st["deadline"] = None, None
                return [(row.seq, row.key, 1)]
            return [(row.seq, row.key, 0)]
        return ()


def compare_and_delete(spark: SparkSession, root: str) -> DataFrame:
    """Lock releases that delete the key only when it still holds the caller's token (1 or 0)."""
    log = _log(spark, root, _prefix("lock:order:")).filter(F.col("op").isin("SET", "EVALSHA", *DELETES))
    rows = log.select("key", "seq", "ts", "op", "field", "value", "ttl_s", "cond")
    return K.ordered_fold(rows, "key", _LockFold(), "seq bigint, key string, result int")


_COUNTING = ["INCR", "DECR", "INCRBY"]


class _StringFold(_LockFold):
    """Every command on string keys in order, counters and expiry included; gives the keys that are left."""

    def start(self, key):
        return {**super().start(key), "counted": False}

    def step(self, st, row):
        if row.op == "SET" or row.op in DELETES or (row.op == "EVALSHA" and row.field == "release_lock"):
            super().step(st, row)
            return ()
        ts = pd.Timestamp(row.ts)
        if not self._present(st, ts):
            st["value"], st["deadline"] = None, None
        if row.op == "EXPIRE":
            seconds = K.py_int64(row.value) if pd.isna(row.ttl_s) else int(row.ttl_s)
            if st["value"] is not None and seconds is not None:
                st["deadline"] = ts + pd.Timedelta(seconds=seconds)
            return ()
        st["counted"] = True
        now = K.py_int64("0" if st["value"] is None else st["value"])
        by = {"INCR": 1, "DECR": -1}.get(row.op, K.py_int64(row.value))
        if row.op == "EVALSHA":  # adds one below a cap
            by = 1 if by is not None and now is not None and now < by else None
        if now is not None and by is not None and -(2**63) <= now + by < 2**63:
            st["value"] = str(now + by)
        return ()

    def finish(self, key, st):
        if st["value"] is None:
            return []
        return [(key, st["value"], st["counted"], st["deadline"] and st["deadline"].to_pydatetime())]


def string_keys(log: DataFrame) -> DataFrame:
    """String keys that exist when the log ends: key, value, whether it ever counted, and its expiry time if any.

    A key without expiry, conditional SETs and scripts is its last SET or delete and the sum of what was added since.
    What the commands of other keys do depends on whether the key has expired by then, so these are replayed in
    order; so are those of a key whose sums might leave 64 bits.
    """
    script = (F.col("op") == "EVALSHA") & F.col("field").isin("release_lock", "incr_below")
    rows = log.filter(F.col("op").isin("SET", "EXPIRE", *_COUNTING, *DELETES) | script)
    rows = rows.select("key", "seq", "ts", "op", "field", "value", "ttl_s", "cond")
    size = F.abs(F.when(F.col("op").isin("SET", "INCRBY"), K.as_int64(F.col("value")).cast("double")).otherwise(1))
    timed = F.col("op").isin("EXPIRE", "EVALSHA") | F.col("ttl_s").isNotNull() | F.col("cond").isNotNull()
    kinds = materialised(rows.groupBy("key").agg(
        (F.bool_or(timed) | (F.coalesce(F.sum(size), F.lit(0)) > 2.0**62)).alias("replayed"), F.bool_or(F.col("op").isin(_COUNTING)).alias("counted")))
    replayed = K.ordered_fold(rows.join(kinds.filter("replayed").select("key"), "key", "left_semi"), "key", _StringFold(),
                              "key string, value string, counted boolean, expires_at timestamp")
    replayed = replayed.filter(F.col("expires_at").isNull() | (F.col("expires_at") > log.select(F.max("ts")).scalar()))
    plain = kinds.filter("not replayed").select("key", "counted")
    summed = _counters(rows.join(plain, "key", "left_semi")).filter("value is not null").join(plain, "key")
    return replayed.unionByName(summed.select("key", "value", "counted", F.lit(None).cast("timestamp").alias("expires_at")))


# --------------------------------------------------------------------------- caching and sharding

def _next_writes(events: DataFrame, group: list[str]) -> DataFrame:
    """Add to each event ``next``, the first write after it in its group, and ``other``, the first after that by another client.

    All windows start at an end of the group, so they grow row by row and take linear time.
    """
    write, to_here = F.struct("seq", "ts", "client"), (Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy("seq", F.desc("is_write")).rowsBetween(*to_here)
    later = Window.partitionBy(*group).orderBy(F.desc("seq"), "is_write").rowsBetween(*to_here)
    before = F.last(F.when(F.col("is_write"), F.struct("client")), ignorenulls=True).over(earlier)
    changes = F.col("is_write") & F.coalesce(before["client"] != F.col("client"), F.lit(True))
    rows = events.withColumn("_changes", changes)
    rows = rows.withColumn("_change", F.last(F.when(F.col("_changes"), write), ignorenulls=True).over(later))
    pair = F.struct(write.alias("next"), F.col("_change").alias("other"))
    rows = rows.withColumn("_pair", F.last(F.when(F.col("is_write"), pair), ignorenulls=True).over(later))
    return rows.select(*events.columns, "_change", "_pair.next", "_pair.other")


def stale_reads(spark: SparkSession, root: str, block: int = 10_000_000) -> DataFrame:
    """For each nickname GET, the first later write to the key by a different client.

    The next write after a read either comes from another client (the answer) or from the reader itself, in
    which case the answer is the first write after it by any other client. Both are looked up in blocks of
    ``block`` sequence numbers, so that no task holds all commands of a busy key. What a block can answer to reads
    of earlier ones is its first write and the first by another client, so these stand for it.
    """
    log = _log(spark, root, F.col("key").like("user:%:nick")).filter(F.col("op").isin("GET", "SET", *DELETES))
    log = log.select("key", "seq", "ts", "client", (F.col("op") != "GET").alias("is_write"), F.floor(F.col("seq") / block).alias("block"))
    rows = _next_writes(log, ["key", "block"])

    first = F.min_by(F.struct(F.struct("seq", "ts", "client").alias("write"), "_change"), F.when(F.col("is_write"), F.col("seq")))
    end = F.struct(((F.col("block") + 1) * block - 1).alias("seq"), F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("string").alias("client"))
    short = (rows.groupBy("key", "block").agg(first.alias("first"))
             .select("key", "block", F.explode(F.array("first.write", "first._change", end)).alias("event")).filter("event is not null")
             .select("key", "block", "event.*", F.col("event.client").isNotNull().alias("is_write")))
    after = _next_writes(short, ["key"]).filter("not is_write").select("key", "block", F.col("next").alias("after_next"), F.col("other").alias("after_other"))

    reads = rows.filter("not is_write").join(after, ["key", "block"])
    hit = (F.when(F.col("next.client") != F.col("client"), F.col("next")).when(F.col("other").isNotNull(), F.col("other"))
           .when(F.col("after_next.client") != F.col("client"), F.col("after_next")).otherwise(F.col("after_other")))
    return reads.withColumn("_hit", hit).select(
        F.col("seq").alias("read_seq"), "key", F.col("client").alias("read_client"),
        F.col("_hit.seq").alias("write_seq"), F.col("_hit.client").alias("write_client"),
        ((F.unix_micros(F.col("_hit.ts")) - F.unix_micros("ts")) / F.lit(1e6)).alias("delay_seconds"))


def recency_retention(spark: SparkSession, root: str, budget_share: float = 0.10) -> DataFrame:
    """Keys kept under a memory budget of 10% of all key sizes, most recently used first.

    The running size over keys in recency order is a distributed prefix sum
    (range partitions, per-partition totals, offsets), not a single-task window.
    """
    log = read_table(spark, root, "command_log", ["key", "seq", "ts", "value"])
    per = log.groupBy("key").agg(F.max("ts").alias("last_access"),
                                 F.max_by("value", F.when(F.col("value").isNotNull(), F.col("seq"))).alias("v"))
    sized = per.select("key", "last_access",
                       (F.octet_length("key") + F.coalesce(F.octet_length("v"), F.lit(0))).cast("bigint").alias("size"))
    budget = sized.select(F.floor(F.sum("size") * F.lit(budget_share))).scalar()
    run = running_total(sized, [F.desc("last_access"), F.asc("key")], "size", "running_size")
    kept = run.filter(F.col("running_size") <= budget)
    return kept.select("key", "last_access", "size", "running_size")


# Cluster slot owners: node and inclusive slot ranges.
SLOT_OWNERS = [("n1", 2499, 5460), ("n2", 7962, 10922), ("n3", 0, 2498), ("n3", 5461, 7961), ("n3", 10923, 16383)]


def _owner(slot):
    expr = None
    for node, lo, hi in SLOT_OWNERS:
        cond = slot.between(lo, hi)
        expr = F.when(cond, node) if expr is None else expr.when(cond, node)
    return expr


def key_slot_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys and commands per slot owner, where slot = CRC16 of the key or its {tag} mod 16384.

    Commands are counted per key first, so the CRC runs once per distinct key.
    """
    per_key = read_table(spark, root, "command_log", ["key"]).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    slotted = per_key.withColumn("slot", cluster_slot(F.col("key"))).withColumn("owner", _owner(F.col("slot")))
    by_slot = slotted.groupBy("owner", "slot").agg(F.count(F.lit(1)).alias("keys"), F.sum("n").alias("cmds"))
    return by_slot.groupBy("owner").agg(F.sum("keys").cast("bigint").alias("n_keys"),
                                        F.sum("cmds").cast("bigint").alias("n_commands"),
                                        F.max("keys").cast("bigint").alias("max_keys_per_slot"))


def kv_state_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Replay the whole log into the final keyspace, written as one table per value type.

    Strings, counters, hashes, sets, sorted sets, lists and expiries (deadlines
    still ahead when the log ends) each become a table under a fresh folder; the
    first two and the last come from one replay of the string commands. The
    result lists every table with its key and row counts.
    """
    log = _log(spark, root)
    loc = new_location(spark, "keyspace")
    string_keys(log).write.parquet(f"{loc}/string_keys")
    left = spark.read.parquet(f"{loc}/string_keys")
    strings = left.filter("not counted").select("key", "value")
    counters = left.filter("counted").select("key", K.as_int64(F.col("value")).alias("value"))
    expiries = left.filter("expires_at is not null").select("key", "expires_at")
    hashes = K.membership(
        log.filter(F.col("op").isin("HSET", "HDEL")).select("key", "field", "seq", (F.col("op") == "HSET").alias("is_add"), "value"),
        log.filter(F.col("op").isin(*DELETES)).select("key", "seq"), ["key", "field"], ["key"], ["value"])
    sets = K.membership(
        log.filter(F.col("op").isin("SADD", "SREM")).select("key", F.col("field").alias("member"), "seq",
                                                            (F.col("op") == "SADD").alias("is_add")),
        log.filter(F.col("op").isin(*DELETES)).select("key", "seq"), ["key", "member"], ["key"])
    score = K.as_double(F.col("value"))
    zs = K.counter_state(
        log.filter(((F.col("op") == "ZADD") & score.isNotNull()) | (F.col("op") == "ZREM")).select(
            "key", F.col("field").alias("member"), "seq", (F.col("op") == "ZADD").alias("present"), score.alias("base")),
        log.filter(F.col("op").isin(*DELETES)).select("key", "seq"),
        log.filter((F.col("op") == "ZINCRBY") & score.isNotNull()).select(
            "key", F.col("field").alias("member"), "seq", score.alias("delta")),
        ["key", "member"], ["key"]).filter("present").select(
        "key", "member", (F.coalesce("base", F.lit(0.0)) + F.col("total")).alias("score"))
    lists = K.ordered_fold(log.filter(F.col("op").isin(_LIST_OPS)).select("key", "seq", "op", "field", "value"),
                           "key", _ListFold(limit=None), "key string, pos int, value string")
    tables = {"strings": strings, "counters": counters, "hashes": hashes, "sets": sets, "sorted_sets": zs,
              "lists": lists, "expiries": expiries}
    summary = []
    for name, df in tables.items():
        df.write.parquet(f"{loc}/{name}")
        summary.append(spark.read.parquet(f"{loc}/{name}").agg(
            F.lit(name).alias("type"), F.count_distinct("key").alias("n_keys"), F.count(F.lit(1)).alias("n_rows")))
    out = summary[0]
    for s in summary[1:]:
        out = out.unionByName(s)
    return out
