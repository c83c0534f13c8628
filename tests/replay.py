"""A plain sequential replay of a command log, used as the oracle for the keyspace jobs.

It walks the commands one by one in ``seq`` order and keeps the whole
keyspace in dictionaries, exactly as a single-threaded key-value server would.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict, deque

import pandas as pd

_INT = re.compile(r"^-?[0-9]+$")


def as_int(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or not isinstance(v, str) or not _INT.match(v):
        return None
    x = int(v)
    return x if -(2 ** 63) <= x < 2 ** 63 else None


def as_float(v):
    if v is None or not isinstance(v, str):
        return None
    try:
        x = float(v.strip())
    except ValueError:
        return None
    return None if math.isnan(x) else x


def load(path: str) -> list[dict]:
    df = pd.read_parquet(path).sort_values("seq")
    df["op"] = df["cmd"].str.upper()
    df = df.astype(object).where(df.notna(), None)
    return df.to_dict("records")


def _secs(a, b) -> float:
    return (pd.Timestamp(b) - pd.Timestamp(a)) / pd.Timedelta(microseconds=1) / 1e6


def kv_latest(log, user_ids):
    cur = {}
    for r in log:
        if r["op"] == "SET":
            cur[r["key"]] = r["value"]
        elif r["op"] in ("DEL", "UNLINK"):
            cur.pop(r["key"], None)
    return {(u, f"user:{u}:nick", cur.get(f"user:{u}:nick")) for u in user_ids}


def kv_conditional_set(log):
    val, nw, nr, keys = {}, defaultdict(int), defaultdict(int), set()
    pat = re.compile(r"^user:.*:nick$", re.S)
    for r in log:
        k = r["key"]
        if not pat.match(k):
            continue
        keys.add(k)
        if r["op"] == "SET":
            c = (r["cond"] or "").upper()
            if (c == "NX" and k in val) or (c == "XX" and k not in val):
                nr[k] += 1
            else:
                val[k] = r["value"]
                nw[k] += 1
        elif r["op"] in ("DEL", "UNLINK"):
            val.pop(k, None)
    return {(k, val.get(k), nw[k], nr[k]) for k in keys}


def kv_counter(log):
    cur = {}
    for r in log:
        k = r["key"]
        if not (k.startswith("views:") or k.startswith("ratelimit:")):
            continue
        op = r["op"]
        if op == "SET":
            cur[k] = r["value"]
        elif op in ("DEL", "UNLINK"):
            cur.pop(k, None)
        elif op in ("INCR", "DECR", "INCRBY"):
            base = as_int(cur.get(k, "0"))
            d = 1 if op == "INCR" else -1 if op == "DECR" else as_int(r["value"])
            if base is None or d is None:
                continue
            cur[k] = str(base + d)
    return {(k, as_int(v)) for k, v in cur.items()}


def kv_expiry(log, now):
    now = pd.Timestamp(now)
    st, named = {}, set()
    for r in log:
        k = r["key"]
        ts = pd.Timestamp(r["ts"]).tz_localize(None) if pd.Timestamp(r["ts"]).tzinfo else pd.Timestamp(r["ts"])
        if not k.startswith("session:") or ts > now:
            continue
        named.add(k)
        if k in st and st[k] is not None and ts >= st[k]:
            del st[k]
        if r["op"] == "SET":
            st[k] = None if r["ttl_s"] is None else ts + pd.Timedelta(seconds=int(r["ttl_s"]))
        elif r["op"] == "EXPIRE" and k in st:
            secs = r["ttl_s"] if r["ttl_s"] is not None else as_int(r["value"])
            if secs is not None:
                st[k] = ts + pd.Timedelta(seconds=int(secs))
        elif r["op"] in ("DEL", "UNLINK"):
            st.pop(k, None)
    out = set()
    for k in named:
        if k not in st or (st[k] is not None and now >= st[k]):
            out.add((k, -2))
        elif st[k] is None:
            out.add((k, -1))
        else:
            out.add((k, int(math.floor((st[k] - now).total_seconds()))))
    return out


def lists(log, prefix, trims):
    ls = defaultdict(deque)
    for r in log:
        k = r["key"]
        if not k.startswith(prefix):
            continue
        op, lst = r["op"], ls[k]
        if op == "LPUSH":
            lst.appendleft(r["value"])
        elif op == "RPUSH":
            lst.append(r["value"])
        elif op in ("LPOP", "BLPOP") and lst:
            lst.popleft()
        elif op == "RPOP" and lst:
            lst.pop()
        elif op in ("DEL", "UNLINK"):
            lst.clear()
        elif op == "LTRIM" and trims:
            a, b = as_int(r["field"]), as_int(r["value"])
            if a is None or b is None:
                continue
            items = list(lst)
            n = len(items)
            a = a + n if a < 0 else a
            b = b + n if b < 0 else b
            a = max(a, 0)
            kept = items[a:b + 1] if a <= b else []
            lst.clear()
            lst.extend(kept)
    return ls


def sets_final(log, keys):
    s = defaultdict(set)
    for r in log:
        k = r["key"]
        if k not in keys:
            continue
        if r["op"] == "SADD":
            s[k].add(r["field"])
        elif r["op"] == "SREM":
            s[k].discard(r["field"])
        elif r["op"] in ("DEL", "UNLINK"):
            s[k].clear()
    return s


def set_members(log):
    s, out = defaultdict(set), set()
    for r in log:
        k = r["key"]
        if not k.startswith("tags:product:"):
            continue
        if r["op"] == "SADD":
            s[k].add(r["field"])
        elif r["op"] == "SREM":
            s[k].discard(r["field"])
        elif r["op"] in ("DEL", "UNLINK"):
            s[k].clear()
        elif r["op"] == "SISMEMBER":
            out.add((r["seq"], k, r["field"], r["field"] in s[k]))
    return out


def hashes(log, prefix):
    h = defaultdict(dict)
    for r in log:
        k = r["key"]
        if not k.startswith(prefix):
            continue
        op = r["op"]
        if op == "HSET":
            h[k][r["field"]] = r["value"]
        elif op == "HDEL":
            h[k].pop(r["field"], None)
        elif op in ("DEL", "UNLINK"):
            h[k].clear()
        elif op == "HINCRBY":
            base = as_int(h[k].get(r["field"], "0"))
            d = as_int(r["value"])
            if base is not None and d is not None:
                h[k][r["field"]] = str(base + d)
    return h


def zset(log, key="leaderboard:global"):
    z = {}
    for r in log:
        if r["key"] != key:
            continue
        op, v = r["op"], as_float(r["value"])
        if op == "ZADD" and v is not None:
            z[r["field"]] = v
        elif op == "ZINCRBY" and v is not None:
            z[r["field"]] = z.get(r["field"], 0.0) + v
        elif op == "ZREM":
            z.pop(r["field"], None)
        elif op in ("DEL", "UNLINK"):
            z.clear()
    return z


def bounded_increment(log):
    c, out = defaultdict(int), set()
    for r in log:
        if r["key"].startswith("quota:") and r["op"] == "EVALSHA" and r["field"] == "incr_below":
            cap = as_int(r["value"])
            ok = cap is not None and c[r["key"]] < cap
            if ok:
                c[r["key"]] += 1
            out.add((r["seq"], r["key"], c[r["key"]], ok))
    return out


def compare_and_delete(log):
    st, out = {}, set()
    for r in log:
        k = r["key"]
        if not k.startswith("lock:order:"):
            continue
        ts = pd.Timestamp(r["ts"])
        if k in st and st[k][1] is not None and ts >= st[k][1]:
            del st[k]
        op = r["op"]
        if op == "SET":
            c = (r["cond"] or "").upper()
            if (c == "NX" and k in st) or (c == "XX" and k not in st):
                continue
            st[k] = (r["value"], None if r["ttl_s"] is None else ts + pd.Timedelta(seconds=int(r["ttl_s"])))
        elif op in ("DEL", "UNLINK"):
            st.pop(k, None)
        elif op == "EVALSHA" and r["field"] == "release_lock":
            if k in st and st[k][0] == r["value"]:
                del st[k]
                out.add((r["seq"], k, 1))
            else:
                out.add((r["seq"], k, 0))
    return out


def stale_reads(log):
    pat = re.compile(r"^user:.*:nick$", re.S)
    rows = [r for r in log if pat.match(r["key"]) and r["op"] in ("GET", "SET", "DEL", "UNLINK")]
    by_key = defaultdict(list)
    for r in rows:
        by_key[r["key"]].append(r)
    out = set()
    for k, rs in by_key.items():
        for i, r in enumerate(rs):
            if r["op"] != "GET":
                continue
            hit = next((w for w in rs[i + 1:] if w["op"] != "GET" and w["client"] != r["client"]), None)
            if hit is None:
                out.add((r["seq"], k, r["client"], None, None, None))
            else:
                out.add((r["seq"], k, r["client"], hit["seq"], hit["client"], round(_secs(r["ts"], hit["ts"]), 6)))
    return out


def queue_match(log):
    msgs, cons = defaultdict(list), defaultdict(list)
    for r in log:
        if r["key"].startswith("queue:jobs:"):
            if r["op"] == "RPUSH":
                msgs[r["key"]].append(r)
            elif r["op"] == "BLPOP":
                cons[r["key"]].append(r)
    out = set()
    for k in msgs:
        for n, (m, c) in enumerate(zip(msgs[k], cons.get(k, [])), start=1):
            out.add((k, n, m["value"], c["client"], round(_secs(m["ts"], c["ts"]), 6)))
    return out


def recency_retention(log, share=0.10):
    last, val = {}, {}
    for r in log:
        last[r["key"]] = max(last.get(r["key"], r["ts"]), r["ts"])
        if r["value"] is not None:
            val[r["key"]] = r["value"]
    size = {k: len(k.encode()) + len(val.get(k, "").encode()) for k in last}
    budget = math.floor(sum(size.values()) * share)
    order = sorted(last, key=lambda k: (-pd.Timestamp(last[k]).value, k.encode()))
    out, run = set(), 0
    for k in order:
        run += size[k]
        if run > budget:
            break
        out.add((k, size[k], run))
    return out


def string_state(log):
    """String keys that exist when the log ends: value, whether it ever counted, expiry time."""
    value, ends, counted, ts = {}, {}, set(), None
    for r in log:
        k, op, ts = r["key"], r["op"], pd.Timestamp(r["ts"]).tz_localize(None)
        if k in ends and ts >= ends[k]:
            del ends[k], value[k]
        seconds = r["ttl_s"] if r["ttl_s"] is not None else as_int(r["value"])
        if op == "SET" and {"NX": k not in value, "XX": k in value}.get((r["cond"] or "").upper(), True):
            value[k] = r["value"]
            ends.pop(k, None)
            if r["ttl_s"] is not None:
                ends[k] = ts + pd.Timedelta(seconds=int(seconds))
        elif op == "EXPIRE" and k in value and seconds is not None:
            ends[k] = ts + pd.Timedelta(seconds=int(seconds))
        elif op in ("DEL", "UNLINK") or (op == "EVALSHA" and r["field"] == "release_lock" and value.get(k, r) == r["value"]):
            value.pop(k, None)
            ends.pop(k, None)
        elif op in ("INCR", "DECR", "INCRBY") or (op == "EVALSHA" and r["field"] == "incr_below"):
            counted.add(k)
            now, n = as_int(value.get(k) or "0"), as_int(r["value"])
            by = 1 if op == "INCR" else -1 if op == "DECR" else n if op == "INCRBY" else 1 if None not in (now, n) and now < n else None
            if now is not None and by is not None:
                value[k] = str(now + by)
    return {k: (v, k in counted, ends.get(k)) for k, v in value.items() if k not in ends or ends[k] > ts}
