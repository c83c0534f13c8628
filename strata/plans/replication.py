"""Replication jobs over the row change logs of primaries and replicas.

``row_changes`` has one row per change per logging node.  Primaries are nodes
whose name ends in 'a' or 'b'; replicas apply their sources' changes later.
Rows equal in (node, seq) are copies of one logged change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.session import new_location
from strata.sources.tables import read_table

IMAGE = "struct<username:string,email:string,status:string,balance:decimal(12,2)>"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "row_changes")


def _ts(s: str):
    return F.lit(s).cast("timestamp")


def _replicated_state(spark: SparkSession, root: str, until: str | None) -> DataFrame:
    log = H.primaries(_log(spark, root))
    cond = (F.col("commit_ts") < _ts(until)) if until else None
    return H.apply_changes(log, ["tbl", "key"], ["txid", "seq"], cond)


def accounts_as_of(spark: SparkSession, root: str, base_until: str = "2026-02-01 00:00:00",
                   until: str = "2026-03-15 00:00:00") -> DataFrame:
    """The replicated tables as of ``until``: a base snapshot (commits before ``base_until``)
    plus the committed changes after it and before ``until``.

    Replaying base and later changes together is the same as applying the
    later changes to the base, since the latest change per key wins.
    """
    log = H.primaries(_log(spark, root))
    base = log.filter(F.col("commit_ts") < _ts(base_until))
    later = log.filter((F.col("commit_ts") >= _ts(base_until)) & (F.col("commit_ts") < _ts(until)))
    state = H.apply_changes(base.unionByName(later), ["tbl", "key"], ["txid", "seq"])
    return H.state_columns(state, ["txid"])


def accounts_cdc_diff(spark: SparkSession, root: str, old_until: str = "2026-02-01 00:00:00",
                      new_until: str = "2026-03-01 00:00:00") -> DataFrame:
    """Diff two versions of the accounts copy into insert, update and delete rows."""
    def version(until: str) -> DataFrame:
        s = _replicated_state(spark, root, until).filter(F.col("tbl") == "accounts")
        return s.select("key", F.col("after").alias("image"))

    return H.diff(version(old_until), version(new_until), "key").select(
        "key", "op", F.col("before").cast(IMAGE), F.col("after").cast(IMAGE))


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return H.version_chain(H.primaries(_log(spark, root)), ["tbl", "key"], ["txid", "seq"])


def account_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every row, with the transactions and times that created and ended it."""
    v = _versions(spark, root)
    return v.select("tbl", "key", "source", "xmin", "xmax", "valid_from", "valid_to",
                    *[F.col(f"after.{f}").alias(f) for f in H.IMAGE_FIELDS])


def _source_max(spark: SparkSession, root: str) -> DataFrame:
    return H.primaries(_log(spark, root)).groupBy("source").agg(F.max("txid").alias("M"))


def snapshot_as_of(spark: SparkSession, root: str, fractions: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """For several read views per source, the newest account version each reader may see."""
    v = _versions(spark, root).filter(F.col("tbl") == "accounts")
    views = _source_max(spark, root).select(
        "source", F.explode(F.array(*[F.floor(F.lit(f) * F.col("M")).cast("bigint") for f in fractions])).alias("t"))
    views = views.select("source", F.col("t").alias("reader_id"), (F.col("t") - 10).alias("min_id"),
                         F.col("t").alias("max_id"), F.array(F.col("t") - 10, F.col("t") - 7, F.col("t") - 3).alias("active"),
                         F.col("t").alias("creator"))
    # a few read views per source: a proven size bound
    j = v.join(F.broadcast(views), "source")

    def vis(x):
        return H.visible(x, F.col("min_id"), F.col("max_id"), F.col("active"), F.col("creator"))

    seen = j.filter(vis(F.col("xmin")) & (F.col("xmax").isNull() | ~vis(F.col("xmax"))))
    best = seen.groupBy("source", "reader_id", "key").agg(F.max_by(F.struct("xmin", "after"), "xmin").alias("b"))
    return best.select("source", "reader_id", "key", F.col("b.xmin").alias("xmin"),
                       *[F.col(f"b.after.{f}").alias(f) for f in ["username", "email", "status"]])


def version_purge(spark: SparkSession, root: str) -> DataFrame:
    """Drop versions no reader can see: keep those current or ended at or after the horizon."""
    v = _versions(spark, root)
    horizon = _source_max(spark, root).select("source", (F.floor(F.lit(0.25) * F.col("M")) - 10).alias("horizon"))
    kept = v.join(F.broadcast(horizon), "source").filter(  # one row per source
        F.col("xmax").isNull() | (F.col("xmax") >= F.col("horizon")))
    return kept.select("tbl", "key", "xmin", "xmax")


def txid_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids each node logged per source, folded into ranges, and the gaps between."""
    ids = _log(spark, root).select("node", "source", "txid")
    ranges = H.id_ranges(ids, ["node", "source"])
    gaps = H.id_gaps(ranges, ["node", "source"])
    return ranges.select("node", "source", F.lit("range").alias("kind"), "lo", "hi").unionByName(
        gaps.select("node", "source", F.lit("gap").alias("kind"), "lo", "hi"))


def txid_subset(spark: SparkSession, root: str) -> DataFrame:
    """For each ordered pair of nodes sharing a source: transactions of the first missing
    from the second, and whether the first's set is a subset."""
    s = _log(spark, root).select("node", "source", "txid").distinct()
    size = s.groupBy("node").agg(F.count(F.lit(1)).alias("n_a"))
    a, b = s.alias("a"), s.alias("b")
    inter = (a.join(b, (F.col("a.source") == F.col("b.source")) & (F.col("a.txid") == F.col("b.txid"))
                    & (F.col("a.node") != F.col("b.node")))
             .groupBy(F.col("a.node").alias("node_a"), F.col("b.node").alias("node_b")).agg(F.count(F.lit(1)).alias("both")))
    ns = s.select("node", "source").distinct()
    pairs = (ns.alias("x").join(ns.alias("y"), (F.col("x.source") == F.col("y.source")) & (F.col("x.node") != F.col("y.node")))
             .select(F.col("x.node").alias("node_a"), F.col("y.node").alias("node_b")).distinct())
    out = pairs.join(size.withColumnRenamed("node", "node_a"), "node_a").join(inter, ["node_a", "node_b"], "left")
    missing = (F.col("n_a") - F.coalesce("both", F.lit(0))).cast("bigint")
    return out.select("node_a", "node_b", missing.alias("n_missing"), (missing == 0).alias("subset"))


def failover_losses(spark: SparkSession, root: str) -> DataFrame:
    """For each primary and source, the replica that misses the fewest of its transactions, and each one it misses.

    Without a replica of that source, ``promoted_node`` is null and every transaction is lost.
    """
    log = _log(spark, root)
    is_primary = F.col("node").rlike("[ab]$")
    held = log.filter(is_primary).groupBy(F.col("node").alias("primary_node"), "source", "txid").agg(
        F.max("commit_ts").alias("commit_ts"), F.count_distinct("seq").alias("n_changes"))
    copied = log.filter(~is_primary).select("source", "txid", F.col("node").alias("promoted_node")).distinct()
    common = held.join(copied, ["source", "txid"]).groupBy("primary_node", "source", "promoted_node").agg(F.count("*").alias("n"))
    # one row for each primary or replica of a source
    candidates = held.select("primary_node", "source").distinct().join(copied.select("source", "promoted_node").distinct(), "source", "left")
    shared = F.coalesce("n", F.lit(0))
    promoted = candidates.join(common, ["primary_node", "source", "promoted_node"], "left").groupBy("primary_node", "source").agg(
        F.min_by("promoted_node", F.struct(-shared, "promoted_node")).alias("promoted_node"))
    lost = held.join(promoted, ["primary_node", "source"]).join(copied, ["source", "txid", "promoted_node"], "left_anti")
    return lost.select("primary_node", "source", "txid", "promoted_node", "commit_ts", "n_changes")


def replication_lag(spark: SparkSession, root: str, backlog: int = 1000) -> DataFrame:
    """Per node and source: transactions and seconds behind the source's head, and whether
    the node fell beyond the retained backlog."""
    log = _log(spark, root)
    per = log.groupBy("node", "source").agg(F.max("txid").alias("last_txid"),
                                            F.max_by("commit_ts", "txid").alias("last_ts"))
    head = log.groupBy("source").agg(F.max("txid").alias("head_txid"), F.max_by("commit_ts", "txid").alias("head_ts"))
    j = per.join(head, "source")
    behind = F.col("head_txid") - F.col("last_txid")
    secs = (F.unix_micros("head_ts") - F.unix_micros("last_ts")) / F.lit(1e6)
    return j.select("node", "source", "last_txid", behind.alias("txids_behind"), secs.alias("seconds_behind"),
                    (behind > backlog).alias("beyond_backlog"))


def row_changes_compact(spark: SparkSession, root: str, n_files: int = 8) -> DataFrame:
    """Compact each node's log to its live rows and rewrite it as ``n_files`` files."""
    log = _log(spark, root).dropDuplicates(["node", "seq"])
    live = H.apply_changes(log, ["node", "tbl", "key"], ["seq"])
    out = live.select("node", "tbl", "key", *[F.col(f"after.{f}").alias(f) for f in H.IMAGE_FIELDS], "seq")
    loc = new_location(spark, "row_changes_compact")
    out.repartition(n_files, "node", "tbl", "key").write.option("compression", "zstd").parquet(loc)
    return spark.read.parquet(loc)


def bloat_report(spark: SparkSession, root: str, threshold: float = 20.0) -> DataFrame:
    """Dead-version bloat per node and table: 100 * dead / max(live, 1), flagged above 20.

    Per key the count of versions and whether the last change left a live
    version are plain aggregates, so no per-key ordering is needed.
    """
    log = _log(spark, root).dropDuplicates(["node", "seq"])
    per_key = log.groupBy("node", "tbl", "key").agg(
        F.count_if(F.col("op") != "delete").alias("versions"),
        (F.max_by("op", "seq") != "delete").cast("int").alias("live"))
    g = per_key.groupBy("node", "tbl").agg(F.sum("live").cast("bigint").alias("live"),
                                           (F.sum("versions") - F.sum("live")).cast("bigint").alias("dead"))
    pct = F.round(F.lit(100.0) * F.col("dead") / F.greatest(F.col("live"), F.lit(1)), 2)
    return g.select("node", "tbl", "live", "dead", pct.alias("bloat_pct")).withColumn(
        "flagged", F.col("bloat_pct") > threshold)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_PRIMARY_SQL = """p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node, seq) AS rn_ FROM row_changes
                     WHERE node LIKE '%a' OR node LIKE '%b') WHERE rn_ = 1)"""

ACCOUNTS_AS_OF_SQL = f"""
WITH {_PRIMARY_SQL},
w AS (SELECT *, row_number() OVER (PARTITION BY tbl, key ORDER BY txid DESC, seq DESC) AS r FROM p
      WHERE commit_ts < TIMESTAMPTZ '2026-03-15 00:00:00+00')
SELECT tbl, key, after.username AS username, after.email AS email, after.status AS status, after.balance AS balance, txid
FROM w WHERE r = 1 AND op <> 'delete'
"""

ACCOUNTS_CDC_DIFF_SQL = f"""
WITH {_PRIMARY_SQL},
o AS (SELECT key, after FROM (SELECT *, row_number() OVER (PARTITION BY tbl, key ORDER BY txid DESC, seq DESC) AS r FROM p
      WHERE commit_ts < TIMESTAMPTZ '2026-02-01 00:00:00+00') WHERE r = 1 AND op <> 'delete' AND tbl = 'accounts'),
n AS (SELECT key, after FROM (SELECT *, row_number() OVER (PARTITION BY tbl, key ORDER BY txid DESC, seq DESC) AS r FROM p
      WHERE commit_ts < TIMESTAMPTZ '2026-03-01 00:00:00+00') WHERE r = 1 AND op <> 'delete' AND tbl = 'accounts')
SELECT coalesce(o.key, n.key) AS key,
  CASE WHEN o.key IS NULL THEN 'insert' WHEN n.key IS NULL THEN 'delete' ELSE 'update' END AS op,
  o.after AS before, n.after AS after
FROM o FULL OUTER JOIN n ON o.key = n.key
WHERE o.key IS NULL OR n.key IS NULL OR o.after IS DISTINCT FROM n.after
"""

_VERSIONS_SQL = f"""{_PRIMARY_SQL},
v AS (SELECT tbl, key, source, op, txid AS xmin, commit_ts AS valid_from, after,
             lead(txid) OVER w AS xmax, lead(commit_ts) OVER w AS valid_to
      FROM p WINDOW w AS (PARTITION BY tbl, key ORDER BY txid, seq))"""

ACCOUNT_VERSION_HISTORY_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT tbl, key, source, xmin, xmax, valid_from, valid_to, after.username AS username, after.email AS email,
       after.status AS status, after.balance AS balance
FROM v WHERE op <> 'delete'
"""

SNAPSHOT_AS_OF_SQL = f"""
WITH {_VERSIONS_SQL},
m AS (SELECT source, max(txid) AS M FROM p GROUP BY source),
rv AS (SELECT source, CAST(floor(f * M) AS BIGINT) AS t FROM m, (VALUES (0.25), (0.5), (0.75)) fr(f)),
s AS (SELECT v.*, rv.t FROM v JOIN rv USING (source)
      WHERE v.op <> 'delete' AND v.tbl = 'accounts'
        AND (v.xmin = rv.t OR v.xmin < rv.t - 10 OR (v.xmin < rv.t AND v.xmin NOT IN (rv.t - 10, rv.t - 7, rv.t - 3)))
        AND (v.xmax IS NULL OR NOT (v.xmax = rv.t OR v.xmax < rv.t - 10
             OR (v.xmax < rv.t AND v.xmax NOT IN (rv.t - 10, rv.t - 7, rv.t - 3))))),
b AS (SELECT *, row_number() OVER (PARTITION BY source, t, key ORDER BY xmin DESC) AS r FROM s)
SELECT source, t AS reader_id, key, xmin, after.username AS username, after.email AS email, after.status AS status
FROM b WHERE r = 1
"""

VERSION_PURGE_SQL = f"""
WITH {_VERSIONS_SQL},
h AS (SELECT source, floor(0.25 * max(txid)) - 10 AS horizon FROM p GROUP BY source)
SELECT tbl, key, xmin, xmax FROM v JOIN h USING (source) WHERE op <> 'delete' AND (xmax IS NULL OR xmax >= horizon)
"""

TXID_RANGES_SQL = """
WITH d AS (SELECT DISTINCT node, source, txid FROM row_changes),
g AS (SELECT *, txid - row_number() OVER (PARTITION BY node, source ORDER BY txid) AS grp FROM d),
r AS (SELECT node, source, min(txid) AS lo, max(txid) AS hi FROM g GROUP BY node, source, grp),
n AS (SELECT *, lead(lo) OVER (PARTITION BY node, source ORDER BY lo) AS next_lo,
             row_number() OVER (PARTITION BY node, source ORDER BY lo) AS k FROM r)
SELECT node, source, 'range' AS kind, lo, hi FROM r
UNION ALL SELECT node, source, 'gap', hi + 1, next_lo - 1 FROM n WHERE next_lo IS NOT NULL
UNION ALL SELECT node, source, 'gap', 1, lo - 1 FROM n WHERE k = 1 AND lo > 1
"""

TXID_SUBSET_SQL = """
WITH s AS (SELECT DISTINCT node, source, txid FROM row_changes),
ns AS (SELECT DISTINCT node, source FROM s),
pairs AS (SELECT DISTINCT x.node AS node_a, y.node AS node_b FROM ns x JOIN ns y ON x.source = y.source AND x.node <> y.node),
m AS (SELECT node_a, node_b,
  (SELECT count(*) FROM s a WHERE a.node = node_a AND NOT EXISTS (
      SELECT 1 FROM s b WHERE b.node = node_b AND b.source = a.source AND b.txid = a.txid)) AS n_missing
  FROM pairs)
SELECT node_a, node_b, n_missing, n_missing = 0 AS subset FROM m
"""

FAILOVER_LOSSES_SQL = """
WITH h AS (SELECT node AS primary_node, source, txid, max(commit_ts) AS commit_ts, count(DISTINCT seq) AS n_changes
           FROM row_changes WHERE right(node, 1) IN ('a', 'b') GROUP BY ALL),
r AS (SELECT DISTINCT node, source, txid FROM row_changes WHERE right(node, 1) NOT IN ('a', 'b')),
c AS (SELECT h.primary_node, h.source, n.node, count(*) FILTER (WHERE r.txid IS NULL) AS missing
      FROM h JOIN (SELECT DISTINCT node, source FROM r) n USING (source)
      LEFT JOIN r ON r.node = n.node AND r.source = h.source AND r.txid = h.txid GROUP BY ALL),
p AS (SELECT primary_node, source, first(node ORDER BY missing, node) AS promoted_node FROM c GROUP BY ALL)
SELECT h.primary_node, h.source, h.txid, p.promoted_node, h.commit_ts, h.n_changes
FROM h LEFT JOIN p USING (primary_node, source) LEFT JOIN r ON r.node = p.promoted_node AND r.source = h.source AND r.txid = h.txid
WHERE r.txid IS NULL
"""

REPLICATION_LAG_SQL = """
WITH per AS (SELECT node, source, max(txid) AS last_txid, arg_max(commit_ts, txid) AS last_ts FROM row_changes GROUP BY 1, 2),
head AS (SELECT source, max(txid) AS head_txid, arg_max(commit_ts, txid) AS head_ts FROM row_changes GROUP BY 1)
SELECT node, source, last_txid, head_txid - last_txid AS txids_behind,
       (epoch_us(head_ts) - epoch_us(last_ts)) / 1e6 AS seconds_behind, head_txid - last_txid > 1000 AS beyond_backlog
FROM per JOIN head USING (source)
"""

ROW_CHANGES_COMPACT_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node, seq) AS rn_ FROM row_changes) WHERE rn_ = 1),
w AS (SELECT *, row_number() OVER (PARTITION BY node, tbl, key ORDER BY seq DESC) AS r FROM d)
SELECT node, tbl, key, after.username AS username, after.email AS email, after.status AS status, after.balance AS balance, seq
FROM w WHERE r = 1 AND op <> 'delete'
"""

BLOAT_REPORT_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node, seq) AS rn_ FROM row_changes) WHERE rn_ = 1),
v AS (SELECT node, tbl, op, lead(seq) OVER (PARTITION BY node, tbl, key ORDER BY seq) AS nxt FROM d),
g AS (SELECT node, tbl, count(*) FILTER (WHERE op <> 'delete' AND nxt IS NULL) AS live,
             count(*) FILTER (WHERE op <> 'delete' AND nxt IS NOT NULL) AS dead FROM v GROUP BY 1, 2)
SELECT node, tbl, live, dead, round(100.0 * dead / greatest(live, 1), 2) AS bloat_pct,
       round(100.0 * dead / greatest(live, 1), 2) > 20 AS flagged FROM g
"""
