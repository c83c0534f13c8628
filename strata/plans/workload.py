"""Database workload analytics over exported statement logs and lock snapshots.

The statement log has one row per executed statement (text, timing, rows,
table and index used, buffer requests and disk reads, wait event).  Lock
snapshots hold one row per lock held or awaited by a process at a moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.relational import materialised, running_total
from strata.sources.tables import read_table


def _stmts(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_table(spark, root, "statement_log", cols)


# Statement operations counted per (table, index).
ACCESS_OPS = ["select", "insert", "update", "delete"]


def access_profile(spark: SparkSession, root: str) -> DataFrame:
    """Reads, inserts, updates and deletes per table and index (a null index is a full scan)."""
    s = _stmts(spark, root, ["table_name", "index_name", "op"]).withColumn("op", F.lower("op"))
    return s.groupBy("table_name", "index_name").agg(
        *[F.count_if(F.col("op") == o).alias(f"n_{o}") for o in ACCESS_OPS])


def hit_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Buffer hit ratio per node and UTC day: 100 * (1 - disk reads / requests)."""
    s = _stmts(spark, root, ["node", "ts", "buffer_requests", "disk_reads"])
    g = s.groupBy("node", F.to_date("ts").alias("day")).agg(
        F.sum("buffer_requests").alias("requests"), F.sum("disk_reads").alias("disk_reads"))
    ratio = F.when(F.col("requests") == 0, None).otherwise(
        F.round(F.lit(100.0) * (F.lit(1.0) - F.col("disk_reads") / F.col("requests")), 2))
    return g.select("node", "day", "requests", "disk_reads", ratio.alias("hit_ratio"))


# Declared non-unique secondary indexes of the shop schema: (table, index).
INDEX_CATALOGUE = [
    ("accounts", "idx_email"), ("accounts", "idx_status_created"), ("accounts", "idx_name"),
    ("accounts", "idx_country"), ("purchases", "idx_user_date"), ("purchases", "idx_status"),
    ("purchases", "idx_order_date"), ("purchase_lines", "idx_order"), ("purchase_lines", "idx_product"),
    ("products", "idx_category"), ("products", "idx_price"),
]


def index_usage(spark: SparkSession, root: str, catalogue: list[tuple[str, str]] | None = None,
                top_scans: int = 5) -> DataFrame:
    """Catalogued indexes no statement used, and the tables with the most full scans."""
    cat = spark.createDataFrame(catalogue or INDEX_CATALOGUE, "table_name string, index_name string")
    s = _stmts(spark, root, ["table_name", "index_name"])
    used = s.filter(F.col("index_name").isNotNull()).select("table_name", "index_name").distinct()
    unused = cat.join(used, ["table_name", "index_name"], "left_anti").select(
        F.lit("unused").alias("kind"), "table_name", "index_name", F.lit(0).cast("bigint").alias("n"))
    scans = s.filter(F.col("index_name").isNull()).groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    top = scans.orderBy(F.desc("n"), F.asc("table_name")).limit(top_scans).select(
        F.lit("scans").alias("kind"), "table_name", F.lit(None).cast("string").alias("index_name"), "n")
    return unused.unionByName(top)


def slow_log(spark: SparkSession, root: str, slow_ms: float = 500, info_ms: float = 5000,
             warn_ms: float = 10000) -> DataFrame:
    """Long-running statements (>= 500 ms) labelled slow, info (>= 5 s) or warn (>= 10 s)."""
    s = _stmts(spark, root, ["stmt_id", "ts", "node", "duration_ms"]).filter(F.col("duration_ms") >= slow_ms)
    level = F.when(F.col("duration_ms") >= warn_ms, "warn").when(F.col("duration_ms") >= info_ms, "info").otherwise("slow")
    return s.select("stmt_id", "ts", "node", "duration_ms", level.alias("level"))


def wait_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and mean wait time per wait event."""
    s = _stmts(spark, root, ["wait_event", "wait_ms"]).filter(F.col("wait_event").isNotNull())
    return s.groupBy("wait_event").agg(F.count(F.lit(1)).alias("n_waits"), F.sum("wait_ms").alias("total_ms"),
                                       F.avg("wait_ms").alias("mean_ms"))


def statement_digest_text(q: Column) -> Column:
    """Normalised statement shape: comments dropped, literals as ?, lists folded, spacing collapsed."""
    t = F.regexp_replace(q, r"(?s)/\*.*?\*/", "")
    t = F.regexp_replace(t, r"'(?:[^']|'')*'", "?")
    t = F.regexp_replace(t, r"(^|[^A-Za-z0-9_])[0-9]+(\.[0-9]+)?", "$1?")
    t = F.regexp_replace(t, r"\(\s*\?(\s*,\s*\?)*\s*\)", "(...)")
    t = F.regexp_replace(t, r"(?i)(values\s*\(\.\.\.\))(\s*,\s*\(\.\.\.\))+", "$1")
    t = F.regexp_replace(t, r"\s+", " ")
    return F.lower(F.trim(t))


def statement_digest(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Calls and timing per statement shape, for the ten shapes with the most total time."""
    s = _stmts(spark, root, ["query_text", "duration_ms", "rows_examined"])
    g = s.groupBy(statement_digest_text(F.col("query_text")).alias("digest")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration_ms").alias("total_ms"), F.avg("duration_ms").alias("mean_ms"),
        F.max("duration_ms").alias("max_ms"), F.sum("rows_examined").alias("rows_examined"))
    order = [F.desc("total_ms"), F.asc("digest")]
    return g.orderBy(*order).limit(top).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def threshold_alerts(spark: SparkSession, root: str, p99_warn: float = 1000, p99_crit: float = 5000,
                     drop_warn: float = 0.2, drop_crit: float = 0.5) -> DataFrame:
    """Hourly alerts on nearest-rank p99 latency and on drops in statement rate."""
    s = _stmts(spark, root, ["ts", "duration_ms"]).withColumn("hour", F.date_trunc("hour", "ts"))
    # equal durations are counted together and ranked by running totals, so no task sorts a whole hour
    values = s.groupBy(F.unix_seconds("hour").alias("hour"), "duration_ms").agg(F.count("*").alias("n"))
    ranked = running_total(values, [F.col("hour"), F.col("duration_ms")], "n", "upto")
    hours = ranked.groupBy("hour").agg(F.sum("n").alias("n_hour"), F.max("upto").alias("end"))
    # nearest rank: position ceil(0.99 * n), in integer arithmetic
    at_rank = F.col("upto") - F.col("end") + F.col("n_hour") >= F.expr("(99 * n_hour + 99) div 100")
    p99 = ranked.join(hours, "hour").filter(at_rank).groupBy("hour").agg(F.min("duration_ms").alias("value")).select(
        F.timestamp_seconds("hour").alias("hour"), F.lit("p99_ms").alias("metric"), "value")
    p99 = p99.withColumn("level", F.when(F.col("value") > p99_crit, "critical").when(F.col("value") > p99_warn, "warning"))
    counts = s.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    prev = counts.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("n").alias("n_prev"))
    drops = counts.join(prev, "hour").select(
        "hour", F.lit("rate_drop").alias("metric"), (F.lit(1.0) - F.col("n") / F.col("n_prev")).alias("value"))
    drops = drops.withColumn("level", F.when(F.col("value") > drop_crit, "critical").when(F.col("value") > drop_warn, "warning"))
    return p99.unionByName(drops).filter(F.col("level").isNotNull())


# Account columns profiled for index usefulness.
PROFILED_COLUMNS = ["username", "email", "status", "age", "country_code"]


def column_profile(spark: SparkSession, root: str, table: str = "accounts",
                   columns: list[str] | None = None) -> DataFrame:
    """Rows, non-null and distinct values and selectivity per column, graded good / fair / poor."""
    cols = columns or PROFILED_COLUMNS
    df = read_table(spark, root, table, cols)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs += [F.count(c).alias(f"nn_{c}"), F.count_distinct(c).alias(f"nd_{c}")]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{c}', nn_{c}, nd_{c}" for c in cols)
    long = one.selectExpr("n_rows", f"stack({len(cols)}, {stack}) AS (column_name, n_non_null, n_distinct)")
    sel = F.round(F.col("n_distinct") / F.col("n_rows"), 4)
    return long.select("column_name", "n_rows", F.col("n_non_null").cast("bigint"), F.col("n_distinct").cast("bigint"),
                       sel.alias("selectivity")).withColumn(
        "grade", F.when(F.col("selectivity") > 0.1, "good").when(F.col("selectivity") < 0.01, "poor").otherwise("fair"))


def column_histogram(spark: SparkSession, root: str, buckets: int = 10, common: int = 5) -> DataFrame:
    """Equal-depth histogram of order-line unit prices, plus the most common values.

    Works on the per-value counts (one row per distinct price) rather than on
    the rows: a value occupying positions ``[c + 1, c + cnt]`` in sorted order
    contributes to every bucket whose position range those positions overlap.
    """
    lines = read_table(spark, root, "purchase_lines", ["unit_price"]).filter(F.col("unit_price").isNotNull())
    vc = lines.groupBy(F.col("unit_price").alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
    # one row per distinct value: rows before it in value order, as a distributed prefix sum
    cum = running_total(vc, [F.col("v")], "cnt", "_through").withColumn("before", F.col("_through") - F.col("cnt"))
    withn = cum.withColumn("N", vc.select(F.sum("cnt")).scalar())
    first_b = F.floor(F.col("before") * buckets / F.col("N")) + 1
    last_b = F.floor((F.col("before") + F.col("cnt") - 1) * buckets / F.col("N")) + 1
    spread = withn.select("v", "cnt", "before", "N", F.explode(F.sequence(first_b.cast("int"), last_b.cast("int"))).alias("bucket"))
    # positions of bucket b: (ceil((b-1) N / k), ceil(b N / k)]
    b_lo = F.expr(f"((bucket - 1) * N + {buckets} - 1) div {buckets}")
    b_hi = F.expr(f"(bucket * N + {buckets} - 1) div {buckets}")
    overlap = F.least(F.col("before") + F.col("cnt"), b_hi) - F.greatest(F.col("before"), b_lo)
    hist = spread.groupBy("bucket").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum(overlap).alias("n_rows"))
    hist = hist.select(F.lit("bucket").alias("kind"), F.col("bucket").cast("int"), "lo", "hi", F.col("n_rows").cast("bigint"))
    order = [F.desc("cnt"), F.asc("v")]
    top = vc.orderBy(*order).limit(common).withColumn("bucket", F.row_number().over(Window.orderBy(*order)).cast("int"))
    tops = top.select(F.lit("common").alias("kind"), "bucket", F.col("v").alias("lo"), F.col("v").alias("hi"),
                      F.col("cnt").alias("n_rows"))
    return hist.unionByName(tops)


# Resource columns that identify what a lock is on.
LOCK_RESOURCE = ["database", "relation", "page", "tuple", "virtualxid", "transactionid", "classid", "objid", "objsubid"]


def blocking_pairs_of(locks: DataFrame) -> DataFrame:
    """Who waits for whom: a waiting lock row against a granted row of another process on
    the same resource (null-safe equality, which Spark still plans as a hash join)."""
    w = locks.filter(~F.col("granted")).alias("w")
    g = locks.filter(F.col("granted")).alias("g")
    cond = [F.col("w.snap_ts") == F.col("g.snap_ts"), F.col("w.node") == F.col("g.node"),
            F.col("w.locktype") == F.col("g.locktype")]
    cond += [F.col(f"w.{c}").eqNullSafe(F.col(f"g.{c}")) for c in LOCK_RESOURCE]
    cond.append(F.col("w.pid") != F.col("g.pid"))
    pairs = w.join(g, cond).select(
        F.col("w.snap_ts").alias("snap_ts"), F.col("w.node").alias("node"), F.col("w.pid").alias("blocked_pid"),
        F.col("g.pid").alias("blocking_pid"), F.col("w.locktype").alias("locktype"),
        F.col("w.query").alias("blocked_query"), F.col("g.query").alias("blocking_query"))
    return pairs.dropDuplicates(["snap_ts", "node", "blocked_pid", "blocking_pid", "locktype"])


def blocking_pairs(spark: SparkSession, root: str) -> DataFrame:
    """From lock snapshots, each waiting process with the process blocking it and both statements."""
    return blocking_pairs_of(read_table(spark, root, "lock_snapshots"))


def wait_cycles(spark: SparkSession, root: str, max_len: int = 4) -> DataFrame:
    """Deadlock cycles of 2 to 4 processes per snapshot's wait-for graph.

    Bounded self-joins of the edge table within one snapshot; a cycle is
    emitted only from its least pid, so each appears once, in edge order.
    """
    edges = materialised(blocking_pairs(spark, root).select(
        "snap_ts", "node", F.col("blocked_pid").alias("a"), F.col("blocking_pid").alias("b")).distinct())
    snap = ["snap_ts", "node"]
    paths = edges.filter(F.col("b") > F.col("a")).select(*snap, F.array("a", "b").alias("path"))
    found = []
    for length in range(2, max_len + 1):
        nxt = edges.select(*snap, F.col("a").alias("_from"), F.col("b").alias("_to"))
        closing = paths.join(nxt, snap).filter(
            (F.element_at("path", -1) == F.col("_from")) & (F.col("_to") == F.col("path")[0]))
        found.append(closing.select(*snap, F.col("path").alias("cycle")))
        if length == max_len:
            break
        paths = (paths.join(nxt, snap)
                 .filter((F.element_at("path", -1) == F.col("_from"))
                         & (F.col("_to") > F.col("path")[0])
                         & ~F.array_contains("path", F.col("_to")))
                 .select(*snap, F.concat("path", F.array("_to")).alias("path")))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    out = out.filter(F.col("cycle")[0] == F.array_min("cycle"))
    return out.select(*snap, "cycle", F.size("cycle").cast("int").alias("length"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

ACCESS_PROFILE_SQL = """
SELECT table_name, index_name,
  count(*) FILTER (WHERE lower(op) = 'select') AS n_select, count(*) FILTER (WHERE lower(op) = 'insert') AS n_insert,
  count(*) FILTER (WHERE lower(op) = 'update') AS n_update, count(*) FILTER (WHERE lower(op) = 'delete') AS n_delete
FROM statement_log GROUP BY table_name, index_name
"""

HIT_RATIO_SQL = """
SELECT node, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(sum(buffer_requests) AS BIGINT) AS requests,
       CAST(sum(disk_reads) AS BIGINT) AS disk_reads,
       CASE WHEN sum(buffer_requests) = 0 THEN NULL ELSE round(100 * (1 - sum(disk_reads) / sum(buffer_requests)), 2) END AS hit_ratio
FROM statement_log GROUP BY 1, 2
"""

INDEX_USAGE_SQL = """
WITH cat(table_name, index_name) AS (VALUES ('accounts', 'idx_email'), ('accounts', 'idx_status_created'),
  ('accounts', 'idx_name'), ('accounts', 'idx_country'), ('purchases', 'idx_user_date'), ('purchases', 'idx_status'),
  ('purchases', 'idx_order_date'), ('purchase_lines', 'idx_order'), ('purchase_lines', 'idx_product'),
  ('products', 'idx_category'), ('products', 'idx_price'))
SELECT 'unused' AS kind, table_name, index_name, CAST(0 AS BIGINT) AS n FROM cat
WHERE (table_name, index_name) NOT IN (SELECT (table_name, index_name) FROM statement_log WHERE index_name IS NOT NULL)
UNION ALL
SELECT * FROM (SELECT 'scans', table_name, CAST(NULL AS VARCHAR), count(*) AS n FROM statement_log
               WHERE index_name IS NULL GROUP BY table_name ORDER BY n DESC, table_name LIMIT 5)
"""

SLOW_LOG_SQL = """
SELECT stmt_id, ts, node, duration_ms,
  CASE WHEN duration_ms >= 10000 THEN 'warn' WHEN duration_ms >= 5000 THEN 'info' ELSE 'slow' END AS level
FROM statement_log WHERE duration_ms >= 500
"""

WAIT_PROFILE_SQL = """
SELECT wait_event, count(*) AS n_waits, sum(wait_ms) AS total_ms, avg(wait_ms) AS mean_ms
FROM statement_log WHERE wait_event IS NOT NULL GROUP BY wait_event
"""

STATEMENT_DIGEST_SQL = r"""
WITH d AS (SELECT lower(trim(regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(query_text,
      '(?s)/\*.*?\*/', '', 'g'), '''(?:[^'']|'''')*''', '?', 'g'), '(^|[^A-Za-z0-9_])[0-9]+(\.[0-9]+)?', '\1?', 'g'),
      '\(\s*\?(\s*,\s*\?)*\s*\)', '(...)', 'g'), '(?i)(values\s*\(\.\.\.\))(\s*,\s*\(\.\.\.\))+', '\1', 'g'),
    '\s+', ' ', 'g'))) AS digest, duration_ms, rows_examined FROM statement_log),
g AS (SELECT digest, count(*) AS calls, sum(duration_ms) AS total_ms, avg(duration_ms) AS mean_ms, max(duration_ms) AS max_ms,
             CAST(sum(rows_examined) AS BIGINT) AS rows_examined FROM d GROUP BY digest)
SELECT *, CAST(row_number() OVER (ORDER BY total_ms DESC, digest) AS INTEGER) AS rank FROM g ORDER BY total_ms DESC, digest LIMIT 10
"""

THRESHOLD_ALERTS_SQL = """
WITH s AS (SELECT date_trunc('hour', ts) AS hour, duration_ms FROM statement_log),
r AS (SELECT hour, duration_ms, row_number() OVER (PARTITION BY hour ORDER BY duration_ms) AS rn,
             count(*) OVER (PARTITION BY hour) AS n FROM s),
p AS (SELECT hour, 'p99_ms' AS metric, duration_ms AS value FROM r WHERE rn = (99 * n + 99) // 100),
c AS (SELECT hour, count(*) AS n FROM s GROUP BY hour),
d AS (SELECT c.hour, 'rate_drop' AS metric, 1 - c.n / pr.n AS value FROM c JOIN c pr ON pr.hour = c.hour - INTERVAL 1 HOUR),
a AS (SELECT *, CASE WHEN value > 5000 THEN 'critical' WHEN value > 1000 THEN 'warning' END AS level FROM p
      UNION ALL
      SELECT *, CASE WHEN value > 0.5 THEN 'critical' WHEN value > 0.2 THEN 'warning' END FROM d)
SELECT * FROM a WHERE level IS NOT NULL
"""

COLUMN_PROFILE_SQL = """
WITH n AS (SELECT count(*) AS n_rows FROM accounts),
c AS (
  SELECT 'username' AS column_name, count(username) AS nn, count(DISTINCT username) AS nd FROM accounts UNION ALL
  SELECT 'email', count(email), count(DISTINCT email) FROM accounts UNION ALL
  SELECT 'status', count(status), count(DISTINCT status) FROM accounts UNION ALL
  SELECT 'age', count(age), count(DISTINCT age) FROM accounts UNION ALL
  SELECT 'country_code', count(country_code), count(DISTINCT country_code) FROM accounts)
SELECT column_name, n_rows, nn AS n_non_null, nd AS n_distinct, round(nd / n_rows, 4) AS selectivity,
       CASE WHEN round(nd / n_rows, 4) > 0.1 THEN 'good' WHEN round(nd / n_rows, 4) < 0.01 THEN 'poor' ELSE 'fair' END AS grade
FROM c CROSS JOIN n
"""

COLUMN_HISTOGRAM_SQL = """
WITH v AS (SELECT unit_price, row_number() OVER (ORDER BY unit_price) AS p, count(*) OVER () AS n
           FROM purchase_lines WHERE unit_price IS NOT NULL),
h AS (SELECT 'bucket' AS kind, CAST((p - 1) * 10 // n + 1 AS INTEGER) AS bucket, min(unit_price) AS lo, max(unit_price) AS hi,
             count(*) AS n_rows FROM v GROUP BY 2),
c AS (SELECT unit_price, count(*) AS cnt FROM purchase_lines WHERE unit_price IS NOT NULL GROUP BY 1
      ORDER BY cnt DESC, unit_price LIMIT 5)
SELECT * FROM h
UNION ALL
SELECT 'common', CAST(row_number() OVER (ORDER BY cnt DESC, unit_price) AS INTEGER), unit_price, unit_price, cnt FROM c
"""

BLOCKING_PAIRS_SQL = """
SELECT DISTINCT ON (w.snap_ts, w.node, w.pid, g.pid, w.locktype)
  w.snap_ts, w.node, w.pid AS blocked_pid, g.pid AS blocking_pid, w.locktype, w.query AS blocked_query, g.query AS blocking_query
FROM lock_snapshots w JOIN lock_snapshots g
  ON w.snap_ts = g.snap_ts AND w.node = g.node AND w.locktype = g.locktype AND NOT w.granted AND g.granted AND w.pid <> g.pid
 AND w.database IS NOT DISTINCT FROM g.database AND w.relation IS NOT DISTINCT FROM g.relation
 AND w.page IS NOT DISTINCT FROM g.page AND w.tuple IS NOT DISTINCT FROM g.tuple
 AND w.virtualxid IS NOT DISTINCT FROM g.virtualxid AND w.transactionid IS NOT DISTINCT FROM g.transactionid
 AND w.classid IS NOT DISTINCT FROM g.classid AND w.objid IS NOT DISTINCT FROM g.objid
 AND w.objsubid IS NOT DISTINCT FROM g.objsubid
"""

WAIT_CYCLES_SQL = """
WITH e AS (SELECT DISTINCT w.snap_ts, w.node, w.pid AS a, g.pid AS b
  FROM lock_snapshots w JOIN lock_snapshots g
  ON w.snap_ts = g.snap_ts AND w.node = g.node AND w.locktype = g.locktype AND NOT w.granted AND g.granted AND w.pid <> g.pid
 AND w.database IS NOT DISTINCT FROM g.database AND w.relation IS NOT DISTINCT FROM g.relation
 AND w.page IS NOT DISTINCT FROM g.page AND w.tuple IS NOT DISTINCT FROM g.tuple
 AND w.virtualxid IS NOT DISTINCT FROM g.virtualxid AND w.transactionid IS NOT DISTINCT FROM g.transactionid
 AND w.classid IS NOT DISTINCT FROM g.classid AND w.objid IS NOT DISTINCT FROM g.objid
 AND w.objsubid IS NOT DISTINCT FROM g.objsubid)
SELECT e1.snap_ts, e1.node, [e1.a, e1.b] AS cycle, 2 AS length FROM e e1 JOIN e e2
  ON e1.snap_ts = e2.snap_ts AND e1.node = e2.node AND e2.a = e1.b AND e2.b = e1.a WHERE e1.a < e1.b
UNION ALL
SELECT e1.snap_ts, e1.node, [e1.a, e1.b, e2.b], 3 FROM e e1
  JOIN e e2 ON e1.snap_ts = e2.snap_ts AND e1.node = e2.node AND e2.a = e1.b
  JOIN e e3 ON e1.snap_ts = e3.snap_ts AND e1.node = e3.node AND e3.a = e2.b AND e3.b = e1.a
  WHERE e1.a < e1.b AND e1.a < e2.b AND e2.b <> e1.b
UNION ALL
SELECT e1.snap_ts, e1.node, [e1.a, e1.b, e2.b, e3.b], 4 FROM e e1
  JOIN e e2 ON e1.snap_ts = e2.snap_ts AND e1.node = e2.node AND e2.a = e1.b
  JOIN e e3 ON e1.snap_ts = e3.snap_ts AND e1.node = e3.node AND e3.a = e2.b
  JOIN e e4 ON e1.snap_ts = e4.snap_ts AND e1.node = e4.node AND e4.a = e3.b AND e4.b = e1.a
  WHERE e1.a < e1.b AND e1.a < e2.b AND e1.a < e3.b AND e2.b <> e1.b AND e3.b <> e1.b AND e3.b <> e2.b
"""
