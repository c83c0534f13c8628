"""Storage layout jobs: partitioned writes, clustering, snapshots, rollover, retention,
multi-index reads, schema evolution and reindexing.

Each job writes under a fresh folder of the session's storage root and
reports on what it wrote by reading it back (file listing and partition
metadata stay with Spark; nothing is collected but per-partition summaries).
"""

from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.hashing import md5_bucket
from strata.operators.relational import consecutive_ids
from strata.session import new_location
from strata.sources.tables import read_table


def _ts(s: str):
    return F.lit(s).cast("timestamp")


# ----------------------------------------------------------------- range / list / hash partitions

# Monthly range partitions of purchases: name, lower bound (in), upper bound (out).
PURCHASE_MONTHS = [("p2026_01", "2026-01-01", "2026-02-01"), ("p2026_02", "2026-02-01", "2026-03-01"),
                   ("p2026_03", "2026-03-01", "2026-04-01")]
DEFAULT_PARTITION = "p_default"


def range_partition(col: str, bounds: list[tuple[str, str, str]], default: str = DEFAULT_PARTITION):
    """Partition name for ``col``: the range holding it (lower in, upper out), else ``default``."""
    expr = None
    for name, lo, hi in bounds:
        cond = (F.col(col) >= _ts(lo)) & (F.col(col) < _ts(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def read_range(spark: SparkSession, loc: str, col: str, lo: str, hi: str,
               bounds: list[tuple[str, str, str]] = PURCHASE_MONTHS) -> DataFrame:
    """Rows of a range-partitioned table with ``lo <= col < hi``; the filter on the
    partition column lets Spark prune every partition that cannot hold them."""
    wanted = [n for n, plo, phi in bounds if plo < hi and lo < phi]
    outside = lo < bounds[0][1] or hi > bounds[-1][2]
    parts = wanted + ([DEFAULT_PARTITION] if outside else [])
    df = spark.read.parquet(loc).filter(F.col("partition").isin(parts))
    return df.filter((F.col(col) >= _ts(lo)) & (F.col(col) < _ts(hi)))


def purchases_range_partition(spark: SparkSession, root: str) -> DataFrame:
    """Write purchases partitioned by month of order_date, with a default partition."""
    p = read_table(spark, root, "purchases").withColumn("partition", range_partition("order_date", PURCHASE_MONTHS))
    loc = new_location(spark, "purchases_by_month")
    p.write.partitionBy("partition").parquet(loc)
    w = spark.read.schema(p.schema).parquet(loc)
    return w.groupBy("partition").agg(F.count(F.lit(1)).alias("n_rows"), F.min("order_date").alias("min_order_date"),
                                      F.max("order_date").alias("max_order_date"))


# Regional list partitions of accounts by exact country code.
COUNTRY_LISTS = {
    "europe": ["DE", "FR", "GB", "ES", "NL", "PL", "SE", "IT"],
    "americas": ["US", "CA", "BR", "MX"],
    "asia_pacific": ["IN", "JP", "AU", "KR"],
}


def list_partition(col: str, lists: dict[str, list[str]], default: str = "other"):
    expr = None
    for name, values in lists.items():
        cond = F.col(col).isin(values)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def accounts_list_partition(spark: SparkSession, root: str) -> DataFrame:
    """Write accounts partitioned by listed country codes, with a default partition."""
    a = read_table(spark, root, "accounts").withColumn("partition", list_partition("country_code", COUNTRY_LISTS))
    loc = new_location(spark, "accounts_by_region")
    a.write.partitionBy("partition").parquet(loc)
    return spark.read.schema(a.schema).parquet(loc).groupBy("partition").agg(F.count(F.lit(1)).alias("n_rows"))


def commands_hash_partition(spark: SparkSession, root: str, buckets: int = 16) -> DataFrame:
    """Write the command log hash-partitioned by key (MD5 prefix mod 16), a key per bucket."""
    c = read_table(spark, root, "command_log").withColumn("bucket", md5_bucket(F.col("key"), buckets))
    loc = new_location(spark, "commands_by_bucket")
    c.repartition(buckets, "bucket").write.partitionBy("bucket").parquet(loc)
    w = spark.read.schema(c.schema).parquet(loc)
    return w.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("key").alias("n_keys")) \
            .select(F.col("bucket").cast("int"), "n_rows", "n_keys")


# ----------------------------------------------------------------- clustering

def activity_clustered_write(spark: SparkSession, root: str, files: int | None = None) -> DataFrame:
    """Write the activity log sorted by event time, each file covering a narrow time range,
    and report the rows and event-time range of every written file."""
    log = read_table(spark, root, "activity_log")
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    loc = new_location(spark, "activity_clustered")
    log.repartitionByRange(n, "event_ts").sortWithinPartitions("event_ts").write.parquet(loc)
    w = spark.read.schema(log.schema).parquet(loc).select("event_ts", F.col("_metadata.file_name").alias("block"))
    return w.groupBy("block").agg(F.count(F.lit(1)).alias("n_rows"), F.min("event_ts").alias("min_ts"),
                                  F.max("event_ts").alias("max_ts"))


# ----------------------------------------------------------------- snapshots

def _month_partition(col: str):
    return F.coalesce(F.date_format(col, "yyyy-MM"), F.lit("none"))


def partition_fingerprints(df: DataFrame, part: str) -> DataFrame:
    """Per partition: row count and two order-free 64-bit hash sums of its rows (a multiset
    fingerprint, so a repeated row counts each time)."""
    cols = [c for c in df.columns if c != part]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), *cols).cast("decimal(38,0)")
    return df.groupBy(part).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(h1).alias("fp1"), F.sum(h2).alias("fp2"))


def take_snapshot(spark: SparkSession, df: DataFrame, part: str, previous_manifest: DataFrame | None,
                  loc: str) -> DataFrame:
    """Write an incremental snapshot of ``df`` to ``loc``: only partitions whose
    fingerprint differs from ``previous_manifest`` are copied.  Returns the new
    manifest: one row per partition with its fingerprint and the folder holding it."""
    fp = partition_fingerprints(df, part)
    if previous_manifest is None:
        changed = fp.withColumn("copied", F.lit(True))
    else:
        prev = previous_manifest.select(part, F.col("n_rows").alias("_n0"), F.col("fp1").alias("_f1"),
                                        F.col("fp2").alias("_f2"), F.col("location").alias("_loc0"))
        changed = fp.join(prev, part, "left").withColumn(
            "copied", F.col("_n0").isNull() | (F.col("_n0") != F.col("n_rows")) | (F.col("_f1") != F.col("fp1"))
            | (F.col("_f2") != F.col("fp2")))
    # the manifest has one row per partition: a proven size bound
    copy = df.join(F.broadcast(changed.filter("copied").select(part)), part, "left_semi")
    copy.write.partitionBy(part).parquet(f"{loc}/data")
    manifest = changed.select(
        part, "n_rows", "fp1", "fp2", "copied",
        F.when(F.col("copied"), F.concat(F.lit(f"{loc}/data/{part}="), F.col(part)))
         .otherwise(F.col("_loc0") if previous_manifest is not None else F.lit(None)).alias("location"))
    manifest.write.parquet(f"{loc}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{loc}/manifest")


def restore_snapshot(spark: SparkSession, manifest: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Restore a snapshot of rows of ``schema`` under a new table name from its manifest's partition folders."""
    locations = [r["location"] for r in manifest.select("location").collect()]  # one per partition
    rows = spark.read.schema(schema).parquet(*locations) if locations else spark.createDataFrame([], schema)
    rows.createOrReplaceTempView(name)
    return spark.table(name)


def purchases_incremental_snapshot(spark: SparkSession, root: str, previous_before: str = "2026-03-01 00:00:00") -> DataFrame:
    """Incremental snapshot of purchases by order month against a previous snapshot.

    The previous snapshot holds the rows recorded before ``previous_before``;
    the new one copies only months whose rows changed since, and can be
    restored under a new name.
    """
    part = "partition"
    orders = read_table(spark, root, "purchases")
    pur = orders.withColumn(part, _month_partition("order_date"))
    base = new_location(spark, "purchases_snapshots")
    m1 = take_snapshot(spark, pur.filter(F.col("created_at") < _ts(previous_before)), part, None, f"{base}/s1")
    m2 = take_snapshot(spark, pur, part, m1, f"{base}/s2")
    restore_snapshot(spark, m2, orders.schema, "purchases_restored")
    a = m1.select(part, F.col("n_rows").alias("n_rows_before"))
    b = m2.select(part, F.col("n_rows").alias("n_rows_now"), "copied")
    j = a.join(b, part, "full_outer")
    return j.select(part, F.coalesce("n_rows_before", F.lit(0)).cast("bigint").alias("n_rows_before"),
                    F.coalesce("n_rows_now", F.lit(0)).cast("bigint").alias("n_rows_now"),
                    F.coalesce("copied", F.lit(True)).alias("copied"))


# ----------------------------------------------------------------- rollover and retention

def activity_rollover(spark: SparkSession, root: str, max_rows: int = 100000) -> DataFrame:
    """Split the activity log into numbered generations rolling over at each UTC day or
    at ``max_rows`` rows; each generation is its own folder, all but the newest read-only."""
    log = read_table(spark, root, "activity_log").withColumn("_day", F.to_date("event_ts"))
    order = [F.asc("event_ts"), F.asc("log_id"), F.asc("received_at")]
    numbered = consecutive_ids(log, order, "_n")
    day_first = numbered.groupBy("_day").agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    # one row per day: a small calendar frame
    gens_per_day = day_first.withColumn("_g", F.ceil(F.col("_cnt") / max_rows).cast("bigint"))
    gens_per_day = gens_per_day.withColumn("_g0", F.coalesce(F.sum("_g").over(
        Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    g = numbered.join(F.broadcast(gens_per_day.select("_day", "_first", "_g0")), "_day")
    gen_no = F.col("_g0") + F.floor((F.col("_n") - F.col("_first")) / max_rows) + 1
    g = g.withColumn("generation", F.format_string("activity-%06d", gen_no.cast("bigint")))
    loc = new_location(spark, "activity_generations")
    g = g.drop("_day", "_n", "_first", "_g0")
    g.write.partitionBy("generation").parquet(loc)
    written = spark.read.schema(g.schema).parquet(loc)
    summary = written.groupBy("generation").agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
                                                F.count(F.lit(1)).alias("n_rows"))
    newest = summary.select(F.max("generation")).scalar()
    marks = summary.withColumn("_newest", newest).select(
        "generation", F.concat(F.lit(f"{loc}/generation="), F.col("generation")).alias("path"),
        (F.col("generation") != F.col("_newest")).alias("read_only"))
    marks.write.parquet(f"{loc}/_generations")
    return summary


# Retention tiers by partition age in days: name and exclusive upper age; older is deleted.
RETENTION_TIERS = [("hot", 2), ("warm", 7), ("cold", 90)]


def activity_retention_tiers(spark: SparkSession, root: str, now: str = "2026-04-01 00:00:00") -> DataFrame:
    """Daily activity partitions placed in hot, warm or cold tiers by age; older than 90 days dropped.

    Ages are decided per partition (one row per date), and only whole kept
    partitions are written, under their tier.
    """
    log = read_table(spark, root, "activity_log").withColumn("event_date", F.to_date("event_ts"))
    dates = log.select("event_date").distinct()
    age_days = (F.unix_micros(_ts(now)) - F.unix_micros(F.col("event_date").cast("timestamp"))) / F.lit(86400e6)
    tier = None
    for name, limit in RETENTION_TIERS:
        tier = F.when(age_days < limit, F.lit(name)) if tier is None else tier.when(age_days < limit, F.lit(name))
    tiers = dates.select("event_date", tier.alias("tier")).filter(F.col("tier").isNotNull())
    loc = new_location(spark, "activity_tiers")
    kept = log.join(tiers, "event_date")
    kept.write.partitionBy("tier", "event_date").parquet(loc)
    return spark.read.schema(kept.schema).parquet(loc).groupBy("event_date", "tier").agg(F.count(F.lit(1)).alias("n_rows"))


# ----------------------------------------------------------------- several indices read as one

def iso_week_index(ts: str) -> F.Column:
    """Index name of the ISO week of ``ts``: 'activity-<ISO year>-w<week>'."""
    return F.format_string("activity-%d-w%02d", F.expr(f"extract(YEAROFWEEK FROM {ts})"), F.weekofyear(ts))


def multi_index_scan(spark: SparkSession, root: str, pattern: str = "activity-*") -> DataFrame:
    """Read weekly activity indices as one table through a name pattern, tagging each row
    with the index it came from."""
    log = read_table(spark, root, "activity_log").withColumn("index", iso_week_index("event_ts"))
    loc = new_location(spark, "activity_weekly")
    log.write.partitionBy("index").parquet(loc)
    scanned = spark.read.schema(log.schema).parquet(loc).filter(F.col("index").rlike(fnmatch.translate(pattern)))  # prunes partitions
    origin = F.regexp_extract(F.col("_metadata.file_path"), r"index=([^/]+)/", 1)
    return scanned.select(origin.alias("index_name")).groupBy("index_name").agg(F.count(F.lit(1)).alias("n_rows"))


# ----------------------------------------------------------------- schema evolution and reindex

def schema_evolve_backfill(spark: SparkSession, root: str, cutoff: str = "2026-02-01 00:00:00",
                           default_country: str = "ZZ") -> DataFrame:
    """Read purchases written under two schemas as one table, backfilling the added text column.

    Rows before the cutoff are written without shipping_country and
    created_at (schema version 1); the others with every column (version 2).
    The merged read gives version-1 rows the default country and a null
    created_at; version-2 rows keep their values, nulls included.
    """
    p = read_table(spark, root, "purchases")
    old = F.col("order_date").isNull() | (F.col("order_date") < _ts(cutoff))
    loc = new_location(spark, "purchases_evolving")
    p.filter(old).drop("shipping_country", "created_at").write.parquet(f"{loc}/schema_version=1")
    p.filter(~old).write.parquet(f"{loc}/schema_version=2")
    merged = spark.read.option("mergeSchema", "true").parquet(loc)
    country = F.when(F.col("schema_version") == 1, F.lit(default_country)).otherwise(F.col("shipping_country"))
    return merged.select("order_id", "user_id", "order_date", "total_amount", "status",
                         country.alias("shipping_country"), "created_at")


def catalog_reindex(spark: SparkSession, root: str, name: str = "catalog") -> DataFrame:
    """Rewrite the catalogue with corrected types into a new version, then repoint ``name``.

    ``name`` is a table of the session's catalogue, so every session of that catalogue
    sees the switch, which only happens once the new version is complete. The files of
    the previous version stay.
    """
    p = read_table(spark, root, "products")
    v = F.try_parse_json("attributes")
    obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def field(path: str, typ: str):
        return F.when(obj, F.try_variant_get(v, path, typ))

    in_stock = F.when(obj & (F.schema_of_variant(F.try_variant_get(v, "$.in_stock", "variant")) == "BOOLEAN"),
                      F.try_variant_get(v, "$.in_stock", "boolean"))
    w = F.try_variant_get(v, "$.weight_g", "variant")
    w_type = F.schema_of_variant(w)
    weight = (F.when(~obj, None)
              .when(w_type == "STRING", F.regexp_extract(F.try_variant_get(w, "$", "string"), r"^([0-9]+)", 1).try_cast("int"))
              .when(w_type.startswith("DECIMAL") | w_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"),
                    F.try_variant_get(w, "$", "double").try_cast("int")))
    tags = F.coalesce(F.array_sort(F.array_distinct(F.transform(F.filter("tags", lambda t: t.isNotNull()),
                                                                 lambda t: F.lower(t)))),
                      F.array().cast("array<string>"))
    out = p.select("product_id", "product_name", F.lower(F.trim("category")).alias("category"), "price",
                   "stock_quantity", tags.alias("tags"), field("$.colors", "array<string>").alias("colors"),
                   in_stock.alias("in_stock"), weight.alias("weight_g"),
                   field("$.dims.w", "int").alias("dim_w"), field("$.dims.h", "int").alias("dim_h"))
    loc = new_location(spark, "catalog")
    out.write.parquet(loc)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{loc}'")
    else:
        spark.catalog.createTable(name, loc, "parquet", out.schema)
    return spark.table(name)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

PURCHASES_RANGE_PARTITION_SQL = """
SELECT partition, count(*) AS n_rows, min(order_date) AS min_order_date, max(order_date) AS max_order_date FROM (
  SELECT *, CASE
    WHEN order_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND order_date < TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN 'p2026_01'
    WHEN order_date >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND order_date < TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 'p2026_02'
    WHEN order_date >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND order_date < TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'p2026_03'
    ELSE 'p_default' END AS partition FROM purchases)
GROUP BY partition
"""

ACCOUNTS_LIST_PARTITION_SQL = """
SELECT partition, count(*) AS n_rows FROM (
  SELECT CASE WHEN country_code IN ('DE', 'FR', 'GB', 'ES', 'NL', 'PL', 'SE', 'IT') THEN 'europe'
              WHEN country_code IN ('US', 'CA', 'BR', 'MX') THEN 'americas'
              WHEN country_code IN ('IN', 'JP', 'AU', 'KR') THEN 'asia_pacific' ELSE 'other' END AS partition
  FROM accounts)
GROUP BY partition
"""

COMMANDS_HASH_PARTITION_SQL = """
SELECT CAST(('0x' || substr(md5(key), 1, 8))::BIGINT % 16 AS INTEGER) AS bucket, count(*) AS n_rows,
       count(DISTINCT key) AS n_keys
FROM command_log GROUP BY 1
"""

ACTIVITY_ROLLOVER_SQL = """
WITH n AS (SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS d,
                  row_number() OVER (PARTITION BY CAST(timezone('UTC', event_ts) AS DATE) ORDER BY event_ts, log_id, received_at) AS rn
           FROM activity_log),
g AS (SELECT *, (rn - 1) // 100000 AS k FROM n),
gens AS (SELECT d, k, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS n_rows FROM g GROUP BY d, k)
SELECT printf('activity-%06d', row_number() OVER (ORDER BY d, k)) AS generation, first_ts, last_ts, n_rows FROM gens
"""

ACTIVITY_RETENTION_TIERS_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, count(*) AS n_rows FROM activity_log GROUP BY 1),
a AS (SELECT *, date_diff('day', event_date, DATE '2026-04-01') AS age FROM d)
SELECT event_date, CASE WHEN age < 2 THEN 'hot' WHEN age < 7 THEN 'warm' ELSE 'cold' END AS tier, n_rows
FROM a WHERE age < 90
"""

MULTI_INDEX_SCAN_SQL = """
SELECT printf('activity-%d-w%02d', isoyear(timezone('UTC', event_ts)), week(timezone('UTC', event_ts))) AS index_name,
       count(*) AS n_rows
FROM activity_log GROUP BY 1
"""

SCHEMA_EVOLVE_BACKFILL_SQL = """
SELECT order_id, user_id, order_date, total_amount, status,
  CASE WHEN order_date IS NULL OR order_date < TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN 'ZZ' ELSE shipping_country END AS shipping_country,
  CASE WHEN order_date IS NULL OR order_date < TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN NULL ELSE created_at END AS created_at
FROM purchases
"""

PURCHASES_INCREMENTAL_SNAPSHOT_SQL = """
WITH p AS (SELECT * EXCLUDE (order_date), order_date, coalesce(strftime(timezone('UTC', order_date), '%Y-%m'), 'none') AS partition FROM purchases),
b AS (SELECT * FROM p WHERE created_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
parts AS (SELECT DISTINCT partition FROM p),
diff AS (SELECT partition FROM (SELECT * FROM p EXCEPT ALL SELECT * FROM b)
         UNION SELECT partition FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM p))
SELECT parts.partition, (SELECT count(*) FROM b WHERE b.partition = parts.partition) AS n_rows_before,
       (SELECT count(*) FROM p WHERE p.partition = parts.partition) AS n_rows_now,
       parts.partition IN (SELECT partition FROM diff) AS copied
FROM parts
"""
