"""Shop analytics: orders, order lines, the product catalogue and the activity log.

Conventions shared by the jobs:

* ``purchases`` may hold identical repeated rows of an order; rows equal in
  ``order_id`` are copies, so one row per ``order_id`` is kept where orders
  are counted or summed.
* Days and weeks are UTC (weeks start on Monday).
* The catalogue (``products``) is of fixed size while lines and orders grow;
  joins to it are left to Spark's size-checked broadcast, with a shuffle join
  (and adaptive skew splitting for popular products) beyond the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.relational import (consecutive_ids, fill_calendar, global_rank, latest_per_key,
                                         top_n_per_group)
from strata.sources.tables import read_table


def _orders(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """One row per order_id (repeated rows of an order are identical copies)."""
    df = read_table(spark, root, "purchases")
    if cols:
        df = df.select(*dict.fromkeys(["order_id", *cols]))
    return df.dropDuplicates(["order_id"])


def _norm_type(c: str = "activity_type"):
    return F.lower(F.trim(F.col(c)))


def activity_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Per activity type, March 2026 events and their share of all rows in the log."""
    log = read_table(spark, root, "activity_log", ["activity_type", "event_ts"])
    total = log.select(F.count(F.lit(1))).scalar()
    march = log.filter((F.col("event_ts") >= F.lit("2026-03-01 00:00:00").cast("timestamp"))
                       & (F.col("event_ts") < F.lit("2026-04-01 00:00:00").cast("timestamp")))
    counts = march.groupBy(_norm_type().alias("activity_type")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "activity_type", "n_rows", F.round(F.lit(100.0) * F.col("n_rows") / total, 2).alias("pct"))


def _line_categories(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "purchase_lines", ["item_id", "product_id", "quantity", "unit_price"])
    prods = read_table(spark, root, "products", ["product_id", "category"]).filter(F.col("category").isNotNull())
    return lines.join(prods, "product_id")


def _top_categories(lines_cat: DataFrame, n: int = 10) -> DataFrame:
    counts = lines_cat.groupBy("category").agg(F.count(F.lit(1)).alias("doc_count"))
    order = [F.desc("doc_count"), F.asc("category")]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_categories_terms(spark: SparkSession, root: str) -> DataFrame:
    """terms aggregation: the ten categories with the most order lines."""
    return _top_categories(_line_categories(spark, root))


def category_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """For the ten busiest categories: revenue, mean unit price and the top three products by revenue."""
    lc = _line_categories(spark, root).withColumn(
        "rev", F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"))
    top = _top_categories(lc).select("category")
    cat = lc.groupBy("category").agg(
        F.sum("rev").cast("decimal(30,2)").alias("category_revenue"),
        F.avg(F.col("unit_price").cast("double")).alias("category_avg_price"))
    prod = lc.join(F.broadcast(top), "category").groupBy("category", "product_id").agg(  # ten rows
        F.sum("rev").cast("decimal(30,2)").alias("product_revenue"))
    ranked = top_n_per_group(prod, ["category"], [F.desc("product_revenue"), F.asc("product_id")], 3, "product_rank")
    return ranked.join(cat, "category").select(
        "category", "category_revenue", "category_avg_price", "product_id", "product_revenue", "product_rank")


def _weekly(spark: SparkSession, root: str) -> DataFrame:
    o = _orders(spark, root, ["order_date", "total_amount"]).filter(F.col("order_date").isNotNull())
    return o.withColumn("week_start", F.to_date(F.date_trunc("week", "order_date")))


def weekly_order_histogram(spark: SparkSession, root: str) -> DataFrame:
    """date_histogram by week: orders and revenue per week, empty weeks kept as zeros."""
    w = _weekly(spark, root).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("doc_count"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))
    return fill_calendar(w, "week_start", 7, {"doc_count": F.lit(0).cast("bigint"),
                                                "revenue": F.lit(0).cast("decimal(20,2)")})


# Fixed total-amount ranges: key, lower bound (in), upper bound (out).
AMOUNT_RANGES = [("lt_50", None, 50), ("50_200", 50, 200), ("200_1000", 200, 1000), ("ge_1000", 1000, None)]


def order_amount_ranges(spark: SparkSession, root: str) -> DataFrame:
    """range aggregation over order totals; every range is reported, empty ones with 0."""
    o = _orders(spark, root, ["total_amount"])
    key = None
    for name, lo, hi in AMOUNT_RANGES:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("total_amount") >= lo)
        if hi is not None:
            cond = cond & (F.col("total_amount") < hi)
        key = F.when(cond, F.lit(name)) if key is None else key.when(cond, F.lit(name))
    counts = o.groupBy(key.alias("range_key")).agg(F.count(F.lit(1)).alias("doc_count"))
    names = spark.createDataFrame([(n,) for n, _, _ in AMOUNT_RANGES], "range_key string")
    return names.join(counts, "range_key", "left").select(
        "range_key", F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count"))


def weekly_distinct_buyers_approx(spark: SparkSession, root: str, lg_k: int = 12) -> DataFrame:
    """cardinality per week from mergeable HLL sketches (lgK 12: about 1.6% standard error)."""
    return weekly_buyer_sketches(spark, root, lg_k).select("week_start", F.hll_sketch_estimate("sketch").cast("bigint").alias("buyers"))


def weekly_buyer_sketches(spark: SparkSession, root: str, lg_k: int = 12) -> DataFrame:
    """The weekly sketches themselves, to merge into any longer period with ``hll_union_agg``."""
    orders = read_table(spark, root, "purchases", ["user_id", "order_date"]).filter(
        F.col("order_date").isNotNull() & F.col("user_id").isNotNull())
    return orders.groupBy(F.to_date(F.date_trunc("week", "order_date")).alias("week_start")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch"))


def top_line_hits(spark: SparkSession, root: str) -> DataFrame:
    """top_hits: for the three most ordered products, their two highest-priced lines."""
    lines = read_table(spark, root, "purchase_lines", ["item_id", "product_id", "unit_price"])
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("product_id")]
    top = counts.orderBy(*order).limit(3).withColumn(
        "product_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    hits = lines.join(F.broadcast(top.select("product_id", "product_rank")), "product_id")  # three rows
    ranked = top_n_per_group(hits, ["product_id"], [F.desc("unit_price"), F.asc("item_id")], 2, "hit_rank")
    return ranked.select("product_id", "product_rank", "item_id", "unit_price", "hit_rank")


def composite_country_status_pages(spark: SparkSession, root: str, page_size: int = 100) -> DataFrame:
    """composite aggregation: every (country, status) bucket in key order, paged 100 at a time."""
    o = _orders(spark, root, ["shipping_country", "status"]).filter(
        F.col("shipping_country").isNotNull() & F.col("status").isNotNull())
    buckets = o.groupBy("shipping_country", "status").agg(F.count(F.lit(1)).alias("doc_count"))
    numbered = consecutive_ids(buckets, [F.asc("shipping_country"), F.asc("status")], "_n")
    return numbered.select("shipping_country", "status", "doc_count",
                           (F.floor((F.col("_n") - 1) / page_size) + 1).cast("int").alias("page"))


def daily_active_users_change(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct active users and the change from the previous day (empty days count 0)."""
    log = read_table(spark, root, "activity_log", ["user_id", "event_ts"])
    daily = log.groupBy(F.to_date("event_ts").alias("day")).agg(F.count_distinct("user_id").alias("active_users"))
    filled = fill_calendar(daily, "day", 1, {"active_users": F.lit(0).cast("bigint")})
    # one row per calendar day: a small frame, so a single ordered window is fine
    return filled.withColumn("change", F.col("active_users") - F.lag("active_users").over(Window.orderBy("day")))


def _daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    o = _orders(spark, root, ["order_date", "total_amount"]).filter(F.col("order_date").isNotNull())
    return o.groupBy(F.to_date("order_date").alias("day")).agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))


def daily_revenue_moving_avg(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue (empty days 0) and the mean of the five previous days."""
    filled = fill_calendar(_daily_revenue(spark, root), "day", 1, {"revenue": F.lit(0).cast("decimal(20,2)")})
    w = Window.orderBy("day").rowsBetween(-5, -1)  # one row per day
    return filled.withColumn("moving_avg", F.avg(F.col("revenue").cast("double")).over(w))


def top_revenue_days(spark: SparkSession, root: str, skip: int = 0, size: int = 10) -> DataFrame:
    """bucket_sort: the ten days with the highest revenue."""
    order = [F.desc("revenue"), F.asc("day")]
    top = _daily_revenue(spark, root).orderBy(*order).offset(skip).limit(size)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def tag_ordinals(spark: SparkSession, root: str) -> DataFrame:
    """Dense ordinals for every distinct product tag, from 0 in binary value order."""
    tags = read_table(spark, root, "products", ["tags"]).select(F.explode("tags").alias("tag")) \
        .filter(F.col("tag").isNotNull()).distinct()
    return consecutive_ids(tags, [F.asc("tag")], "ordinal", start=0).select("tag", F.col("ordinal").cast("int"))


def orders_above_average(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose total exceeds the mean total over all distinct orders (a scalar subquery)."""
    o = _orders(spark, root, ["total_amount"])
    avg = o.select(F.avg("total_amount")).scalar()
    return o.filter(F.col("total_amount") > avg).select("order_id", "total_amount")


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders that no order line references (anti-join)."""
    o = _orders(spark, root, ["user_id"])
    lines = read_table(spark, root, "purchase_lines", ["order_id"])
    return o.join(lines, "order_id", "left_anti").select("order_id", "user_id")


def latest_order_per_user(spark: SparkSession, root: str) -> DataFrame:
    """DISTINCT ON (user_id): each user's newest order, null dates lowest, ties to the greater id."""
    o = _orders(spark, root, ["user_id", "order_date", "total_amount", "status"])
    return latest_per_key(o, ["user_id"], ["order_date", "order_id"]).select(
        "user_id", "order_id", "order_date", "total_amount", "status")


def _user_events(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    """One row per log_id with a user: copies of an event should agree, and where
    they do not the earliest copy (by event_ts, user_id, then the other columns)
    is kept, so results never depend on which copy a task sees first."""
    rest = [c for c in cols if c != "event_ts"]
    log = read_table(spark, root, "activity_log", ["log_id", "user_id", "event_ts", *rest])
    log = log.filter(F.col("user_id").isNotNull())
    first = log.groupBy("log_id").agg(F.min(F.struct("event_ts", "user_id", *rest)).alias("_r"))
    return first.select("log_id", "_r.*")


def user_event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """LAG per user: the previous event and the seconds since it."""
    ev = _user_events(spark, root, ["event_ts"])
    w = Window.partitionBy("user_id").orderBy("event_ts", "log_id")
    prev_ts = F.lag("event_ts").over(w)
    return ev.select("log_id", "user_id", F.lag("log_id").over(w).alias("prev_log_id"),
                     ((F.unix_micros("event_ts") - F.unix_micros(prev_ts)) / F.lit(1e6)).alias("gap_seconds"))


def user_order_moving_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean total of each user's order and the two orders before it."""
    o = _orders(spark, root, ["user_id", "order_date", "total_amount"]).filter(F.col("order_date").isNotNull())
    w = Window.partitionBy("user_id").orderBy("order_date", "order_id").rowsBetween(-2, 0)
    return o.select("order_id", "user_id", "order_date",
                    F.avg(F.col("total_amount").cast("double")).over(w).alias("moving_avg"))


def user_timeline(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Each user's 20 most recent events, newest first."""
    ev = _user_events(spark, root, ["event_ts", "activity_type"]).withColumn("activity_type", _norm_type())
    ranked = top_n_per_group(ev, ["user_id"], [F.desc("event_ts"), F.desc("log_id")], n)
    return ranked.select("user_id", "log_id", "event_ts", "activity_type", "position")


def order_line_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per order with lines: the line count, the product ids as a sorted array, and the
    product names joined with ', ' in line (item_id) order, missing names skipped."""
    lines = read_table(spark, root, "purchase_lines", ["item_id", "order_id", "product_id"])
    names = read_table(spark, root, "products", ["product_id", "product_name"])
    j = lines.join(names, "product_id", "left")
    g = j.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sort_array(F.collect_list("product_id")).alias("product_ids"),
        F.sort_array(F.collect_list(F.when(F.col("product_name").isNotNull(),
                                           F.struct("item_id", "product_name")))).alias("_named"))
    return g.select("order_id", "n_lines", "product_ids",
                    F.when(F.size("_named") > 0,
                           F.array_join(F.transform("_named", lambda x: x["product_name"]), ", ")).alias("product_names"))


def orders_with_large_lines(spark: SparkSession, root: str, min_quantity: int = 5) -> DataFrame:
    """Every order with a flag telling whether it has a line of at least ``min_quantity``
    units (a parent filtered by its children, and the negation)."""
    o = _orders(spark, root, ["user_id"])
    big = (read_table(spark, root, "purchase_lines", ["order_id", "quantity"])
           .filter(F.col("quantity") >= min_quantity).groupBy("order_id").agg(F.lit(True).alias("has_large_line")))
    return o.join(big, "order_id", "left").select(
        "order_id", "user_id", F.coalesce("has_large_line", F.lit(False)).alias("has_large_line"))


def latest_orders_embedded(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Every account with its order count, total spend (0 when none) and its ``n`` newest
    orders embedded as an array, newest first (order_date descending, nulls last, then order_id).

    The newest ``n`` per user come from a ``row_number`` limit that Spark applies
    partially before the shuffle, so a user with very many orders sends only
    ``n`` rows per partition to the embedding step.
    """
    acc = read_table(spark, root, "accounts", ["user_id"]).dropDuplicates(["user_id"])
    o = _orders(spark, root, ["user_id", "order_date", "total_amount"]).filter(F.col("user_id").isNotNull())
    totals = o.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_orders"),
                                      F.sum("total_amount").cast("decimal(20,2)").alias("total_spend"))
    order = [F.col("order_date").desc_nulls_last(), F.col("order_id").desc()]
    newest = top_n_per_group(o, ["user_id"], order, n, "_pos")
    embedded = newest.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(
        "_pos", "order_id", "order_date", "total_amount"))).alias("_l"))
    latest = F.transform("_l", lambda x: F.struct(x["order_id"].alias("order_id"), x["order_date"].alias("order_date"),
                                                  x["total_amount"].alias("total_amount")))
    return (acc.join(totals, "user_id", "left").join(embedded, "user_id", "left")
            .select("user_id", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
                    F.coalesce("total_spend", F.lit(0).cast("decimal(20,2)")).alias("total_spend"),
                    F.coalesce(latest, F.array().cast(
                        "array<struct<order_id:bigint,order_date:timestamp,total_amount:decimal(10,2)>>"))
                    .alias("latest_orders")))


def status_spend_having(spark: SparkSession, root: str) -> DataFrame:
    """GROUP BY raw status HAVING spend > 100, over accounts left-joined to their orders."""
    acc = read_table(spark, root, "accounts", ["user_id", "status"])
    o = _orders(spark, root, ["user_id", "total_amount"])
    j = acc.join(o, "user_id", "left")
    g = j.groupBy("status").agg(F.count("order_id").alias("total_orders"),
                                F.sum("total_amount").cast("decimal(20,2)").alias("total_spend"))
    return g.filter(F.col("total_spend") > 100)


def user_spend_rank(spark: SparkSession, root: str) -> DataFrame:
    """RANK() of users by total spend, highest first; ties share a rank."""
    acc = read_table(spark, root, "accounts", ["user_id", "username"])
    o = _orders(spark, root, ["user_id", "total_amount"])
    spend = o.groupBy("user_id").agg(F.sum("total_amount").cast("decimal(20,2)").alias("spend"))
    per_user = acc.join(spend, "user_id")
    ranked = global_rank(per_user, "spend", descending=True, name="spend_rank", tiebreak=[F.asc("user_id")])
    return ranked.select("user_id", "username", "spend", F.col("spend_rank").cast("int"))


def _line_struct():
    return F.struct("item_id", "product_id", "quantity", "unit_price")


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Denormalise orders: each order with its lines embedded, their count and total."""
    o = _orders(spark, root, ["user_id", "order_date"])
    lines = read_table(spark, root, "purchase_lines", ["item_id", "order_id", "product_id", "quantity", "unit_price"])
    per = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(_line_struct())).alias("lines"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(20,2)").alias("line_total"))
    empty = F.array().cast("array<struct<item_id:bigint,product_id:bigint,quantity:int,unit_price:decimal(10,2)>>")
    return o.join(per, "order_id", "left").select(
        "order_id", "user_id", "order_date", F.coalesce("lines", empty).alias("lines"),
        F.coalesce("n_lines", F.lit(0)).cast("int").alias("n_lines"),
        F.coalesce("line_total", F.lit(0).cast("decimal(20,2)")).alias("line_total"))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    acc = read_table(spark, root, "accounts", ["user_id", "username", "email"])
    o = _orders(spark, root, ["user_id", "order_date", "total_amount"])
    per = o.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_orders"),
                                   F.sum("total_amount").cast("decimal(20,2)").alias("total_spent"),
                                   F.max("order_date").alias("last_order_date"))
    return acc.join(per, "user_id", "left").select(
        "user_id", "username", "email", F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_spent", F.lit(0).cast("decimal(20,2)")).alias("total_spent"), "last_order_date")


def order_summary_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Per account: distinct orders, spend (0 if none) and last order date, published as
    the view ``user_order_summary``."""
    summary = order_summary(spark, root)
    summary.createOrReplaceTempView("user_order_summary")
    return spark.table("user_order_summary")


def user_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """The per-user order procedure for all users at once: orders newest first with line counts."""
    o = _orders(spark, root, ["user_id", "order_date", "total_amount", "status"])
    counts = read_table(spark, root, "purchase_lines", ["order_id"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"))
    j = o.join(counts, "order_id", "left").withColumn("item_count", F.coalesce("item_count", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("user_id").orderBy(F.desc_nulls_last("order_date"), F.desc("order_id"))
    return j.select("user_id", "order_id", "order_date", "total_amount", "status", "item_count",
                    F.row_number().over(w).cast("int").alias("position"))


def order_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive surrogate numbers from 1 for all orders, in recording order."""
    o = _orders(spark, root, ["created_at"])
    return consecutive_ids(o, [F.asc("created_at"), F.asc("order_id")], "seq_no").select("order_id", "seq_no")


def products_with_all_tags(spark: SparkSession, root: str, wanted: tuple[str, ...] = ("eco", "gift")) -> DataFrame:
    """``tags @> ARRAY[...]``: products whose tag list holds every wanted tag."""
    p = read_table(spark, root, "products", ["product_id", "tags"]).filter(F.col("tags").isNotNull())
    want = F.array(*[F.lit(t) for t in wanted])
    return p.filter(F.size(F.array_except(want, F.col("tags"))) == 0).select("product_id")


def _review_user(r):
    return F.coalesce(r["user"].startswith("ana"), F.lit(False))


def _review_low(r):
    return F.coalesce(r["rating"] <= 2, F.lit(False))


def review_nested_match(spark: SparkSession, root: str) -> DataFrame:
    """nested query: one review must satisfy both clauses (reviewer 'ana...' and rating <= 2)."""
    p = read_table(spark, root, "products", ["product_id", "reviews"])
    hits = F.size(F.filter(F.coalesce("reviews", F.array()), lambda r: _review_user(r) & _review_low(r)))
    return p.select("product_id", hits.cast("int").alias("n_hits")).filter(F.col("n_hits") > 0)


def review_object_match(spark: SparkSession, root: str) -> DataFrame:
    """The same query on flattened reviews: the clauses may be met by different reviews."""
    p = read_table(spark, root, "products", ["product_id", "reviews"]).filter(F.col("reviews").isNotNull())
    some_user = F.exists("reviews", _review_user)
    some_low = F.exists("reviews", _review_low)
    both = F.exists("reviews", lambda r: _review_user(r) & _review_low(r))
    return p.filter(some_user & some_low).select("product_id", (~both).alias("cross"))


def product_attribute_match(spark: SparkSession, root: str) -> DataFrame:
    """JSON key test (``?``) and containment (``@>``) of {in_stock: true, colors: [teal]}."""
    p = read_table(spark, root, "products", ["product_id", "attributes"])
    v = F.try_parse_json("attributes")
    obj = p.select("product_id", v.alias("v")).filter(F.schema_of_variant("v").startswith("OBJECT"))
    in_stock = F.try_variant_get("v", "$.in_stock", "variant")
    in_stock_true = F.coalesce((F.schema_of_variant(in_stock) == "BOOLEAN")
                               & F.try_variant_get("v", "$.in_stock", "boolean"), F.lit(False))
    colors = F.try_variant_get("v", "$.colors", "array<variant>")
    has_teal = F.coalesce(F.exists(colors, lambda x: (F.schema_of_variant(x) == "STRING")
                                   & (F.try_variant_get(x, "$", "string") == "teal")), F.lit(False))
    has_dims = F.array_contains(F.json_object_keys(F.to_json("v")), "dims")
    return obj.select("product_id", has_dims.alias("has_dims"), (in_stock_true & has_teal).alias("matches"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.
# ---------------------------------------------------------------------------

_ORDERS_SQL = "orders_ AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS rn_ FROM purchases) WHERE rn_ = 1)"
_LINE_CAT_SQL = "lc AS (SELECT l.*, p.category FROM purchase_lines l JOIN products p USING (product_id) WHERE p.category IS NOT NULL)"

ACTIVITY_TYPE_SHARE_SQL = """
SELECT lower(trim(activity_type)) AS activity_type, count(*) AS n_rows,
       round(100.0 * count(*) / (SELECT count(*) FROM activity_log), 2) AS pct
FROM activity_log
WHERE event_ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1
"""

TOP_CATEGORIES_TERMS_SQL = f"""
WITH {_LINE_CAT_SQL}
SELECT category, count(*) AS doc_count, CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank
FROM lc GROUP BY category ORDER BY doc_count DESC, category LIMIT 10
"""

CATEGORY_PRODUCT_REVENUE_SQL = f"""
WITH {_LINE_CAT_SQL},
top AS (SELECT category FROM lc GROUP BY category ORDER BY count(*) DESC, category LIMIT 10),
cat AS (SELECT category, CAST(sum(quantity * unit_price) AS DECIMAL(30,2)) AS category_revenue,
               avg(CAST(unit_price AS DOUBLE)) AS category_avg_price FROM lc GROUP BY category),
prod AS (SELECT category, product_id, CAST(sum(quantity * unit_price) AS DECIMAL(30,2)) AS product_revenue
         FROM lc WHERE category IN (SELECT category FROM top) GROUP BY category, product_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY product_revenue DESC, product_id) AS INTEGER) AS product_rank FROM prod)
SELECT r.category, c.category_revenue, c.category_avg_price, r.product_id, r.product_revenue, r.product_rank
FROM ranked r JOIN cat c USING (category) WHERE product_rank <= 3
"""

WEEKLY_ORDER_HISTOGRAM_SQL = f"""
WITH {_ORDERS_SQL},
w AS (SELECT CAST(date_trunc('week', timezone('UTC', order_date)) AS DATE) AS week_start, count(*) AS doc_count,
             CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue FROM orders_ WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM w)
SELECT cal.week_start, coalesce(doc_count, 0) AS doc_count, coalesce(revenue, 0)::DECIMAL(20,2) AS revenue
FROM cal LEFT JOIN w USING (week_start)
"""

ORDER_AMOUNT_RANGES_SQL = f"""
WITH {_ORDERS_SQL},
k AS (SELECT CASE WHEN total_amount < 50 THEN 'lt_50' WHEN total_amount < 200 THEN '50_200'
                  WHEN total_amount < 1000 THEN '200_1000' ELSE 'ge_1000' END AS range_key FROM orders_),
names AS (SELECT unnest(['lt_50', '50_200', '200_1000', 'ge_1000']) AS range_key)
SELECT names.range_key, CAST(count(k.range_key) AS BIGINT) AS doc_count FROM names LEFT JOIN k USING (range_key) GROUP BY 1
"""

TOP_LINE_HITS_SQL = """
WITH top AS (SELECT product_id, CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS product_rank
             FROM purchase_lines GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 3),
h AS (SELECT l.product_id, t.product_rank, l.item_id, l.unit_price,
             CAST(row_number() OVER (PARTITION BY l.product_id ORDER BY l.unit_price DESC, l.item_id) AS INTEGER) AS hit_rank
      FROM purchase_lines l JOIN top t USING (product_id))
SELECT * FROM h WHERE hit_rank <= 2
"""

COMPOSITE_COUNTRY_STATUS_PAGES_SQL = f"""
WITH {_ORDERS_SQL},
b AS (SELECT shipping_country, status, count(*) AS doc_count FROM orders_
      WHERE shipping_country IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2)
SELECT shipping_country, status, doc_count,
       CAST((row_number() OVER (ORDER BY shipping_country, status) - 1) // 100 + 1 AS INTEGER) AS page FROM b
"""

DAILY_ACTIVE_USERS_CHANGE_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, count(DISTINCT user_id) AS active_users FROM activity_log GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT cal.day, coalesce(active_users, 0) AS active_users FROM cal LEFT JOIN d USING (day))
SELECT day, active_users, active_users - lag(active_users) OVER (ORDER BY day) AS change FROM f
"""

_DAILY_REVENUE_SQL = f"""{_ORDERS_SQL},
d AS (SELECT CAST(timezone('UTC', order_date) AS DATE) AS day, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
      FROM orders_ WHERE order_date IS NOT NULL GROUP BY 1)"""

DAILY_REVENUE_MOVING_AVG_SQL = f"""
WITH {_DAILY_REVENUE_SQL},
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT cal.day, coalesce(revenue, 0)::DECIMAL(20,2) AS revenue FROM cal LEFT JOIN d USING (day))
SELECT day, revenue, avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS moving_avg FROM f
"""

TOP_REVENUE_DAYS_SQL = f"""
WITH {_DAILY_REVENUE_SQL}
SELECT day, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, day) AS INTEGER) AS position
FROM d ORDER BY revenue DESC, day LIMIT 10
"""

TAG_ORDINALS_SQL = """
WITH t AS (SELECT DISTINCT unnest(tags) AS tag FROM products)
SELECT tag, CAST(row_number() OVER (ORDER BY tag) - 1 AS INTEGER) AS ordinal FROM t WHERE tag IS NOT NULL
"""

ORDERS_ABOVE_AVERAGE_SQL = f"""
WITH {_ORDERS_SQL}
SELECT order_id, total_amount FROM orders_ WHERE total_amount > (SELECT avg(total_amount) FROM orders_)
"""

ORDERS_WITHOUT_LINES_SQL = f"""
WITH {_ORDERS_SQL}
SELECT order_id, user_id FROM orders_ WHERE order_id NOT IN (SELECT order_id FROM purchase_lines)
"""

LATEST_ORDER_PER_USER_SQL = f"""
WITH {_ORDERS_SQL}
SELECT user_id, order_id, order_date, total_amount, status FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_date DESC NULLS LAST, order_id DESC) AS r FROM orders_)
WHERE r = 1
"""

_USER_EVENTS_SQL = """ev AS (SELECT * FROM (SELECT *, row_number() OVER (
                            PARTITION BY log_id ORDER BY event_ts, user_id, activity_type NULLS FIRST) AS rn_
                          FROM activity_log WHERE user_id IS NOT NULL) WHERE rn_ = 1)"""

USER_EVENT_GAPS_SQL = f"""
WITH {_USER_EVENTS_SQL}
SELECT log_id, user_id, lag(log_id) OVER w AS prev_log_id,
       (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w)) / 1e6 AS gap_seconds
FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, log_id)
"""

USER_ORDER_MOVING_AVG_SQL = f"""
WITH {_ORDERS_SQL}
SELECT order_id, user_id, order_date,
       avg(CAST(total_amount AS DOUBLE)) OVER (PARTITION BY user_id ORDER BY order_date, order_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM orders_ WHERE order_date IS NOT NULL
"""

USER_TIMELINE_SQL = f"""
WITH {_USER_EVENTS_SQL},
r AS (SELECT user_id, log_id, event_ts, lower(trim(activity_type)) AS activity_type,
             CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, log_id DESC) AS INTEGER) AS position FROM ev)
SELECT * FROM r WHERE position <= 20
"""

STATUS_SPEND_HAVING_SQL = f"""
WITH {_ORDERS_SQL}
SELECT a.status, count(o.order_id) AS total_orders, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_spend
FROM accounts a LEFT JOIN orders_ o USING (user_id) GROUP BY a.status HAVING sum(o.total_amount) > 100
"""

USER_SPEND_RANK_SQL = f"""
WITH {_ORDERS_SQL},
s AS (SELECT a.user_id, a.username, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS spend
      FROM accounts a JOIN orders_ o USING (user_id) GROUP BY a.user_id, a.username)
SELECT user_id, username, spend, CAST(rank() OVER (ORDER BY spend DESC) AS INTEGER) AS spend_rank FROM s
"""

ORDER_SUMMARY_REFRESH_SQL = f"""
WITH {_ORDERS_SQL},
p AS (SELECT user_id, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_spent,
             max(order_date) AS last_order_date FROM orders_ GROUP BY user_id)
SELECT a.user_id, a.username, a.email, coalesce(p.total_orders, 0) AS total_orders,
       coalesce(p.total_spent, 0)::DECIMAL(20,2) AS total_spent, p.last_order_date
FROM accounts a LEFT JOIN p USING (user_id)
"""

USER_ORDERS_REPORT_SQL = f"""
WITH {_ORDERS_SQL},
c AS (SELECT order_id, count(*) AS item_count FROM purchase_lines GROUP BY order_id)
SELECT o.user_id, o.order_id, o.order_date, o.total_amount, o.status, coalesce(c.item_count, 0) AS item_count,
       CAST(row_number() OVER (PARTITION BY o.user_id ORDER BY o.order_date DESC NULLS LAST, o.order_id DESC) AS INTEGER) AS position
FROM orders_ o LEFT JOIN c USING (order_id)
"""

ORDER_SURROGATE_KEYS_SQL = f"""
WITH {_ORDERS_SQL}
SELECT order_id, row_number() OVER (ORDER BY created_at, order_id) AS seq_no FROM orders_
"""

PRODUCTS_WITH_ALL_TAGS_SQL = """
SELECT product_id FROM products WHERE tags IS NOT NULL AND list_contains(tags, 'eco') AND list_contains(tags, 'gift')
"""

REVIEW_NESTED_MATCH_SQL = """
SELECT product_id, n_hits FROM (
  SELECT product_id, CAST(len(list_filter(coalesce(reviews, []), lambda r: coalesce(starts_with(r.user, 'ana'), false)
                                          AND coalesce(r.rating <= 2, false))) AS INTEGER) AS n_hits FROM products)
WHERE n_hits > 0
"""

REVIEW_OBJECT_MATCH_SQL = """
SELECT product_id, NOT len(list_filter(reviews, lambda r: coalesce(starts_with(r.user, 'ana'), false) AND coalesce(r.rating <= 2, false))) > 0 AS "cross"
FROM products
WHERE reviews IS NOT NULL
  AND len(list_filter(reviews, lambda r: coalesce(starts_with(r.user, 'ana'), false))) > 0
  AND len(list_filter(reviews, lambda r: coalesce(r.rating <= 2, false))) > 0
"""

ORDER_DOCUMENTS_SQL = f"""
WITH {_ORDERS_SQL},
l AS (SELECT order_id, list({{'item_id': item_id, 'product_id': product_id, 'quantity': quantity, 'unit_price': unit_price}} ORDER BY item_id) AS lines,
             CAST(count(*) AS INTEGER) AS n_lines, CAST(sum(quantity * unit_price) AS DECIMAL(20,2)) AS line_total
      FROM purchase_lines GROUP BY order_id)
SELECT o.order_id, o.user_id, o.order_date, coalesce(l.lines, []) AS lines, coalesce(l.n_lines, 0) AS n_lines,
       coalesce(l.line_total, 0)::DECIMAL(20,2) AS line_total
FROM orders_ o LEFT JOIN l USING (order_id)
"""

ORDER_LINE_LISTS_SQL = """
SELECT l.order_id, count(*) AS n_lines, list_sort(list(l.product_id)) AS product_ids,
       string_agg(p.product_name, ', ' ORDER BY l.item_id) AS product_names
FROM purchase_lines l LEFT JOIN products p USING (product_id)
GROUP BY l.order_id
"""

ORDERS_WITH_LARGE_LINES_SQL = f"""
WITH {_ORDERS_SQL}
SELECT o.order_id, o.user_id,
       EXISTS (SELECT 1 FROM purchase_lines l WHERE l.order_id = o.order_id AND l.quantity >= 5) AS has_large_line
FROM orders_ o
"""

LATEST_ORDERS_EMBEDDED_SQL = f"""
WITH {_ORDERS_SQL},
o AS (SELECT * FROM orders_ WHERE user_id IS NOT NULL),
t AS (SELECT user_id, count(*) AS n_orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_spend FROM o GROUP BY user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_date DESC NULLS LAST, order_id DESC) AS pos FROM o),
e AS (SELECT user_id, list({{'order_id': order_id, 'order_date': order_date, 'total_amount': total_amount}} ORDER BY pos)
             AS latest_orders FROM r WHERE pos <= 3 GROUP BY user_id)
SELECT a.user_id, coalesce(t.n_orders, 0) AS n_orders, coalesce(t.total_spend, 0) AS total_spend,
       coalesce(e.latest_orders, []) AS latest_orders
FROM (SELECT DISTINCT user_id FROM accounts) a LEFT JOIN t USING (user_id) LEFT JOIN e USING (user_id)
"""
