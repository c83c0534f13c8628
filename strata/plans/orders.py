"""Order upkeep: imported dates, totals against lines, charges, and the archive of old orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import mutate as M
from strata.operators.relational import top_n_per_group
from strata.sources.tables import has_table, read_table

# The accepted forms of an order date, in order; named groups in the order that the parts array gives.
_TIME = r"(\d\d):(\d\d):(\d\d)"
DATE_FORMATS = [
    (rf"^(\d{{4}})-(\d\d)-(\d\d) {_TIME}\z", (1, 2, 3)),
    (rf"^(\d{{4}})-(\d\d)-(\d\d)T{_TIME}(?:\.(\d{{1,6}}))?(?:Z|([+-])(\d\d):(\d\d))\z", (1, 2, 3)),
    (r"^(\d{4})-(\d\d)-(\d\d)\z", (1, 2, 3)),
    (r"^(\d\d)/(\d\d)/(\d{4})\z", (3, 2, 1)),
    (r"^(\d\d)/(\d\d)/(\d{4})\z", (3, 1, 2)),
    (r"^(\d{4})(\d\d)(\d\d)\z", (1, 2, 3)),
]
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999  # the years 1 to 9999


def _read_date(text: Column, pattern: str, order: tuple[int, int, int]) -> Column:
    """The UTC time that a text gives in one form; null where it doesn't fit."""
    def part(i: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(text, pattern, i), F.lit("")).cast("int"), F.lit(0))

    groups = pattern.count("(") - pattern.count("(?:")
    hour, minute, second = (part(i) if groups >= 6 else F.lit(0) for i in (4, 5, 6))
    fits = F.regexp_like(text, F.lit(pattern)) & part(order[0]).between(1, 9999) & (second < 60)
    time = F.try_make_timestamp(*(part(i) for i in order), hour, minute, second.cast("decimal(8,6)"), F.lit("UTC"))
    if groups > 6:  # fraction, and the offset's sign, hours and minutes
        micros = F.rpad(F.regexp_extract(text, pattern, 7), 6, "0").cast("int")
        ahead = (part(9) * 60 + part(10)) * F.when(F.regexp_extract(text, pattern, 8) == "-", -1).otherwise(1)
        fits &= (part(9) < 24) & (part(10) < 60)
        time = F.timestamp_micros(F.unix_micros(time) + micros - ahead.cast("bigint") * 60_000_000)
    return F.when(fits, time)


def order_date_formats(spark: SparkSession, root: str) -> DataFrame:
    """Every imported order's date as a time, and the number of the first format that fits; nulls where none does."""
    text = F.trim("ordered_at")
    number = F.when(F.regexp_like(text, F.lit(r"^-?\d+\z")), text.try_cast("bigint"))
    epoch = F.when(number.between(FIRST_MS, LAST_MS), F.timestamp_millis(number))
    times = F.array(*(_read_date(text, *f) for f in DATE_FORMATS), epoch)
    rows = read_table(spark, root, "order_imports", ["import_id", "ordered_at"]).select("import_id", times.alias("times"))
    place = F.array_position(F.transform("times", lambda t: t.isNotNull()), F.lit(True)).cast("int")
    return rows.select("import_id", F.when(place > 0, F.get("times", place - 1)).alias("order_ts"), F.nullif(place, F.lit(0)).alias("format"))


def _order_lines(spark: SparkSession, root: str) -> DataFrame:
    amount = (F.col("quantity") * F.col("unit_price")).cast("decimal(20,2)")
    return read_table(spark, root, "purchase_lines", ["order_id", "quantity", "unit_price"]).groupBy("order_id").agg(
        F.count("*").alias("n_lines"), F.sum(amount).cast("decimal(30,2)").alias("line_total"))


def order_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Every order whose recorded total isn't the sum of its lines, with the difference."""
    orders = read_table(spark, root, "purchases", ["order_id", "total_amount"]).dropDuplicates(["order_id"])
    zero = F.lit(0).cast("decimal(30,2)")
    joined = orders.join(_order_lines(spark, root), "order_id", "left").select(
        "order_id", "total_amount", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("line_total", zero).alias("line_total"))
    return joined.withColumn("difference", (F.col("total_amount") - F.col("line_total")).cast("decimal(30,2)")).filter("difference != 0")


ORDER_TOTAL_MISMATCHES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, total_amount FROM purchases),
l AS (SELECT order_id, count(*) AS n, sum(quantity * unit_price) AS t FROM purchase_lines GROUP BY 1)
SELECT o.order_id, total_amount, coalesce(n, 0) AS n_lines, CAST(coalesce(t, 0) AS DECIMAL(30,2)) AS line_total,
       CAST(total_amount - coalesce(t, 0) AS DECIMAL(30,2)) AS difference
FROM o LEFT JOIN l ON l.order_id = o.order_id WHERE total_amount != coalesce(t, 0)
"""


def order_charges_by_function(spark: SparkSession, root: str) -> DataFrame:
    """Total charge per order, by the SQL function ``charge``, which stays callable in the session."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION charge(price DOUBLE, discount DOUBLE, tax DOUBLE) RETURNS DOUBLE "
              "RETURN price * (1 - discount) * (1 + tax)")
    lines = read_table(spark, root, "lineitem", ["l_orderkey", "l_extendedprice", "l_discount", "l_tax"])
    charged = lines.selectExpr("l_orderkey", "charge(l_extendedprice, l_discount, l_tax) AS charge")
    return charged.groupBy("l_orderkey").agg(F.count("*").alias("n_lines"), F.coalesce(F.sum("charge"), F.lit(0.0)).alias("total_charge"))


ORDER_CHARGES_BY_FUNCTION_SQL = """
SELECT l_orderkey, count(*) AS n_lines, coalesce(sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)), 0) AS total_charge
FROM lineitem GROUP BY 1
"""


def order_line_sub_aggregations(spark: SparkSession, root: str) -> DataFrame:
    """Per product category, its revenue and the three products with the highest quantity sold."""
    lines = read_table(spark, root, "lineitem", ["l_partkey", "l_quantity", "l_extendedprice"])
    sold = lines.groupBy(F.col("l_partkey").alias("product_id")).agg(
        *(F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(n) for c, n in (("l_quantity", "product_quantity"), ("l_extendedprice", "product_revenue"))))
    parts = read_table(spark, root, "part", ["p_partkey", "p_type"]).filter("p_type is not null")
    rows = sold.join(parts, sold["product_id"] == parts["p_partkey"]).withColumnRenamed("p_type", "category")
    revenue = rows.groupBy("category").agg(F.sum("product_revenue").alias("category_revenue"))
    top = top_n_per_group(rows, ["category"], [F.desc("product_quantity"), F.asc("product_id")], 3, "product_rank")
    return top.join(revenue, "category").select("category", "product_id", "category_revenue", "product_quantity", "product_revenue", "product_rank")


ORDER_LINE_SUB_AGGREGATIONS_SQL = """
WITH p AS (SELECT p_type AS category, p_partkey AS product_id, sum(coalesce(l_quantity, 0)) AS q, sum(coalesce(l_extendedprice, 0)) AS r
           FROM lineitem JOIN part ON p_partkey = l_partkey WHERE p_type IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, sum(r) OVER (PARTITION BY category) AS c, row_number() OVER (PARTITION BY category ORDER BY q DESC, product_id) AS n FROM p)
SELECT category, product_id, CAST(c AS DOUBLE) AS category_revenue, CAST(q AS DOUBLE) AS product_quantity,
       CAST(r AS DOUBLE) AS product_revenue, CAST(n AS INTEGER) AS product_rank FROM k WHERE n <= 3
"""

JOIN_HINTS = {"hash": "shuffle_hash", "merge": "merge", "nested loop": "shuffle_replicate_nl"}


def supplier_nation_join(spark: SparkSession, root: str, strategy: str = "hash") -> DataFrame:
    """Suppliers with their nation and region, joined by ``strategy``: hash, merge or nested loop."""
    hint = JOIN_HINTS[strategy]
    nations = read_table(spark, root, "nation", ["n_nationkey", "n_name", "n_regionkey"])
    regions = read_table(spark, root, "region", ["r_regionkey", "r_name"])
    places = nations.join(regions.hint(hint), F.col("n_regionkey") == F.col("r_regionkey"))
    suppliers = read_table(spark, root, "supplier", ["s_suppkey", "s_name", "s_nationkey"])
    return suppliers.join(places.hint(hint), F.col("s_nationkey") == F.col("n_nationkey")).select("s_suppkey", "s_name", "n_name", "r_name")


SUPPLIER_NATION_JOIN_SQL = """
SELECT s_suppkey, s_name, n_name, r_name FROM supplier JOIN nation ON n_nationkey = s_nationkey JOIN region ON r_regionkey = n_regionkey
"""


def orders_archive(spark: SparkSession, root: str, before: str = "2026-02-01 00:00:00") -> DataFrame:
    """Move orders placed before a time, and their lines, from the live tables to archive tables.

    Writes the next versions of four tables, archive and live. The tables ``purchases_archive`` and
    ``purchase_lines_archive``, where there are any, are the archive so far and stay in it. Returns each
    archived order with its number of lines.
    """
    orders, lines = read_table(spark, root, "purchases"), read_table(spark, root, "purchase_lines")
    old = F.col("order_date") < F.lit(before).cast("timestamp")

    def archived(name: str, moved: DataFrame) -> DataFrame:
        earlier = [read_table(spark, root, name).select(moved.columns)] if has_table(spark, root, name) else []
        return spark.read.schema(moved.schema).parquet(M.write_version(spark, reduce(DataFrame.union, earlier, moved), name))

    moved = orders.filter(old).dropDuplicates(["order_id"])
    keys = moved.select("order_id")
    all_orders = archived("purchases_archive", moved).dropDuplicates(["order_id"])
    all_lines = archived("purchase_lines_archive", lines.join(keys, "order_id", "left_semi").select(lines.columns))
    M.write_version(spark, M.delete_where(orders, old), "purchases")
    M.write_version(spark, lines.join(keys, "order_id", "left_anti").select(lines.columns), "purchase_lines")
    counts = all_lines.groupBy("order_id").agg(F.count("*").alias("n_lines"))
    return all_orders.join(counts, "order_id", "left").select("order_id", "order_date", F.coalesce("n_lines", F.lit(0)).alias("n_lines"))


ORDERS_ARCHIVE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM purchases WHERE order_date < TIMESTAMP '2026-02-01')
SELECT o.order_id, order_date, (SELECT count(*) FROM purchase_lines l WHERE l.order_id = o.order_id) AS n_lines FROM o
"""

ACCOUNT_LENGTHS = {"username": 50, "email": 100, "first_name": 50, "last_name": 50, "country_code": 2}


def account_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every declared rule that an account breaks. Uniqueness and listed values ignore letter case only; nulls break only not_null."""
    acc = read_table(spark, root, "accounts")
    checks = [(c, "not_null", F.col(c).isNull()) for c in ("user_id", "username", "email")]
    checks += [(c, "length", F.length(c) > n) for c, n in ACCOUNT_LENGTHS.items()]
    checks += [("status", "values", ~F.lower("status").isin("active", "inactive", "suspended")), ("age", "unsigned", ~F.col("age").between(0, 255))]
    broken = F.filter(F.array(*(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"))) for c, r, bad in checks)), lambda x: x.isNotNull())
    single = acc.select("user_id", F.inline(broken))
    values = acc.select("user_id", F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.lower(F.col(c).cast("string")).alias("value"))
                                                      for c in ("user_id", "username", "email"))))).filter("value is not null")
    shared = values.groupBy("column_name", "value").count().filter("count > 1").drop("count")
    double = values.join(shared, ["column_name", "value"], "left_semi").select("user_id", "column_name", F.lit("unique").alias("rule"))
    return single.unionByName(double).distinct()


ACCOUNT_RULE_VIOLATIONS_SQL = """
WITH v AS (SELECT user_id, 'user_id' AS c, CAST(user_id AS VARCHAR) AS x FROM accounts
           UNION ALL SELECT user_id, 'username', lower(username) FROM accounts UNION ALL SELECT user_id, 'email', lower(email) FROM accounts),
n AS (SELECT *, count(*) OVER (PARTITION BY c, x) AS k FROM v)
SELECT DISTINCT user_id, c AS column_name, 'unique' AS rule FROM n WHERE x IS NOT NULL AND k > 1
UNION SELECT user_id, c, 'not_null' FROM v WHERE x IS NULL
UNION SELECT user_id, 'username', 'length' FROM accounts WHERE length(username) > 50
UNION SELECT user_id, 'email', 'length' FROM accounts WHERE length(email) > 100
UNION SELECT user_id, 'first_name', 'length' FROM accounts WHERE length(first_name) > 50
UNION SELECT user_id, 'last_name', 'length' FROM accounts WHERE length(last_name) > 50
UNION SELECT user_id, 'country_code', 'length' FROM accounts WHERE length(country_code) > 2
UNION SELECT user_id, 'status', 'values' FROM accounts WHERE lower(status) NOT IN ('active', 'inactive', 'suspended')
UNION SELECT user_id, 'age', 'unsigned' FROM accounts WHERE age NOT BETWEEN 0 AND 255
"""
