"""Table changes and integrity checks on the shop tables.

Every change writes the next version of its table to a fresh folder under the
session's storage root. Files without a touched row are shared with the version before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import mutate as M
from strata.operators.relational import materialised
from strata.operators.versions import parted_by_touch, read_version, write_changed
from strata.session import new_location
from strata.sources.tables import read_table, table_path


def _ts(s: str):
    return F.lit(s).cast("timestamp")


def account_status_update(spark: SparkSession, root: str, now: str = "2026-04-01 00:00:00",
                          idle_before: str = "2026-01-01 00:00:00", accounts: str | None = None) -> DataFrame:
    """Mark long-idle active accounts inactive, stamping ``updated_at`` on changed rows.

    Writes the next version of accounts and the affected row count next to it.
    ``accounts`` may be the folder of an earlier version.
    """
    acc = read_version(spark, accounts or table_path(root, "accounts"))
    cond = (F.lower(F.trim("status")) == "active") & (F.coalesce("updated_at", "created_at") < _ts(idle_before))
    sets = {"status": F.lit("inactive"), "updated_at": _ts(now)}
    old, kept = parted_by_touch(acc, lambda rows: rows.filter(cond))
    loc = write_changed("accounts", M.update_where(old, cond, sets).drop("changed"), kept)
    old.select(F.count_if(cond).alias("affected")).write.json(f"{loc}/affected")
    return M.update_where(acc, cond, sets).select("user_id", "status", "updated_at", "changed")


def cancelled_orders_delete(spark: SparkSession, root: str, before: str = "2026-03-01 00:00:00") -> DataFrame:
    """Delete cancelled purchases placed before March 2026; return the next version."""
    cond = (F.lower(F.trim("status")) == "cancelled") & (F.col("order_date") < _ts(before))
    old, kept = parted_by_touch(read_version(spark, table_path(root, "purchases")), lambda rows: rows.filter(cond))
    return read_version(spark, write_changed("purchases", M.delete_where(old, cond), kept))


def _primary_a_proposals(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "row_changes").filter(
        (F.col("tbl") == "accounts") & F.col("node").endswith("a") & F.col("op").isin("insert", "update"))
    return log.dropDuplicates(["node", "seq"])


def accounts_upsert(spark: SparkSession, root: str, accounts: str | None = None) -> DataFrame:
    """Upsert the latest account images of the primary change log into accounts.

    Writes the next version of accounts, which has the table's own columns only.
    ``accounts`` may be the folder of an earlier version.
    """
    props = _primary_a_proposals(spark, root)
    last = props.groupBy("key").agg(F.max_by(F.struct("after", "commit_ts"), F.struct("txid", "seq")).alias("w"))
    last = materialised(last.select(F.col("key").alias("user_id"), F.col("w.after.username").alias("username"),
                                    F.col("w.after.email").alias("email"), F.col("w.after.status").alias("status"),
                                    F.col("w.commit_ts").alias("updated_at")))
    acc = read_version(spark, accounts or table_path(root, "accounts"))
    old, kept = parted_by_touch(acc, lambda rows: rows.join(last, "user_id", "left_semi"))
    # a key that no touched file holds is in no file, so it is new
    changed = M.upsert(old, last, "user_id", ["username", "email", "status", "updated_at"])
    write_changed("accounts", changed.drop("action"), kept, "user_id")
    return changed.unionByName(kept.withColumn("action", F.lit("unchanged"))).select(
        "user_id", "username", "email", "status", "updated_at", "action")


def accounts_insert_ignore(spark: SparkSession, root: str) -> DataFrame:
    """Insert the first primary account image of each user id that accounts lacks; return the inserted rows."""
    props = _primary_a_proposals(spark, root).filter(F.col("after").isNotNull())
    first = props.groupBy("key").agg(F.min_by("after", F.struct("txid", "seq")).alias("a")).select(
        F.col("key").alias("user_id"), F.col("a.username").alias("username"), F.col("a.email").alias("email"),
        F.col("a.status").alias("status"))
    acc = read_version(spark, table_path(root, "accounts"))
    new = acc.limit(0).unionByName(M.insert_ignore(acc, first, "user_id"), allowMissingColumns=True)
    loc = write_changed("accounts", new, acc, "user_id")
    return spark.read.schema(acc.schema).parquet(f"{loc}/data").select("user_id", "username", "email", "status")


def account_cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete suspended accounts with their purchases and those purchases' lines.

    Writes the next version of all three tables and counts the removed rows.
    """
    acc, pur, lines = (read_version(spark, table_path(root, t)) for t in ("accounts", "purchases", "purchase_lines"))
    suspended = F.lower(F.trim("status")) == "suspended"
    users = materialised(acc.filter(suspended).select("user_id").distinct())
    orders = materialised(pur.join(users, "user_id", "left_semi").select("order_id").distinct())
    steps = [("accounts", acc, lambda rows: rows.filter(suspended), lambda rows: M.delete_where(rows, suspended)),
             ("purchases", pur, lambda rows: rows.join(users, "user_id", "left_semi"), lambda rows: rows.join(users, "user_id", "left_anti")),
             ("purchase_lines", lines, lambda rows: rows.join(orders, "order_id", "left_semi"), lambda rows: rows.join(orders, "order_id", "left_anti"))]
    counts = []
    for name, table, gone, left in steps:
        old, kept = parted_by_touch(table, gone)
        write_changed(name, left(old).select(table.columns), kept)
        counts.append(gone(old).agg(F.count(F.lit(1)).alias("n_deleted")).select(F.lit(name).alias("tbl"), "n_deleted"))
    return reduce(DataFrame.union, counts)


# Undeclared relations of the shop schema: (child table, column, parent table, column).
SHOP_RELATIONS = [
    ("purchase_lines", "product_id", "products", "product_id"),
    ("purchase_lines", "order_id", "purchases", "order_id"),
    ("purchases", "user_id", "accounts", "user_id"),
    ("articles", "author_id", "accounts", "user_id"),
    ("room_bookings", "user_id", "accounts", "user_id"),
    ("activity_log", "user_id", "accounts", "user_id"),
]


def relation_name(child: str, ccol: str, parent: str, pcol: str) -> str:
    return f"{child}.{ccol} -> {parent}.{pcol}"


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Child key values that reference no parent row, per undeclared relation."""
    parts = []
    for child, ccol, parent, pcol in SHOP_RELATIONS:
        o = M.orphans(read_table(spark, root, child, [ccol]), ccol, read_table(spark, root, parent, [pcol]), pcol)
        parts.append(o.select(F.lit(relation_name(child, ccol, parent, pcol)).alias("relation"),
                              F.col("child_key").cast("bigint"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def caseless_email_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose emails collide under a case-, accent- and trailing-space-insensitive
    Unicode collation; each collision group is named by its smallest user id."""
    acc = read_table(spark, root, "accounts", ["user_id", "email"]).filter(F.col("email").isNotNull())
    keyed = acc.select("user_id", F.collate(F.col("email"), "UNICODE_CI_AI_RTRIM").alias("k"))
    groups = keyed.groupBy("k").agg(F.min("user_id").alias("match_group"), F.count(F.lit(1)).alias("group_size")) \
                  .filter(F.col("group_size") > 1)
    return keyed.join(groups, "k").select("user_id", "match_group", "group_size")


# ---------------------------------------------------------------------------
# Loading under declared types and keys, with a quarantine of rejected rows.
# ---------------------------------------------------------------------------

# The declared columns of the shop's tables.
SHOP_SCHEMAS = {
    "accounts": "user_id bigint, username string, email string, first_name string, last_name string, created_at timestamp, "
                "updated_at timestamp, status string, age smallint, country_code string",
    "products": "product_id bigint, product_name string, category string, price decimal(10,2), stock_quantity bigint, description string, "
                "tags array<string>, attributes string, reviews array<struct<user:string,rating:int,comment:string>>, created_at timestamp",
    "purchases": "order_id bigint, user_id bigint, order_date timestamp, total_amount decimal(10,2), status string, shipping_country string, "
                 "created_at timestamp",
    "purchase_lines": "item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2)",
}
ACCOUNT_STATUSES = ["active", "inactive", "suspended"]
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]


def _rule(name: str, broken):
    return F.when(F.coalesce(broken, F.lit(False)), F.lit(name))


def _rules(df: DataFrame, rules: list) -> DataFrame:
    return df.withColumn("_broken", F.filter(F.array(*rules), lambda x: x.isNotNull()))


def _apart(key: str, others: list[str]):
    """Parts rows with a null key, so that they don't all meet in one task."""
    return F.when(F.col(key).isNull(), F.xxhash64(*others))


def _dup(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Flag all but one row per non-null key (the first by ``order``) as a duplicate key."""
    w = Window.partitionBy(key, _apart(key, order)).orderBy(*order)
    return df.withColumn("_dup", F.when(F.col(key).isNotNull() & (F.row_number().over(w) > 1), F.lit("duplicate_key")))


def _split(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    broken = F.filter(F.array_union(F.col("_broken"), F.array(F.col("_dup"))), lambda x: x.isNotNull())
    df = df.withColumn("_all", broken)
    ok = df.filter(F.size("_all") == 0).drop("_broken", "_dup", "_all")
    bad = df.filter(F.size("_all") > 0)
    return ok, bad


def shop_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the four shop tables under their declared types and keys.

    Valid rows are written with declared types (enum values in lower case);
    every rejected row goes to a quarantine table with the rules it breaks.
    A rejected parent counts as missing for its children.  Returns one row
    per (table, row key, broken rule) with the number of input rows.
    """
    loc = new_location(spark, "shop_load")
    acc = read_table(spark, root, "accounts", schema=SHOP_SCHEMAS["accounts"])
    acc = _rules(acc, [
        _rule("user_id_null", F.col("user_id").isNull()),
        _rule("username_null", F.col("username").isNull()),
        _rule("username_too_long", F.length("username") > 50),
        _rule("email_null", F.col("email").isNull()),
        _rule("email_too_long", F.length("email") > 100),
        _rule("status_invalid", F.col("status").isNotNull() & ~F.lower("status").isin(ACCOUNT_STATUSES)),
        _rule("age_out_of_range", F.col("age").isNotNull() & ((F.col("age") < 0) | (F.col("age") > 255))),
        _rule("country_code_too_long", F.length("country_code") > 2),
    ])
    uname = Window.partitionBy(F.lower("username"), _apart("username", ["user_id"])).orderBy("user_id")
    acc = acc.withColumn("_broken", F.when(
        F.col("username").isNotNull() & (F.row_number().over(uname) > 1),
        F.array_append("_broken", F.lit("duplicate_username"))).otherwise(F.col("_broken")))
    acc = _dup(acc, "user_id", ["username", "email", "created_at"])
    acc_ok, acc_bad = _split(acc, "user_id")
    acc_ok = acc_ok.withColumn("status", F.lower("status")).withColumn("age", F.col("age").cast("short"))

    prod = read_table(spark, root, "products", schema=SHOP_SCHEMAS["products"])
    prod = _rules(prod, [
        _rule("product_id_out_of_range", (F.col("product_id") < 1) | (F.col("product_id") > 4294967295)),
        _rule("product_name_null", F.col("product_name").isNull()),
        _rule("product_name_too_long", F.length("product_name") > 200),
        _rule("price_null", F.col("price").isNull()),
        _rule("stock_negative", F.col("stock_quantity") < 0),
    ])
    prod = _dup(prod, "product_id", ["product_name", "created_at"])
    prod_ok, prod_bad = _split(prod, "product_id")

    pur = read_table(spark, root, "purchases", schema=SHOP_SCHEMAS["purchases"])
    known_users = acc_ok.select("user_id").withColumn("_u", F.lit(True))
    pur = pur.join(known_users, "user_id", "left")
    pur = _rules(pur, [
        _rule("user_id_null", F.col("user_id").isNull()),
        _rule("user_missing", F.col("user_id").isNotNull() & F.col("_u").isNull()),
        _rule("total_amount_null", F.col("total_amount").isNull()),
        _rule("status_invalid", F.col("status").isNotNull() & ~F.lower("status").isin(ORDER_STATUSES)),
    ]).drop("_u")
    pur = _dup(pur, "order_id", ["created_at", "user_id"])
    pur_ok, pur_bad = _split(pur, "order_id")
    pur_ok = pur_ok.withColumn("status", F.lower("status"))

    lines = read_table(spark, root, "purchase_lines", schema=SHOP_SCHEMAS["purchase_lines"])
    known_orders = pur_ok.select("order_id").withColumn("_o", F.lit(True))
    lines = lines.join(known_orders, "order_id", "left")
    lines = _rules(lines, [
        _rule("order_missing", F.col("_o").isNull()),
        _rule("quantity_out_of_range", (F.col("quantity") < 0) | (F.col("quantity") > 65535)),
        _rule("unit_price_null", F.col("unit_price").isNull()),
    ]).drop("_o")
    lines = _dup(lines, "item_id", ["order_id", "product_id"])
    lines_ok, lines_bad = _split(lines, "item_id")

    quarantine = []
    for name, ok, bad, key in [("accounts", acc_ok, acc_bad, "user_id"), ("products", prod_ok, prod_bad, "product_id"),
                               ("purchases", pur_ok, pur_bad, "order_id"), ("purchase_lines", lines_ok, lines_bad, "item_id")]:
        ok.write.parquet(f"{loc}/{name}")
        q = bad.select(F.lit(name).alias("tbl"), F.col(key).cast("bigint").alias("row_key"), "_all",
                       F.to_json(F.struct(*[c for c in bad.columns if not c.startswith("_")])).alias("row"))
        quarantine.append(q)
    qall = quarantine[0]
    for q in quarantine[1:]:
        qall = qall.unionByName(q)
    qall.write.parquet(f"{loc}/quarantine")
    q = spark.read.parquet(f"{loc}/quarantine")
    return q.select("tbl", "row_key", F.explode("_all").alias("rule")).groupBy("tbl", "row_key", "rule").agg(
        F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

ACCOUNT_STATUS_UPDATE_SQL = """
SELECT user_id,
  CASE WHEN c THEN 'inactive' ELSE status END AS status,
  CASE WHEN c THEN TIMESTAMPTZ '2026-04-01 00:00:00+00' ELSE updated_at END AS updated_at, c AS changed
FROM (SELECT *, coalesce(lower(trim(status)) = 'active' AND coalesce(updated_at, created_at) < TIMESTAMPTZ '2026-01-01 00:00:00+00', false) AS c
      FROM accounts)
"""

CANCELLED_ORDERS_DELETE_SQL = """
SELECT * FROM purchases
WHERE NOT coalesce(lower(trim(status)) = 'cancelled' AND order_date < TIMESTAMPTZ '2026-03-01 00:00:00+00', false)
"""

_PROPOSALS_SQL = """p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node, seq) AS rn_ FROM row_changes
                 WHERE tbl = 'accounts' AND node LIKE '%a' AND op IN ('insert', 'update')) WHERE rn_ = 1)"""

ACCOUNTS_UPSERT_SQL = f"""
WITH {_PROPOSALS_SQL},
l AS (SELECT key AS user_id, after, commit_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY txid DESC, seq DESC) AS r FROM p) WHERE r = 1)
SELECT coalesce(a.user_id, l.user_id) AS user_id,
  CASE WHEN l.user_id IS NOT NULL THEN l.after.username ELSE a.username END AS username,
  CASE WHEN l.user_id IS NOT NULL THEN l.after.email ELSE a.email END AS email,
  CASE WHEN l.user_id IS NOT NULL THEN l.after.status ELSE a.status END AS status,
  CASE WHEN l.user_id IS NOT NULL THEN l.commit_ts ELSE a.updated_at END AS updated_at,
  CASE WHEN a.user_id IS NULL THEN 'inserted' WHEN l.user_id IS NULL THEN 'unchanged' ELSE 'updated' END AS action
FROM accounts a FULL OUTER JOIN l ON a.user_id = l.user_id
"""

ACCOUNTS_INSERT_IGNORE_SQL = f"""
WITH {_PROPOSALS_SQL},
f AS (SELECT key AS user_id, after FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY txid, seq) AS r FROM p WHERE after IS NOT NULL) WHERE r = 1)
SELECT user_id, after.username AS username, after.email AS email, after.status AS status
FROM f WHERE user_id NOT IN (SELECT user_id FROM accounts)
"""

ACCOUNT_CASCADE_DELETE_SQL = """
WITH du AS (SELECT user_id FROM accounts WHERE coalesce(lower(trim(status)) = 'suspended', false)),
dp AS (SELECT * FROM purchases WHERE user_id IN (SELECT user_id FROM du))
SELECT 'accounts' AS tbl, (SELECT count(*) FROM du) AS n_deleted
UNION ALL SELECT 'purchases', (SELECT count(*) FROM dp)
UNION ALL SELECT 'purchase_lines', (SELECT count(*) FROM purchase_lines WHERE order_id IN (SELECT order_id FROM dp))
"""



def _broken_sql(rules: dict[str, str]) -> str:
    cases = ", ".join(f"CASE WHEN {broken} THEN '{rule}' END" for rule, broken in rules.items())
    return f"list_filter([{cases}], lambda r: r IS NOT NULL) AS rules"


SHOP_TABLES_LOAD_SQL = f"""
WITH a AS (SELECT user_id AS k, {_broken_sql({
    "user_id_null": "user_id IS NULL", "duplicate_key": "user_id IS NOT NULL AND nth > 1", "username_null": "username IS NULL",
    "username_too_long": "length(username) > 50", "duplicate_username": "username IS NOT NULL AND nth_name > 1", "email_null": "email IS NULL",
    "email_too_long": "length(email) > 100", "status_invalid": "lower(status) NOT IN ('active', 'inactive', 'suspended')",
    "age_out_of_range": "age NOT BETWEEN 0 AND 255", "country_code_too_long": "length(country_code) > 2"})}
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY username, email, created_at) AS nth,
               row_number() OVER (PARTITION BY lower(username) ORDER BY user_id) AS nth_name FROM accounts)),
p AS (SELECT product_id AS k, {_broken_sql({
    "product_id_out_of_range": "product_id NOT BETWEEN 1 AND 4294967295", "duplicate_key": "nth > 1", "product_name_null": "product_name IS NULL",
    "product_name_too_long": "length(product_name) > 200", "price_null": "price IS NULL", "stock_negative": "stock_quantity < 0"})}
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name, created_at) AS nth FROM products)),
o AS (SELECT order_id AS k, {_broken_sql({
    "duplicate_key": "nth > 1", "user_id_null": "user_id IS NULL", "total_amount_null": "total_amount IS NULL",
    "user_missing": "user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a WHERE a.k = user_id AND len(a.rules) = 0)",
    "status_invalid": "lower(status) NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')"})}
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at, user_id) AS nth FROM purchases)),
l AS (SELECT item_id AS k, {_broken_sql({
    "duplicate_key": "nth > 1", "order_missing": "NOT EXISTS (SELECT 1 FROM o WHERE o.k = order_id AND len(o.rules) = 0)",
    "quantity_out_of_range": "quantity NOT BETWEEN 0 AND 65535", "unit_price_null": "unit_price IS NULL"})}
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY order_id, product_id) AS nth FROM purchase_lines)),
broken AS (SELECT 'accounts' AS tbl, * FROM a UNION ALL SELECT 'products', * FROM p UNION ALL SELECT 'purchases', * FROM o
           UNION ALL SELECT 'purchase_lines', * FROM l)
SELECT tbl, row_key, rule, count(*) AS n_rows FROM (SELECT tbl, k AS row_key, unnest(rules) AS rule FROM broken) GROUP BY ALL
"""

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{relation_name(c, cc, p, pc)}' AS relation, CAST({cc} AS BIGINT) AS child_key, count(*) AS n_rows
FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"""
    for c, cc, p, pc in SHOP_RELATIONS)
