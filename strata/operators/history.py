"""Change logs and row history: replay, diff, version chains, visibility and id ranges.

A change log holds ordered change rows ``(node, seq, source, txid, commit_ts,
tbl, op, key, before, after)``.  Every operator here reduces those rows per
key, so the only shuffle is on the key; the latest change per key is an
aggregate (``max_by``), which merges a hot key map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IMAGE_FIELDS = ["username", "email", "status", "balance"]


def primaries(log: DataFrame) -> DataFrame:
    """Rows logged by a primary (node name ending in 'a' or 'b'), each logged row once."""
    return log.filter(F.col("node").endswith("a") | F.col("node").endswith("b")).dropDuplicates(["node", "seq"])


def apply_changes(log: DataFrame, keys: list[str], order: list[str], until: Column | None = None) -> DataFrame:
    """The state after replaying ``log``: per key the change with the greatest ``order``
    wins; a winning delete removes the key (tombstone), otherwise its after image is kept."""
    if until is not None:
        log = log.filter(until)
    win = log.groupBy(*keys).agg(F.max_by(F.struct(*log.columns), F.struct(*order)).alias("w")).select("w.*")
    return win.filter(F.col("op") != "delete")


def state_columns(state: DataFrame, extra: list[str]) -> DataFrame:
    return state.select("tbl", "key", *[F.col(f"after.{f}").alias(f) for f in IMAGE_FIELDS], *extra)


def diff(old: DataFrame, new: DataFrame, key: str, image: str = "image") -> DataFrame:
    """Insert, update and delete rows turning ``old`` into ``new`` (null-safe image comparison)."""
    o = old.select(F.col(key).alias("_k"), F.col(image).alias("before"), F.lit(True).alias("_o"))
    n = new.select(F.col(key).alias("_k"), F.col(image).alias("after"), F.lit(True).alias("_n"))
    j = o.join(n, "_k", "full_outer")
    op = (F.when(F.col("_o").isNull(), "insert").when(F.col("_n").isNull(), "delete")
          .when(~F.col("before").eqNullSafe(F.col("after")), "update"))
    return j.select(F.col("_k").alias(key), op.alias("op"), "before", "after").filter(F.col("op").isNotNull())


def version_chain(changes: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Type-2 history: every insert or update starts a version that the key's next change ends."""
    w = Window.partitionBy(*keys).orderBy(*order)
    chained = changes.select("*", F.lead("txid").over(w).alias("xmax"), F.lead("commit_ts").over(w).alias("valid_to"))
    return chained.filter(F.col("op") != "delete").withColumnRenamed("txid", "xmin") \
                  .withColumnRenamed("commit_ts", "valid_from")


def visible(x: Column, min_id: Column, max_id: Column, active: Column, creator: Column) -> Column:
    """Snapshot visibility of transaction id ``x`` for a read view (own writes included)."""
    return (x == creator) | (x < min_id) | ((x < max_id) & ~F.array_contains(active, x))


def id_ranges(ids: DataFrame, group: list[str], col: str = "txid") -> DataFrame:
    """Fold distinct ids into maximal runs ``(lo, hi)`` per group.

    Run starts (id - 1 absent) and ends (id + 1 absent) are found with
    anti-joins, which spread evenly over the ids; only those boundary rows
    are numbered per group to pair the k-th start with the k-th end.
    """
    d = ids.select(*group, F.col(col).alias("_x")).distinct()
    prev = d.select(*group, (F.col("_x") + 1).alias("_x"))
    nxt = d.select(*group, (F.col("_x") - 1).alias("_x"))
    starts = d.join(prev, [*group, "_x"], "left_anti")
    ends = d.join(nxt, [*group, "_x"], "left_anti")
    w = Window.partitionBy(*group).orderBy("_x")
    s = starts.select(*group, F.col("_x").alias("lo"), F.row_number().over(w).alias("_k"))
    e = ends.select(*group, F.col("_x").alias("hi"), F.row_number().over(w).alias("_k"))
    return s.join(e, [*group, "_k"]).select(*group, "lo", "hi", "_k")


def id_gaps(ranges: DataFrame, group: list[str]) -> DataFrame:
    """The missing runs between 1 and the greatest id, from the ranges of ``id_ranges``."""
    nxt = ranges.select(*group, (F.col("_k") - 1).alias("_k"), F.col("lo").alias("_next_lo"))
    between = ranges.join(nxt, [*group, "_k"]).select(*group, (F.col("hi") + 1).alias("lo"),
                                                      (F.col("_next_lo") - 1).alias("hi"))
    first = ranges.filter((F.col("_k") == 1) & (F.col("lo") > 1)).select(
        *group, F.lit(1).cast("bigint").alias("lo"), (F.col("lo") - 1).alias("hi"))
    return between.unionByName(first)
