"""Keyed collections replayed from a command log, for all keys at once.

The log has one row per command ``(seq, ts, client, cmd, key, field, value,
ttl_s, cond)``.  Most commands reduce to closed forms that Spark computes with
aggregates and joins:

* a counter or score is its last *reset* (a set, a removal or a delete of the
  whole key) plus the valid increments after it;
* a set member or hash field is present when its last add/set comes after
  both its last removal and the last delete of the key;
* a list that is only pushed to and popped from follows from running sums.

Aggregates merge hot keys map-side.  Commands whose effect depends on the
state in a way no closed form captures (lists trimmed by position, guarded
increments, token-checked locks) go through ``ordered_fold``: rows are hash
partitioned by key, sorted by ``seq`` inside each partition and folded by a
small Python state machine in ``mapInPandas`` that holds one key's state at a
time, never its history.
"""

from __future__ import annotations

from typing import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.relational import materialised

INT64 = r"^-?[0-9]+$"


def normalise(log: DataFrame) -> DataFrame:
    """Add ``op``, the command name in upper case (names compare ignoring case)."""
    return log.withColumn("op", F.upper(F.col("cmd")))


def as_int64(text: Column) -> Column:
    """The text as a 64-bit integer, or null when it is not one."""
    return F.when(text.rlike(INT64), text.try_cast("bigint"))


def as_double(text: Column) -> Column:
    """The text as a double, or null when it is not a number."""
    d = F.trim(text).try_cast("double")
    return F.when(~F.isnan(d), d)


def last_per(df: DataFrame, keys: list[str], cols: list[str], name: str = "last") -> DataFrame:
    """Per key, the struct of ``cols`` of the row with the greatest ``seq``."""
    return df.groupBy(*keys).agg(F.max_by(F.struct("seq", *cols), "seq").alias(name))


def counter_state(resets: DataFrame, key_deletes: DataFrame | None, increments: DataFrame,
                  member: list[str], owner: list[str]) -> DataFrame:
    """Final value of counters driven by resets and increments.

    ``resets``: ``member + [seq, present, base]`` (a set stores ``base``; a
    removal has ``present`` false).  ``key_deletes``: ``owner + [seq]``,
    deleting every member of the owner key.  ``increments``: ``member + [seq,
    delta]`` with only valid deltas.  Returns ``member + [present, base,
    total, n_incr]``: the member exists when its last reset stored a value or
    when increments follow its last reset (a missing member reads 0).
    """
    last = last_per(resets, member, ["present", "base"], "r")
    members = resets.select(*member).unionByName(increments.select(*member)).distinct()
    m = members.join(last, member, "left")
    if key_deletes is not None:
        dels = key_deletes.groupBy(*owner).agg(F.max("seq").alias("_del"))
        m = m.join(dels, owner, "left")
    else:
        m = m.withColumn("_del", F.lit(None).cast("bigint"))
    r_seq = F.coalesce(F.col("r.seq"), F.lit(-1))
    d_seq = F.coalesce(F.col("_del"), F.lit(-1))
    m = m.select(*member, F.greatest(r_seq, d_seq).alias("_reset"),
                 F.when(r_seq > d_seq, F.col("r.present")).otherwise(F.lit(False)).alias("_set"),
                 F.when(r_seq > d_seq, F.col("r.base")).alias("base"))
    inc = (increments.join(m.select(*member, "_reset"), member)
           .filter(F.col("seq") > F.col("_reset"))
           .groupBy(*member).agg(F.sum("delta").alias("total"), F.count(F.lit(1)).alias("n_incr")))
    out = m.join(inc, member, "left").select(
        *member, F.coalesce("_set", F.lit(False)).alias("_set"), "base",
        F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("n_incr", F.lit(0)).alias("n_incr"))
    return out.withColumn("present", F.col("_set") | (F.col("n_incr") > 0)).drop("_set")


def membership(adds_removes: DataFrame, key_deletes: DataFrame, member: list[str], owner: list[str],
               value_cols: list[str] | None = None) -> DataFrame:
    """Final members: the last add/remove per member (``is_add`` flag) after the last delete of its key."""
    value_cols = value_cols or []
    last = last_per(adds_removes, member, ["is_add", *value_cols], "r")
    dels = key_deletes.groupBy(*owner).agg(F.max("seq").alias("_del"))
    j = last.join(dels, owner, "left")
    present = F.col("r.is_add") & (F.col("r.seq") > F.coalesce(F.col("_del"), F.lit(-1)))
    return j.filter(present).select(*member, *[F.col(f"r.{c}").alias(c) for c in value_cols])


def list_items(commands: DataFrame, key_deletes: list[str], block: int = 1_000_000) -> DataFrame:
    """What pushes, pops and deletes leave in each list: key, pos (from the head, 0 first), value.

    ``commands`` has key, seq, op and value. No task holds a whole list or its history. A list's length is the
    running sum of +1 for a push and -1 for a pop, held at zero: a pop fails exactly where that sum falls below all
    earlier ones. The commands that succeed move the ends of the list, so each push has a slot, and the last push
    to a slot between the two ends is an item. Running sums are taken in blocks of ``block`` sequence numbers; each
    block then adds what the blocks before it left, of which there is one row a block.
    """
    deleted = commands.filter(F.col("op").isin(key_deletes)).groupBy("key").agg(F.max("seq").alias("gone"))
    live = (commands.filter(F.col("op").isin("LPUSH", "RPUSH", "LPOP", "BLPOP", "RPOP")).join(deleted, "key", "left")
            .filter(F.col("gone").isNull() | (F.col("seq") > F.col("gone"))))
    push, left = F.col("op").isin("LPUSH", "RPUSH"), F.col("op").isin("LPUSH", "LPOP", "BLPOP")
    rows = live.select("key", "seq", "value", push.alias("push"), left.alias("left"), F.floor(F.col("seq") / block).alias("block"),
                       F.when(push, 1).otherwise(-1).alias("step"))
    so_far = Window.partitionBy("key", "block").orderBy("seq", "push", "left", "value").rowsBetween(Window.unboundedPreceding, 0)
    blocks_before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    sums = rows.withColumn("sum", F.sum("step").over(so_far))
    ends = sums.groupBy("key", "block").agg(F.sum("step").alias("total"), F.min("sum").alias("lowest"))
    ends = ends.withColumn("base", F.coalesce(F.sum("total").over(blocks_before), F.lit(0)))
    ends = ends.select("key", "block", "base", F.least(F.lit(0), F.min(F.col("base") + F.col("lowest")).over(blocks_before)).alias("floor"))
    # the sum before a failing pop is the lowest so far, and the pop takes it one lower
    at = F.col("base") + F.col("sum")
    earlier = F.min("sum").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    done = sums.withColumn("earlier", earlier).join(ends, ["key", "block"]).filter(
        F.col("push") | (at >= F.least("floor", F.col("base") + F.col("earlier"))))

    moved = done.select("key", "block", "seq", "value", "push", "left",
                        F.when(F.col("left"), -F.col("step")).otherwise(0).alias("head"), F.when(F.col("left"), 0).otherwise(F.col("step")).alias("tail"))
    moved = materialised(moved.withColumn("slot", F.when(F.col("left"), F.sum("head").over(so_far)).otherwise(F.sum("tail").over(so_far) - 1)))
    ends = moved.groupBy("key", "block").agg(F.sum("head").alias("head"), F.sum("tail").alias("tail"))
    ends = ends.select("key", "block", *(F.coalesce(F.sum(c).over(blocks_before), F.lit(0)).alias(f"{c}_base") for c in ("head", "tail")),
                       *(F.sum(c).over(Window.partitionBy("key")).alias(c) for c in ("head", "tail")))
    slot = F.col("slot") + F.when(F.col("left"), F.col("head_base")).otherwise(F.col("tail_base"))
    pushed = moved.filter("push").drop("head", "tail").join(ends, ["key", "block"]).select(
        "key", "seq", "value", (slot - F.col("head")).alias("pos"), (F.col("tail") - F.col("head")).alias("length"))
    items = pushed.filter("pos >= 0 and pos < length").groupBy("key", "pos").agg(F.max_by("value", "seq").alias("value"))
    return items.select("key", F.col("pos").cast("int").alias("pos"), "value")


# ---------------------------------------------------------------------------
# Ordered folds for order-dependent commands.
# ---------------------------------------------------------------------------

class Fold:
    """A per-key state machine: ``start`` a key, ``step`` each row in seq order
    (returning output rows), ``finish`` the key (returning output rows)."""

    def start(self, key) -> object:
        raise NotImplementedError

    def step(self, state, row) -> Iterable[tuple]:
        return ()

    def finish(self, key, state) -> Iterable[tuple]:
        return ()


def ordered_fold(df: DataFrame, key: str, fold: Fold, schema: str, order: str = "seq") -> DataFrame:
    """Run ``fold`` over each key's rows in ``order``; memory holds one key's state."""
    cols = df.columns
    staged = df.repartition(key).sortWithinPartitions(key, order)
    out_cols = [c.strip().split(" ")[0] for c in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, buf = None, None, []
        for pdf in batches:
            for row in pdf[cols].itertuples(index=False, name="Row"):
                k = getattr(row, key)
                if k != current:
                    if current is not None:
                        buf.extend(fold.finish(current, state))
                    current, state = k, fold.start(k)
                buf.extend(fold.step(state, row))
            if len(buf) >= 10000:
                yield pd.DataFrame(buf, columns=out_cols)
                buf = []
        if current is not None:
            buf.extend(fold.finish(current, state))
        if buf:
            yield pd.DataFrame(buf, columns=out_cols)

    return staged.mapInPandas(run, schema)


def py_int64(text) -> int | None:
    """Python twin of ``as_int64`` for folds."""
    if text is None or not isinstance(text, str):
        return None
    t = text
    if not t or not (t.isascii() and (t.isdigit() or (t[0] == "-" and t[1:].isdigit()))):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None
