"""Relational building blocks: latest row per key, top-n per group, calendars, numbering.

All of them avoid single-task plans on large inputs:

* ``latest_per_key`` is an aggregate (``max_by`` on a struct), so a hot key is
  merged map-side instead of sorted in one task.
* ``top_n_per_group`` uses ``row_number() <= n``, which Spark plans with a
  partial ``WindowGroupLimit`` before the shuffle.
* ``consecutive_ids`` numbers rows globally without an unpartitioned window:
  rows are range-partitioned and sorted, checkpointed with their partition
  index, numbered inside each partition, and shifted by the row counts of the
  earlier partitions (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """The row with the greatest ``order`` per key (ties must be broken by ``order``)."""
    cols = [c for c in df.columns]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order_struct).alias("_r"))
    return agg.select("_r.*")


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, pos_col: str = "position") -> DataFrame:
    """Rows ranked 1..n per group by ``order`` (which should end with a unique key)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos_col, F.row_number().over(w).cast("int")).filter(F.col(pos_col) <= n)


def day_calendar(bounds: DataFrame, lo: str, hi: str, step_days: int = 1, name: str = "day") -> DataFrame:
    """One row per date from ``lo`` to ``hi`` (a one-row frame), every ``step_days``."""
    return bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi), F.expr(f"INTERVAL {step_days} DAY"))).alias(name))


def fill_calendar(values: DataFrame, day_col: str, step_days: int, fills: dict[str, Column]) -> DataFrame:
    """Left-join ``values`` onto the full calendar between its first and last ``day_col``."""
    bounds = values.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    cal = day_calendar(bounds, "lo", "hi", step_days, day_col)
    joined = cal.join(values, day_col, "left")
    return joined.select(day_col, *[F.coalesce(F.col(c), v).alias(c) for c, v in fills.items()],
                         *[c for c in values.columns if c != day_col and c not in fills])


def consecutive_ids(df: DataFrame, order: list[Column], name: str = "id", start: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """Number all rows ``start, start+1, ...`` in ``order`` without a single-task window.

    The range-partitioned, sorted rows are checkpointed (reliably, to the
    session's checkpoint folder) together with their partition index and
    local position, so both the per-partition counts and the numbering read
    the same materialised partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from strata.session import storage_root

    storage_root(spark)  # make sure a reliable checkpoint folder is set
    staged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # one row per partition: a proven size bound
    out = staged.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + F.lit(start)).cast("bigint")) \
              .drop("_pid", "_mid", "_off", "_first")


def global_rank(df: DataFrame, value: str, descending: bool = True, name: str = "rank",
                tiebreak: list[Column] | None = None) -> DataFrame:
    """SQL ``RANK()`` over the whole frame: 1 plus the number of rows with a better value."""
    order = [F.desc(value) if descending else F.asc(value)] + (tiebreak or [])
    numbered = consecutive_ids(df, order, "_rn")
    firsts = numbered.groupBy(value).agg(F.min("_rn").alias(name))
    return numbered.join(firsts, value).drop("_rn")


def numbered_within(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 1 in ``order``, without one task holding a whole group.

    All rows are numbered in one go, by group and then by ``order``, and each group's first number is taken off.
    """
    numbered = consecutive_ids(df, [F.col(c) for c in [*group, *order]], "_id")
    firsts = numbered.groupBy(*group).agg(F.min("_id").alias("_from"))
    return numbered.join(firsts, group).withColumn(name, F.col("_id") - F.col("_from") + 1).drop("_id", "_from")


def materialised(df: DataFrame) -> DataFrame:
    """Write rows that several later steps read to the shared storage area, so that they are worked out once."""
    from strata.session import new_location

    path = new_location(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (such as a global aggregate) to every row.

    The one row becomes a single scalar subquery returning a struct, so Spark
    evaluates it once and no join is planned.
    """
    s = one_row.select(F.struct(*one_row.columns).alias("_s")).scalar()
    return df.select("*", *[s[c].alias(c) for c in one_row.columns])


def running_total(df: DataFrame, order: list[Column], value: str, name: str = "running",
                  partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` in ``order`` over the whole frame, as a distributed prefix sum.

    Rows are range-partitioned and sorted; each partition computes its local
    cumulative sums in one pass (``mapInPandas`` keeps the sorted order), the
    result is checkpointed, and each partition is shifted by the totals of
    the partitions before it (one small row per partition).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from strata.session import storage_root

    storage_root(spark)
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())
    schema = StructType(list(sorted_df.schema.fields) + [StructField("_local", LongType())])

    def local(batches):
        carry = 0
        for pdf in batches:
            cs = pdf[value].fillna(0).astype("int64").cumsum() + carry
            if len(cs):
                carry = int(cs.iloc[-1])
            pdf = pdf.assign(_local=cs.astype("int64"))
            yield pdf

    staged = sorted_df.mapInPandas(local, schema).checkpoint(eager=True)
    totals = staged.groupBy("_pid").agg(F.sum(value).alias("_t"))
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = staged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")  # one row per partition
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint")).drop("_pid", "_local", "_off")
