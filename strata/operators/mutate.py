"""Row-level changes on immutable tables: each operator returns the next version.

Parquet tables take no UPDATE, DELETE or MERGE, so a change is a projection
(update), a filter (delete) or a join (upsert, insert-ignore) over the rows it
may touch. ``strata.operators.versions`` finds the files with those rows and
writes them anew; ``write_version`` stores a whole table in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_location


def update_where(df: DataFrame, cond: Column, sets: dict[str, Column], flag: str = "changed") -> DataFrame:
    """``UPDATE df SET ... WHERE cond``: right-hand sides see the old row; a null
    condition leaves the row unchanged.  Adds a boolean ``flag`` column."""
    hit = F.coalesce(cond, F.lit(False))
    cols = [F.when(hit, sets[c]).otherwise(F.col(c)).alias(c) if c in sets else F.col(c) for c in df.columns]
    return df.select(*cols, hit.alias(flag))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """``DELETE FROM df WHERE cond``: rows whose condition is null stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def upsert(target: DataFrame, proposals: DataFrame, key: str, sets: list[str],
           action: str = "action") -> DataFrame:
    """``INSERT ... ON CONFLICT (key) DO UPDATE SET`` with one proposal per key.

    A full outer join with presence flags (not ``coalesce``, which would lose a
    proposed NULL): matched keys take the proposed ``sets`` columns, new keys
    are inserted, the rest are unchanged.
    """
    t = target.withColumn("_t", F.lit(True))
    p = proposals.select(key, *[F.col(c).alias(f"_p_{c}") for c in sets]).withColumn("_p", F.lit(True))
    j = t.join(p, key, "full_outer")
    cols = []
    for c in target.columns:
        if c == key:
            cols.append(F.col(key))
        elif c in sets:
            cols.append(F.when(F.col("_p"), F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    act = F.when(F.col("_t").isNull(), "inserted").when(F.col("_p").isNull(), "unchanged").otherwise("updated")
    return j.select(*cols, act.alias(action))


def insert_ignore(target: DataFrame, proposals: DataFrame, key: str) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: the proposals whose key the target lacks."""
    return proposals.join(target.select(key), key, "left_anti")


def write_version(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` in a fresh folder and return its path."""
    loc = new_location(spark, name)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(loc)
    return loc


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-null child key values with no parent row, and how many child rows carry each.

    The child is counted per value first (partial aggregation merges hot
    values), then anti-joined with the distinct parent keys.
    """
    counts = child.filter(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("child_key")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    parents = parent.select(F.col(parent_col).alias("child_key")).distinct()
    return counts.join(parents, "child_key", "left_anti")
