"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import stored


def _to_smallest(links: DataFrame, upper: bool) -> DataFrame:
    """Link each node's larger neighbours (``upper``), or its smaller ones and itself, to its smallest neighbour."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(turned) if upper else links  # links lead from the larger node to the smaller
    least = around.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
    near = around.join(least, "a")
    if upper:
        new = near.filter("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    else:
        new = near.select(F.col("b").alias("a"), F.col("_m").alias("b")).union(least.select("a", F.col("_m").alias("b")))
    return new.filter("a > b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node of the component of every linked node but the smallest itself: (a, root).

    ``links`` has two columns of node ids. Each round halves long chains at least; rounds go on until
    every node links to its root alone.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct(), "component_links")
    seen = None
    while True:
        links = stored(_to_smallest(_to_smallest(links, upper=True), upper=False), "component_links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.withColumnRenamed("b", "root")
        seen = state
