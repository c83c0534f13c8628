"""A Merkle tree over a data set: one digest for all rows, and for each row a proof that it belongs.

Each source has a tree of its own, whose leaves are its rows in order of doc_id, and the roots of the
sources are the leaves of a last tree. Up to ``FAN`` neighbouring nodes have one parent.

A leaf's place is found without sorting. The ids of a source are set in bitmaps of ``SPAN`` ids each, and a
directory holds the number of rows before every bitmap, so a place is that number plus the bits below
the id. Nodes are then sent to their parent by place, into the slots of one array, level by level. On
the way back each array hands down its siblings, so no more than one array a node is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import stored
from strata.operators.relational import numbered_within
from strata.sources.tables import read_table

FAN = 16
SPAN = 1 << 15  # ids in a bitmap
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value itself; null is a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: str | Column, path: str | Column = "path") -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, F.col(digest) if isinstance(digest, str) else digest, lambda own, s: F.sha2(F.concat(s["left"], own, s["right"]), 256))


def siblings(path: str | Column = "path") -> Column:
    """All siblings of a proof as one text, from the lowest level up and from left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")


def _places(rows: DataFrame) -> DataFrame:
    """Number the rows (source, doc_id, leaf, row) of each source from 0: leaf, row, ``tree``, ``width`` (rows of the source) and ``place``."""
    chunk, bit = F.shiftright("doc_id", SPAN.bit_length() - 1), F.col("doc_id").bitwiseAND(SPAN - 1)
    counts = stored(rows.groupBy("source", chunk.alias("chunk")).agg(F.bitmap_construct_agg(bit).alias("bits"), F.count("*").alias("n")), "id_bitmaps")
    whole = counts.groupBy("source").agg(F.sum("n").alias("width"))
    trees = whole.withColumn("tree", F.row_number().over(Window.orderBy(F.asc_nulls_first("source"))) - 1)  # one row for each source
    earlier = Window.partitionBy("source").orderBy(F.asc_nulls_last("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    t, c = trees.withColumnRenamed("source", "_source"), counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    directory = stored(c.join(t, c["source"].eqNullSafe(t["_source"])).select(
        "_source", F.col("chunk").alias("_chunk"), "bits", "before", "tree", "width", (F.col("n") > F.bitmap_count("bits")).alias("crowded")), "id_directory")

    byte = F.shiftright(bit, 3).cast("int")
    below = F.conv(F.hex(F.substring("bits", byte + 1, 1)), 16, 10).cast("int").bitwiseAND(F.call_function("shiftleft", F.lit(1), bit.bitwiseAND(7).cast("int")) - 1)
    rank = F.bitmap_count(F.substring("bits", F.lit(1), byte)) + F.bit_count(below)
    found = rows.join(directory, rows["source"].eqNullSafe(F.col("_source")) & chunk.eqNullSafe(F.col("_chunk")))
    kept = ["leaf", "row", "tree", "width"]
    placed = found.filter("not crowded").select(*kept, (F.col("before") + F.coalesce(rank, F.lit(0))).alias("place"))
    if directory.filter("crowded").isEmpty():
        return placed
    # ids that are null or repeated have no bit of their own
    crowd = found.filter("crowded").select(*kept, "doc_id", "before", F.monotonically_increasing_id().alias("_row"))
    numbered = numbered_within(crowd, ["tree", "before"], ["doc_id", "leaf", "_row"], "_at")
    return placed.union(numbered.select(*kept, F.col("before") + F.col("_at") - 1))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Reduce the nodes of every tree to one: a table of slot arrays for each level, from the leaves up.

    ``nodes`` has tree, place, width and digest; other columns stay in the slots of the first level.
    """
    levels = []
    while True:
        slot = F.struct((F.col("place") % FAN).cast("int").alias("slot"), *(c for c in nodes.columns if c not in ("tree", "place", "width")))
        joined = F.sha2(F.array_join(F.col("slots.digest"), ""), 256)
        run = nodes.groupBy("tree", F.floor(F.col("place") / FAN).alias("place"), "width").agg(F.array_sort(F.collect_list(slot)).alias("slots"))
        # a single leaf is its own root
        run = run.withColumn("digest", F.when(F.col("width") > 1, joined).otherwise(F.col("slots")[0]["digest"]))
        levels.append(stored(run.withColumn("width", F.ceil(F.col("width") / FAN)), "merkle_level"))
        nodes = levels[-1].filter("width > 1").select("tree", "place", "width", "digest")
        if nodes.isEmpty():
            return levels


def _beside(slots: Column, slot: Column) -> Column:
    """The siblings of a slot, as a list of one step; an only leaf has no step."""
    digests = slots["digest"]
    step = F.struct(F.array_join(F.slice(digests, 1, slot), "").alias("left"), F.array_join(F.slice(digests, slot + 2, FAN), "").alias("right"))
    return F.array(step)


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of all trees with their paths. ``tops`` has for each tree its ``top`` path, ``subroot`` and ``root``."""
    upper = None
    for runs in reversed(levels):
        runs = runs.join(tops, "tree")
        path = F.col("top")
        if upper is not None:
            up = upper.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("slots").alias("_slots"), F.col("path").alias("_path"))
            runs = runs.join(up, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / FAN) == F.col("_place")) & (F.col("width") > 1), "left")
            path = F.when(F.col("width") > 1, F.concat(_beside(F.col("_slots"), (F.col("place") % FAN).cast("int")), "_path")).otherwise(path)
        upper = runs.withColumn("path", path).select("tree", "place", "slots", "leaves", "path", "subroot", "root")
    own = F.when(F.col("leaves") > 1, F.concat(_beside(F.col("slots"), F.col("leaf.slot")), "path")).otherwise(F.col("path"))
    return upper.select("*", F.explode("slots").alias("leaf")).select("leaf.*", own.alias("path"), "subroot", "root")


def merkle_tree(rows: DataFrame) -> DataFrame:
    """Every row of ``rows`` with its proof: adds ``path``, ``subroot`` (of its source) and ``root``.

    ``rows`` has doc_id (long), source (string) and leaf (the row's digest as hex text); other columns are
    kept. ``path`` lists the siblings ``left`` and ``right`` of each node from the leaf to the root; see
    :func:`folded`. Sources are in order of their bytes, a null one first. Rows that share an id are in order of
    their leaves, and rows without an id come last in their source. An empty table gives an empty one.
    """
    leaves = stored(_places(rows.select("source", "doc_id", "leaf", F.struct(*rows.columns).alias("row"))).withColumnRenamed("leaf", "digest"), "merkle_leaves")
    levels = _levels(leaves)
    subroots = levels[0].limit(0).select("tree", "digest")
    for level in levels:
        subroots = subroots.union(level.filter("width = 1").select("tree", "digest"))
    sizes = leaves.select("tree", F.col("width").alias("leaves")).distinct()
    subroots = stored(subroots.join(sizes, "tree"), "merkle_subroots")
    n_trees = subroots.count()
    above = _levels(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(n_trees).cast("long").alias("width"), "digest", F.struct("tree", "leaves").alias("row")))
    root = above[-1].filter("width = 1").select("digest", F.lit(n_trees).alias("leaves"))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    top = root.select(F.lit(0).alias("tree"), nothing.alias("top"), F.col("digest").alias("subroot"), F.col("digest").alias("root"), "leaves")
    tops = _paths(above, top).select("row.*", F.col("path").alias("top"), F.col("digest").alias("subroot"), "root")
    return _paths(levels, stored(tops, "merkle_tops")).select("row.*", "path", "subroot", "root")


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's proof, checked against the root; for some documents with the letters of the text changed to lower case."""
    docs = read_table(spark, tables, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    others = ["doc_id", "source", "lang", "n_chars"]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(*others, F.translate("text", LETTERS, LETTERS.lower())))
    leaves = stored(docs.select("doc_id", "source", row_digest(*others, "text").alias("leaf"), changed.alias("changed")), "document_leaves")
    proofs = merkle_tree(leaves).withColumn("folded_root", folded(F.coalesce("changed", "leaf")))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
