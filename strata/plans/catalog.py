"""Product catalogue bulk requests: mapping inference, strict validation and applying the requests.

``bulk_lines`` holds NDJSON bulk requests, one request per ``batch_id`` and
one text line per ``line_no``: an action line (``index``, ``create``,
``update`` or ``delete`` with an optional ``_index`` and ``_id``), followed by
its document except after ``delete``; an update wraps its partial document
in ``doc``.  White space around lines is ignored and empty lines are skipped.

Pairing actions with documents needs each line's predecessor, which is a
window over one request (requests are bounded in size, a few MB each), so
the pairing never gathers more than one request in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.documents import CATALOG_FIELDS, check_documents, document_field_paths
from strata.operators.mutate import write_version
from strata.sources.tables import read_table

ACTIONS = ["index", "create", "update", "delete"]
INDEX_NAME = "catalog"


def bulk_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per action: ``batch_id, line_no`` (of the action line), ``op``,
    ``doc_id`` and ``index`` from its metadata, and ``doc`` / ``doc_line_no``,
    the line that follows a non-delete action (null after a delete)."""
    lines = read_table(spark, root, "bulk_lines", ["batch_id", "line_no", "line"]).dropDuplicates(["batch_id", "line_no"])
    t = F.btrim("line", F.lit(" \t\n\v\f\r"))
    lines = lines.select("batch_id", "line_no", t.alias("t")).filter(F.col("t") != "")
    keys = F.json_object_keys("t")
    meta_obj = F.coalesce(*[F.get_json_object("t", f"$.{a}") for a in ACTIONS])
    op = F.when((F.size(keys) == 1) & keys[0].isin(*ACTIONS) & meta_obj.startswith("{"), keys[0])
    w = Window.partitionBy("batch_id").orderBy("line_no")
    tagged = lines.withColumn("looks_op", op)
    tagged = tagged.withColumn("is_doc", F.coalesce(F.lag(F.col("looks_op").isNotNull() & (F.col("looks_op") != "delete")).over(w), F.lit(False)))
    tagged = tagged.withColumn("next_t", F.lead("t").over(w)).withColumn("next_no", F.lead("line_no").over(w))
    acts = tagged.filter(F.col("looks_op").isNotNull() & ~F.col("is_doc"))

    def meta(field: str):
        return F.coalesce(*[F.get_json_object("t", f"$.{a}.{field}") for a in ACTIONS])

    has_doc = F.col("looks_op") != "delete"
    return acts.select(
        "batch_id", "line_no", F.col("looks_op").alias("op"), meta("_id").alias("doc_id"), meta("_index").alias("index"),
        F.when(has_doc, F.col("next_t")).alias("doc"), F.when(has_doc, F.col("next_no")).alias("doc_line_no"))


def catalog_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every request document that breaks the strict catalogue mapping, with the
    reason (bad_json, unknown_field, bad_type) and the smallest offending path."""
    req = bulk_requests(spark, root).filter(F.col("doc_line_no").isNotNull())
    checked = req.select("batch_id", F.col("doc_line_no").alias("line_no"), check_documents("op", "doc").alias("c"))
    return checked.filter(F.col("c.reason").isNotNull()).select(
        "batch_id", F.col("line_no").cast("int"), F.col("c.reason").alias("reason"), F.col("c.field").alias("field"))


def mapping_infer(spark: SparkSession, root: str) -> DataFrame:
    """Infer a field mapping from the request documents: each dotted path's
    first-seen type (in batch, line and in-document order), the documents
    holding it, and the documents with a value of another type (an integer in
    a float field is no conflict)."""
    req = bulk_requests(spark, root).filter(F.col("doc_line_no").isNotNull())
    paths = req.select("batch_id", "doc_line_no", document_field_paths("op", "doc").alias("p")).filter(F.col("p").isNotNull())
    vals = paths.select("batch_id", "doc_line_no", F.posexplode("p").alias("i", "v")).select(
        "batch_id", "doc_line_no", "i", F.col("v.path").alias("field"), F.col("v.type").alias("type"))
    first = vals.groupBy("field").agg(F.min_by("type", F.struct("batch_id", "doc_line_no", "i")).alias("first_type"))
    per_doc = vals.groupBy("field", "batch_id", "doc_line_no").agg(F.collect_set("type").alias("types"))
    j = per_doc.join(first, "field")
    other = F.filter("types", lambda ty: (ty != F.col("first_type"))
                     & ~((ty == "integer") & (F.col("first_type") == "float")))
    return j.groupBy("field", "first_type").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(F.when(F.size(other) > 0, 1)).alias("n_conflicts"))


def _applied_actions(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue actions with their validated documents, ``exists_before`` and ``applied``.

    Whether an action applies depends only on whether its id exists before
    it, and existence is set by the latest valid index, create or delete
    before it, so both follow from one running ``last`` over the id's actions
    instead of a per-id fold.
    """
    req = bulk_requests(spark, root).filter(F.coalesce(F.col("index"), F.lit(INDEX_NAME)) == INDEX_NAME)
    req = req.withColumn("c", F.when(F.col("doc_line_no").isNotNull(), check_documents("op", "doc")))
    valid = (F.col("op") == "delete") | (F.col("doc_line_no").isNotNull() & F.col("c.reason").isNull())
    auto_id = F.concat(F.lit("auto-"), F.col("batch_id").cast("string"), F.lit("-"), F.col("line_no").cast("string"))
    doc_id = F.coalesce(F.col("doc_id"), F.when(F.col("op").isin("index", "create"), auto_id))
    acts = req.withColumn("valid", valid).withColumn("doc_id", doc_id)
    ok = acts.filter(F.col("valid") & F.col("doc_id").isNotNull())
    setter = F.when(F.col("op").isin("index", "create"), F.lit(True)).when(F.col("op") == "delete", F.lit(False))
    ok = ok.withColumn("_set", setter)
    # An id indexed over and over is a hot key, so its running state is built in
    # three bounded steps: the last setter per (id, request) is an aggregate;
    # the state carried into each request is a window over one row per
    # (id, request); the position inside a request is a window over one request.
    per_req = ok.groupBy("doc_id", "batch_id").agg(
        F.max_by("_set", F.when(F.col("_set").isNotNull(), F.col("line_no"))).alias("_req_last"))
    across = Window.partitionBy("doc_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_req.select("doc_id", "batch_id", F.last("_req_last", ignorenulls=True).over(across).alias("_carry"))
    within = Window.partitionBy("doc_id", "batch_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    ok = (ok.join(carry, ["doc_id", "batch_id"], "left")
          .withColumn("exists_before", F.coalesce(F.last("_set", ignorenulls=True).over(within),
                                                  F.col("_carry"), F.lit(False)))
          .drop("_set", "_carry"))
    applied = ((F.col("op") == "index") | ((F.col("op") == "create") & ~F.col("exists_before"))
               | (F.col("op").isin("update", "delete") & F.col("exists_before")))
    return acts, ok.withColumn("applied", applied)


def catalog_bulk_index(spark: SparkSession, root: str) -> DataFrame:
    """Apply the bulk requests to the strict catalogue and return its live documents with versions.

    Writes the index table and a quarantine table of the actions that changed
    nothing (invalid documents, create on an existing id, update or delete of
    a missing id) under the storage root.  Each id's version counts its
    applied actions; the final document is the last applied index or create,
    with every later applied update merged over it field by field.
    """
    acts, ok = _applied_actions(spark, root)
    order = F.struct("batch_id", "line_no")
    app = ok.filter("applied")
    is_put = F.col("op").isin("index", "create")
    per_id = app.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("version"),
        F.max_by(F.col("op") != "delete", order).alias("live"),
        F.max(F.when(is_put, order)).alias("base"))
    merged = app.join(per_id.filter("live"), "doc_id").filter(
        (is_put & (order == F.col("base"))) | ((F.col("op") == "update") & (order > F.col("base"))))
    fields = [F.max_by(F.col(f"c.{f}"), F.when(F.array_contains("c.present", f), order)).alias(f) for f in CATALOG_FIELDS]
    docs = merged.groupBy("doc_id", "version").agg(*fields).select(
        "doc_id", "product_id", "name", "description", F.col("price").cast("decimal(18,2)").alias("price"),
        "category", "created_at", "reviews", F.col("version").cast("bigint"))

    failed = ok.filter(~F.col("applied")).select(
        "batch_id", "line_no", "doc_id", "op",
        F.when(F.col("op") == "create", "version_conflict").otherwise("document_missing").alias("reason"),
        F.lit(None).cast("string").alias("field"))
    invalid = acts.filter(~F.col("valid") | F.col("doc_id").isNull()).select(
        "batch_id", "line_no", "doc_id", "op",
        F.coalesce(F.col("c.reason"), F.when(F.col("doc_line_no").isNull(), "missing_document"),
                   F.lit("missing_id")).alias("reason"),
        F.col("c.field").alias("field"))
    write_version(spark, failed.unionByName(invalid), "catalog_quarantine")
    loc = write_version(spark, docs, "catalog_index")
    return spark.read.schema(docs.schema).parquet(loc)
