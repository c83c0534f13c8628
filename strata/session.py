"""Session settings and the shared storage area used for written table versions."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and Arrow for the few pandas-backed steps. These get whole texts, so
# their batches are limited by size too: a Python worker holds each batch several times.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.filterPushdown": "true",
}


def get_session(master: str | None = None, app_name: str = "strata", **conf) -> SparkSession:
    """Return a session with the library's defaults applied.

    On a cluster pass ``master=None`` and let the launcher decide; tests pass
    ``local[*]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    merged = {**DEFAULT_CONF, "spark.ui.enabled": "false", **conf}
    for k, v in merged.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on (idempotent)."""
    for k, v in DEFAULT_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static settings cannot change on a live session
            pass


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written table versions and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    context's checkpoint dir).  Only a local session with neither set gets a
    private temporary folder; a cluster session without one is an error,
    because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
        root = tempfile.mkdtemp(prefix="strata-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the storage root for one written table version."""
    return f"{storage_root(spark)}/strata/{name}/v-{uuid.uuid4().hex}"
