"""Versions of a table that share files: a change writes anew only the files that hold rows it touches.

A version is a folder. ``data`` has the files that it wrote itself, ``files`` lists those that it shares with
earlier versions or with the plain Parquet table that the first change started from, so these must stay as long
as the version does. A change asks Spark in which files the touched rows lie, reads those alone, and never
alters a file. It pays where the rows of a change lie together, such as new orders in a table written by date.

The lists of files are all that the driver sees of a table.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_location


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a version, or of a plain Parquet table without partition folders."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/files")
    if not files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(files):
        return spark.read.parquet(path)
    own = spark.read.parquet(f"{path}/data")
    shared = [r.path for r in spark.read.schema("path string").parquet(f"{path}/files").collect()]
    return spark.read.schema(own.schema).parquet(f"{path}/data", *shared)


def _path(uri: str) -> str:
    """A file's path from either of Spark's forms of it, which differ in the slashes of local files."""
    return unquote(uri).replace("file:///", "file:/", 1)


def parted_by_touch(table: DataFrame, touched: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The rows of the files that hold a touched row, and the rows of all other files.

    ``table`` comes from ``read_version``; ``touched`` keeps the touched rows of a frame, by a filter or a semi join.
    """
    spark, place = table.sparkSession, "_file_path"
    hit = {_path(r[0]) for r in touched(table.withColumn(place, F.col("_metadata.file_path"))).select(place).distinct().collect()}

    def rows(paths: list[str]) -> DataFrame:
        if not paths:
            return spark.createDataFrame([], table.schema)
        return spark.read.schema(table.schema).parquet(*paths)

    files = sorted(map(_path, table.inputFiles()))
    if not hit.issubset(files):
        raise ValueError(f"touched files are not of this table: {sorted(hit.difference(files))[:3]}")
    return rows([f for f in files if f in hit]), rows([f for f in files if f not in hit])


def write_changed(name: str, changed: DataFrame, kept: DataFrame, cluster_by: str | None = None) -> str:
    """Write a version of table ``name`` from ``changed`` rows and the files of ``kept``; return its folder.

    ``cluster_by`` sorts rows that a join has scattered, so that later changes meet few files again.
    """
    spark = changed.sparkSession
    location = new_location(spark, name)
    rows = changed.repartitionByRange(cluster_by).sortWithinPartitions(cluster_by) if cluster_by else changed
    rows.write.parquet(f"{location}/data")
    shared = [(_path(f),) for f in kept.inputFiles()]
    spark.createDataFrame(shared, "path string").coalesce(1).write.parquet(f"{location}/files")
    return location
