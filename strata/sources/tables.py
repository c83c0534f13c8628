"""Read named Parquet tables from a folder holding one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import apply_defaults


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None, schema: str | None = None) -> DataFrame:
    """Scan one table; naming the columns lets Catalyst prune the Parquet read.

    With a declared ``schema`` the files are read under it, and none is inferred from them.
    """
    apply_defaults(spark)
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """Whether the folder holds a table of that name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
