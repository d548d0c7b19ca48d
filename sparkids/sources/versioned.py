"""A keyed table kept as numbered versions in a shared folder.

Each merge writes a complete new version ``v=<n>``; Spark's job commit marks
it with ``_SUCCESS``. Readers take the newest committed version, so a merge
that stops half way leaves the previous version current, and replaying a
merge with the same number rewrites the same version instead of adding rows
twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    fs, jvm = _fs(spark, path)
    root = jvm.org.apache.hadoop.fs.Path(path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def current(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest committed version, or an empty table."""
    versions = committed_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={versions[-1]}")


def merge(
    spark: SparkSession,
    path: str,
    version: int,
    batch: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``batch`` into the newest version older than ``version`` and
    commit the result as ``version``. ``combine`` reduces the union of the
    old table and the batch to one row per key."""
    older = [v for v in committed_versions(spark, path) if v < version]
    if older:
        base = spark.read.schema(batch.schema).parquet(f"{path}/v={older[-1]}")
    else:
        base = spark.createDataFrame([], batch.schema)
    merged = combine(base.unionByName(batch))
    merged.write.mode("overwrite").parquet(f"{path}/v={version}")
    return spark.read.schema(batch.schema).parquet(f"{path}/v={version}")
