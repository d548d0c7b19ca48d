"""Parquet tables stored in buckets.

Rows with equal keys lie in one bucket, one file each. A job that groups by the
keys reads whole buckets and needs no shuffle, however often it runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkids.session import shuffle_partitions


def save_bucketed(df: DataFrame, path: str, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Write ``df`` in ``buckets`` buckets (as many as shuffles have partitions,
    unless given) and return the stored table."""
    spark = df.sparkSession
    buckets = buckets or shuffle_partitions(spark)
    name = f"bucketed_{uuid.uuid4().hex}"
    dealt = df.repartition(buckets, *keys)
    dealt.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    layout = spark.createDataFrame([(buckets, list(keys), columns)], "buckets int, keys array<string>, columns string")
    layout.write.mode("overwrite").parquet(f"{path}.layout")
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`save_bucketed` stored at ``path``, also in a later session."""
    layout = spark.read.parquet(f"{path}.layout").first()
    keys = ", ".join(f"`{k}`" for k in layout["keys"])
    name = f"bucketed_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} ({layout['columns']}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
        f"INTO {layout['buckets']} BUCKETS LOCATION '{path}'"
    )
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name was needed to learn the layout only
    return stored
