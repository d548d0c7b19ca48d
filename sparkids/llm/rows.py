"""Carrying the other columns of a table through an operator.

Operators on documents work on a few named columns. The rest travels in one
struct column, so no column of the input can clash with a name used inside.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkids.session import workspace

REST = "rest"


def rest_of(df: DataFrame, *used: str) -> Column:
    """All columns of ``df`` but ``used``, as one struct column."""
    rest = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return F.struct(*rest or [F.lit(True).alias("none")]).alias(REST)


def unpack(df: DataFrame, like: DataFrame, made: Sequence[str]) -> DataFrame:
    """The columns of ``like`` in their order, then the other ``made`` columns.

    A column of ``like`` that has the name of a made column is replaced by it.
    """
    old = [F.col(c) if c in made else F.col(f"{REST}.`{c}`").alias(c) for c in like.columns]
    return df.select(*old, *[c for c in made if c not in like.columns])


class Shared:
    """A broadcast of any object of this package. It is sent with its class, so
    executors need no copy of the package."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._data, self._value = spark.sparkContext.broadcast(cloudpickle.dumps(value)), None

    def __getstate__(self) -> dict:
        return {"_data": self._data, "_value": None}

    @property
    def value(self) -> Any:
        if self._value is None:
            self._value = pickle.loads(self._data.value)
        return self._value

    def destroy(self) -> None:
        self._data.destroy()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder of the shared working folder and
    read it back. What is built on the result never recomputes ``df``, and a
    lost executor loses none of it."""
    path = workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that an operator stores for its own later steps, and removes together
    once their results are stored in turn."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._paths = spark, []

    def store(self, df: DataFrame, job: str) -> DataFrame:
        path = workspace(self._spark, job)
        self._paths.append(path)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        while self._paths:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop())
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
