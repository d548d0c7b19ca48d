"""Sums of equally long arrays, position by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_arrays(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., column): the arrays of each group added up. Every task sends one
    partial sum per group and position."""
    cells = df.select(*by, F.posexplode(column).alias("_pos", "_value"))
    added = cells.groupBy(*by, "_pos").agg(F.sum("_value").alias("_value"))
    in_order = F.array_sort(F.collect_list(F.struct("_pos", "_value")))
    return added.groupBy(*by).agg(F.transform(in_order, lambda c: c["_value"]).alias(column))
