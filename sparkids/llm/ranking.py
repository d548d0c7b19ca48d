"""The best few rows of every group, first within a task, then over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTS = 64


def keep_best(rows: pa.Table, group: str, k: int) -> pa.Table:
    """The ``k`` rows of each ``group`` with the highest ``score``, ties by ``id``."""
    rows = rows.sort_by([(group, "ascending"), ("score", "descending"), ("id", "ascending")])
    value = rows[group].to_numpy()
    new = np.flatnonzero(np.r_[True, value[1:] != value[:-1]][: len(value)])
    place = np.arange(len(value)) - np.repeat(new, np.diff(np.r_[new, len(value)]))
    return rows.filter(pa.array(place < k))


def best_rows(rows: DataFrame, group: str, k: int) -> DataFrame:
    """The same over all of a DataFrame, with ``rank`` from 1. Large groups are
    first ranked in parts, so no task gets all rows of one."""
    order = [F.desc("score"), F.asc_nulls_last("id")]
    parts = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(_PARTS)))
    for keys in ([group, "part"], [group]):
        ranked = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        parts = parts.withColumn("rank", ranked).where(F.col("rank") <= k)
    return parts.drop("part")
