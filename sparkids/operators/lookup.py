"""Joins against small lookup tables with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def maybe_broadcast(small: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast when it holds at most ``row_limit`` rows.

    Beyond the limit the table is joined by a shuffle join; adaptive execution
    then splits skewed partitions of the large side. The count is an action, so
    pass tables that are materialized or cheap to compute.
    """
    if small.limit(row_limit + 1).count() <= row_limit:
        return F.broadcast(small)
    return small
