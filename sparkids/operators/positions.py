"""Global positions in a sort order, computed without a single-task window.

Rows are range-partitioned on the order keys and sorted inside each partition.
A small table of per-partition totals gives each partition its offset, which is
broadcast back. The range-partitioned rows are checkpointed first, so both
passes over them see the same partitions even after a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkids.operators.lookup import maybe_broadcast
from sparkids.session import shuffle_partitions


def _ranged(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows range-partitioned and sorted by ``keys``, with their partition
    (_pid) and their place in it (_seq)."""
    return (
        df.repartitionByRange(shuffle_partitions(df.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def running_totals(
    df: DataFrame, order: Sequence[str], group: Sequence[str], values: Sequence[str], suffix: str = "_total"
) -> DataFrame:
    """Add, for each column of ``values``, its sum over the rows of the group
    up to and including this one in ``order``."""
    group = list(group)
    ranged = _ranged(df, [*group, *order])
    here = Window.partitionBy("_pid", *group).orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_pid", *group).agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    offsets = sums.select(
        "_pid", *group, *[F.coalesce(F.sum(f"_sum_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values]
    )
    local = ranged.withColumns({f"{v}{suffix}": F.coalesce(F.sum(v).over(here), F.lit(0)) for v in values})
    joined = local.join(maybe_broadcast(offsets), ["_pid", *group])
    totals = {f"{v}{suffix}": F.col(f"{v}{suffix}") + F.col(f"_off_{v}") for v in values}
    return joined.withColumns(totals).drop("_pid", "_seq", *[f"_off_{v}" for v in values])


def prefix_positions(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    weight: str | None = None,
    out: str = "start",
) -> DataFrame:
    """Add ``out``: the number of rows (or the summed ``weight``) that come
    before each row within its ``group`` when sorted by ``order``.

    ``order`` should be a total order within a group; rows that tie get
    distinct positions in an unspecified order.
    """
    group = list(group)
    if weight:
        totals = running_totals(df, order, group, [weight], suffix="_upto")
        start = F.col(f"{weight}_upto") - F.coalesce(F.col(weight), F.lit(0))
        return totals.withColumn(out, start.cast("long")).drop(f"{weight}_upto")
    ranged = _ranged(df, [*group, *order])
    first = ranged.groupBy("_pid", *group).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_tot"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = first.select(
        "_pid", *group, (F.coalesce(F.sum("_tot").over(before), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return (
        ranged.join(maybe_broadcast(offsets), ["_pid", *group])
        .withColumn(out, (F.col("_seq") + F.col("_shift")).cast("long"))
        .drop("_pid", "_seq", "_shift")
    )


def ordinal_codes(df: DataFrame, group: str, value: str, out: str = "code") -> DataFrame:
    """Number the distinct non-null ``value``s of each ``group`` 0..k-1 in
    ascending binary (code point) order."""
    distinct = df.select(group, value).where(F.col(value).isNotNull()).distinct()
    return prefix_positions(distinct, [value], [group], out=out)


def copy_positions(df: DataFrame, start: str, count: str, out: str = "position") -> DataFrame:
    """Expand a row that stands for ``count`` identical copies into one row per
    copy, numbered ``start`` .. ``start + count - 1``."""
    return df.withColumn(
        out, F.explode(F.sequence(F.col(start), F.col(start) + F.col(count) - 1))
    )
