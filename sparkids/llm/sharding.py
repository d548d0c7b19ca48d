"""Shards of nearly equal size, each holding one range of keys.

Sampled splitters cut the key space: rows are drawn with a chance in proportion
to their size, and quantiles of the sample become range boundaries. Ranges that
turn out overfull are sampled again and subdivided, so no task gets much more
than its part, also where one key has a third of all rows. Running sizes within
the ranges then place every row in its shard.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkids.llm.rows import REST, rest_of, stored, unpack
from sparkids.session import shuffle_partitions

DRAWS_PER_RANGE = 32
_RUNNING = "before long, row long, shard int"


def shard_by_size(rows: DataFrame, shards: int = 8, key: str = "doc_id", size: str = "size") -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's
    number within its shard, from 0 without gaps.

    Rows are ordered by ``key``, null first; rows with one key in any order. A
    shard's total ``size`` differs from an equal part by less than the largest
    row. Null and negative sizes count as 0. More shards than rows leave some
    empty. Existing columns named ``shard`` or ``slot`` are replaced. Pass only
    the columns that are needed: the rows are written to the shared working
    folder twice.
    """
    weight = F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0))
    named = rows.select(F.col(key).alias("key"), weight.alias("weight"), F.monotonically_increasing_id().alias("tie"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias(REST))
    named = stored(named, "sharding")
    splitters, sums = _splitters(named, max(4 * shards, 2 * shuffle_partitions(rows.sparkSession)))
    total = max(1, sum(sums.values()))
    offsets, offset = [], 0
    for r in range(len(splitters) + 1):
        offsets.append((r, offset))
        offset += sums.get(r, 0)
    spark = rows.sparkSession
    in_range = Window.partitionBy("range").orderBy("key", "tie")
    before = F.sum("weight").over(in_range) - F.col("weight") / 2  # the row's middle
    place = F.floor((F.col("offset") + before) * shards / total)
    placed = (
        _ranged(named, splitters)
        .join(F.broadcast(spark.createDataFrame(offsets, "range int, offset long")), "range")
        .withColumn("shard", F.least(F.lit(shards - 1), place).cast("int"))
        .withColumn("row", F.row_number().over(Window.partitionBy("range", "shard").orderBy("key", "tie")))
    )
    placed = stored(placed.select("range", "shard", "row", REST), "sharding")
    filled: dict[int, int] = defaultdict(int)
    starts = []
    for r, shard, count in sorted(placed.groupBy("range", "shard").count().collect()):
        starts.append((r, shard, filled[shard]))
        filled[shard] += count
    known = F.broadcast(spark.createDataFrame(starts, "range int, shard int, start long"))
    done = placed.join(known, ["range", "shard"]).withColumn("slot", F.col("start") + F.col("row") - 1)
    return unpack(done, rows, ["shard", "slot"])


def _ranged(rows: DataFrame, splitters: list[tuple]) -> DataFrame:
    """``rows`` with ``range``, the number of splitters up to their key."""
    shared = rows.sparkSession.sparkContext.broadcast(splitters)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("key").to_pylist(), batch.column("tie").to_pylist(), strict=True)
            found = [bisect.bisect_right(shared.value, _sortable(*k)) for k in keys]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], [*batch.schema.names, "range"])

    return rows.mapInArrow(find, T.StructType([*rows.schema, T.StructField("range", T.IntegerType())]))


def _sortable(key: object, tie: int) -> tuple:
    return (0, 0, tie) if key is None else (1, key.encode() if isinstance(key, str) else key, tie)


def _splitters(rows: DataFrame, ranges: int) -> tuple[list[tuple], dict[int, int]]:
    """Boundaries of at least ``ranges`` ranges, none with more than twice an
    equal part unless a single row has it, and the size of each range."""
    total = rows.agg(F.sum("weight")).first()[0] or 0
    part = max(1.0, total / ranges)
    splitters: list[tuple] = []
    over = {0: total}
    seed = 0
    while over:
        chance = F.col("weight") * DRAWS_PER_RANGE / part
        drawn = _ranged(rows, splitters).where(F.col("range").isin(list(over))).where(F.rand(seed) < chance)
        samples = defaultdict(list)
        for r, key, tie, weight in drawn.select("range", "key", "tie", "weight").collect():
            samples[r].append((_sortable(key, tie), max(weight, part / DRAWS_PER_RANGE)))
        new = set(splitters)
        for sample in samples.values():
            reached, step = 0.0, part
            for key, stands_for in sorted(sample):
                reached += stands_for
                if reached >= step:
                    new.add(key)
                    step = reached + part
        splitters, seed = sorted(new), seed + 1
        found = _ranged(rows, splitters).groupBy("range").agg(F.sum("weight"), F.count("*"), F.max("weight")).collect()
        sums = {r: size for r, size, _, _ in found}
        over = {r: size for r, size, count, largest in found if count > 1 and size > 2 * part + largest}
    return splitters, sums
