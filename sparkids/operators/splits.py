"""Site assignment, seeded shards, holdout splits and evaluation batches.

Rows that are exact copies of each other share a key. The position-based
operators collapse copies to (key, copies), place keys in a global order with
:func:`prefix_positions`, and expand the copies again, so copies of one key may
fall on both sides of a boundary while every count stays exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkids.constants import SITE_CLASSES
from sparkids.operators.lookup import maybe_broadcast
from sparkids.operators.positions import copy_positions, prefix_positions


def _site_map(site_classes: Mapping[int, Sequence[int]]):
    by_class: dict[int, list[int]] = {}
    for site, classes in site_classes.items():
        for c in classes:
            by_class.setdefault(c, []).append(site)
    pairs = []
    for c, sites in sorted(by_class.items()):
        pairs += [F.lit(c), F.array(*[F.lit(s).cast("int") for s in sorted(sites)])]
    return F.create_map(*pairs)


def check_site(site: int, site_classes: Mapping[int, Sequence[int]] = SITE_CLASSES) -> Sequence[int]:
    """Classes of one site; an unknown site number is an error."""
    if site not in site_classes:
        raise ValueError(f"site must be one of {sorted(site_classes)}, got {site}")
    return site_classes[site]


def assign_sites(
    df: DataFrame, label: str, site_classes: Mapping[int, Sequence[int]] = SITE_CLASSES
) -> DataFrame:
    """One output row per input row and site whose class set holds its class.

    A literal class-to-sites map is exploded, so this is a narrow operation.
    """
    sites = F.try_element_at(_site_map(site_classes), F.col(label))
    return df.withColumn("site", F.explode(sites))


def filter_classes(df: DataFrame, label: str, allowed: Sequence[int]) -> DataFrame:
    """Keep the rows whose class is in ``allowed``."""
    return df.where(F.col(label).isin(list(allowed)))


def site_summary(
    df: DataFrame, label: str, site_classes: Mapping[int, Sequence[int]] = SITE_CLASSES
) -> DataFrame:
    """(site, classes, n_rows, share) from per-class counts.

    Counting happens once per class; the sites are then summed from that small
    table, so shared rows count once per site and shares can sum above 1.
    """
    per_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    per_class = per_class.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    return (
        assign_sites(per_class, label, site_classes)
        .groupBy("site")
        .agg(
            F.array_sort(F.collect_set(F.col(label).cast("int"))).alias("classes"),
            F.sum("_n").cast("long").alias("n_rows"),
            F.first("_total").alias("_total"),
        )
        .select("site", "classes", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share"))
    )


def _numbered(df: DataFrame, key: str, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key of ``df`` with ``_copies`` and ``_start``, the rows before
    it in ``order``.

    Only the keys are sorted and numbered; the other columns join their key
    afterwards and are shuffled once. A null key fails the job.
    """
    keys = df.select(*by, _present(key).alias(key)).groupBy(*by, key).agg(F.count(F.lit(1)).alias("_n"))
    places = prefix_positions(keys, order, by, weight="_n", out="_start").select(*by, key, "_start")
    return _collapse(df, key, by).join(places, [*by, key])


def _present(key: str):
    return F.when(F.col(key).isNull(), F.raise_error(F.lit(f"null in {key}"))).otherwise(F.col(key))


def _collapse(df: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    others = [c for c in df.columns if c not in (key, *by)]
    return df.groupBy(*by, key).agg(
        F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in others]
    )


def _seeded_order(key, seed: int):
    return F.xxhash64(F.lit(seed), F.col(key) if isinstance(key, str) else key)


# Integer division: doubles are inexact from about 1e11 rows on.
SHARD_OF_POSITION = "((_p + 1) * _shards - 1) div _N"


def assign_shards(
    df: DataFrame, key: str, max_shard_rows: int = 250_000, seed: int = 0, by: Sequence[str] = ("site",)
) -> DataFrame:
    """Add ``shard``: each group of ``by`` with N rows gets
    n = ceil(N / max_shard_rows) shards, and shard i holds exactly
    floor((i+1)N/n) - floor(iN/n) rows of a seeded random order.

    Rows are counted by the first 16 bits of their place in that order, which
    settles the shard of nearly all of them without a sort or shuffle. Only rows
    that share these bits with the end of a shard are numbered. A null key fails
    the job. ``df`` is read a few times.
    """
    by = list(by)
    hashed = df.withColumn("_h", _seeded_order(_present(key), seed)).withColumn("_bin", F.shiftright("_h", 48))
    group = Window.partitionBy(*by)
    before = group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = hashed.groupBy(*by, "_bin").agg(F.count(F.lit(1)).alias("_here"))
    bins = bins.withColumns({"_N": F.sum("_here").over(group), "_start": F.coalesce(F.sum("_here").over(before), F.lit(0))})
    bins = bins.withColumn("_shards", F.ceil(F.col("_N") / F.lit(max_shard_rows)))
    first = bins.withColumn("_p", F.col("_start")).withColumn("shard", F.expr(SHARD_OF_POSITION).cast("int"))
    last = F.expr(SHARD_OF_POSITION).cast("int") != F.col("shard")
    bins = first.withColumn("_p", F.col("_start") + F.col("_here") - 1).withColumn("_cut", last).drop("_p", "_here").checkpoint(eager=True)

    rows = hashed.join(maybe_broadcast(bins), [*by, "_bin"])
    settled = rows.where(~F.col("_cut")).select(*df.columns, "shard")
    if not bins.where("_cut").limit(1).count():
        return settled
    place = F.row_number().over(Window.partitionBy(*by, "_bin").orderBy("_h", key))
    numbered = rows.where("_cut").withColumn("_p", F.col("_start") + place - 1)
    return settled.unionByName(numbered.select(*df.columns, F.expr(SHARD_OF_POSITION).cast("int").alias("shard")))


def assign_batches(df: DataFrame, key: str, size: int = 32, by: Sequence[str] = ()) -> DataFrame:
    """Add ``batch`` = floor(position / size) with rows in ``key`` order;
    the last batch may be short."""
    rows = copy_positions(_numbered(df, key, by, [key]), "_start", "_copies", "_p")
    return rows.withColumn("batch", F.floor(F.col("_p") / F.lit(size)).cast("long")).drop(
        "_start", "_copies", "_p"
    )


def kth_smallest(df: DataFrame, value: str, k: int) -> tuple[int, int]:
    """The k-th smallest (from 1) of the whole numbers in ``value``, and how many
    rows are smaller.

    Nothing is sorted: each pass counts rows by the next 16 bits of their value
    and keeps only those that share all bits so far with the one looked for.
    """
    inside, before, count, shift = F.lit(True), 0, None, 64
    while shift:
        shift = 0 if count is not None and count <= 1 << 16 else shift - 16
        leading = F.shiftright(F.col(value).cast("long"), shift)
        for found, count in sorted(df.where(inside).groupBy(leading).count().collect()):
            if before + count >= k:
                break
            before += count
        inside = leading == found
    return found, before


def train_test_split(df: DataFrame, key: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``in_holdout``: exactly ceil(test_size * N) rows, chosen by a seeded
    hash order of ``key`` that does not depend on partitioning.

    The last hash of the holdout is found by counting, so rows are neither sorted
    nor shuffled. ``df`` is read a few times; pass a stored table.
    """
    hashed = df.withColumn("_h", _seeded_order(key, seed))
    k = math.ceil(test_size * df.count())
    if not k:
        return df.withColumn("in_holdout", F.lit(False))
    edge, before = kth_smallest(hashed, "_h", k)
    clear = hashed.where(F.col("_h") != edge).withColumn("in_holdout", F.col("_h") < edge)
    # Copies of the key at the edge may fall on both sides.
    last = prefix_positions(_collapse(hashed.where(F.col("_h") == edge), key, ()), [key], (), weight="_copies", out="_start")
    last = copy_positions(last, "_start", "_copies", "_p").withColumn("in_holdout", F.col("_p") < k - before)
    return clear.unionByName(last.select(*clear.columns)).drop("_h")
