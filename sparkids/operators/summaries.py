"""Summaries of numeric columns that can be stored and merged.

A summary holds counts, the mean, the squared deviations and sketches of the
distinct values and quantiles of a column. Summaries of separate rows merge into
that of all rows, so a new day or capture needs no earlier row again.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Standard error of distinct counts below 1 %, rank error of quantiles below 0.5 %.
_DISTINCT_SIZE = 14
_QUANTILE_SIZE = 1000


def summarize(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), sketches: bool = True) -> DataFrame:
    """(by..., column, rows, missing, mean, squares, low, high, distinct, quantiles)
    for every column, in one aggregation. NaN counts as missing.

    ``squares`` are the summed squared deviations from the mean. Without
    ``sketches`` the last two columns are left out.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    names = ["missing", "mean", "squares", "low", "high", *(["distinct", "quantiles"] if sketches else [])]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x + F.lit(0.0))  # turns -0.0 into 0.0
        values = [F.count_if(x.isNull()), F.avg(x), F.var_pop(x) * F.count(x), F.min(x), F.max(x)]
        if sketches:
            key = F.when(x.isNotNull(), F.xxhash64(x))
            values += [F.hll_sketch_agg(key, _DISTINCT_SIZE), F.kll_sketch_agg_double(x, _QUANTILE_SIZE)]
        aggs += [v.alias(f"{name}{i}") for name, v in zip(names, values)]
    stats = df.groupBy(*by).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"), *[F.col(f"{n}{i}").alias(n) for n in names]) for i, c in enumerate(cols)]
    return stats.select(*by, F.inline(F.array(*rows)))


def batch_summaries(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The same summaries of all rows without sketches, as one row per column and
    task for :func:`merge_summaries`.

    Tasks work on whole Arrow batches with NumPy, which suits many columns.
    """

    def merged(batches):
        parts = []
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns]) + 0.0
            known = ~np.isnan(x)
            n = known.sum(axis=1)
            mean = np.where(known, x, 0.0).sum(axis=1) / np.maximum(n, 1)
            squares = np.where(known, (x - mean[:, None]) ** 2, 0.0).sum(axis=1)
            low = np.where(known, x, np.inf).min(axis=1)
            high = np.where(known, x, -np.inf).max(axis=1)
            parts.append((np.full(len(n), x.shape[1]), n, mean, squares, low, high))
        if parts:
            rows, n, mean, squares, low, high = (np.array(p) for p in zip(*parts))
            total = n.sum(axis=0)
            middle = (n * mean).sum(axis=0) / np.maximum(total, 1)
            squares = (squares + n * (mean - middle) ** 2).sum(axis=0)
            values = {"mean": middle, "squares": squares, "low": low.min(axis=0), "high": high.max(axis=0)}
            found = {"column": pa.array(cols), "rows": pa.array(rows.sum(axis=0)), "missing": pa.array(rows.sum(axis=0) - total)}
            yield pa.RecordBatch.from_pydict(found | {k: pa.array(v, mask=total == 0) for k, v in values.items()})

    cols = list(cols)
    schema = "column string, rows long, missing long, mean double, squares double, low double, high double"
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(merged, schema)


def merge_summaries(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One summary per column and group of ``by`` for all rows behind the given ones."""
    keys = [*by, "column"]
    group = Window.partitionBy(*keys)
    n = F.col("rows") - F.col("missing")
    mean = F.try_divide(F.sum(n * F.col("mean")).over(group), F.sum(n).over(group))
    merged = [
        F.sum("rows").alias("rows"),
        F.sum("missing").alias("missing"),
        F.first("_mean").alias("mean"),
        F.sum(F.col("squares") + n * (F.col("mean") - F.col("_mean")) ** 2).alias("squares"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    if "quantiles" in summaries.columns:
        merged += [F.hll_union_agg("distinct").alias("distinct"), F.kll_merge_agg_double("quantiles", _QUANTILE_SIZE).alias("quantiles")]
    return summaries.withColumn("_mean", mean).groupBy(*keys).agg(*merged)


def describe(summaries: DataFrame, quantiles: Mapping[str, float] | None = None) -> DataFrame:
    """The summaries with ``sd`` (population) and, if ``quantiles`` are asked for by
    name, ``distinct_approx`` and each quantile, which is a value that occurs."""
    n = F.col("rows") - F.col("missing")
    sd = F.when(n > 0, F.when(F.col("low") == F.col("high"), 0.0).otherwise(F.sqrt(F.col("squares") / n)))
    out = summaries.withColumn("sd", sd)
    if quantiles:
        distinct = F.when(n > 0, F.hll_sketch_estimate("distinct")).otherwise(0).cast("double")
        found = {q: F.when(n > 0, F.kll_sketch_get_quantile_double("quantiles", F.lit(float(p)))) for q, p in quantiles.items()}
        out = out.withColumn("distinct_approx", distinct).withColumns(found)
    return out.drop("squares", "distinct", "quantiles")
