"""How far the values of a table have moved from those of another."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkids.operators.positions import running_totals


def _value_counts(base: DataFrame, other: DataFrame, cols: Sequence[str], kind: str) -> DataFrame:
    """(feature, value, base_n, other_n) over both tables, nulls as a value."""
    sides = []
    for df, here, there in ((base, "base_n", "other_n"), (other, "other_n", "base_n")):
        long = df.select(*[F.col(c).cast(kind).alias(c) for c in cols]).unpivot([], list(cols), "feature", "value")
        sides.append(long.withColumns({here: F.lit(1), there: F.lit(0)}))
    counts = reduce(DataFrame.unionByName, sides).groupBy("feature", "value")
    return counts.agg(F.sum("base_n").alias("base_n"), F.sum("other_n").alias("other_n"))


def _row_totals(counts: DataFrame) -> DataFrame:
    present = F.col("value").isNotNull()
    return counts.groupBy("feature").agg(
        F.sum(F.when(present, F.col("base_n")).otherwise(0)).alias("base_rows"),
        F.sum(F.when(present, F.col("other_n")).otherwise(0)).alias("other_rows"),
        F.sum(F.when(~present, F.col("other_n")).otherwise(0)).alias("other_missing"),
    )


def _share_gap(base_n: str, other_n: str):
    return F.abs(F.try_divide(base_n, "base_rows") - F.try_divide(other_n, "other_rows"))


def feature_drift(base: DataFrame, other: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Distance from 0 to 1 between two tables for each feature: (feature,
    kind, base_rows, other_rows, other_missing, distance).

    Numeric features use the Kolmogorov-Smirnov distance, the largest gap
    between the two cumulative shares; text features use total variation, half
    the summed gaps between the shares of each value. Nulls are counted but
    left out of the distance, which is null when a side has no values.
    """
    numbers = _value_counts(base, other, numeric, "double").checkpoint(eager=True)
    words = _value_counts(base, other, text, "string").checkpoint(eager=True)
    number_rows, word_rows = F.broadcast(_row_totals(numbers)), F.broadcast(_row_totals(words))
    upto = running_totals(numbers.where("value IS NOT NULL"), ["value"], ["feature"], ["base_n", "other_n"])
    numeric_gaps = (
        upto.join(number_rows, "feature")
        .groupBy("feature")
        .agg(F.max(_share_gap("base_n_total", "other_n_total")).alias("distance"))
    )
    text_gaps = (
        words.where("value IS NOT NULL")
        .join(word_rows, "feature")
        .groupBy("feature")
        .agg((F.sum(_share_gap("base_n", "other_n")) / 2).alias("distance"))
    )
    parts = [
        rows.join(gaps, "feature", "left").withColumn("kind", F.lit(kind))
        for rows, gaps, kind in ((number_rows, numeric_gaps, "numeric"), (word_rows, text_gaps, "text"))
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "feature", "kind", "base_rows", "other_rows", "other_missing", "distance"
    )
