"""Attack taxonomy: map raw attack labels to categories and validate them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkids.functions.columns import class_code
from sparkids.operators.lookup import maybe_broadcast


def categorize_attacks(df: DataFrame, taxonomy: DataFrame, col: str = "label", out: str = "category") -> DataFrame:
    """Add ``out``, the category of ``col`` by exact, case-sensitive match
    against ``taxonomy`` (label, category); null when nothing matches."""
    lookup = taxonomy.select(F.col("label").alias("_tx_label"), F.col("category").alias(out))
    return df.join(
        maybe_broadcast(lookup), F.col(col) == F.col("_tx_label"), "left"
    ).drop("_tx_label")


def unmapped_labels(df: DataFrame, taxonomy: DataFrame, col: str = "label") -> DataFrame:
    """Distinct non-null labels with no exact taxonomy match, ascending."""
    known = taxonomy.select(F.col("label").alias(col))
    return (
        df.select(col)
        .where(F.col(col).isNotNull())
        .distinct()
        .join(maybe_broadcast(known), col, "left_anti")
        .orderBy(col)
    )


def require_known_labels(frames: Sequence[DataFrame], taxonomy: DataFrame, col: str = "label") -> None:
    """Raise ValueError listing (ascending) every label of ``frames`` that the
    taxonomy does not know; also fails on null labels."""
    labels = frames[0].select(col)
    for other in frames[1:]:
        labels = labels.unionByName(other.select(col))
    names = [r[col] for r in unmapped_labels(labels, taxonomy, col).toLocalIterator()]
    nulls = labels.where(F.col(col).isNull()).limit(1).count()
    if names or nulls:
        missing = " and missing labels" if nulls else ""
        raise ValueError(f"Unmapped attack labels found: {names}{missing}")


def with_class_code(df: DataFrame, taxonomy: DataFrame, col: str = "label", out: str = "class_code") -> DataFrame:
    """Add the class code (dos 0, normal 1, probe 2, r2l 3, u2r 4) of each label."""
    return categorize_attacks(df, taxonomy, col, "_category").withColumn(
        out, class_code("_category")
    ).drop("_category")
