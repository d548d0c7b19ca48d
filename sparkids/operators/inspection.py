"""Column-by-column description of any table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATS = (T.DoubleType, T.FloatType)


def _comparable_text(field: T.StructField) -> Column:
    """Text that two values of a column share exactly when they are equal;
    null for null and NaN."""
    c = F.col("`" + field.name.replace("`", "``") + "`")
    kind = field.dataType
    if isinstance(kind, T.StringType):
        return c
    if isinstance(kind, _FLOATS):
        return F.when(~F.isnan(c), c + F.lit(0.0)).cast("string")  # -0.0 + 0.0 is 0.0
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(kind, T.BinaryType):
        return F.hex(c)
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, _FLOATS):
        return F.to_json(F.transform(c, lambda x: x + F.lit(0.0)))
    if isinstance(kind, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def describe_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: (position, column, data_type, rows,
    missing, distinct, top_count).

    Null and NaN are missing; ``top_count`` counts the rows that hold the most
    frequent other value. The table is read once, and each task counts equal
    values before the shuffle, so a very common value costs one row per task.
    """
    fields = df.schema.fields
    names = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column string, data_type string",
    )
    values = df.select(F.posexplode(F.array(*[_comparable_text(f) for f in fields])).alias("position", "value"))
    counts = values.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    stats = counts.groupBy("position").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~present, F.col("n"))).alias("missing"),
        F.count("value").alias("distinct"),
        F.max(F.when(present, F.col("n"))).alias("top_count"),
    )
    figures = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "missing", "distinct", "top_count")]
    return names.join(stats, "position", "left").select("position", "column", "data_type", *figures)
