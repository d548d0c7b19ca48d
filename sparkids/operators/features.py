"""Ordinal encoding and standardization of feature columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkids.operators.lookup import maybe_broadcast
from sparkids.operators.positions import ordinal_codes
from sparkids.operators.summaries import batch_summaries, describe, merge_summaries


def text_columns(df: DataFrame, exclude: Sequence[str] = ("label",)) -> list[str]:
    """String-typed columns of ``df`` in schema order, minus ``exclude``."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]


def fit_vocabulary(frames: Sequence[DataFrame], cols: Sequence[str]) -> DataFrame:
    """Code the distinct non-null values of each column over all ``frames``.

    Returns (column, value, code) with codes 0..k-1 per column in ascending
    code point order, case and spaces kept. Materializes its distinct values.
    """
    pairs = None
    for df in frames:
        part = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
            [], list(cols), "column", "value"
        )
        pairs = part if pairs is None else pairs.unionByName(part)
    codes = ordinal_codes(pairs, "column", "value").select("column", "value", "code")
    return codes.checkpoint(eager=True)


def encode(
    df: DataFrame,
    vocab: DataFrame,
    cols: Sequence[str],
    suffix: str = "",
    on_unseen: str = "null",
) -> DataFrame:
    """Replace each column's values by their vocabulary codes.

    With ``suffix`` empty the column is replaced in place, otherwise the code
    goes to ``col + suffix``. Null values get no code. A value missing from the
    vocabulary gives null, or fails the job when ``on_unseen='error'``.
    """
    if on_unseen not in ("null", "error"):
        raise ValueError("on_unseen must be 'null' or 'error'")
    small = maybe_broadcast(vocab) is not vocab
    out = df
    for c in cols:
        code_col = c + suffix if suffix else f"_{c}_code"
        lookup = vocab.where(F.col("column") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("code").alias(code_col)
        )
        lookup = F.broadcast(lookup) if small else lookup
        out = out.join(lookup, F.col(c) == F.col(f"_{c}_value"), "left").drop(
            f"_{c}_value"
        )
        if on_unseen == "error":
            out = out.withColumn(
                code_col,
                F.when(
                    F.col(c).isNotNull() & F.col(code_col).isNull(),
                    F.raise_error(F.concat(F.lit(f"unseen value in {c}: "), F.col(c))),
                ).otherwise(F.col(code_col)),
            )
        if not suffix:
            out = out.withColumn(c, F.col(code_col)).drop(code_col)
    return out


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per-feature mean and population standard deviation over all rows.

    Returns (feature, mean, scale); scale is 1 for a constant column.
    """
    return scaler_from_summaries(batch_summaries(df, cols))


def scaler_from_summaries(summaries: DataFrame) -> DataFrame:
    """The scaler of all rows behind stored summaries. A new capture only adds its
    own summary; earlier captures are not read again."""
    merged = describe(merge_summaries(summaries))
    flat = (F.col("low") == F.col("high")) | (F.col("sd") == 0)
    return merged.select(F.col("column").alias("feature"), "mean", F.when(flat, 1.0).otherwise(F.col("sd")).alias("scale"))


def scaler_values(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    """Bring a fitted scaler (one row per feature) to the driver."""
    return {r["feature"]: (r["mean"], r["scale"]) for r in scaler.collect()}


def standardize(
    df: DataFrame,
    stats: Mapping[str, tuple[float, float]],
    cols: Sequence[str],
    out: str = "features",
) -> DataFrame:
    """Add ``out``: the array of (x - mean) / scale in ``cols`` order.

    The statistics enter the plan as literals, so this is one projection.
    ``out`` is null when any input is null.
    """
    values = [(F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in cols]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return df.withColumn(out, F.when(~any_null, F.array(*values)))
