"""Current table of uploaded connection records, keyed by conn_id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkids.constants import FEATURES
from sparkids.session import workspace
from sparkids.sources import versioned
from sparkids.sources.tables import table

UPLOAD_COLUMNS = ("conn_id", "upload_id", "captured_at", "received_at", *FEATURES, "label")


def latest_per_key(df: DataFrame, key: str = "conn_id", order: Sequence[str] = ("received_at", "upload_id")) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` values.

    A max over a struct led by the ordering columns: every task reduces its
    rows per key before the shuffle, so a hot key costs one row per task.
    Rows that still tie are compared by their other columns in order, null below
    every value, so the row kept is always a whole one.
    """
    others = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in (*order, *others)])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in (*order, *others)])


def merge_uploads(spark: SparkSession, store: str, version: int, uploads: DataFrame) -> DataFrame:
    """Merge a batch of uploads into the versioned current table."""
    batch = uploads.select(*UPLOAD_COLUMNS)
    return versioned.merge(spark, store, version, batch, lambda df: latest_per_key(df).select(*UPLOAD_COLUMNS))


def upsert_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per conn_id: the latest re-sent copy of each record."""
    store = f"{out_dir or workspace(spark, 'upsert_uploads')}/current"
    return merge_uploads(spark, store, 1, table(spark, data_dir, "conn_uploads"))


# DuckDB SQL over the same tables (as views) stating the same result.

UPSERT_UPLOADS_SQL = f"""
SELECT {", ".join(UPLOAD_COLUMNS)} FROM conn_uploads
QUALIFY row_number() OVER (
    PARTITION BY conn_id
    ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ("received_at", "upload_id", "captured_at", *FEATURES, "label"))}
) = 1
"""
