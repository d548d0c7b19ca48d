"""Continuous scoring of connection uploads.

Each micro-batch is scored and checked in ``foreachBatch``; its scored rows,
per-upload health counts, the ids of rejected uploads and per-window category
counts are written to folders named by the batch id, with overwrite. A restarted query replays the
unfinished batch into the same folders, so nothing is lost or doubled. An
upload is rejected as soon as any of its rows, in any batch, is bad, and the
served results leave out every rejected upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkids.operators.lookup import maybe_broadcast
from sparkids.plans.prepare import Preprocessing
from sparkids.plans.scoring import flag_bad_rows, upload_health, with_predictions

WINDOW = "10 minutes"
LATENESS_SECONDS = 2 * 3600


def _score_batch(batch: DataFrame, prep: Preprocessing, layers) -> tuple[DataFrame, DataFrame]:
    flagged = flag_bad_rows(prep.encode(batch, suffix="_code"))
    health = upload_health(flagged)
    good = flagged.where(~F.col("null_row") & ~F.col("unseen_row"))
    return with_predictions(good, prep, layers), health


def window_counts(scored: DataFrame) -> DataFrame:
    """Counts per upload, 10-minute capture window and predicted label,
    leaving out rows received more than two hours after their window ends."""
    w = F.window("captured_at", WINDOW)
    rows = scored.withColumn("_w", w)
    on_time = F.col("received_at") <= F.col("_w.end") + F.expr(f"INTERVAL {LATENESS_SECONDS} SECONDS")
    return (
        rows.where(on_time)
        .groupBy("upload_id", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "predicted_label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def start_upload_scoring(
    uploads: DataFrame, prep: Preprocessing, layers, out_dir: str, checkpoint: str
) -> StreamingQuery:
    """Start scoring the streaming DataFrame ``uploads`` into ``out_dir``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        scored, health = _score_batch(batch, prep, layers)
        scored = scored.select("upload_id", "conn_id", "captured_at", "received_at", "predicted_label").persist()
        part = f"batch={batch_id:012d}"
        health.write.mode("overwrite").parquet(f"{out_dir}/health/{part}")
        found = batch.sparkSession.read.parquet(f"{out_dir}/health/{part}").where("bad_rows > 0")
        found.select("upload_id").write.mode("overwrite").parquet(f"{out_dir}/rejected/{part}")
        scored.select("upload_id", "conn_id", "received_at", "predicted_label").write.mode("overwrite").parquet(
            f"{out_dir}/rows/{part}"
        )
        window_counts(scored).write.mode("overwrite").parquet(f"{out_dir}/windows/{part}")
        scored.unpersist()

    return uploads.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).start()


def rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """Uploads with a bad row in any batch so far, with their counts."""
    health = spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir}/health")
    return (
        health.groupBy("upload_id")
        .agg(*[F.sum(c).alias(c) for c in ("n_rows", "bad_rows", "null_rows", "unseen_rows")])
        .where(F.col("bad_rows") > 0)
    )


def scored_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Scored rows of every upload not rejected so far."""
    rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir}/rows")
    bad = maybe_broadcast(rejected(spark, out_dir).select("upload_id"))
    return rows.join(bad, "upload_id", "left_anti")


def category_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Predicted categories per 10-minute capture window over accepted
    uploads, late rows left out."""
    counts = spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir}/windows")
    bad = maybe_broadcast(rejected(spark, out_dir).select("upload_id"))
    return (
        counts.join(bad, "upload_id", "left_anti")
        .groupBy("window_start", "window_end", "predicted_label")
        .agg(F.sum("n").cast("long").alias("n"))
    )
