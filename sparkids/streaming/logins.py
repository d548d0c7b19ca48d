"""Continuous cleaning of the login log into a training-ready table.

Repeated deliveries of an event are identical rows, so they share
``received_at``. The table is partitioned by the date of receipt, and every
micro-batch adds only events that its dates do not hold yet. Files may arrive in
any order and however late: each event is kept once, also when a batch runs again
after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkids.functions.columns import yes_no_flag

CLEAN_COLUMNS = ("login_id", "logged_at", "username", "ip_address", "login_attempts", "failed_attempts", "success")
_KEY = ["login_id", "received_at"]
_DATE = "received_date"


def clean_events(events: DataFrame) -> DataFrame:
    """Events with a yes or no outcome, as 1 or 0, and their date of receipt."""
    cleaned = events.withColumn("success", yes_no_flag("success")).where(F.col("success").isNotNull())
    return cleaned.select(*CLEAN_COLUMNS, "received_at", F.to_date("received_at").alias(_DATE))


def start_login_cleaning(events: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Start adding cleaned events to the parquet table at ``out_path``."""
    cleaned = clean_events(events)
    schema: T.StructType = cleaned.schema
    cleaned.sparkSession.createDataFrame([], schema).write.mode("append").partitionBy(_DATE).parquet(out_path)

    def add(batch: DataFrame, _: int) -> None:
        batch = batch.dropDuplicates(_KEY).persist()
        dates = [r[0] for r in batch.select(_DATE).distinct().collect()]
        table = batch.sparkSession.read.schema(schema).parquet(out_path)
        known = table.where(F.col(_DATE).isin(dates)).select(*_KEY)
        batch.join(known, _KEY, "left_anti").write.mode("append").partitionBy(_DATE).parquet(out_path)
        batch.unpersist()

    return cleaned.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).start()


def cleaned_logins(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(*CLEAN_COLUMNS)
