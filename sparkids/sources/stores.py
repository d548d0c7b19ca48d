"""JSON result stores: accuracy history per run and confusion matrices per
site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("accuracy", T.ArrayType(T.DoubleType()))]
)

CONFUSION_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("actual", T.IntegerType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("n", T.DoubleType()),
        T.StructField("site", T.IntegerType()),
    ]
)


def save_history(history: DataFrame, path: str, run: str = "run_id") -> None:
    """Write each run's accuracies as one JSON list in position order."""
    lists = history.groupBy(run).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", "accuracy"))), lambda s: s["accuracy"]
        ).alias("accuracy")
    )
    lists.write.mode("overwrite").json(path)


def load_history(spark: SparkSession, path: str, run_id: int | None = None) -> DataFrame:
    """(run_id, position, accuracy) read back from :func:`save_history`.

    A missing store, or a requested run that is not in it, is an error.
    """
    stored = spark.read.schema(HISTORY_SCHEMA).json(path)
    if run_id is not None:
        stored = stored.where(F.col("run_id") == run_id)
        if stored.limit(1).count() == 0:
            raise FileNotFoundError(f"no accuracy history stored for run {run_id}")
    return stored.select("run_id", F.posexplode("accuracy").alias("position", "accuracy")).withColumn(
        "position", (F.col("position") + 1).cast("int")
    )


def save_confusion(cm: DataFrame, path: str) -> None:
    """Write confusion cells as JSON, one folder per site; writing a site
    again replaces that site only."""
    (
        cm.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("site")
        .json(path)
    )


def load_confusion(spark: SparkSession, path: str, site: int | None = None) -> DataFrame:
    """Stored cells, optionally of one site (read through a partition
    filter). A site with nothing stored is an error."""
    stored = spark.read.schema(CONFUSION_SCHEMA).json(path)
    if site is None:
        return stored
    one = stored.where(F.col("site") == site)
    if one.limit(1).count() == 0:
        raise FileNotFoundError(f"no confusion matrix stored for site {site}")
    return one.drop("site")
