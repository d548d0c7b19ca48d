"""Training-run reports: per-round summaries of site evaluation reports and
stored site confusion matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkids.operators import metrics
from sparkids.session import workspace
from sparkids.sources.stores import load_confusion, load_history, save_confusion, save_history
from sparkids.sources.tables import table


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.unique_reports(table(spark, data_dir, "site_rounds"))


def round_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of the site accuracies of each run and round."""
    return metrics.round_accuracy(_reports(spark, data_dir)).select(
        "run_id", "round", F.col("sites").cast("long"), "accuracy"
    )


def round_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row-weighted mean of the site losses of each run and round."""
    return metrics.round_loss(_reports(spark, data_dir)).select(
        "run_id", "round", F.col("test_rows").cast("long"), "loss"
    )


def run_round_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites, training rows, global accuracy and weighted loss per run and round."""
    reports = _reports(spark, data_dir)
    return reports.groupBy("run_id", "round").agg(
        F.count_distinct("site").alias("sites"),
        F.sum("train_rows").cast("long").alias("train_rows"),
        F.avg("accuracy").alias("accuracy"),
        F.try_divide(F.sum(F.col("test_rows") * F.col("loss")), F.sum("test_rows")).alias("loss"),
    )


def accuracy_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run's global accuracy by round, skipping rounds without any
    accuracy; saved as one JSON list per run and read back."""
    history = metrics.accuracy_history(_reports(spark, data_dir))
    path = f"{out_dir or workspace(spark, 'accuracy_history')}/history"
    save_history(history, path)
    stored = load_history(spark, path)
    return history.join(stored.select("run_id", "position"), ["run_id", "position"], "left_semi").select(
        "run_id", "position", "round", "accuracy"
    )


def saved_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagonal over row sum of every stored site matrix, 0 for an empty row."""
    cm = table(spark, data_dir, "site_confusion")
    return metrics.recall_from_confusion(cm, by=("run_id", "site", "round")).select(
        "run_id", "site", "round", F.col("actual").alias("class_code"), "accuracy"
    )


def store_site_confusions(
    spark: SparkSession, data_dir: str, site: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Write all matrices as JSON partitioned by site and read one site back."""
    cm = table(spark, data_dir, "site_confusion")
    path = f"{out_dir or workspace(spark, 'store_site_confusions')}/confusion"
    save_confusion(cm, path)
    return load_confusion(spark, path, site).select("run_id", "round", "actual", "predicted", "n")


# DuckDB SQL over the same tables (as views) stating the same results.

ROUND_ACCURACY_SQL = """
WITH r AS (SELECT DISTINCT * FROM site_rounds)
SELECT run_id, round, count(accuracy)::BIGINT AS sites, avg(accuracy) AS accuracy
FROM r GROUP BY run_id, round
"""

ROUND_LOSS_SQL = """
WITH r AS (SELECT DISTINCT * FROM site_rounds)
SELECT run_id, round, sum(test_rows)::BIGINT AS test_rows,
       CASE WHEN sum(test_rows) = 0 THEN NULL ELSE sum(test_rows * loss) / sum(test_rows) END AS loss
FROM r GROUP BY run_id, round
"""

RUN_ROUND_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM site_rounds)
SELECT run_id, round, count(DISTINCT site)::BIGINT AS sites, sum(train_rows)::BIGINT AS train_rows,
       avg(accuracy) AS accuracy,
       CASE WHEN sum(test_rows) = 0 THEN NULL ELSE sum(test_rows * loss) / sum(test_rows) END AS loss
FROM r GROUP BY run_id, round
"""

ACCURACY_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM site_rounds),
     a AS (SELECT run_id, round, avg(accuracy) AS accuracy, count(accuracy) AS n FROM r GROUP BY run_id, round)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY round) AS INTEGER) AS position, round, accuracy
FROM a WHERE n > 0
"""

SAVED_CLASS_ACCURACY_SQL = """
SELECT run_id, site, round, actual AS class_code,
       CASE WHEN sum(n) = 0 THEN 0.0
            ELSE sum(CASE WHEN actual = predicted THEN n ELSE 0 END) / sum(n) END AS accuracy
FROM site_confusion GROUP BY run_id, site, round, actual
"""

STORE_SITE_CONFUSIONS_SQL = """
SELECT run_id, round, actual, predicted, n FROM site_confusion WHERE site = 1
"""
