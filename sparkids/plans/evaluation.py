"""Evaluation of saved model rounds on the holdout capture.

The holdout rows are prepared once and every complete round is scored in the
same pass (one Arrow batch feeds all models); the metrics are grouped
aggregations keyed by round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkids.constants import CATEGORIES, CLASS_COUNTS, FEATURES, SITE_CLASSES
from sparkids.functions.columns import argmax
from sparkids.operators import metrics
from sparkids.operators.lookup import maybe_broadcast
from sparkids.operators.network import collect_layers, complete_rounds, score_rounds, with_logits
from sparkids.operators.splits import assign_batches, filter_classes
from sparkids.plans.prepare import Prepared, fit_preprocessing, prepared
from sparkids.session import workspace
from sparkids.sources.models import latest_complete
from sparkids.sources.tables import table

CLASSES = range(len(CATEGORIES))


def round_predictions(spark: SparkSession, data_dir: str, prep: Prepared | None = None) -> DataFrame:
    """(round, conn_id, label, logits, predicted) for every complete round and
    holdout row, repeats kept."""
    prep = prep or prepared(spark, data_dir)
    scored = score_rounds(prep.test_examples(), table(spark, data_dir, "net_weights"))
    return scored.withColumn("predicted", argmax("logits"))


def predict_test_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every holdout row under each complete round."""
    return round_predictions(spark, data_dir).select(
        "round", "conn_id", F.col("label").alias("label_code"), F.col("predicted").alias("predicted_code")
    )


def score_logits(spark: SparkSession, data_dir: str, round: int = 3) -> DataFrame:
    """Raw logits of saved round ``round`` on the prepared holdout rows, whose labels
    are not needed."""
    train, test = table(spark, data_dir, "conn_train"), table(spark, data_dir, "conn_test")
    layers = collect_layers(latest_complete(table(spark, data_dir, "net_weights"), round))[round]
    features = fit_preprocessing(train, test).transform(test.select("conn_id", *FEATURES))
    return with_logits(features, layers).select("conn_id", "logits")


def confusion_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 25 (actual, predicted) cells of each complete round."""
    preds = round_predictions(spark, data_dir)
    return metrics.confusion_matrix(preds, "label", "predicted", CLASSES, by=("round",))


def class_recall_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of every class code for each complete round, 0 for absent classes."""
    cm = confusion_by_round(spark, data_dir)
    return metrics.recall_from_confusion(cm, by=("round",)).select(
        "round",
        F.col("actual").alias("class_code"),
        F.col("test_rows").cast("long"),
        F.col("correct_rows").cast("long"),
        "accuracy",
    )


def connection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and
    weighted averages for each complete round."""
    cm = confusion_by_round(spark, data_dir)
    return metrics.classification_report(cm, by=("round",), names=CATEGORIES)


def _weighted_rows(prep: Prepared, preds: DataFrame) -> DataFrame:
    train = prep.train_examples().select("label")
    weights = metrics.class_weights(train, "label", CLASSES).select(
        F.col("class_code").alias("label"), F.col("weight")
    )
    return preds.join(maybe_broadcast(weights), "label", "left")


def test_loss_unbatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted and plain mean cross-entropy over all holdout rows."""
    prep = prepared(spark, data_dir)
    rows = _weighted_rows(prep, round_predictions(spark, data_dir, prep))
    return metrics.weighted_loss(rows, "logits", "label", "weight", by=("round",))


def evaluate_rounds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, accuracy and class-weighted batch loss of each complete round.

    Batches are 32 holdout rows in conn_id order. Each round's 5x5 confusion
    matrix is written under ``out_dir``.
    """
    prep = prepared(spark, data_dir)
    batches = assign_batches(prep.test_examples(), "conn_id", 32).checkpoint(eager=True)
    scored = score_rounds(batches, table(spark, data_dir, "net_weights"))
    rows = _weighted_rows(prep, scored.withColumn("predicted", argmax("logits")))
    rows = rows.select("round", "batch", "label", "predicted", "weight", "logits").checkpoint(eager=True)
    loss = metrics.batch_loss(rows, "logits", "label", "weight", "batch", by=("round",))
    acc = metrics.accuracy(rows, "label", "predicted", by=("round",))
    out_dir = out_dir or workspace(spark, "evaluate_rounds")
    cm = metrics.confusion_matrix(rows, "label", "predicted", CLASSES, by=("round",))
    cm.write.mode("overwrite").partitionBy("round").parquet(f"{out_dir}/confusion")
    return acc.join(loss, "round").select(
        F.col("round").cast("int"), F.col("n_rows").cast("long"), "accuracy", "loss"
    )


def evaluate_site_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and loss of each complete round on all holdout rows and on those of
    each site's classes, with batches of the group's own rows.

    The loss is weighted by given class counts, so it does not depend on the
    capture at hand. A site without holdout rows has null figures.
    """
    test = prepared(spark, data_dir).test_examples()
    groups = {"all": CLASSES} | {f"site {site}": classes for site, classes in SITE_CLASSES.items()}
    parts = [filter_classes(test, "label", classes).withColumn("group", F.lit(name)) for name, classes in groups.items()]
    batches = assign_batches(reduce(DataFrame.unionByName, parts), "conn_id", 32, by=("group",))
    models = table(spark, data_dir, "net_weights")
    weights = metrics.given_weights(spark, CLASS_COUNTS).select(F.col("class_code").alias("label"), "weight")
    scored = score_rounds(batches, models).withColumn("predicted", argmax("logits")).join(F.broadcast(weights), "label")
    rows = scored.select("round", "group", "batch", "label", "predicted", "weight", "logits").checkpoint(eager=True)
    keys = ["round", "group"]
    found = metrics.accuracy(rows, "label", "predicted", by=keys).join(
        metrics.batch_loss(rows, "logits", "label", "weight", "batch", by=keys), keys
    )
    every = complete_rounds(models).select("round", F.explode(F.lit(list(groups))).alias("group"))
    return every.join(found, keys, "left").fillna(0, ["n_rows"]).select(F.col("round").cast("int"), "group", "n_rows", "accuracy", "loss")
