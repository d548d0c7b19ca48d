"""What the deployed model detects: at a given rate of false alarms, and thanks to
which features."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkids.constants import CATEGORIES, FEATURES
from sparkids.functions.columns import log_sum_exp
from sparkids.operators.arrays import add_arrays
from sparkids.operators.network import Layers, forward, with_logits
from sparkids.operators.splits import kth_smallest
from sparkids.plans.prepare import prepared
from sparkids.plans.scoring import scoring_model

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NORMAL = CATEGORIES.index("normal")
ALLOWANCES = (1, 10, 50, 100)
_MILLIONTHS = 1_000_000


def alert_scores(logits: DataFrame) -> DataFrame:
    """(label, score): how much more likely an attack is than normal traffic, as a
    logarithm in whole millionths."""
    attack = F.filter("logits", lambda x, i: i != NORMAL)
    score = F.round(log_sum_exp(attack) - F.get("logits", F.lit(NORMAL)), 6)
    return logits.select("label", F.round(score * _MILLIONTHS).cast("long").alias("score"))


def tradeoff(scores: DataFrame, allowances: Sequence[int] = ALLOWANCES) -> DataFrame:
    """Per allowance (false alarms per 1000 normal rows) and attack class: the
    lowest score that keeps to it, and the rows that reach this score.

    The scores are not sorted: the highest score that would raise too many alarms is
    found by counting.
    """
    spark = scores.sparkSession
    normal = scores.where(F.col("label") == NORMAL)
    count, thresholds = normal.count(), []
    for allowed in allowances:
        higher = scores
        if count:
            edge, _ = kth_smallest(normal, "score", count - count * allowed // 1000)
            higher = scores.where(F.col("score") > edge)
        thresholds.append((allowed, higher.agg(F.min("score")).first()[0]))
    reached = [F.count_if(F.col("score") >= F.lit(t)).alias(f"_{a}") for a, t in thresholds]
    attacks = [(c, name) for c, name in enumerate(CATEGORIES) if c != NORMAL]
    found = {r["label"]: r for r in scores.groupBy("label").agg(F.count(F.lit(1)).alias("rows"), *reached).collect()}
    rows = []
    for allowed, threshold in thresholds:
        for code, name in attacks:
            total, hits = (found[code]["rows"], found[code][f"_{allowed}"]) if code in found else (0, 0)
            rows.append((allowed, name, None if threshold is None else threshold / _MILLIONTHS, total, hits, hits / total if total else 0.0))
    columns = "false_alarms_per_1000 int, class string, threshold double, test_rows long, detected_rows long, detected_share double"
    return spark.createDataFrame(rows, columns)


def alert_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each attack class that the deployed model detects if analysts accept
    a given rate of false alarms."""
    test = prepared(spark, data_dir).test_examples()
    return tradeoff(alert_scores(with_logits(test, scoring_model(spark, data_dir))).checkpoint(eager=True))


def predictions_without(x: np.ndarray, layers: Layers) -> np.ndarray:
    """A column of predicted classes for each feature set to 0, then one with all.

    Only the first layer sees a feature, so leaving it out is one subtraction there.
    """
    (w, b), rest = layers[0], layers[1:]
    whole = x @ w.T + b
    hidden = [whole - x[:, j : j + 1] * w[:, j] for j in range(x.shape[1])] + [whole]
    return np.stack([(forward(np.maximum(h, 0.0), rest) if rest else h).argmax(axis=1) for h in hidden], axis=1)


def count_changes(examples: DataFrame, layers: Layers, features: Sequence[str]) -> DataFrame:
    """(feature, class_code, test_rows, correct_rows, correct_without, changed_rows):
    what the model recognizes with and without each feature, in one pass."""
    shipped = examples.sparkSession.sparkContext.broadcast(layers)
    classes = len(CATEGORIES)

    def count(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(features), classes, 4), np.int64)
        for block in blocks:
            label = block["label"].to_numpy(np.int64)
            found = predictions_without(np.stack(block["features"].to_numpy()), shipped.value)
            base = found[:, -1]
            for j in range(len(features)):
                for k, hit in enumerate((np.ones(len(label), bool), base == label, found[:, j] == label, found[:, j] != base)):
                    total[j, :, k] += np.bincount(label[hit], minlength=classes)
        yield pd.DataFrame({"counts": [total.ravel().tolist()]})

    sums = add_arrays(examples.select("features", "label").mapInPandas(count, "counts array<long>"), "counts")
    cells = sums.select("counts", F.explode(F.sequence(F.lit(0), F.lit(len(features) * classes - 1))).alias("i"))
    figures = ("test_rows", "correct_rows", "correct_without", "changed_rows")
    return cells.select(
        F.get(F.lit(list(features)), F.floor(F.col("i") / classes).cast("int")).alias("feature"),
        (F.col("i") % classes).alias("class_code"),
        *[F.get("counts", F.col("i") * len(figures) + k).alias(n) for k, n in enumerate(figures)],
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many holdout rows of each class the deployed model recognizes without
    each feature, that is with the feature at its training mean."""
    return count_changes(prepared(spark, data_dir).test_examples(), scoring_model(spark, data_dir), FEATURES)
