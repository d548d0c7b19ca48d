"""Evaluation aggregates: accuracy, confusion matrices, per-class metrics,
losses and per-round summaries of site reports.

Every operator accepts ``by`` columns so one job covers all rounds or sites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkids.functions.columns import cross_entropy


def accuracy(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Share of rows whose prediction equals the label, with the row count."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_if(F.col(label) == F.col(pred)) / F.count(F.lit(1))).alias("accuracy"),
    )


def confusion_matrix(
    df: DataFrame,
    label: str,
    pred: str,
    classes: Sequence[int],
    by: Sequence[str] = (),
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Rows (by..., actual, predicted, n) for every pair of ``classes``,
    zero cells included.

    Only pairs that occur are counted; the others are filled in afterwards, so
    thousands of classes are no more work for the rows than a few.
    """
    codes = F.lit(list(classes)).cast("array<int>")
    found = df.groupBy(*by, F.col(label).cast("int").alias(actual), F.col(pred).cast("int").alias(predicted)).agg(F.count(F.lit(1)).alias("n"))
    groups = found.select(*by).distinct() if by else df.sparkSession.range(1)
    cells = groups.select(*by, F.explode(codes).alias(actual)).withColumn(predicted, F.explode(codes))
    return cells.join(found, [*by, actual, predicted], "left").fillna(0, ["n"]).select(*by, actual, predicted, "n")


def recall_from_confusion(cm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per actual class: rows, correct rows and recall (0 for an empty row)."""
    return (
        cm.groupBy(*by, "actual")
        .agg(
            F.sum("n").alias("test_rows"),
            F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias(
                "correct_rows"
            ),
        )
        .withColumn(
            "accuracy",
            F.coalesce(F.try_divide(F.col("correct_rows"), F.col("test_rows")), F.lit(0.0)).cast("double"),
        )
    )


def classification_report(cm: DataFrame, by: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class from a confusion table,
    plus 'macro avg', 'weighted avg' and 'accuracy' rows; 0/0 is 0.

    ``names`` maps class codes to labels by position; otherwise the code is
    shown as text.
    """
    diag = F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)
    by = list(by)
    per_actual = cm.groupBy(*by, F.col("actual").alias("cls")).agg(
        F.sum("n").alias("support"), F.sum(diag).alias("tp")
    )
    per_pred = cm.groupBy(*by, F.col("predicted").alias("cls")).agg(F.sum("n").alias("pred_n"))
    z = F.lit(0.0)
    per_class = (
        per_actual.join(per_pred, [*by, "cls"], "full")
        .na.fill(0, ["support", "tp", "pred_n"])
        .withColumn("precision", F.coalesce(F.try_divide(F.col("tp"), F.col("pred_n")), z).cast("double"))
        .withColumn("recall", F.coalesce(F.try_divide(F.col("tp"), F.col("support")), z).cast("double"))
        .withColumn(
            "f1",
            F.coalesce(
                F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), z
            ).cast("double"),
        )
    )
    if names is not None:
        label = F.try_element_at(F.array(*[F.lit(x) for x in names]), F.col("cls").cast("int") + 1)
    else:
        label = F.col("cls").cast("string")
    classes = per_class.select(
        *by, label.alias("class"), "precision", "recall", "f1", F.col("support").cast("long").alias("support")
    )
    totals = per_class.groupBy(*by).agg(
        F.sum("support").alias("_n"),
        F.sum("tp").alias("_tp"),
        F.avg("precision").alias("_mp"),
        F.avg("recall").alias("_mr"),
        F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    n = F.col("_n")
    summary = totals.select(
        *by,
        F.inline(
            F.array(
                F.struct(
                    F.lit("macro avg").alias("class"),
                    F.col("_mp").alias("precision"),
                    F.col("_mr").alias("recall"),
                    F.col("_mf").alias("f1"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("class"),
                    F.coalesce(F.try_divide(F.col("_wp"), n), z).alias("precision"),
                    F.coalesce(F.try_divide(F.col("_wr"), n), z).alias("recall"),
                    F.coalesce(F.try_divide(F.col("_wf"), n), z).alias("f1"),
                ),
                F.struct(
                    F.lit("accuracy").alias("class"),
                    F.lit(None).cast("double").alias("precision"),
                    F.lit(None).cast("double").alias("recall"),
                    F.coalesce(F.try_divide(F.col("_tp"), n), z).alias("f1"),
                ),
            )
        ),
        n.cast("long").alias("support"),
    )
    return classes.unionByName(summary)


def class_weights(df: DataFrame, label: str, classes: Sequence[int]) -> DataFrame:
    """(class_code, n_rows, weight = 1 / n_rows, null when the class is empty)."""
    counts = df.agg(*[F.count_if(F.col(label) == c).alias(f"_n{c}") for c in classes])
    rows = F.array(
        *[
            F.struct(F.lit(c).cast("int").alias("class_code"), F.col(f"_n{c}").cast("long").alias("n_rows"))
            for c in classes
        ]
    )
    return counts.select(F.inline(rows)).withColumn(
        "weight", F.try_divide(F.lit(1.0), F.col("n_rows").cast("double"))
    )


def given_weights(spark: SparkSession, counts: Sequence[int]) -> DataFrame:
    """The same for class counts that are given instead of counted."""
    rows = [(code, n, 1.0 / n if n else None) for code, n in enumerate(counts)]
    return spark.createDataFrame(rows, "class_code int, n_rows long, weight double")


def weighted_loss(
    df: DataFrame, logits: str, label: str, weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Order-free losses: class-weighted mean and plain mean cross-entropy."""
    nll = cross_entropy(logits, label)
    return df.groupBy(*by).agg(
        (F.sum(F.col(weight) * nll) / F.sum(weight)).alias("weighted_loss"),
        F.avg(nll).alias("mean_loss"),
    )


def batch_loss(
    df: DataFrame, logits: str, label: str, weight: str, batch: str, by: Sequence[str] = ()
) -> DataFrame:
    """Mean over batches of each batch's class-weighted cross-entropy
    (sum of w[y]*nll over sum of w[y]); every batch counts once."""
    nll = cross_entropy(logits, label)
    per_batch = df.groupBy(*by, batch).agg(
        (F.sum(F.col(weight) * nll) / F.sum(weight)).alias("_batch_loss")
    )
    return per_batch.groupBy(*by).agg(F.avg("_batch_loss").alias("loss"))


# Site reports -------------------------------------------------------------


def unique_reports(reports: DataFrame, keys: Sequence[str] = ("run_id", "round", "site")) -> DataFrame:
    """One row per report key; repeated deliveries are identical copies."""
    return reports.dropDuplicates(list(keys))


def round_accuracy(reports: DataFrame, by: Sequence[str] = ("run_id", "round")) -> DataFrame:
    """Unweighted mean of the accuracies reported in each round."""
    return reports.groupBy(*by).agg(
        F.count("accuracy").alias("sites"), F.avg("accuracy").alias("accuracy")
    )


def round_loss(reports: DataFrame, by: Sequence[str] = ("run_id", "round")) -> DataFrame:
    """Site losses averaged with weights equal to their test rows."""
    return reports.groupBy(*by).agg(
        F.sum("test_rows").alias("test_rows"),
        F.try_divide(F.sum(F.col("test_rows") * F.col("loss")), F.sum("test_rows")).alias("loss"),
    )


def accuracy_history(reports: DataFrame, run: str = "run_id") -> DataFrame:
    """Global accuracy by round, skipping rounds without accuracy, with a
    position counting from 1 within each run."""
    acc = round_accuracy(reports, (run, "round")).where(F.col("sites") > 0)
    w = Window.partitionBy(run).orderBy("round")
    return acc.select(
        run, F.row_number().over(w).cast("int").alias("position"), "round", "accuracy"
    )
