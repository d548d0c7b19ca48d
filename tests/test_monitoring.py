"""Worked examples for inspection, drift, daily accuracy and file scoring."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkids.operators.drift import feature_drift
from sparkids.operators.inspection import describe_columns
from sparkids.operators.positions import running_totals
from sparkids.operators.training import batch_gradients, linear_class_sums, linear_round
from sparkids.plans.connections import read_site_dataset, write_site_datasets
from sparkids.plans.monitoring import seen_in_training


def test_columns_of_any_table_are_described(spark):
    rows = [(1, "a", 0.0, [0.0]), (2, "A", -0.0, [-0.0]), (3, "", float("nan"), None), (3, None, None, [1.0])]
    df = spark.createDataFrame(rows, "`odd.name` int, s string, x double, v array<double>")
    got = [tuple(r) for r in describe_columns(df).orderBy("position").collect()]
    assert got == [
        (0, "odd.name", "int", 4, 0, 3, 2),
        (1, "s", "string", 4, 1, 3, 1),
        (2, "x", "double", 4, 2, 1, 2),
        (3, "v", "array<double>", 4, 1, 2, 2),
    ]
    assert [tuple(r)[3:] for r in describe_columns(df.limit(0)).collect()] == [(0, 0, 0, 0)] * 4


def test_running_totals_cross_partitions(spark):
    df = spark.range(1000).selectExpr("id % 2 AS g", "id AS o", "id AS v").repartition(7)
    got = {r["o"]: r["v_total"] for r in running_totals(df, ["o"], ["g"], ["v"]).collect()}
    assert all(got[i] == sum(range(i % 2, i + 1, 2)) for i in range(1000))


def test_drift_of_numbers_and_words(spark):
    base = spark.createDataFrame([(1.0, "a", None), (2.0, "a", None), (3.0, "b", None), (4.0, "b", None)], "x double, w string, e double")
    other = spark.createDataFrame([(3.0, "a", 1.0), (4.0, "c", 1.0), (None, None, 1.0)], "x double, w string, e double")
    got = {r["feature"]: tuple(r)[1:] for r in feature_drift(base, other, ["x", "e"], ["w"]).collect()}
    assert got == {"x": ("numeric", 4, 2, 1, 0.5), "e": ("numeric", 0, 3, 0, None), "w": ("text", 4, 2, 1, 0.5)}
    assert {r["distance"] for r in feature_drift(base, base, ["x"], ["w"]).collect()} == {0.0}


def test_holdout_records_seen_in_training(spark):
    train = spark.createDataFrame([(1.0, "a", 0), (1.0, "a", 1), (2.0, "a", 1)], "x double, s string, c int")
    test = spark.createDataFrame([(1.0, "a", 0), (2.0, "a", 1), (2.0, "a", 1), (2.0, "A", 1), (2.0, "a", 2)], "x double, s string, c int")
    got = [tuple(r) for r in seen_in_training(train, test, ["x", "s"], "c").orderBy("class_code").collect()]
    assert got == [(0, 1, 1, 1), (1, 3, 2, 0), (2, 1, 1, 1), (3, 0, 0, 0), (4, 0, 0, 0)]


def test_site_datasets_are_replaced_one_by_one(spark, scratch_dir):
    schema = "site int, conn_id long, features array<double>, label int"
    path = f"{scratch_dir}/sites"
    write_site_datasets(spark.createDataFrame([(0, 1, [0.5], 0), (1, 1, [0.5], 1)], schema), path)
    write_site_datasets(spark.createDataFrame([(1, 2, [1.5], 2)], schema), path)
    assert [tuple(r) for r in read_site_dataset(spark, path, 0).collect()] == [(0, 1, [0.5], 0)]
    assert [tuple(r) for r in read_site_dataset(spark, path, 1).collect()] == [(1, 2, [1.5], 2)]
    with pytest.raises(ValueError, match="site"):
        read_site_dataset(spark, path, 3)


def test_linear_round_equals_steps_taken_site_by_site(spark):
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(60, 3)), rng.integers(0, 4, 60)
    rows = spark.createDataFrame([(v.tolist(), int(c)) for v, c in zip(x, y)], "features array<double>, label int")
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(label):
        read.add(1)
        return label

    start = [(rng.normal(size=(5, 3)), rng.normal(size=5))]
    rows = rows.repartition(4).withColumn("label", counted("label"))
    sums = {r["label"]: np.array(r["sums"]) for r in linear_class_sums(rows, start).collect()}
    assert read.value == 60  # one pass
    ((w, b),) = linear_round(sums, start, 0.1, {0: (0, 1), 1: (1, 2, 3), 2: (4,)})
    parts = []
    for classes in ((0, 1), (1, 2, 3)):
        mine = np.isin(y, classes)
        _, ((grad_w, grad_b),) = batch_gradients(start, x[mine], y[mine])
        parts.append((mine.sum(), start[0][0] - 0.1 * grad_w, start[0][1] - 0.1 * grad_b))
    total = sum(n for n, _, _ in parts)
    assert np.allclose(w, sum(n * v for n, v, _ in parts) / total)
    assert np.allclose(b, sum(n * v for n, _, v in parts) / total)
