"""Stored buckets and summaries, and splits that count instead of sorting."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkids.operators import profiling
from sparkids.operators.features import fit_scaler, scaler_from_summaries, scaler_values
from sparkids.operators.logistic import fit_logistic
from sparkids.operators.metrics import confusion_matrix
from sparkids.operators.splits import kth_smallest, train_test_split
from sparkids.operators.summaries import describe, merge_summaries, summarize
from sparkids.operators.training import init_layers, train_sites
from sparkids.plans import prepare, training
from sparkids.plans.prepare import prepared
from sparkids.plans.training import store_site_examples
from sparkids.sources.buckets import read_bucketed, save_bucketed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_rounds_on_buckets_shuffle_no_examples(spark, scratch_dir):
    rows = [(i, i % 3, i % 2, [float(i % 7), 1.0], i % 2) for i in range(600)]
    examples = spark.createDataFrame(rows, "conn_id long, site int, shard int, features array<double>, label int")
    stored = save_bucketed(examples, f"{scratch_dir}/examples", ("site", "shard"))
    again = read_bucketed(spark, f"{scratch_dir}/examples")
    layers = init_layers([2, 4, 2], 0)
    for source in (stored, again):
        assert "Exchange" not in _plan(train_sites(source, layers, epochs=1))
    assert "Exchange" in _plan(train_sites(examples, layers, epochs=1))
    key = ["site", "shard", "layer", "unit"]
    results = [[r.weights for r in train_sites(s, layers, epochs=2).where("layer IS NOT NULL").orderBy(*key).collect()] for s in (examples, again)]
    assert results[0] == results[1]


def test_kth_smallest_by_counting(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(64) - (1 << 63) for _ in range(3000)] + [5] * 40 + [-(1 << 63), (1 << 63) - 1]
    df = spark.createDataFrame([(v,) for v in values], "h long").repartition(5)
    for k in (1, 2, 700, 1530, 3041, len(values)):
        want = sorted(values)[k - 1]
        assert kth_smallest(df, "h", k) == (want, sum(v < want for v in values))


def test_split_neither_sorts_nor_shuffles_rows(spark):
    df = spark.range(5000).select(F.col("id").alias("key"), F.array(F.col("id"), F.col("id")).alias("values"))
    split = train_test_split(df, "key", 0.3, 42)
    order = df.withColumn("h", F.xxhash64(F.lit(42), "key")).orderBy("h").limit(1500)
    assert sorted(r.key for r in split.where("in_holdout").collect()) == sorted(r.key for r in order.collect())
    assert all(r["values"] == [r.key] * 2 for r in split.collect()) and split.count() == 5000
    one = spark.createDataFrame([(7,)] * 10, "key long")
    assert train_test_split(one, "key", 0.25).where("in_holdout").count() == math.ceil(2.5)


def test_summaries_of_parts_merge_into_that_of_all_rows(spark):
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(1e6, 0.5, 4000), rng.integers(0, 9, 3000)])
    rows = [(i % 5, float(v), None if i % 10 == 0 else float("nan") if i % 10 == 1 else float(i)) for i, v in enumerate(x)]
    df = spark.createDataFrame([*rows, (9, None, -0.0)], "day int, x double, y double")
    asked = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
    daily = summarize(df, ["x", "y"], by=["day"])
    got = {r["column"]: r for r in describe(merge_summaries(daily), asked).collect()}
    assert (got["x"].rows, got["x"].missing, got["y"].missing) == (7001, 1, 1400)
    assert got["x"].mean == pytest.approx(x.mean(), rel=1e-12) and got["x"].sd == pytest.approx(x.std(), rel=1e-9)
    assert got["x"].distinct_approx == pytest.approx(len(np.unique(x)), rel=0.05)
    for name, p in asked.items():
        low, high = np.searchsorted(np.sort(x), got["x"][name], "left"), np.searchsorted(np.sort(x), got["x"][name], "right") - 1
        assert low - 0.01 * len(x) <= p * (len(x) - 1) <= high + 0.01 * len(x) and high >= low
    last = next(r for r in describe(daily, asked).collect() if r.day == 9 and r["column"] == "x")
    assert (last.distinct_approx, last["mean"], last.sd, last.q50) == (0.0, None, None, None)


def test_scaler_grows_with_a_new_capture(spark):
    old = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0)], "a double, b double")
    new = spark.createDataFrame([(9.0, 3.0), (4.0, 3.0), (5.0, 3.0)], "a double, b double")
    grown = scaler_from_summaries(summarize(old, ["a", "b"], sketches=False).union(summarize(new, ["a", "b"], sketches=False)))
    whole = scaler_values(fit_scaler(old.union(new), ["a", "b"]))
    assert scaler_values(grown)["a"] == pytest.approx(whole["a"]) and scaler_values(grown)["b"] == whole["b"] == (3.0, 1.0)


def test_logistic_regression_on_two_hundred_features(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 200))
    y = (x[:, :5].sum(axis=1) + rng.normal(size=1500) > 0).astype(int)
    names = [f"x{j}" for j in range(200)]
    df = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, y)], [*names, "y"])
    model = fit_logistic(df, names, "y")
    p = 1 / (1 + np.exp(-(x @ model.coefficients + model.intercept)))
    assert np.abs(np.r_[model.coefficients + x.T @ (p - y), (p - y).sum()]).max() < 1e-6


def test_confusion_matrix_of_two_thousand_classes(spark):
    df = spark.range(5000).select((F.col("id") % 2000).cast("int").alias("y"), (F.col("id") % 1999).cast("int").alias("p"))
    cells = confusion_matrix(df, "y", "p", range(2000))
    assert cells.count() == 4_000_000 and cells.where("n > 0").agg(F.sum("n")).first()[0] == 5000
    none = confusion_matrix(df.where("false"), "y", "p", range(2))
    assert sorted(map(tuple, none.collect())) == [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 0)]


def test_duplicate_rows_tell_nulls_and_columns_apart(spark):
    rows = [(None, "a"), ("a", None), (None, None), (None, None), ("a", ""), ("", "a"), ("a", "a"), ("a", "a"), ("a", "a")]
    found = profiling.profile_table(spark.createDataFrame(rows, "x string, y string")).first()
    assert (found["rows"], found.duplicate_rows) == (9, 3)


def test_top_values_are_exact_whether_or_not_the_sketch_settles_them(spark, monkeypatch):
    monkeypatch.setattr(profiling, "_CANDIDATES", 20)
    monkeypatch.setattr(profiling, "_TRACKED", 64)
    rng = random.Random(8)
    skewed = [f"v{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    rows = [(v, f"u{i:05d}", rng.choice("xyz"), None) for i, v in enumerate(skewed)]
    df = spark.createDataFrame(rows, "skewed string, unique string, few string, none string")
    got = {}
    for r in profiling.profile_top_values(df, df.columns).orderBy("column", "rank").collect():
        got.setdefault(r["column"], []).append((r.value, r.n))
    for i, c in enumerate(("skewed", "unique", "few")):
        values = [r[i] for r in rows]
        assert got[c] == sorted(((v, values.count(v)) for v in set(values)), key=lambda p: (-p[1], p[0]))[:10]
    assert "none" not in got


def test_few_shards_share_a_task(spark, sf_small, scratch_dir):
    stored = store_site_examples(prepared(spark, sf_small), scratch_dir + "/examples", max_shard_rows=50)
    shards = stored.select("site", "shard", F.spark_partition_id().alias("task")).distinct()
    assert shards.count() > 24
    assert shards.groupBy("task").count().agg(F.max("count")).first()[0] <= 4


def test_resumed_training_fits_no_preprocessing_again(spark, sf_small, scratch_dir, monkeypatch):
    first = training.train_averaged_network(spark, sf_small, scratch_dir, rounds=1, hidden=(4,)).collect()
    monkeypatch.setattr(prepare, "fit_preprocessing", None)
    again = training.train_averaged_network(spark, sf_small, scratch_dir, rounds=2, hidden=(4,))
    assert sorted(again.where("round = 1").collect()) == sorted(first) and again.where("round = 2").count() == 3
