"""Worked examples for the operators, on small rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkids.functions.columns import argmax, yes_no_flag
from sparkids.operators import metrics
from sparkids.operators.features import encode, fit_scaler, fit_vocabulary, scaler_values, standardize
from sparkids.operators.logistic import fit_logistic
from sparkids.operators.network import complete_rounds, forward
from sparkids.operators.profiling import profile_columns, profile_histograms
from sparkids.operators.splits import assign_batches, assign_shards, train_test_split
from sparkids.operators.taxonomy import require_known_labels, unmapped_labels
from sparkids.operators.summaries import batch_summaries, merge_summaries, summarize
from sparkids.operators.training import average_models, batch_gradients, local_sgd


def test_login_outcome_cleaning(spark):
    # Made-up outcome strings, including Unicode spaces and a tab.
    df = spark.createDataFrame(
        [(" Yes ",), ("NO\t",), ("maybe",), (None,), ("",), (" yes　",), ("\nNo\n",)], "s string"
    )
    got = [r[0] for r in df.select(yes_no_flag("s")).collect()]
    assert got == [1, 0, None, None, None, 1, 0]


def test_taxonomy_is_exact(spark):
    taxonomy = spark.createDataFrame([("neptune", "dos"), ("worm", "r2l")], "label string, category string")
    df = spark.createDataFrame([("neptune",), ("worm",), ("Neptune",), ("zzz",), (None,)], "label string")
    assert [r[0] for r in unmapped_labels(df, taxonomy).collect()] == ["Neptune", "zzz"]
    with pytest.raises(ValueError, match="Neptune"):
        require_known_labels([df], taxonomy)


def test_vocabulary_is_code_point_ordered_over_both_frames(spark):
    train = spark.createDataFrame([("udp", "192.168.1.15"), ("tcp", "45.83.22.11"), ("tcp", None)], "p string, ip string")
    test = spark.createDataFrame([("icmp", "192.168.1.10")], "p string, ip string")
    vocab = {(r["column"], r["value"]): r["code"] for r in fit_vocabulary([train, test], ["p", "ip"]).collect()}
    assert vocab[("p", "icmp")] == 0 and vocab[("p", "tcp")] == 1 and vocab[("p", "udp")] == 2
    assert vocab[("ip", "192.168.1.10")] == 0 and vocab[("ip", "192.168.1.15")] == 1 and vocab[("ip", "45.83.22.11")] == 2
    coded = encode(train, fit_vocabulary([train, test], ["p"]), ["p"], suffix="_code")
    assert sorted((r["p"], r["p_code"]) for r in coded.collect()) == [("tcp", 1), ("tcp", 1), ("udp", 2)]


def test_values_outside_the_vocabulary_are_null_or_an_error(spark):
    vocab = fit_vocabulary([spark.createDataFrame([("tcp",), ("udp",)], "p string")], ["p"])
    df = spark.createDataFrame([("udp",), ("icmp",), (None,)], "p string")
    assert [r["p"] for r in encode(df, vocab, ["p"]).collect()] == [1, None, None]
    with pytest.raises(Exception, match="unseen value in p: icmp"):
        encode(df, vocab, ["p"], on_unseen="error").collect()
    assert encode(df.where("p <> 'icmp' OR p IS NULL"), vocab, ["p"], on_unseen="error").count() == 2


def test_vocabulary_codes_are_dense_across_partitions(spark):
    values = spark.range(0, 5000).select(F.format_string("v%05d", (F.col("id") * 7919) % 5000).alias("v"))
    vocab = fit_vocabulary([values.repartition(13)], ["v"]).orderBy("code").collect()
    assert [r["code"] for r in vocab] == list(range(5000))
    assert [r["value"] for r in vocab] == sorted(r["value"] for r in vocab)


def test_scaler_population_deviation_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (5.0, 7.0)], "x double, c double")
    stats = scaler_values(fit_scaler(df, ["x", "c"]))
    assert stats["x"][0] == pytest.approx(2.666667, abs=1e-6)
    assert stats["x"][1] == pytest.approx(1.699673, abs=1e-6)
    assert stats["c"] == (7.0, 1.0)
    z = [r["features"] for r in standardize(df, stats, ["x", "c"]).collect()]
    assert [round(v[0], 6) for v in z] == [-0.980581, -0.392232, 1.372813]
    assert all(v[1] == 0.0 for v in z)


def test_holdout_has_exact_size_and_ignores_partitioning(spark):
    df = spark.range(1000).withColumnRenamed("id", "key")
    a = train_test_split(df, "key", 0.3, 42)
    b = train_test_split(df.repartition(7), "key", 0.3, 42)
    assert a.where("in_holdout").count() == 300
    assert sorted(r[0] for r in a.where("in_holdout").select("key").collect()) == sorted(
        r[0] for r in b.where("in_holdout").select("key").collect()
    )
    c = train_test_split(df, "key", 0.3, 7)
    assert set(r[0] for r in a.where("in_holdout").collect()) != set(r[0] for r in c.where("in_holdout").collect())
    assert train_test_split(spark.range(3).withColumnRenamed("id", "key"), "key").where("in_holdout").count() == 1


def test_holdout_splits_repeated_keys_exactly(spark):
    # Every key delivered twice; the holdout size still counts copies.
    df = spark.range(11).union(spark.range(11)).withColumnRenamed("id", "key")
    assert train_test_split(df, "key", 0.3, 1).where("in_holdout").count() == math.ceil(0.3 * 22)


def test_shards_are_near_equal(spark):
    df = spark.range(10).select(F.col("id").alias("key"), F.lit(0).alias("site"))
    sizes = sorted(r[1] for r in assign_shards(df, "key", 4, 0).groupBy("shard").count().collect())
    assert sizes == [3, 3, 4]


def test_shards_cut_a_seeded_order_without_shuffling_all_rows(spark):
    df = spark.range(3000).selectExpr("id % 2900 AS key", "CAST(id % 2900 % 2 AS INT) AS site", "array(id % 2900) AS features")
    got = assign_shards(df, "key", 400, 5)
    places = df.select("site", "key", F.xxhash64(F.lit(5), "key").alias("h")).collect()
    expected = []
    for site in (0, 1):
        order = sorted((r.h, r.key) for r in places if r.site == site)
        n, shards = len(order), math.ceil(len(order) / 400)
        expected += [(key, site, ((p + 1) * shards - 1) // n) for p, (_, key) in enumerate(order)]
    assert sorted(map(tuple, got.select("key", "site", "shard").collect())) == sorted(expected)
    plan = got.where("shard >= 0")._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan  # the features are not grouped by key


def test_batch_summaries_match_the_aggregates(spark):
    rows = [(1.0, None), (float("nan"), None), (-0.0, None), (7.5, None), (None, None)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(3)
    ask = ["column", "rows", "missing", F.round("mean", 9), F.round("squares", 9), "low", "high"]
    got = merge_summaries(batch_summaries(df, ["a", "b"])).select(*ask)
    expected = merge_summaries(summarize(df, ["a", "b"], sketches=False)).select(*ask)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_batches_follow_key_order_with_short_last(spark):
    df = spark.range(70).union(spark.range(5)).withColumnRenamed("id", "key")
    out = assign_batches(df, "key", 32).groupBy("batch").count().orderBy("batch").collect()
    assert [r[1] for r in out] == [32, 32, 11]


def test_average_models_weights_by_rows(spark):
    updates = spark.createDataFrame(
        [(0, 1, 0, 0, 1.0, [1.0, 2.0]), (1, 3, 0, 0, 5.0, [5.0, 6.0])],
        "site int, n_rows long, layer int, unit int, bias double, weights array<double>",
    )
    (row,) = average_models(updates).collect()
    assert row["weights"] == [4.0, 5.0] and row["bias"] == 4.0


def test_argmax_first_wins(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],)], "l array<double>")
    assert df.select(argmax("l")).first()[0] == 1


def test_cross_entropy_weighted_and_batched(spark):
    rows = [([2.0, 0.0], 0, 1.0, 0), ([0.0, 1.0], 0, 1.0, 0), ([1.0, 1.0], 1, 0.25, 1)]
    df = spark.createDataFrame(rows, "logits array<double>, label int, weight double, batch int")
    losses = metrics.weighted_loss(df, "logits", "label", "weight").first()
    assert losses["mean_loss"] == pytest.approx(0.711112, abs=1e-6)
    assert losses["weighted_loss"] == pytest.approx(0.717101, abs=1e-6)
    batched = metrics.batch_loss(df, "logits", "label", "weight", "batch").first()["loss"]
    assert batched == pytest.approx(0.706621, abs=1e-6)


def test_round_accuracy_and_loss(spark):
    reports = spark.createDataFrame(
        [(1, 1, 0, 10, 0.5, 1.0), (1, 1, 1, 30, 0.9, 2.0), (1, 1, 1, 30, 0.9, 2.0)],
        "run_id long, round int, site int, test_rows long, accuracy double, loss double",
    )
    unique = metrics.unique_reports(reports)
    assert metrics.round_accuracy(unique).first()["accuracy"] == pytest.approx(0.7)
    assert metrics.round_loss(unique).first()["loss"] == pytest.approx(1.75)


def test_report_of_saved_matrix(spark):
    cells = [
        [5330, 1962, 166, 0, 0],
        [53, 9473, 185, 0, 0],
        [138, 464, 1819, 0, 0],
        [0, 2785, 102, 0, 0],
        [1, 62, 4, 0, 0],
    ]
    cm = spark.createDataFrame(
        [(a, p, n) for a, row in enumerate(cells) for p, n in enumerate(row)], "actual int, predicted int, n long"
    )
    names = ["dos", "normal", "probe", "r2l", "u2r"]
    report = {r["class"]: r for r in metrics.classification_report(cm, names=names).collect()}
    assert report["dos"]["precision"] == pytest.approx(0.965230, abs=1e-6)
    assert report["normal"]["recall"] == pytest.approx(0.975492, abs=1e-6)
    assert report["macro avg"]["f1"] == pytest.approx(0.474093, abs=1e-6)
    assert report["weighted avg"]["f1"] == pytest.approx(0.688561, abs=1e-6)
    assert report["accuracy"]["f1"] == pytest.approx(0.737314, abs=1e-6)
    assert report["r2l"]["precision"] == 0.0 and report["accuracy"]["support"] == 22544
    recall = {r["actual"]: r["accuracy"] for r in metrics.recall_from_confusion(cm).collect()}
    assert recall[1] == pytest.approx(0.975492, abs=1e-6) and recall[4] == 0.0


def test_confusion_includes_zero_cells(spark):
    df = spark.createDataFrame([(0, 0), (1, 0)], "y int, p int")
    cm = metrics.confusion_matrix(df, "y", "p", range(3))
    assert cm.count() == 9 and cm.agg(F.sum("n")).first()[0] == 2


def test_profile_skewness_and_kurtosis(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (5.0,), (9.0,), (30.0,), (None,)], "x double")
    row = profile_columns(df, ["x"]).first()
    assert row["skewness"] == pytest.approx(1.879893, abs=1e-6)
    assert row["kurtosis"] == pytest.approx(3.632113, abs=1e-6)
    assert row["missing"] == 1 and row["distinct"] == 5
    assert row["q50"] == 5.0 and row["q25"] == 2.0 and row["q05"] == pytest.approx(1.2)
    assert row["sd"] == pytest.approx(np.std([1, 2, 5, 9, 30], ddof=1))


def test_profile_quantiles_with_repeats(spark):
    values = [3.0, 1.0, 1.0, 2.0, 8.0, 8.0, 8.0, 4.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    row = profile_columns(df, ["x"]).first()
    for name, p in [("q05", 5), ("q25", 25), ("q50", 50), ("q75", 75), ("q95", 95)]:
        assert row[name] == pytest.approx(np.percentile(values, p))


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    bins = {r["bin"]: r["n"] for r in profile_histograms(df, ["x"]).collect()}
    assert bins[0] == 1 and bins[5] == 1 and bins[9] == 1 and sum(bins.values()) == 3


def test_complete_rounds_reject_partial_and_misshaped(spark):
    rows = []
    for rnd in (1, 2, 3):
        for layer, (n_out, n_in) in enumerate(((64, 41), (32, 64), (5, 32))):
            for unit in range(n_out):
                width = n_in - 1 if (rnd == 2 and layer == 1 and unit == 0) else n_in
                if rnd == 3 and layer == 0 and unit >= 40:
                    continue
                rows.append((rnd, layer, unit, 0.0, [0.0] * width))
    df = spark.createDataFrame(rows, "round int, layer int, unit int, bias double, weights array<double>")
    assert [r[0] for r in complete_rounds(df).collect()] == [1]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    layers = [(rng.normal(size=(4, 3)), rng.normal(size=4)), (rng.normal(size=(2, 4)), rng.normal(size=2))]
    x, y = rng.normal(size=(5, 3)), np.array([0, 1, 1, 0, 1])
    _, grads = batch_gradients(layers, x, y)
    eps = 1e-6
    w = layers[0][0]
    w[1, 2] += eps
    up = batch_gradients(layers, x, y)[0]
    w[1, 2] -= 2 * eps
    down = batch_gradients(layers, x, y)[0]
    w[1, 2] += eps
    assert grads[0][0][1, 2] == pytest.approx((up - down) / (2 * eps), rel=1e-5)


def test_local_sgd_lowers_loss_and_is_seeded():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 4))
    y = (x[:, 0] > 0).astype(np.int64)
    start = [(rng.normal(size=(2, 4)) * 0.1, np.zeros(2))]
    a, report = local_sgd(start, x, y, 3, 32, 0.1, 0.9, (1, 2))
    b, _ = local_sgd(start, x, y, 3, 32, 0.1, 0.9, (1, 2))
    assert np.array_equal(a[0][0], b[0][0])
    assert report[-1][1] < report[0][1] and report[0][0] == 7
    before = batch_gradients(start, x, y)[0]
    after = batch_gradients(a, x, y)[0]
    assert after < before
    assert np.allclose(forward(x, a), x @ a[0][0].T + a[0][1])


def test_local_sgd_takes_the_steps_of_its_formula():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(2500, 6)), rng.integers(0, 3, 2500)
    layers = [(rng.normal(size=(5, 6)), rng.normal(size=5)), (rng.normal(size=(3, 5)), rng.normal(size=3))]
    trained, report = local_sgd(layers, x, y, 2, 32, 0.01, 0.9, (4,))
    flat = [part.copy() for layer in layers for part in layer]
    velocity = [np.zeros_like(part) for part in flat]
    for epoch in range(2):
        order, total = np.random.default_rng([4, epoch]).permutation(2500), 0.0
        for low in range(0, 2500, 32):
            idx = order[low : low + 32]
            loss, grads = batch_gradients([(flat[0], flat[1]), (flat[2], flat[3])], x[idx], y[idx])
            total += loss
            velocity = [0.9 * v + g for v, g in zip(velocity, [part for layer in grads for part in layer])]
            flat = [part - 0.01 * v for part, v in zip(flat, velocity)]
        assert report[epoch] == (79, pytest.approx(total, rel=1e-9))
    for got, want in zip([part for layer in trained for part in layer], flat):
        assert np.allclose(got, want, rtol=1e-9, atol=1e-12)


def test_logistic_reaches_the_minimizer(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 50, size=(400, 2)).astype(float)
    y = (x[:, 0] - x[:, 1] + rng.normal(scale=5, size=400) > 0).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(t)) for (a, b), t in zip(x, y)], "a double, b double, y int")
    model = fit_logistic(df, ["a", "b"], "y")
    theta = np.r_[model.coefficients, model.intercept]
    xb = np.c_[x, np.ones(len(x))]
    p = 1 / (1 + np.exp(-(xb @ theta)))
    grad = np.r_[model.coefficients, 0.0] + xb.T @ (p - y)
    assert np.max(np.abs(grad)) < 1e-6
