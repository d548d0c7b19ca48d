"""Networks of other shapes are stored with their shape, loaded and compared."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkids.operators.network import collect_layers, layers_frame
from sparkids.operators.training import init_layers
from sparkids.plans import training
from sparkids.sources.models import load_model, save_model, save_shapes


def test_any_shape_comes_back_and_wrong_parameters_fail(spark, scratch_dir):
    layers = init_layers([3, 7, 2], 1)
    path = f"{scratch_dir}/models"
    save_model(layers_frame(spark, layers, 5), path)
    with pytest.raises(ValueError, match="no complete model"):
        load_model(spark, path)  # without a stored shape, that of the classifier is expected
    save_shapes(spark, path, ((7, 3), (2, 7)))
    got = collect_layers(load_model(spark, path))[5]
    assert all(np.array_equal(a, b) for one, two in zip(layers, got, strict=True) for a, b in zip(one, two, strict=True))
    save_shapes(spark, path, ((8, 3), (2, 8)))
    with pytest.raises(ValueError, match="no complete model"):
        load_model(spark, path, 5)


def test_compared_shapes_agree_with_their_own_runs(spark, sf_small, scratch_dir):
    found = training.compare_network_shapes(spark, sf_small, f"{scratch_dir}/shapes", {"linear": (), "16": (16,)}, rounds=2)
    rows = {r.model: r for r in found.collect()}
    assert {m: r.parameters for m, r in rows.items()} == {"linear": 210, "16": 41 * 16 + 16 + 16 * 5 + 5}
    alone = training.train_averaged_network(spark, sf_small, f"{scratch_dir}/alone", rounds=2, hidden=(16,)).where("round = 2").first()
    assert (rows["16"].accuracy, rows["16"].loss) == (pytest.approx(alone.accuracy), pytest.approx(alone.loss))


def test_only_complete_uploads_with_exact_labels_are_added(spark, sf_small):
    uploads = spark.read.parquet(f"{sf_small}/conn_uploads.parquet")
    one = uploads.dropna().limit(1).drop("label", "f0")
    # Made-up labels and durations on one complete record.
    cases = spark.createDataFrame([("neptune", 1.0), ("neptune", 1.0), ("normal", 1.0), (" neptune", 1.0), ("Neptune", 1.0), (None, 1.0), ("neptune", None), ("neptune", float("nan"))], "label string, f0 double")
    taxonomy = spark.createDataFrame([("neptune", "dos"), ("normal", "normal")], "label string, category string")
    got = training.labelled_uploads(one.crossJoin(cases), taxonomy)
    assert sorted(r.label for r in got.collect()) == ["neptune", "neptune", "normal"]
    assert got.select("conn_id").distinct().count() == 2 and got.where(F.col("conn_id") >= 0).count() == 0


def test_retraining_reports_added_rows(spark, sf_small, scratch_dir):
    rows = training.retrain_with_uploads(spark, sf_small, scratch_dir, rounds=1).collect()
    capture = spark.read.parquet(f"{scratch_dir}/capture")
    assert sum(r.capture_rows + r.added_rows for r in rows) == capture.count()
    assert sum(r.capture_rows for r in rows) == spark.read.parquet(f"{sf_small}/conn_train.parquet").count()
    assert all(0 <= r.recall_after <= 1 for r in rows)
    assert spark.read.parquet(f"{scratch_dir}/after/scaler").count() == 41


def test_compared_shapes_share_one_holdout(spark, sf_small, scratch_dir, monkeypatch):
    calls, assign = [], training.assign_batches
    monkeypatch.setattr(training, "assign_batches", lambda *args: calls.append(args) or assign(*args))
    training.compare_network_shapes(spark, sf_small, scratch_dir, {"linear": (), "4": (4,)}, rounds=1)
    assert len(calls) == 1


def test_sites_alone_take_their_first_round_from_the_shared_run(spark, sf_small, scratch_dir, monkeypatch):
    rounds, train = [], training.train_sites
    monkeypatch.setattr(training, "train_sites", lambda *args, **more: rounds.append(more["round"]) or train(*args, **more))
    training.compare_site_models(spark, sf_small, scratch_dir, rounds=2)
    assert rounds == [1, 2, 2]
