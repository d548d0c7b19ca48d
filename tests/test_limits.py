"""Inputs beyond sizes at which shortcuts would show."""

import numpy as np
import pytest

from sparkids.operators.logistic import fit_logistic
from sparkids.operators.network import layers_frame, score_rounds
from sparkids.operators.splits import SHARD_OF_POSITION
from sparkids.operators.taxonomy import require_known_labels
from sparkids.sources.models import latest_complete


def test_error_lists_every_unknown_label(spark):
    labels = spark.range(1500).selectExpr("concat('x', id) AS label")
    taxonomy = spark.createDataFrame([("x0", "dos")], "label string, category string")
    with pytest.raises(ValueError) as error:
        require_known_labels([labels], taxonomy)
    assert all(f"'x{i}'" in str(error.value) for i in range(1, 1500))


def test_shard_bounds_are_exact_for_very_many_rows(spark):
    total, shards = 10**11 + 7, 400_001
    edges = [(i, i * total // shards) for i in range(1, shards, 997)]
    rows = spark.createDataFrame([(i, p, total, shards) for i, p in edges], "i long, _p long, _N long, _shards long")
    got = rows.selectExpr("i", f"{SHARD_OF_POSITION} AS here", SHARD_OF_POSITION.replace("_p", "(_p - 1)") + " AS before").collect()
    assert all((r.before, r.here) == (r.i - 1, r.i) for r in got)


def test_rounds_of_a_small_relu_network(spark, monkeypatch):
    monkeypatch.setattr("sparkids.operators.network._ROUNDS_PER_PASS", 1)
    shapes = ((2, 2), (1, 2))
    models = {r: [(np.array([[1.0, 0], [0, -1]]) * r, np.array([0.0, 1])), (np.array([[1.0, 2]]), np.array([0.5]))] for r in (1, 2, 3)}
    weights = layers_frame(spark, models[1], 1).union(layers_frame(spark, models[2], 2))
    assert latest_complete(weights, 2, shapes).count() == 3
    monkeypatch.setattr("sparkids.operators.network.complete_model_rows", lambda w: w)
    rows = spark.createDataFrame([(1, [3.0, 2.0]), (2, [-1.0, 0.0])], "id long, features array<double>")
    got = {(r.id, r["round"]): r.logits for r in score_rounds(rows, weights).collect()}
    assert got == {(1, 1): [3.5], (2, 1): [2.5], (1, 2): [6.5], (2, 2): [2.5]}


def test_regression_that_does_not_converge_is_an_error(spark):
    rows = spark.createDataFrame([(float(i), i % 2) for i in range(10)], "x double, y int")
    with pytest.raises(RuntimeError, match="converge"):
        fit_logistic(rows, ["x"], "y", max_iter=1)
