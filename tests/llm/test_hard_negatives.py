import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkids.llm import hard_negatives
from sparkids.llm.hard_negatives import close_pairs, mine_hard_negatives


def _by_hand(rows, asks):
    points = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (vector, label) in points.items():
        if not asks(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, mine) for i, (v, mine) in points.items() if i != a)
        for score, p, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score]
            out += [(a, p, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(near[:3])]
    return sorted(out)


@pytest.mark.parametrize("at_once", [7, 50_000])
def test_equals_comparing_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12)) * np.geomspace(1, 0.02, 12)
    rows = []
    for i in range(600):
        label = int(rng.integers(4))
        rows.append((i, [float(x) for x in centres[(label + (i % 5 == 0)) % 6] + rng.normal(scale=0.2, size=12)], label))
    rows += [(600 + i, rows[20][1], i % 3) for i in range(40)]  # copies, so scores tie
    rows += [(700, None, 1), (710, [float("nan")] * 12, 1), (720, [None] + [0.1] * 11, 1), (730, [0.1] * 12, None), (740, [], 1), (750, [0.0] * 12, 2), (760, [0.5] * 3, 2)]
    frame = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<double>, label int, score double")
    got = mine_hard_negatives(frame.repartition(4), F.col("vec_id") % 20 == 0)
    want = _by_hand(rows, lambda i: i % 20 == 0)
    assert len(want) > 100
    assert sorted(tuple(r) for r in got.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()) == want


def test_threshold_join_finds_every_pair_above_it():
    rng = np.random.default_rng(8)
    rows = np.floor(rng.normal(size=(500, 30)) * np.geomspace(100, 1, 30))
    scores = rows @ rows[:40].T
    for least in (np.quantile(scores, 0.995, axis=0), np.full(40, -5.0), np.full(40, scores.max() + 1)):
        row, anchor, score = close_pairs(rows, rows[:40], least)
        assert sorted(zip(row, anchor, strict=True)) == sorted(zip(*np.nonzero(scores >= least), strict=True))
        assert (score == scores[row, anchor]).all()


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(none, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, [1.0], 1)], none.schema)
    assert mine_hard_negatives(one, F.lit(True)).collect() == []
