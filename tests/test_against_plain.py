"""Whole jobs on the smallest tables against plain pandas and NumPy."""

import datetime

import numpy as np
import pandas as pd
import pytest

from sparkids.constants import CLASS_COUNTS, FEATURES, SITE_CLASSES
from sparkids.operators.training import init_layers, local_sgd
from sparkids.plans import detection, evaluation, logins, profiles, training
from tests.plain import CATEGORIES, Connections, batch_loss, logits, losses


@pytest.fixture(scope="module")
def plain(data_root):
    return Connections(f"{data_root}/sf0.001")


def _by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_rounds_logits_and_predictions(spark, sf_small, plain):
    x, y = plain.features(plain.test)[plain.order], plain.test_class[plain.order]
    weights = [1 / n if (n := (plain.train_class == c).sum()) else np.nan for c in range(5)]
    found = _by(evaluation.evaluate_rounds(spark, sf_small), "round")
    assert sorted(found) == [1, 2, 3]
    for k, r in found.items():
        z = logits(x, plain.model(k))
        assert (r.n_rows, r.accuracy) == (len(y), pytest.approx((z.argmax(axis=1) == y).mean()))
        assert r.loss == pytest.approx(batch_loss(z, y, weights))
    z = pd.Series(list(logits(x, plain.model(3))), plain.test["conn_id"].to_numpy()[plain.order])
    got = evaluation.score_logits(spark, sf_small).collect()
    assert len(got) == len(y) and all(np.allclose(r.logits, z[[r.conn_id]].iloc[0]) for r in got)
    ones = _by(evaluation.predict_test_rounds(spark, sf_small).where("round = 3"), "conn_id")
    assert all(r.predicted_code == np.argmax(z[[i]].iloc[0]) for i, r in ones.items())


def test_site_classes_and_given_counts(spark, sf_small, plain):
    x, y = plain.features(plain.test)[plain.order], plain.test_class[plain.order]
    got = _by(evaluation.evaluate_site_classes(spark, sf_small), "round", "group")
    assert len(got) == 12
    for (k, group), r in got.items():
        some = np.isin(y, range(5) if group == "all" else SITE_CLASSES[int(group[-1])])
        z = logits(x[some], plain.model(k))
        assert r.n_rows == some.sum() and r.accuracy == pytest.approx((z.argmax(axis=1) == y[some]).mean())
        assert r.loss == pytest.approx(batch_loss(z, y[some], 1 / np.array(CLASS_COUNTS)))


def test_importance_and_alert_tradeoff(spark, sf_small, plain):
    x, y, model = plain.features(plain.test), plain.test_class, plain.model(3)
    z = logits(x, model)
    base = z.argmax(axis=1)
    got = _by(detection.feature_importance(spark, sf_small), "feature", "class_code")
    assert len(got) == 205
    for j, f in enumerate(FEATURES):
        without = x.copy()
        without[:, j] = 0
        guess = logits(without, model).argmax(axis=1)
        for c in range(5):
            own = y == c
            assert tuple(got[f, c])[2:] == (own.sum(), (own & (base == c)).sum(), (own & (guess == c)).sum(), (own & (guess != base)).sum())
    attack = np.delete(z, 1, axis=1)
    score = np.round(np.log(np.exp(attack).sum(axis=1)) - z[:, 1], 6)
    for (allowed, name), r in _by(detection.alert_tradeoff(spark, sf_small), "false_alarms_per_1000", "class").items():
        fitting = [s for s in set(score) if (score[y == 1] >= s).sum() * 1000 <= allowed * (y == 1).sum()]
        own, limit = y == CATEGORIES.index(name), min(fitting, default=None)
        assert r.threshold == (limit if limit is None else pytest.approx(limit, abs=1.1e-6))
        assert (r.test_rows, r.detected_rows) == (own.sum(), (score[own] >= limit - 1e-9).sum() if fitting else 0)


def test_tradeoff_without_normal_rows_or_with_ties(spark):
    scores = spark.createDataFrame([(0, 5), (0, 7), (3, 5)], "label int, score long")
    assert {(r["class"], r.detected_rows, r.threshold) for r in detection.tradeoff(scores, [10]).collect()} == {("dos", 2, 5e-6), ("probe", 0, 5e-6), ("r2l", 1, 5e-6), ("u2r", 0, 5e-6)}
    tied = spark.createDataFrame([(1, 9)] * 10 + [(0, 9)], "label int, score long")
    assert {r.threshold for r in detection.tradeoff(tied, [100]).collect()} == {None}


def test_local_training_per_site_and_shard(spark, sf_small, plain):
    x = plain.features(plain.train)
    order = np.argsort(plain.train["conn_id"].to_numpy(), kind="stable")
    start = init_layers([41, 64, 32, 5], 0)
    epochs, shards = _by(training.epoch_losses(spark, sf_small), "site", "epoch"), {}
    for r in training.train_sharded_sites(spark, sf_small).collect():
        shards.setdefault((r.site, r.shard), {})[r.layer, r.unit] = r
    assert set(shards) == {(s, 0) for s in SITE_CLASSES}
    for site, classes in SITE_CLASSES.items():
        own = order[np.isin(plain.train_class[order], classes)]
        args = (x[own], plain.train_class[own], 3, 32, 0.01, 0.9)
        _, report = local_sgd(start, *args, (0, 1, site, 0))
        assert [epochs[site, e + 1].batches for e in range(3)] == [b for b, _ in report]
        assert [epochs[site, e + 1].loss_sum for e in range(3)] == pytest.approx([total for _, total in report], rel=1e-6)
        trained, _ = local_sgd(plain.model(3), *args, (0, 4, site, 0))
        found = shards[site, 0]
        assert found[2, 4].n_rows == len(own) and np.allclose(found[2, 4].weights, trained[2][0][4], rtol=1e-5, atol=1e-7)


def test_login_bursts(spark, sf_small, plain):
    logs = plain.table("auth_log").drop_duplicates("login_id")
    logs["address"] = logs["ip_address"].str.strip()
    logs = logs[logs["address"].fillna("") != ""].sort_values(["address", "logged_at"])
    new = (logs["address"] != logs["address"].shift()) | (logs["logged_at"].diff() > pd.Timedelta(minutes=30))
    logs["ok"] = logs["success"].str.strip().str.lower() == "yes"
    want = set()
    for _, g in logs.groupby(new.cumsum()):
        failed, attempts = int(g["failed_attempts"].fillna(0).sum()), int(g["login_attempts"].sum())
        if failed >= 10 and 2 * failed >= attempts:
            want.add((g["address"].iloc[0], len(g), g["username"].dropna().nunique(), attempts, failed, int(g["ok"].sum())))
    got = logins.login_failure_bursts(spark, sf_small)
    assert {tuple(r) for r in got.drop("started_at", "ended_at").collect()} == want and got.count() > 20


def test_profiles_of_the_session_table(spark, sf_small, plain):
    sessions = plain.table("net_sessions")
    for r in profiles.profile_columns_approx(spark, sf_small).collect():
        values = np.sort(sessions[r["column"]].dropna().astype(float))
        assert r.missing == sessions[r["column"]].isna().sum() and r.distinct_approx == pytest.approx(len(set(values)), rel=0.05)
        low, high = np.searchsorted(values, r.q50, "left"), np.searchsorted(values, r.q50, "right") - 1
        assert low - 0.01 * len(values) <= 0.5 * (len(values) - 1) <= high + 0.01 * len(values)
    whole = _by(profiles.profile_sessions(spark, sf_small), "section", "x", "y", "statistic")
    assert whole["table", None, None, "rows"].value == len(sessions)
    assert whole["columns", "pkt_size", None, "mean"].value == pytest.approx(sessions["pkt_size"].mean())
    assert whole["top_values", "proto", "1", "value"].text == sessions["proto"].value_counts().index[0]
    info = _by(logins.table_info(spark, sf_small), "column")
    logs = plain.table("auth_log")
    assert {c: (r.position, r.non_null, r["rows"]) for c, r in info.items()} == {c: (i, logs[c].notna().sum(), len(logs)) for i, c in enumerate(logs)}


def test_site_models_alone_and_averaged(spark, sf_small, plain):
    got = _by(training.compare_site_models(spark, sf_small, rounds=1), "model", "class_code")
    order = np.argsort(plain.train["conn_id"].to_numpy(), kind="stable")
    x, models, counts = plain.features(plain.train), {}, {}
    for site, classes in SITE_CLASSES.items():
        own = order[np.isin(plain.train_class[order], classes)]
        models[f"site {site}"], _ = local_sgd(init_layers([41, 64, 32, 5], 0), x[own], plain.train_class[own], 3, 32, 0.01, 0.9, (0, 1, site, 0))
        counts[f"site {site}"] = len(own)
    share = {m: n / sum(counts.values()) for m, n in counts.items()}
    models["averaged"] = [tuple(sum(share[m] * models[m][layer][i] for m in counts) for i in (0, 1)) for layer in range(3)]
    test = plain.features(plain.test)
    for (model, c), r in got.items():
        own = plain.test_class == c
        hits = (logits(test[own], models[model]).argmax(axis=1) == c).sum()
        assert r.test_rows == own.sum() and abs(r.correct_rows - hits) <= 1  # a near tie may fall either way


def test_losses_of_plain_code():
    z, y = np.array([[2.0, 0.0], [0.0, 1.0], [1.0, 1.0]]), np.array([0, 0, 1])
    assert losses(z, y).mean() == pytest.approx(0.711112, abs=1e-6)
