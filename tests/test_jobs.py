"""Laws of the end-to-end jobs on the smallest tables and on hand-built rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkids.constants import FEATURES
from sparkids.plans import connections, logins, training
from sparkids.plans.uploads import merge_uploads, upsert_uploads
from sparkids.sources.tables import table


def test_prepared_training_features_are_standardized(spark, sf_small):
    rows = connections.prepare_datasets(spark, sf_small).where("split = 'train'").collect()
    x = np.array([r["features"] for r in rows])
    assert x.shape[1] == 41
    assert np.allclose(x.mean(axis=0), 0.0, atol=1e-9)
    sd = x.std(axis=0)
    constant = [i for i in range(41) if np.allclose(x[:, i], 0.0)]
    assert FEATURES.index("f19") in constant
    assert all(abs(sd[i] - 1.0) < 1e-9 for i in range(41) if i not in constant)


def test_holdout_size_is_exact(spark, sf_small):
    out = logins.login_holdout(spark, sf_small)
    n = out.count()
    assert out.where("in_holdout").count() == math.ceil(0.3 * n)


def test_login_report_is_consistent(spark, sf_small):
    report = {r["class"]: r for r in logins.login_classifier(spark, sf_small).collect()}
    cm = logins.login_confusion(spark, sf_small).collect()
    total = sum(r["n"] for r in cm)
    assert report["accuracy"]["support"] == total
    diag = sum(r["n"] for r in cm if r["actual"] == r["predicted"])
    assert report["accuracy"]["f1"] == pytest.approx(diag / total)
    majority = max(report["0"]["support"], report["1"]["support"]) / total
    assert report["accuracy"]["f1"] >= majority


def test_upserts_one_at_a_time_equal_all_at_once(spark, scratch_dir):
    # Made-up uploads: conn 1 re-sent in upload 3, conn 2 sent twice in one upload.
    base = {c: 0.0 for c in FEATURES if c not in ("f1", "f2", "f3")}
    rows = []
    for upload, conn, hour in [(1, 1, 1), (1, 2, 1), (1, 2, 1), (2, 3, 2), (3, 1, 3)]:
        r = dict(base, f1="tcp", f2="http", f3="SF", f0=float(upload))
        rows.append((upload, conn, hour, r))
    schema = "upload_id long, conn_id long, captured_at timestamp, received_at timestamp, " + ", ".join(
        f"{c} {'string' if c in ('f1', 'f2', 'f3') else 'double'}" for c in FEATURES
    ) + ", label string, difficulty int"
    data = [
        (u, c, None, None, *[r[f] for f in FEATURES], None, None) for u, c, h, r in rows
    ]
    df = spark.createDataFrame(data, schema).withColumn(
        "received_at", F.timestamp_seconds(F.col("upload_id") * 3600)
    ).withColumn("captured_at", F.col("received_at"))
    at_once = merge_uploads(spark, f"{scratch_dir}/all", 1, df)
    step = []
    for v, upload in enumerate([1, 2, 3], start=1):
        step = merge_uploads(spark, f"{scratch_dir}/steps", v, df.where(F.col("upload_id") == upload)).collect()
    replay = merge_uploads(spark, f"{scratch_dir}/steps", 3, df.where(F.col("upload_id") == 3)).collect()
    whole = at_once.collect()
    assert sorted(map(tuple, whole), key=repr) == sorted(map(tuple, step), key=repr)
    assert sorted(map(tuple, replay), key=repr) == sorted(map(tuple, step), key=repr)
    assert {r["conn_id"]: r["upload_id"] for r in whole} == {1: 3, 2: 1, 3: 2}


def test_upsert_keys_are_unique(spark, sf_small):
    out = upsert_uploads(spark, sf_small)
    assert out.count() == out.select("conn_id").distinct().count()


def test_network_training_beats_majority(spark, sf_mid):
    out = training.train_averaged_network(spark, sf_mid).collect()
    test = table(spark, sf_mid, "conn_test")
    taxonomy = table(spark, sf_mid, "attack_types")
    shares = test.join(taxonomy, "label").groupBy("category").count().collect()
    majority = max(r["count"] for r in shares) / sum(r["count"] for r in shares)
    final = [r for r in out if r["round"] == 3]
    assert len(final) == 3 and len({r["accuracy"] for r in final}) == 1
    assert final[0]["accuracy"] > majority


def test_first_round_linear_recall_bounds(spark, sf_small):
    out = training.first_round_linear(spark, sf_small).collect()
    assert sorted(r["class_code"] for r in out) == [0, 1, 2, 3, 4]
    assert all(0.0 <= r["recall"] <= 1.0 for r in out)
