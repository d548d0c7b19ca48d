"""Training jobs: partitioned training across overlapping sites with
weighted model averaging, for the linear model and the 41-64-32-5 network."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkids.constants import CATEGORIES, FEATURES, SITE_CLASSES, TEXT_FEATURES
from sparkids.functions.columns import argmax
from sparkids.operators import metrics
from sparkids.operators.lookup import maybe_broadcast
from sparkids.operators.network import collect_layers, layers_frame, with_logits, with_round_logits
from sparkids.operators.splits import assign_batches, assign_shards, assign_sites
from sparkids.operators.taxonomy import with_class_code
from sparkids.operators.training import (
    average_models,
    init_layers,
    linear_class_sums,
    linear_round,
    train_sites,
    zero_layers,
)
from sparkids.plans.prepare import Captures, Prepared, fit_preprocessing, prepared, prepared_once
from sparkids.session import shuffle_partitions, workspace
from sparkids.sources.buckets import read_bucketed, save_bucketed
from sparkids.sources.models import latest_complete, load_model, read_models, save_model, save_shapes
from sparkids.sources.stores import save_confusion, save_history
from sparkids.sources.tables import table
from sparkids.sources.versioned import committed_versions

# Hidden layers of the networks that compare_network_shapes trains.
HIDDEN_LAYERS = {"linear": (), "64-32": (64, 32), "128-64-32": (128, 64, 32)}

# Far more than tasks that run at once; Spark allows 100,000.
MOST_BUCKETS = 10_000

CLASSES = range(len(CATEGORIES))
N_FEATURES = len(FEATURES)


def _averaged_layers(site_models: DataFrame) -> list:
    averaged = average_models(site_models).withColumn("round", F.lit(0))
    return collect_layers(averaged)[0]


def linear_rounds(prep: Prepared, rounds: int, lr: float = 0.01) -> list:
    """Averaged linear models after each round of one full-batch step per
    site from the current model, starting at zero.

    A site's gradient is the sum of its classes' gradients, so each round
    reads the examples once, whatever the number of sites they belong to.
    """
    rows = prep.train_examples().select("features", "label")
    if rounds > 1:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    layers = zero_layers(N_FEATURES, len(CATEGORIES))
    history = []
    for _ in range(rounds):
        sums = {r["label"]: np.array(r["sums"]) for r in linear_class_sums(rows, layers).collect()}
        layers = linear_round(sums, layers, lr)
        history.append(layers)
    rows.unpersist()
    return history


def linear_averaging_rounds(spark: SparkSession, data_dir: str, rounds: int = 3) -> DataFrame:
    """Each round's averaged linear model: (round, class_code, bias, weights)."""
    history = linear_rounds(prepared(spark, data_dir), rounds)
    out = None
    for r, layers in enumerate(history, start=1):
        part = layers_frame(spark, layers, r)
        out = part if out is None else out.unionByName(part)
    return out.select("round", F.col("unit").alias("class_code"), "bias", "weights")


def first_round_linear(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Share of each attack class detected on the holdout after one
    averaging round of the linear model; the averaged model is saved."""
    prep = prepared(spark, data_dir)
    (layers,) = linear_rounds(prep, 1)
    path = f"{out_dir or workspace(spark, 'first_round_linear')}/model"
    save_model(layers_frame(spark, layers, 1), path)
    preds = with_logits(prep.test_examples(), layers).withColumn("predicted", argmax("logits"))
    cm = metrics.confusion_matrix(preds, "label", "predicted", CLASSES)
    return metrics.recall_from_confusion(cm).select(
        F.col("actual").alias("class_code"),
        F.col("test_rows").cast("long"),
        F.col("correct_rows").cast("long"),
        F.col("accuracy").alias("recall"),
    )


def site_examples(prep: Prepared, max_shard_rows: int = 250_000, seed: int = 0) -> DataFrame:
    """Training examples once per site of their class, cut into seeded shards:
    (conn_id, site, shard, features, label)."""
    sited = assign_sites(prep.train_examples(), "label")
    return assign_shards(sited, "conn_id", max_shard_rows, seed, by=("site",)).select(
        "conn_id", "site", "shard", "features", "label"
    )


def store_site_examples(prep: Prepared, path: str, max_shard_rows: int = 250_000, seed: int = 0) -> DataFrame:
    """Store the site examples in buckets by (site, shard): they are shuffled once,
    and no training round shuffles them again.

    A task trains the shards of its bucket one after the other. There are at least
    twice as many buckets as shards, so that few shards have to wait for another.
    """
    most = len(SITE_CLASSES) * math.ceil(prep.captures.train.count() / max_shard_rows)
    buckets = max(shuffle_partitions(prep.captures.train.sparkSession), min(2 * most, MOST_BUCKETS))
    return save_bucketed(site_examples(prep, max_shard_rows, seed), path, ("site", "shard"), buckets)


def epoch_losses(spark: SparkSession, data_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Per site and epoch of one round of local training from the seeded
    initial network: batches and the sum of the batch mean losses."""
    prep = prepared(spark, data_dir)
    path = f"{out_dir or workspace(spark, 'epoch_losses')}/site_examples"
    train = store_site_examples(prep, path, seed=seed)
    layers = init_layers([N_FEATURES, 64, 32, len(CATEGORIES)], seed)
    updates = train_sites(train, layers, seed=seed, round=1)
    return (
        updates.where(F.col("epoch").isNotNull())
        .groupBy("site", "epoch")
        .agg(F.sum("batches").alias("batches"), F.sum("loss_sum").alias("loss_sum"))
    )


def train_sharded_sites(spark: SparkSession, data_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Train saved round 3 locally on every (site, shard) and return each
    shard's parameters and row count."""
    prep = prepared(spark, data_dir)
    start = collect_layers(latest_complete(table(spark, data_dir, "net_weights"), 3))[3]
    path = f"{out_dir or workspace(spark, 'train_sharded_sites')}/site_examples"
    updates = train_sites(store_site_examples(prep, path, seed=seed), start, seed=seed, round=4)
    return updates.where(F.col("layer").isNotNull()).select(
        "site", "shard", "n_rows", "layer", "unit", "bias", "weights"
    )


def _loss_weights(prep: Prepared) -> DataFrame:
    weights = metrics.class_weights(prep.train_examples().select("label"), "label", CLASSES)
    return F.broadcast(weights.select(F.col("class_code").alias("label"), "weight").checkpoint(eager=True))


def _holdout(prep: Prepared) -> tuple[DataFrame, DataFrame]:
    """The test examples in batches, kept until they are unpersisted, and the loss weights."""
    return assign_batches(prep.test_examples(), "conn_id", 32).persist(StorageLevel.MEMORY_AND_DISK), _loss_weights(prep)


def _site_models(out_dir: str, round: int) -> str:
    return f"{out_dir}/site_models/round={round}"


def _evaluate(test: DataFrame, layers, weights: DataFrame):
    """Accuracy, class-weighted batch loss and confusion of one model; the
    holdout is scored once."""
    rows = (
        with_logits(test, layers)
        .withColumn("predicted", argmax("logits"))
        .join(maybe_broadcast(weights), "label", "left")
        .select("batch", "label", "predicted", "weight", "logits")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    loss = metrics.batch_loss(rows, "logits", "label", "weight", "batch").first()["loss"]
    acc = metrics.accuracy(rows, "label", "predicted").first()
    cm = metrics.confusion_matrix(rows, "label", "predicted", CLASSES).checkpoint(eager=True)
    rows.unpersist()
    return acc["n_rows"], acc["accuracy"], loss, cm


def train_averaged_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int = 3,
    seed: int = 0,
    hidden: tuple[int, ...] = (64, 32),
    max_shard_rows: int = 250_000,
    prep: Prepared | None = None,
    examples: str | None = None,
    holdout: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Train the network across three overlapping sites for ``rounds``
    averaging rounds, checkpointing and evaluating every round.

    Under ``out_dir``: models/ (one partition per round), history/ (accuracy
    per round as JSON), confusion/ (each site's matrix, JSON by site),
    site_models/ (what each shard of a site made of the round's model),
    preprocessing/ (vocabulary and scaler, unless ``prep`` is given) and
    reports/ (one committed version per round). A rerun with the same
    ``out_dir`` resumes after the last complete saved round, with the same
    preprocessing. ``examples`` is the
    place of site examples that another run has stored already, and ``holdout`` its
    test examples in batches and the loss weights.
    """
    out_dir = out_dir or workspace(spark, "train_averaged_network")
    prep = prep or prepared_once(spark, data_dir, f"{out_dir}/preprocessing")
    sizes = [N_FEATURES, *hidden, len(CATEGORIES)]
    shapes = tuple((o, i) for i, o in zip(sizes[:-1], sizes[1:]))

    save_shapes(spark, f"{out_dir}/models", shapes)
    if not examples and not committed_versions(spark, f"{out_dir}/reports"):
        store_site_examples(prep, f"{out_dir}/site_examples", max_shard_rows, seed)
    train = read_bucketed(spark, examples or f"{out_dir}/site_examples")
    site_rows = train.groupBy("site").agg(F.count(F.lit(1)).alias("train_rows")).collect()
    test, weights = holdout or _holdout(prep)

    done = committed_versions(spark, f"{out_dir}/reports")
    if done:
        last = done[-1]
        stored = read_models(spark, f"{out_dir}/models")
        layers = collect_layers(latest_complete(stored, last, shapes))[last]
    else:
        last = 0
        layers = init_layers(sizes, seed)

    for r in range(last + 1, rounds + 1):
        updates = train_sites(train, layers, seed=seed, round=r).where(F.col("layer").isNotNull())
        updates.write.mode("overwrite").parquet(_site_models(out_dir, r))
        layers = _averaged_layers(spark.read.parquet(_site_models(out_dir, r)))
        save_model(layers_frame(spark, layers, r), f"{out_dir}/models")
        n_test, acc, loss, cm = _evaluate(test, layers, weights)
        report = spark.createDataFrame(
            [(r, int(s["site"]), int(s["train_rows"]), int(n_test), float(acc), float(loss)) for s in site_rows],
            "round int, site int, train_rows bigint, test_rows bigint, accuracy double, loss double",
        )
        sites = report.select("site")
        save_confusion(
            cm.crossJoin(F.broadcast(sites)).select(
                F.lit(0).cast("long").alias("run_id"), F.lit(r).alias("round"), "actual", "predicted",
                F.col("n").cast("double").alias("n"), "site"
            ),
            f"{out_dir}/confusion",
        )
        previous = [v for v in committed_versions(spark, f"{out_dir}/reports") if v < r]
        if previous:
            report = spark.read.parquet(f"{out_dir}/reports/v={previous[-1]}").unionByName(report)
        save_history(metrics.accuracy_history(report.withColumn("run_id", F.lit(0).cast("long"))), f"{out_dir}/history")
        report.write.mode("overwrite").parquet(f"{out_dir}/reports/v={r}")
    if not holdout:
        test.unpersist()
    final = committed_versions(spark, f"{out_dir}/reports")[-1]
    reports = spark.read.parquet(f"{out_dir}/reports/v={final}")
    return reports.select("round", "site", "train_rows", "test_rows", "accuracy", "loss")


def compare_site_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 3, seed: int = 0
) -> DataFrame:
    """What each site's model detects when trained alone, beside the averaged
    model: recall per model and class on the holdout.

    The lone models start from the same initial model, see the same examples
    and train as many rounds; the shards of one site are still averaged. In the first
    round that is the same training, so its site models are taken from there.
    """
    out_dir = out_dir or workspace(spark, "compare_site_models")
    prep = prepared(spark, data_dir)
    train_averaged_network(spark, data_dir, out_dir, rounds, seed, prep=prep)
    averaged = collect_layers(load_model(spark, f"{out_dir}/models", rounds))[rounds]
    train = read_bucketed(spark, f"{out_dir}/site_examples")
    alone = dict.fromkeys(SITE_CLASSES, init_layers([N_FEATURES, 64, 32, len(CATEGORIES)], seed))
    for r in range(1, rounds + 1):
        if r == 1:
            updates = spark.read.parquet(_site_models(out_dir, r))
        else:
            updates = train_sites(train, alone, seed=seed, round=r).where(F.col("layer").isNotNull()).checkpoint(eager=True)
        alone = {site: _averaged_layers(updates.where(F.col("site") == site)) for site in alone}

    models = {"averaged": averaged} | {f"site {site}": layers for site, layers in alone.items()}
    learned = {"averaged": CLASSES} | {f"site {site}": classes for site, classes in SITE_CLASSES.items()}
    class_rows = {r["label"]: r["count"] for r in prep.train_examples().groupBy("label").count().collect()}
    cells = [(m, c, class_rows.get(c, 0) if c in learned[m] else 0) for m in models for c in CLASSES]
    scored = with_round_logits(prep.test_examples(), models, key="model").withColumn("predicted", argmax("logits"))
    hits = scored.groupBy("model", F.col("label").alias("class_code")).agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("label") == F.col("predicted")).alias("correct_rows")
    )
    return (
        spark.createDataFrame(cells, "model string, class_code int, train_rows bigint")
        .join(hits, ["model", "class_code"], "left")
        .fillna(0, ["test_rows", "correct_rows"])
        .withColumn("recall", F.coalesce(F.try_divide("correct_rows", "test_rows"), F.lit(0.0)))
    )


def compare_network_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hidden: Mapping[str, Sequence[int]] = HIDDEN_LAYERS,
    rounds: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Train networks that differ in their hidden layers alone, load each back from
    its store and compare them on the holdout."""
    out_dir = out_dir or workspace(spark, "compare_network_shapes")
    prep = prepared(spark, data_dir)
    store_site_examples(prep, f"{out_dir}/site_examples", seed=seed)
    (test, weights), found = _holdout(prep), []
    for name, layers in hidden.items():
        run = f"{out_dir}/{name}"
        examples = f"{out_dir}/site_examples"
        train_averaged_network(spark, data_dir, run, rounds, seed, tuple(layers), prep=prep, examples=examples, holdout=(test, weights))
        model = collect_layers(load_model(spark, f"{run}/models", rounds))[rounds]
        rows, accuracy, loss, _ = _evaluate(test, model, weights)
        found.append((name, sum(w.size + b.size for w, b in model), rows, accuracy, loss))
    test.unpersist()
    return spark.createDataFrame(found, "model string, parameters long, test_rows long, accuracy double, loss double")


def labelled_uploads(uploads: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(conn_id, f0..f40, label) of the uploaded records that can be trained on: all
    features present and a label that the taxonomy knows exactly.

    Each gets a key of its own below 0, since a record that was sent again may carry
    another label and may have been captured for training too.
    """
    numeric = [c for c in FEATURES if c not in TEXT_FEATURES]
    complete = uploads.dropna(subset=list(FEATURES)).where(~F.exists(F.array(*numeric), F.isnan))
    known = complete.join(F.broadcast(taxonomy.select("label").distinct()), "label", "left_semi")
    key = -F.shiftrightunsigned(F.xxhash64("conn_id", "upload_id", *FEATURES, "label"), 1) - 1
    return known.select(key.alias("conn_id"), *FEATURES, "label")


def retrain_with_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 3, seed: int = 0) -> DataFrame:
    """Recall of each class before and after adding the uploads that analysts have
    labelled to the training capture.

    Under ``out_dir``: capture/ (the extended capture), before/ and after/ (the
    training runs). ``after`` also holds the new vocabulary and scaler, so that
    uploaded files can be scored with it.
    """
    out_dir = out_dir or workspace(spark, "retrain_with_uploads")
    before = prepared(spark, data_dir)
    caps, columns = before.captures, ["conn_id", *FEATURES, "label"]
    added = labelled_uploads(table(spark, data_dir, "conn_uploads"), caps.taxonomy)
    extended = caps.train.select(*columns, F.lit(False).alias("added")).unionByName(added.withColumn("added", F.lit(True)))
    extended.write.mode("overwrite").parquet(f"{out_dir}/capture")
    extended = spark.read.parquet(f"{out_dir}/capture")
    after = Prepared(Captures(extended.drop("added"), caps.test, caps.taxonomy), fit_preprocessing(extended, caps.test))
    after.prep.vocab.write.mode("overwrite").parquet(f"{out_dir}/after/vocabulary")
    after.prep.scaler.write.mode("overwrite").parquet(f"{out_dir}/after/scaler")

    rows = with_class_code(extended, caps.taxonomy, "label", "class_code").groupBy("class_code").agg(
        F.count_if(~F.col("added")).alias("capture_rows"), F.count_if("added").alias("added_rows")
    )
    out = spark.createDataFrame([(c,) for c in CLASSES], "class_code int").join(rows, "class_code", "left")
    for name, prep in (("before", before), ("after", after)):
        train_averaged_network(spark, data_dir, f"{out_dir}/{name}", rounds, seed, prep=prep)
        model = collect_layers(load_model(spark, f"{out_dir}/{name}/models", rounds))[rounds]
        scored = with_logits(prep.test_examples(), model).withColumn("predicted", argmax("logits"))
        recall = metrics.recall_from_confusion(metrics.confusion_matrix(scored, "label", "predicted", CLASSES))
        recall = recall.select(F.col("actual").alias("class_code"), "test_rows", F.col("accuracy").alias(f"recall_{name}"))
        out = out.join(recall if name == "before" else recall.drop("test_rows"), "class_code")
    out = out.fillna(0, ["capture_rows", "added_rows"])
    return out.select("class_code", "capture_rows", "added_rows", "test_rows", "recall_before", "recall_after")
