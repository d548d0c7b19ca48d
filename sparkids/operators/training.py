"""Training across sites and averaging of site models.

Local training is sequential SGD, so it runs as one Python task per
(site, shard) group with ``applyInArrow``; shards bound every group's size.
The model travels as a broadcast variable. Averaging, gradients of the linear
model and all bookkeeping are Spark aggregations.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkids.constants import SITE_CLASSES
from sparkids.operators.arrays import add_arrays
from sparkids.operators.network import Layers

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UPDATE_SCHEMA = (
    "site int, shard int, n_rows long, layer int, unit int, bias double, weights array<double>, "
    "epoch int, batches long, loss_sum double"
)
# Batches whose rows are fetched together.
_FETCHED = 64
_INT, _LONG, _DOUBLE = pa.int32(), pa.int64(), pa.float64()
_UPDATES = pa.schema(
    {
        "site": _INT, "shard": _INT, "n_rows": _LONG, "layer": _INT, "unit": _INT, "bias": _DOUBLE,
        "weights": pa.list_(_DOUBLE), "epoch": _INT, "batches": _LONG, "loss_sum": _DOUBLE,
    }
)


def init_layers(sizes: Sequence[int], seed: int) -> Layers:
    """Weights and biases uniform on +-1/sqrt(fan_in), seeded."""
    rng = np.random.default_rng(seed)
    layers = []
    for n_in, n_out in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / np.sqrt(n_in)
        w = rng.uniform(-bound, bound, size=(n_out, n_in))
        b = rng.uniform(-bound, bound, size=n_out)
        layers.append((w, b))
    return layers


def zero_layers(n_in: int, n_out: int) -> Layers:
    return [(np.zeros((n_out, n_in)), np.zeros(n_out))]


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _flatten(layers: Layers) -> np.ndarray:
    """All parameters in one vector, layer by layer and unit by unit: weights, then the bias."""
    return np.concatenate([np.column_stack([w, b]).ravel() for w, b in layers])


def _matrices(flat: np.ndarray, layers: Layers) -> list[np.ndarray]:
    """Parts of such a vector as one outputs x (inputs + 1) matrix per layer."""
    views, at = [], 0
    for w, b in layers:
        end = at + w.size + b.size
        views.append(flat[at:end].reshape(len(b), -1))
        at = end
    return views


def _unflatten(flat: np.ndarray, layers: Layers) -> Layers:
    return [(m[:, :-1].copy(), m[:, -1].copy()) for m in _matrices(flat, layers)]


def _with_ones(x: np.ndarray) -> np.ndarray:
    """Inputs with a column of ones, which the biases are multiplied by."""
    out = np.ones((x.shape[0], x.shape[1] + 1))
    out[:, :-1] = x
    return out


def _room(layers: Layers, n: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Arrays for a batch of ``n`` rows, used again by every batch: per hidden layer
    its outputs above a row of ones, which of them are positive, and their slopes."""
    return [(np.ones((len(b) + 1, n)), np.empty((len(b), n), bool), np.empty((len(b), n))) for _, b in layers[:-1]]


def _backpropagate(
    values: list[np.ndarray], slopes: list[np.ndarray], x: np.ndarray, truth: np.ndarray, logits: np.ndarray, room: list, scale: float
) -> None:
    """Write a batch's ``logits`` and the gradients of its summed cross-entropy times
    ``scale`` to ``slopes``.

    Apart from ``x``, examples are columns: a layer's outputs then lie in one piece
    without the ones below them, which makes a step about twice as fast.
    """
    ins = [x.T]
    for w, (outs, _, _) in zip(values, room):
        hidden = outs[:-1]
        np.matmul(w, ins[-1], out=hidden)
        np.maximum(hidden, 0.0, out=hidden)
        ins.append(outs)
    np.matmul(values[-1], ins[-1], out=logits)
    d = np.exp(logits - np.maximum.reduce(logits, axis=0))
    d /= np.add.reduce(d, axis=0)
    d -= truth
    d *= scale
    for i in range(len(values) - 1, -1, -1):
        np.matmul(d, ins[i].T, out=slopes[i])
        if i > 0:
            outs, positive, back = room[i - 1]
            d = np.matmul(values[i][:, :-1].T, d, out=back)
            np.greater(outs[:-1], 0.0, out=positive)
            d *= positive


def _cross_entropy(logits: np.ndarray, y: np.ndarray) -> np.ndarray:
    top = logits.max(axis=1)
    return top + np.log(np.exp(logits - top[:, None]).sum(axis=1)) - logits[np.arange(len(y)), y]


def batch_gradients(layers: Layers, x: np.ndarray, y: np.ndarray) -> tuple[float, Layers]:
    """Mean cross-entropy of a batch and its gradients per layer."""
    values, classes = _flatten(layers), len(layers[-1][1])
    slopes, logits = np.empty_like(values), np.empty((classes, len(x)))
    _backpropagate(
        _matrices(values, layers), _matrices(slopes, layers), _with_ones(x), np.eye(classes)[:, y], logits, _room(layers, len(x)), 1 / len(x)
    )
    return float(_cross_entropy(logits.T, y).mean()), _unflatten(slopes, layers)


def local_sgd(
    layers: Layers,
    x: np.ndarray,
    y: np.ndarray,
    epochs: int,
    batch_size: int,
    lr: float,
    momentum: float,
    seeds: Sequence[int],
) -> tuple[Layers, list[tuple[int, float]]]:
    """Momentum SGD (v = momentum*v + g; p -= lr*v) over shuffled batches.

    The momentum buffers persist across epochs of one call. Returns the
    trained layers and, per epoch, (batches, sum of batch mean losses). All
    parameters lie in one vector and rows are fetched for many batches at once,
    so that a step takes few NumPy calls; ``velocity`` is lr*v.
    """
    flat = _flatten(layers)
    flat_slopes, velocity = np.empty_like(flat), np.zeros_like(flat)
    values, slopes = _matrices(flat, layers), _matrices(flat_slopes, layers)
    truths, rooms = np.eye(len(layers[-1][1])), {}
    report = []
    for epoch in range(epochs):
        order = np.random.default_rng([*seeds, epoch]).permutation(len(x))
        total, batches = 0.0, 0
        for begin in range(0, len(x), _FETCHED * batch_size):
            idx = order[begin : begin + _FETCHED * batch_size]
            rows, labels = _with_ones(x.take(idx, axis=0)), y[idx]
            truth, logits = truths[:, labels], np.empty((len(truths), len(idx)))
            starts = np.arange(0, len(idx), batch_size)
            sizes = np.minimum(batch_size, len(idx) - starts)
            for low, n in zip(starts.tolist(), sizes.tolist()):
                if n not in rooms:
                    rooms[n] = _room(layers, n)
                part = slice(low, low + n)
                _backpropagate(values, slopes, rows[part], truth[:, part], logits[:, part], rooms[n], lr / n)
                velocity *= momentum
                velocity += flat_slopes
                flat -= velocity
            total += float((np.add.reduceat(_cross_entropy(logits.T, labels), starts) / sizes).sum())
            batches += len(starts)
        report.append((batches, total))
    return _unflatten(flat, layers), report


def _matrix(features: pa.ChunkedArray) -> np.ndarray:
    """The feature arrays of all rows as one matrix, without a Python object per row."""
    if features.null_count:
        raise ValueError("an example lacks its features")
    parts = [c.flatten().to_numpy(zero_copy_only=False).reshape(len(c), -1) for c in features.chunks if len(c)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def train_sites(
    examples: DataFrame,
    layers: Layers | Mapping[int, Layers],
    epochs: int = 3,
    batch_size: int = 32,
    lr: float = 0.01,
    momentum: float = 0.9,
    seed: int = 0,
    round: int = 0,
    key: str = "conn_id",
) -> DataFrame:
    """Train a copy of ``layers`` on every (site, shard) group of
    ``examples`` (key, site, shard, features, label). ``layers`` is one model
    for all sites or a model per site.

    Returns UPDATE_SCHEMA rows: one per trained unit (layer, unit, bias,
    weights) and one per epoch (epoch, batches, loss_sum), all with the
    group's n_rows. Rows are sorted by key inside each group and every
    shuffle is seeded from (seed, round, site, shard, epoch), so reruns agree.
    """
    shipped = examples.sparkSession.sparkContext.broadcast(layers)

    def fit_group(group: pa.Table) -> pa.Table:
        site, shard = group["site"][0].as_py(), group["shard"][0].as_py()
        start = shipped.value[site] if isinstance(shipped.value, dict) else shipped.value
        order = np.argsort(group[key].to_numpy(), kind="stable")
        x = _matrix(group["features"]).take(order, axis=0)
        y = group["label"].to_numpy().astype(np.int64)[order]
        trained, report = local_sgd(
            start, x, y, epochs, batch_size, lr, momentum, (seed, round, site, shard)
        )
        same = {"site": site, "shard": shard, "n_rows": len(y)}
        rows = []
        for layer, (w, b) in enumerate(trained):
            for unit in range(w.shape[0]):
                rows.append(same | {"layer": layer, "unit": unit, "bias": float(b[unit]), "weights": w[unit].tolist()})
        for epoch, (batches, total) in enumerate(report):
            rows.append(same | {"epoch": epoch + 1, "batches": batches, "loss_sum": total})
        return pa.Table.from_pylist(rows, schema=_UPDATES)

    return examples.select(key, "site", "shard", "features", "label").groupBy("site", "shard").applyInArrow(
        fit_group, UPDATE_SCHEMA
    )


def average_models(updates: DataFrame, weight: str = "n_rows", keys: Sequence[str] = ("layer", "unit")) -> DataFrame:
    """Average unit parameters over models, weighted by ``weight``:
    sum(n * value) / sum(n) per bias and per weight position.

    Only units present in every model are averaged. Parameters are exploded
    to (unit, position) cells, so the shuffle carries one partial sum per
    cell and task.
    """
    keys = list(keys)
    models = updates.select(F.count_distinct(*[c for c in updates.columns if c in ("site", "shard", "model")]))
    n_models = models.first()[0]
    n = F.col(weight).cast("double")
    bias = updates.groupBy(*keys).agg(
        (F.sum(n * F.col("bias")) / F.sum(n)).alias("bias"), F.count(F.lit(1)).alias("_models")
    )
    cells = updates.select(*keys, weight, F.posexplode("weights").alias("_pos", "_v"))
    avg = cells.groupBy(*keys, "_pos").agg((F.sum(n * F.col("_v")) / F.sum(n)).alias("_v"))
    weights = avg.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_v"))), lambda s: s["_v"]).alias("weights")
    )
    return (
        bias.where(F.col("_models") == n_models)
        .join(weights, keys)
        .select(*keys, "bias", "weights")
    )


def linear_class_sums(rows: DataFrame, layers: Layers) -> DataFrame:
    """Row count and summed cross-entropy gradient of a linear model (logits =
    W x + b) for each class of ``rows`` (features, label), in one pass.

    Each task reduces its Arrow batches to one vector per class with NumPy;
    Spark adds the vectors position by position. Returns (label, sums): the row
    count, then the gradients of b and of W by row.
    """
    shipped = rows.sparkSession.sparkContext.broadcast(layers)

    def partial_sums(batches):
        ((w, b),) = shipped.value
        sums: dict = {}
        for pdf in batches:
            for label, part in pdf.groupby("label"):
                x = np.stack(part["features"].to_numpy()).astype(np.float64)
                g = _softmax(x @ w.T + b)
                g[:, int(label)] -= 1.0
                vector = np.concatenate([[len(x)], g.sum(axis=0), (g.T @ x).ravel()])
                sums[int(label)] = sums.get(int(label), 0.0) + vector
        if sums:
            yield pd.DataFrame({"label": list(sums), "sums": [v.tolist() for v in sums.values()]})

    partial = rows.select("features", "label").mapInPandas(partial_sums, "label int, sums array<double>")
    return add_arrays(partial, "sums", ["label"])


def linear_round(
    class_sums: Mapping[int, np.ndarray],
    layers: Layers,
    lr: float,
    site_classes: Mapping[int, Sequence[int]] = SITE_CLASSES,
) -> Layers:
    """The averaged linear model after each site took one full-batch step.

    ``class_sums`` holds, per class, the row count and the summed gradients of b
    and W. A site's sums are those of its classes; it steps by its mean gradient
    and weighs by its rows in the average. Sites without rows take no part.
    """
    ((w, b),) = layers
    total, w_sum, b_sum = 0.0, np.zeros_like(w), np.zeros_like(b)
    for classes in site_classes.values():
        present = [class_sums[c] for c in classes if c in class_sums]
        if present:
            sums = np.sum(present, axis=0)
            n, grad_b, grad_w = sums[0], sums[1 : 1 + len(b)], sums[1 + len(b) :].reshape(w.shape)
            total += n
            w_sum += n * (w - lr * grad_w / n)
            b_sum += n * (b - lr * grad_b / n)
    return [(w_sum / total, b_sum / total)]
