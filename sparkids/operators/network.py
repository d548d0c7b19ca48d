"""Feed-forward network scoring.

A model is a DataFrame of units: (round, layer, unit, bias, weights), one row
per output unit of a linear layer; ReLU follows every layer but the last. The
last layer's outputs are the class logits. Parameters are small (thousands of
values per round) and are broadcast; the rows are scored per Arrow batch with
one matrix product per layer.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from sparkids.constants import NETWORK_SHAPES

# Python workers need not have this package installed: the kernels below
# travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Layers = list[tuple[np.ndarray, np.ndarray]]

# Rounds whose models are shipped together.
_ROUNDS_PER_PASS = 200


def complete_rounds(weights: DataFrame, shapes: Sequence[tuple[int, int]] = NETWORK_SHAPES) -> DataFrame:
    """Rounds whose layers hold exactly the expected units and weight counts.

    A round is complete when layer l has units 0..out_l-1 with in_l weights
    each, every (layer, unit) appears once, and there are no other layers.
    """
    valid = F.lit(False)
    for layer, (n_out, n_in) in enumerate(shapes):
        valid = valid | (
            (F.col("layer") == layer)
            & F.col("unit").between(0, n_out - 1)
            & (F.size("weights") == n_in)
            & F.col("bias").isNotNull()
        )
    expected = sum(n_out for n_out, _ in shapes)
    return (
        weights.groupBy("round")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(~F.coalesce(valid, F.lit(False))).alias("_bad"),
            F.count_distinct("layer", "unit").alias("_units"),
        )
        .where((F.col("_rows") == expected) & (F.col("_bad") == 0) & (F.col("_units") == expected))
        .select("round")
    )


def complete_model_rows(weights: DataFrame, shapes: Sequence[tuple[int, int]] = NETWORK_SHAPES) -> DataFrame:
    """Rows of every complete round."""
    return weights.join(F.broadcast(complete_rounds(weights, shapes)), "round", "left_semi")


def collect_layers(model: DataFrame, key: str = "round") -> dict:
    """Bring model rows to the driver as {key: [(W, b), ...]} per layer.

    A model is as large as its shape; pass a few rounds at a time.
    """
    rows = model.select(key, "layer", "unit", "bias", "weights").collect()
    grouped: dict = {}
    for r in rows:
        grouped.setdefault(r[key], {}).setdefault(r["layer"], []).append(r)
    out = {}
    for k, layers in grouped.items():
        stack = []
        for layer in sorted(layers):
            units = sorted(layers[layer], key=lambda r: r["unit"])
            stack.append(
                (
                    np.array([u["weights"] for u in units], dtype=np.float64),
                    np.array([u["bias"] for u in units], dtype=np.float64),
                )
            )
        out[k] = stack
    return out


def forward(x: np.ndarray, layers: Layers) -> np.ndarray:
    """Logits of a batch: linear layers with ReLU between them."""
    h = x
    for i, (w, b) in enumerate(layers):
        h = h @ w.T + b
        if i < len(layers) - 1:
            h = np.maximum(h, 0.0)
    return h


def _logits_udf(spark, models: Sequence[Layers]):
    shipped = spark.sparkContext.broadcast([[(w, b) for w, b in m] for m in models])

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def run(features: pa.Array) -> pa.Array:
        stacks = shipped.value
        known = features.is_valid().to_numpy(zero_copy_only=False)
        x = features.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, stacks[0][0][0].shape[1])
        flat = np.concatenate([forward(x, m) for m in stacks], axis=1)
        ends = np.r_[0, np.cumsum(known)] * flat.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.ravel()), mask=pa.array(~known))

    return run


def with_logits(df: DataFrame, layers: Layers, features: str = "features", out: str = "logits") -> DataFrame:
    """Add the logits of one model."""
    return df.withColumn(out, _logits_udf(df.sparkSession, [layers])(F.col(features)))


def with_round_logits(
    df: DataFrame,
    models: Mapping[int, Layers],
    features: str = "features",
    key: str = "round",
    out: str = "logits",
) -> DataFrame:
    """One output row per input row and model: adds ``key`` and ``out``.

    All models are evaluated in a single pass over the rows.
    """
    keys = sorted(models)
    n_classes = [models[k][-1][1].shape[0] for k in keys]
    flat = _logits_udf(df.sparkSession, [models[k] for k in keys])(F.col(features))
    starts = np.cumsum([0, *n_classes])
    per_model = F.array(
        *[
            F.struct(F.lit(k).alias(key), F.slice(F.col("_flat"), int(s) + 1, n).alias(out))
            for k, s, n in zip(keys, starts, n_classes)
        ]
    )
    return df.withColumn("_flat", flat).select("*", F.inline(per_model)).drop("_flat")


def score_rounds(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Logits of every row under every complete round of ``weights``, with any
    number of rounds: each pass over the rows takes a bounded group of them."""
    complete = complete_model_rows(weights)
    rounds = sorted(r["round"] for r in complete.select("round").distinct().collect())
    if not rounds:
        raise ValueError("no complete model round to evaluate")
    groups = [rounds[i : i + _ROUNDS_PER_PASS] for i in range(0, len(rounds), _ROUNDS_PER_PASS)]
    parts = [with_round_logits(df, collect_layers(complete.where(F.col("round").isin(g)))) for g in groups]
    return reduce(DataFrame.unionByName, parts)


def layers_frame(spark, layers: Layers, key: int | None = None, key_name: str = "round") -> DataFrame:
    """A model held on the driver as a unit table."""
    rows = []
    for layer, (w, b) in enumerate(layers):
        for unit in range(w.shape[0]):
            row = (int(layer), int(unit), float(b[unit]), [float(v) for v in w[unit]])
            rows.append(((int(key),) if key is not None else ()) + row)
    cols = ([f"{key_name} int"] if key is not None else []) + [
        "layer int",
        "unit int",
        "bias double",
        "weights array<double>",
    ]
    return spark.createDataFrame(rows, ", ".join(cols))


