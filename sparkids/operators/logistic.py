"""L2-regularized logistic regression fitted by Newton's method.

Objective: 0.5 * |w|^2 + C * sum_i log(1 + exp(-s_i (w.x_i + b))), s_i = +1
for y = 1 and -1 for y = 0, intercept unpenalized, features unscaled. Each
Newton step is one pass over the rows for objective, gradient and Hessian at the
new point: every task adds up its blocks of rows by matrix products, and Spark
adds up the tasks' arrays. Only when a full step overshoots is it halved, at one
more pass each time. Just the (d+1)-vector and half of the (d+1)x(d+1) matrix reach
the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkids.operators.arrays import add_arrays

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HALVINGS = 30


@dataclass
class LogisticModel:
    features: tuple[str, ...]
    coefficients: np.ndarray
    intercept: float
    iterations: int

    def score(self) -> Column:
        """w.x + b as a column expression."""
        z = F.lit(float(self.intercept))
        for name, w in zip(self.features, self.coefficients):
            z = z + F.lit(float(w)) * F.col(name).cast("double")
        return z

    def predict(self) -> Column:
        """1 when the score is positive, else 0."""
        return F.when(self.score() > 0, 1).otherwise(0).cast("int")


def _measure(rows: DataFrame, at: np.ndarray) -> np.ndarray:
    """Loss, gradient and the Hessian's upper triangle, summed over ``rows``, which
    have the features, ``_y`` and ``_w`` (the weight), in this order."""
    shipped = rows.sparkSession.sparkContext.broadcast(at)

    def add_blocks(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        theta = shipped.value
        upper = np.triu_indices(len(theta))
        total = np.zeros(1 + len(theta) + len(upper[0]))
        for block in blocks:
            values = block.to_numpy(np.float64)
            y, weight = values[:, -2], values[:, -1]
            x = np.column_stack([values[:, :-2], np.ones(len(values))])
            z = x @ theta
            p = np.exp(-np.logaddexp(0.0, -z))
            hessian = (x * (weight * p * (1.0 - p))[:, None]).T @ x
            total += np.concatenate([[weight @ (np.logaddexp(0.0, z) - y * z)], x.T @ (weight * (p - y)), hessian[upper]])
        yield pd.DataFrame({"sums": [total.tolist()]})

    return np.array(add_arrays(rows.mapInPandas(add_blocks, "sums array<double>"), "sums").first()["sums"])


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    c: float = 1.0,
    weight: str | None = None,
    max_iter: int = 100,
    tol: float = 1e-13,
) -> LogisticModel:
    """Fit the model on rows with 0/1 ``label``; pass a materialized ``df``,
    since every iteration reads it once.

    The fit ends when a step promises to lower the objective by less than
    ``tol`` of its value, and fails when ``max_iter`` steps do not get there.
    """
    features = tuple(features)
    d = len(features)
    columns = [*features, label, *([weight] if weight else [])]
    rows = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(columns)])
    if not weight:
        rows = rows.withColumn("_w", F.lit(1.0))
    theta = np.zeros(d + 1)
    pen = np.ones(d + 1)
    pen[-1] = 0.0

    def measure(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Objective, gradient and Hessian at one point, in one pass."""
        sums = _measure(rows, at)
        half = np.zeros((d + 1, d + 1))
        half[np.triu_indices(d + 1)] = sums[d + 2 :]
        hess = np.diag(pen) + c * (half + half.T - np.diag(np.diag(half)))
        return 0.5 * float(np.sum(pen * at * at)) + c * sums[0], pen * at + c * sums[1 : d + 2], hess

    value, grad, hess = measure(theta)
    for it in range(1, max_iter + 1):
        step = -np.linalg.solve(hess, grad)
        slope = float(grad @ step)
        if -slope <= tol * max(1.0, abs(value)):  # the last step needs no check: its error is squared
            return LogisticModel(features, (theta + step)[:-1], float((theta + step)[-1]), it)
        for halving in range(_HALVINGS):
            length = 0.5**halving
            trial = measure(theta + length * step)
            if trial[0] <= value + 1e-4 * length * slope:
                break
        else:
            raise RuntimeError(f"no descent after {it} steps; largest gradient {np.max(np.abs(grad)):.3g}")
        theta = theta + length * step
        value, grad, hess = trial
    raise RuntimeError(f"the logistic regression did not converge in {max_iter} steps")
