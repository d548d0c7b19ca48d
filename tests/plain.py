"""The connection jobs' preparation, scoring and losses in plain pandas and NumPy."""

import numpy as np
import pandas as pd

FEATURES = [f"f{i}" for i in range(41)]
CATEGORIES = ["dos", "normal", "probe", "r2l", "u2r"]


class Connections:
    """The captures of one data folder with features, class codes and saved models."""

    def __init__(self, folder):
        self.folder = folder
        self.train, self.test = self.table("conn_train"), self.table("conn_test")
        self.codes = {c: {v: i for i, v in enumerate(sorted({*self.train[c], *self.test[c]}))} for c in ("f1", "f2", "f3")}
        x = self._numbers(self.train)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0)
        self.scale[x.min(axis=0) == x.max(axis=0)] = 1.0
        category = self.table("attack_types").set_index("label")["category"]
        self.train_class, self.test_class = (df["label"].map(category).map(CATEGORIES.index).to_numpy() for df in (self.train, self.test))
        self.order = np.argsort(self.test["conn_id"].to_numpy(), kind="stable")

    def table(self, name):
        return pd.read_parquet(f"{self.folder}/{name}.parquet")

    def _numbers(self, df):
        return np.column_stack([df[c].map(self.codes[c]) if c in self.codes else df[c] for c in FEATURES]).astype(float)

    def features(self, df):
        return (self._numbers(df) - self.mean) / self.scale

    def model(self, round):
        rows = self.table("net_weights").query(f"round == {round}").sort_values(["layer", "unit"])
        return [(np.stack(g["weights"]), g["bias"].to_numpy()) for _, g in rows.groupby("layer")]


def logits(x, layers):
    for i, (w, b) in enumerate(layers):
        x = x @ w.T + b
        if i < len(layers) - 1:
            x = np.maximum(x, 0)
    return x


def losses(z, y):
    top = z.max(axis=1)
    return top + np.log(np.exp(z - top[:, None]).sum(axis=1)) - z[np.arange(len(y)), y]


def batch_loss(z, y, weights, size=32):
    w = np.asarray(weights, float)[y]
    parts = [slice(a, a + size) for a in range(0, len(y), size)]
    return np.mean([(w[p] * losses(z[p], y[p])).sum() / w[p].sum() for p in parts])
