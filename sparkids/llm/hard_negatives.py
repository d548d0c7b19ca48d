"""Hard negatives: rows of another label that are nearly as close to an anchor as
its own positives are.

Anchors are compared with all rows by threshold joins. Dimensions are put in one
order, the strongest first. Given a threshold, a row's last dimensions are left
out of the index as long as their norm, times the anchors', cannot reach it. Sums
over the indexed dimensions are added up strip by strip, and a row is given up
once its sum and the norms of what is left stay below every threshold. Pairs that
remain are scored in full.

A search is for the best few rows within a window of scores. It starts with a high
threshold, taken from the anchors' scores among themselves, and runs again with
a lower one for the windows that did not fill, down to the window's lower end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkids.llm.ranking import best_rows, keep_best
from sparkids.llm.rows import stored

ANCHORS_AT_ONCE = 50_000
_STRIP = 8
_ROWS, _COLUMNS = 2048, 1024


@dataclass
class Windows:
    """``low`` to ``high`` are the scores that each window of an anchor takes:
    one row per anchor, NaN where it has fewer windows. ``wanted`` rows fill one."""

    same_label: bool
    wanted: int
    low: np.ndarray
    high: np.ndarray


def _vectors(column: pa.Array, scale: int, size: int) -> np.ndarray:
    """Vectors as whole numbers; missing dimensions at the end are 0."""
    length = column.value_lengths().to_numpy()
    out = np.zeros((len(column), max(size, int(length.max(initial=0)))))
    row = np.repeat(np.arange(len(column)), length)
    place = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    out[row, place] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    return out


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of each vector without its first 0, 1, 2, ... dimensions."""
    squares = np.cumsum(np.square(vectors[:, ::-1]), axis=1)[:, ::-1]
    return np.sqrt(np.c_[squares, np.zeros(len(vectors))]) * (1 + 1e-9)


def close_pairs(rows: np.ndarray, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and inner product of all pairs that reach the anchor's ``least``.

    Both have their dimensions in the same order and hold whole numbers.
    """
    size = rows.shape[1]
    row_rest, anchor_rest = _rest_norms(rows), _rest_norms(anchors)
    kept = np.full(len(rows), size)
    if (least > 0).all():
        reach = (anchor_rest / least[:, None]).max(axis=0, initial=0)
        kept = (row_rest[:, :-1] * reach[:-1] >= 1).sum(axis=1)
    kept = np.minimum(-(-kept // _STRIP) * _STRIP, size)
    order = np.argsort(-kept, kind="stable")
    order = order[: np.count_nonzero(kept)] if size else order
    sums = np.zeros((len(order), len(anchors)))
    for start in range(0, size, _STRIP):
        end = min(start + _STRIP, size)
        indexed = np.count_nonzero(kept[order] > start)
        if not indexed:
            break
        sums[:indexed] += rows[order[:indexed], start:end] @ anchors[:, start:end].T
        rest = np.where(kept[order] > start, end, kept[order])
        alive = (sums + row_rest[order, rest][:, None] * anchor_rest[:, rest].T >= least).any(axis=1)
        order, sums = order[alive], sums[alive]
    rest = kept[order]
    row, anchor = np.nonzero(sums + row_rest[order, rest][:, None] * anchor_rest[:, rest].T >= least)
    row = order[row]
    score = np.concatenate([np.zeros(0), *[np.einsum("ij,ij->i", rows[row[a : a + 65536]], anchors[anchor[a : a + 65536]]) for a in range(0, len(row), 65536)]])
    hit = score >= least[anchor]
    return row[hit], anchor[hit], score[hit]


def _fill(rows: DataFrame, anchors: tuple[np.ndarray, ...], windows: Windows, starts: list[np.ndarray], order: np.ndarray, scale: int) -> Iterator[DataFrame]:
    """Tables of ``window``, ``id``, ``score`` and ``rank``, one for each threshold
    that filled some windows. A window's number is its place in ``windows.low``."""
    vectors, labels, keys = anchors
    spots = windows.low.shape[1]
    open_ = ~np.isnan(windows.low)
    for step, start in enumerate([*starts, None]):
        least = windows.low if start is None else np.clip(start, windows.low, windows.high)
        asked = np.flatnonzero(open_.any(axis=1))
        if not len(asked):
            return
        mine = [np.where(open_[asked], x[asked], np.nan) for x in (least, windows.high)]
        shared = rows.sparkSession.sparkContext.broadcast((vectors[asked], labels[asked], keys[asked], *mine))
        same, wanted, size = windows.same_label, windows.wanted, vectors.shape[1]

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, asked=asked) -> Iterator[pa.RecordBatch]:
            points, labels, keys, low, high = shared.value
            low, best = low.copy(), None
            for batch in batches:
                for at in range(0, len(batch), _ROWS):
                    part = batch.slice(at, _ROWS)
                    values = _vectors(part.column("vector"), scale, size)[:, :size][:, order]
                    label, key = part.column("label").to_numpy(), part.column("key").to_numpy()
                    new = [best] if best else []
                    for a in range(0, len(points), _COLUMNS):
                        row, anchor, score = close_pairs(values, points[a : a + _COLUMNS], np.nanmin(low[a : a + _COLUMNS], axis=1))
                        anchor += a
                        fit = (label[row] == labels[anchor]) == same
                        fit &= key[row] != keys[anchor]
                        row, anchor, score = row[fit], anchor[fit], score[fit]
                        pair, spot = np.nonzero((score[:, None] >= low[anchor]) & (score[:, None] <= high[anchor]))
                        window = asked[anchor[pair]] * spots + spot
                        new.append(pa.table({"window": window, "id": part.column("id").take(pa.array(row[pair])), "score": score[pair].astype(np.int64)}))
                    best = keep_best(pa.concat_tables(new), "window", wanted)
                    window, held = np.unique(best["window"].to_numpy(), return_counts=True)
                    last = np.cumsum(held)[held == wanted] - 1
                    full = window[held == wanted]
                    low[np.searchsorted(asked, full // spots), full % spots] = best["score"].to_numpy()[last]
            if best:
                yield from best.combine_chunks().to_batches()

        schema = rows.select(F.lit(0).cast("long").alias("window"), "id", F.lit(0).cast("long").alias("score")).schema
        found = stored(best_rows(rows.mapInArrow(scan, schema), "window", wanted), "hard_negatives")
        shared.destroy()
        if start is None:
            done = open_
        else:
            counts = found.groupBy("window").count().where(F.col("count") == wanted).toArrow()["window"].to_numpy()
            done = np.zeros(open_.size, bool)
            done[counts] = True
            done = done.reshape(open_.shape) | (open_ & (least <= windows.low))
        yield found.join(_frame(rows, window=np.flatnonzero(done & open_)), "window", "left_semi")
        open_ = open_ & ~done


def _frame(like: DataFrame, **columns: np.ndarray) -> DataFrame:
    return like.sparkSession.createDataFrame(pa.table(columns))


def _usable(vector: str) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, number)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best ``negatives``.

    ``anchors`` is the condition that makes a row an anchor. Components are
    multiplied by ``scale`` and rounded down, so scores, which are inner products,
    are exact. Positives are the ``positives`` best other rows with the anchor's
    label; negatives are the best rows with another label whose score is between
    ``low`` and ``high`` per cent of the positive's. Equal scores are ordered by
    ``id``. Fewer rows are returned where there are not enough.

    Rows without id, label or vector, or with a component that is null, NaN or
    infinite, take no part. Shorter vectors are filled up with zeros. Repeated
    rows count as often as they come, but a row with the anchor's own id is never
    its positive or negative. An empty table gives an empty table.
    """
    kept = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & _usable(vector))
    all_rows = kept.select(
        F.col(id).alias("id"), F.col(vector).alias("vector"), F.xxhash64(label).alias("label"), F.xxhash64(id).alias("key"), anchors.alias("asks")
    )
    chosen = stored(all_rows.where("asks").drop("asks").dropDuplicates(["id"]), "hard_negatives")
    all_rows = all_rows.drop("asks")
    size = all_rows.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = -(-chosen.count() // ANCHORS_AT_ONCE)
    found = []
    for number in range(blocks):
        block = chosen.where(F.pmod("key", F.lit(blocks)) == number).toArrow()
        if len(block):
            found += _mine(all_rows, block, size, positives, negatives, low, high, scale)
    names = {"anchor": "anchor_id", "positive": "positive_id", "id": "negative_id"}
    none = all_rows.selectExpr("id AS anchor", "id AS positive", "0 AS rank", "id", "0L AS positive_score", "0L AS score").where("false")
    return reduce(DataFrame.unionByName, found, none).withColumnsRenamed({**names, "score": "negative_score"})


def _mine(rows: DataFrame, block: pa.Table, size: int, positives: int, negatives: int, low: int, high: int, scale: int) -> list[DataFrame]:
    block = block.combine_chunks()
    vectors = _vectors(block["vector"].chunk(0), scale, size)
    order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
    vectors, labels, keys = vectors[:, order], block["label"].to_numpy(), block["key"].to_numpy()
    among = vectors[:_ROWS]

    def starts(same: bool, limit: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Scores of the best and the ``wanted``-th best anchor below each limit."""
        out = np.full((2, *limit.shape), -np.inf)
        for a in range(0, len(vectors), _COLUMNS):
            scores = vectors[a : a + _COLUMNS] @ among.T
            fit = ((labels[a : a + _COLUMNS, None] == labels[None, :_ROWS]) == same) & (keys[a : a + _COLUMNS, None] != keys[None, :_ROWS])
            for spot in range(limit.shape[1]):
                some = np.sort(np.where(fit & (scores <= limit[a : a + _COLUMNS, spot, None]), scores, -np.inf), axis=1)
                for step, k in enumerate((1, wanted)):
                    if some.shape[1] >= k:
                        out[step, a : a + _COLUMNS, spot] = some[:, -k]
        return list(out)

    everything = np.full((len(block), 1), np.inf)
    near = Windows(True, positives, -everything, everything)
    tables = list(_fill(rows, (vectors, labels, keys), near, starts(True, everything, positives), order, scale))
    if not tables:
        return []
    chosen = stored(reduce(DataFrame.unionByName, tables), "hard_negatives")
    scored = chosen.select("window", "rank", "score").toArrow()
    limits = np.full((len(block), positives), np.nan)
    limits[scored["window"].to_numpy(), scored["rank"].to_numpy() - 1] = scored["score"].to_numpy()
    ends = [np.ceil(limits * low / 100), np.floor(limits * high / 100)]
    ends = [np.where(ends[0] <= ends[1], x, np.nan) for x in ends]
    far = Windows(False, negatives, *ends)
    tables = _fill(rows, (vectors, labels, keys), far, starts(False, ends[1], negatives), order, scale)
    pairs = chosen.select((F.col("window") * positives + F.col("rank") - 1).alias("window"), "window", "id", "score").toDF("window", "place", "positive", "positive_score")
    anchors = rows.sparkSession.createDataFrame(pa.table({"place": np.arange(len(block)), "anchor": block["id"]}))
    pairs = pairs.join(anchors, "place").drop("place")
    return [t.join(pairs, "window").select("anchor", "positive", "rank", "id", "positive_score", "score") for t in tables]
