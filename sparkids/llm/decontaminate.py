"""Removal of benchmark texts from training texts.

The benchmark's normalised word windows form a hash set that every task holds.
Tasks scan the windows of each training text, look up their hashes and compare
the words of each hit. The set is shipped in blocks of bounded size; a benchmark
larger than one block takes one pass over the texts for each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkids.llm.rows import REST, rest_of, stored, unpack
from sparkids.llm.words import PUNCTUATION, Words, covered, slices, split_words, window_hashes, without_words

WINDOW = 10
BLOCK_WINDOWS = 200_000

# Windows of one length: their hashes in order, their words, their items.
Index = dict[int, tuple[np.ndarray, list[bytes], list[tuple[str, ...]]]]

_FOUND = "n_words long, spans array<struct<start: int, end: int>>, items array<string>"


def _blocks(benchmark: DataFrame, id: str, text: str, size: int, limit: int) -> Iterator[Index]:
    """Read the items one by one; give an index whenever ``limit`` windows are
    together, and at the end."""
    found: dict[int, dict[int, tuple[bytes, set[str]]]] = defaultdict(dict)
    count = 0
    for item, words in benchmark.select(F.col(id).cast("string"), F.col(text)).toLocalIterator():
        texts = pa.array([words], pa.string())
        split = split_words(texts, PUNCTUATION, lower=True)
        length = min(size, len(split.hash))
        hashes, at = window_hashes(split, length) if length else ((), ())
        for h, i in zip(map(int, hashes), at, strict=True):
            entry = found[length].setdefault(h, (_joined(split.data, split.start, split.end, i, length), set()))
            entry[1].update(() if item is None else (item,))
            count += 1
            if count == limit:
                yield _index(found)
                found.clear()
                count = 0
    if count:
        yield _index(found)


def _index(found: dict) -> Index:
    out = {}
    for length, windows in found.items():
        order = sorted(windows)
        out[length] = np.array(order, np.uint64), [windows[h][0] for h in order], [tuple(windows[h][1]) for h in order]
    return out


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, at: int, length: int) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(start[at : at + length], end[at : at + length], strict=True))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id: str = "item_id",
    text: str = "text",
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (the runs of words, from ``start`` to
    before ``end``, that lie inside occurrences of benchmark windows), ``n_hit``
    (their words) and ``items`` (the ids of the items that occur, as sorted text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z folded.
    An item shorter than ``window`` words counts as one window; one without
    words never occurs. An item without an id marks words but is not listed;
    items with the same id are one. Null texts have no words. Existing columns
    with the name of a new one are replaced.
    """
    found = T.StructType.fromDDL(_FOUND)
    none = [F.lit(None).cast(f.dataType).alias(f.name) for f in found]
    rows = docs.select(F.col(text).alias("text"), rest_of(docs, text), *none)
    schema = T.StructType([*rows.schema[:2], *found])
    context, passes = docs.sparkSession.sparkContext, 0
    for index in _blocks(benchmark, id, text, window, block_windows):
        if passes:
            rows = stored(rows, "contamination")
        rows = rows.mapInArrow(_scan(context.broadcast(index)), schema)
        passes += 1
    if not passes:
        rows = rows.mapInArrow(_scan(context.broadcast({})), schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    rows = rows.withColumn("n_hit", n_hit).withColumnRenamed("text", text)
    return unpack(rows, docs, [text, "n_words", "n_hit", "spans", "items"])


def _scan(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, hit, items = _find(part, shared.value)
                found = [pa.array(words.counts), _spans(words, hit), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column("text"), part.column(REST), *found], part.schema.names)

    return scan


def _find(part: pa.RecordBatch, index: Index) -> tuple[Words, np.ndarray, list[set[str]]]:
    """Words inside windows of the index or of an earlier pass, and each text's items."""
    words = split_words(part.column("text"), PUNCTUATION, lower=True)
    hit = _inside(part.column("spans"), words)
    items = [set(x or ()) for x in part.column("items").to_pylist()]
    text = words.text_of()
    for length, (known, windows, owners) in index.items():
        hashes, at = window_hashes(words, length)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        match = known[place] == hashes
        same = []
        for i, k in zip(at[match].tolist(), place[match].tolist(), strict=True):
            if _joined(words.data, words.start, words.end, i, length) == windows[k]:
                same.append(i)
                items[text[i]].update(owners[k])
        hit |= covered(np.array(same, np.int64), length, len(hit))
    return words, hit, items


def _spans(words: Words, hit: np.ndarray) -> pa.Array:
    new = np.zeros(len(hit) + 1, bool)
    new[words.first] = True
    before, after = np.r_[False, hit[:-1]], np.r_[hit[1:], False]
    start = np.flatnonzero(hit & (~before | new[:-1]))
    end = np.flatnonzero(hit & (~after | new[1:])) + 1
    base = words.first[np.searchsorted(words.first, start, "right") - 1]
    ends = [pa.array((x - base).astype(np.int32)) for x in (start, end)]
    offsets = np.searchsorted(start, words.first).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(ends, ["start", "end"]))


def _inside(spans: pa.Array, words: Words) -> np.ndarray:
    edge = np.zeros(len(words.hash) + 1, np.int64)
    for first, runs in zip(words.first.tolist(), spans.to_pylist(), strict=False):
        for run in runs or ():
            edge[first + run["start"]] += 1
            edge[first + run["end"]] -= 1
    return np.cumsum(edge[:-1]) > 0


def remove_contamination(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that contain benchmark windows, or, with
    ``spans_only``, with all documents but without the words of those windows."""
    found = find_contamination(docs.select(F.col(f"`{text}`").alias("text"), rest_of(docs, text)), benchmark, **options)
    if not spans_only:
        return unpack(found.where("n_hit = 0").withColumnRenamed("text", text), docs, [text])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), PUNCTUATION)
                left = without_words(part.column("text"), words, _inside(part.column("spans"), words))
                yield pa.RecordBatch.from_arrays([left, part.column(REST)], ["text", REST])

    left = found.select("text", REST, "spans").mapInArrow(cut, T.StructType([found.schema["text"], found.schema[REST]]))
    return unpack(left.withColumnRenamed("text", text), docs, [text])
