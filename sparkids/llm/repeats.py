"""Removal of passages that occur more than once in a collection of texts.

A passage counts as repeated when ``window`` consecutive words also start
somewhere else, in the same text or in another. Every word inside such a window
is removed, in all places.

Fixed-block anchors find them. Each text is cut into non-overlapping blocks of
half a window, so every window holds one whole block. The blocks are the index;
the rolling runs of the same length from all texts probe it. A block that is
found elsewhere is a hit, and only windows around hits are compared in full,
which extends each hit to the maximal exact repeat.

Both searches send hashes to buckets by value. A task first joins equal hashes
of its own texts, so a passage with a billion copies reaches its bucket a few
times per task and not a billion times. Blocks are matched on about 40 bits,
which can only add work; windows are matched on 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkids.llm.rows import REST, rest_of, unpack
from sparkids.llm.words import Words, covered, slices, split_words, window_hashes, without_words
from sparkids.session import shuffle_partitions

BUCKETS_PER_PARTITION = 2
SLICE_BYTES = 8 << 20

_MESSAGE = "bucket int, keys binary, owner binary, place binary, owned binary, others binary, many binary, known boolean"
_ANSWER = "home int, keys binary, counts binary, places binary"


def _send(
    keys: np.ndarray, hashes: np.ndarray, text: np.ndarray, place: np.ndarray, owned: np.ndarray, buckets: int, kind: type
) -> Iterator[dict]:
    """Messages of one slice of texts: what each bucket must know about it.

    Hashes that occur once in the slice go to their bucket, with the text and
    place of those that are ``owned`` (that want an answer). Hashes that occur
    more often are known to be repeated: their bucket gets the bare value, and
    their owners are passed on at once.
    """
    order = np.argsort(hashes, kind="stable")
    h = hashes[order]
    new = np.r_[True, h[1:] != h[:-1]] if len(h) else np.zeros(0, bool)
    size = np.diff(np.r_[np.flatnonzero(new), len(h)])
    single = np.repeat(size == 1, size)
    own = owned[order]
    home = ((h >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)

    def pack(rows: np.ndarray) -> dict:
        texts, owner = np.unique(text[order[rows]], return_inverse=True)
        return {"keys": keys[texts].tobytes(), "owner": owner.astype(np.uint32 if len(texts) > 1 << 16 else np.uint16).tobytes(), "place": place[order[rows]].astype(np.uint32).tobytes()}

    parts = [np.flatnonzero(x) for x in (single & own, single & ~own, new & ~single)]
    edges = [np.searchsorted(home[p], np.arange(buckets + 1)) for p in parts]
    for b in range(buckets):
        mine, others, many = (p[e[b] : e[b + 1]] for p, e in zip(parts, edges, strict=True))
        if len(mine) + len(others) + len(many):
            yield {"bucket": b, **pack(mine), "owned": h[mine].astype(kind).tobytes(), "others": h[others].astype(kind).tobytes(), "many": h[many].astype(kind).tobytes(), "known": False}
    known = np.flatnonzero(own & ~single)
    if len(known):
        yield {"bucket": int(keys[0] % buckets), **pack(known), "owned": b"", "others": b"", "many": b"", "known": True}


def _answer(kind: type, homes: int) -> Callable[[pa.Table], pa.Table]:
    def answer(messages: pa.Table) -> pa.Table:
        """Places of one bucket's owned hashes that occur twice or more, packed
        by the home of their texts."""
        rows = messages.to_pylist()
        read = lambda name: [np.frombuffer(r[name], kind) for r in rows]
        owned, many = read("owned"), read("many")
        value = np.sort(np.concatenate([*owned, *read("others"), *many, *many]))
        repeated = np.unique(value[1:][value[1:] == value[:-1]])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
        for row, own in zip(rows, owned, strict=True):
            keys = np.frombuffer(row["keys"], np.int64)
            owner = np.frombuffer(row["owner"], np.uint32 if len(keys) > 1 << 16 else np.uint16)
            place = np.frombuffer(row["place"], np.uint32)
            if not row["known"]:
                at = np.searchsorted(repeated, own)
                hit = at < len(repeated)
                hit[hit] = repeated[at[hit]] == own[hit]
                owner, place = owner[hit], place[hit]
            found.append((keys[owner], place))
        key, place = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((key, key % homes))
        key, place = key[order], place[order]
        edges = np.searchsorted(key % homes, np.arange(homes + 1))
        out = []
        for home, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if b > a:
                texts, counts = _runs(key[a:b])
                out.append((home, texts.tobytes(), counts.astype(np.uint32).tobytes(), place[a:b].tobytes()))
        return pa.Table.from_pylist([dict(zip(_schema(_ANSWER).names, r, strict=True)) for r in out], _schema(_ANSWER))

    return answer


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run of equal keys: the key and its length."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.diff(np.r_[starts, len(keys)])


def _deliver(answers: pa.Table) -> pa.Table:
    """One row for each text of a home, with all its places."""
    read = lambda name, kind: np.frombuffer(b"".join(answers[name].to_pylist()), kind)
    key = np.repeat(read("keys", np.int64), read("counts", np.uint32))
    order = np.argsort(key, kind="stable")
    texts, counts = _runs(key[order])
    ends = np.r_[0, np.cumsum(counts)].astype(np.int32) * 4
    places = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(read("places", np.uint32)[order])])
    return pa.table({"key": texts, "places": places})


def _repeated(messages: DataFrame, kind: type) -> DataFrame:
    """One row per text with the places that were found to be repeated."""
    homes = shuffle_partitions(messages.sparkSession)
    found = messages.groupBy("bucket").applyInArrow(_answer(kind, homes), _ANSWER)
    return found.groupBy("home").applyInArrow(_deliver, "key long, places binary")


def _marks(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Indexes of the words at the places listed with each text."""
    first, out = words.first, [np.zeros(0, np.int64)]
    for i, places in enumerate(batch.column("places").to_pylist()):
        if places:
            out.append(np.frombuffer(places, np.uint32).astype(np.int64) + first[i])
    return np.concatenate(out)


def remove_repeated_passages(docs: DataFrame, window: int = 35, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words of repeated passages, plus ``n_words`` and
    ``n_removed``.

    Words are runs of anything but ASCII white space and compare byte by byte.
    White space after a kept word stays as it was, so a text without repeats
    comes back unchanged. A null text stays null and has no words; texts of
    fewer than ``window`` words are never changed. Repeated rows are ordinary
    rows: their texts repeat each other. An empty table gives an empty table.
    Existing columns named ``n_words`` or ``n_removed`` are replaced.
    """
    block = (window + 1) // 2
    buckets = BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.xxhash64(id, text).alias("key"), F.col(text).alias("text"), rest_of(docs, text))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = split_words(part.column("text"))
                hashes, at = window_hashes(words, block)
                texts = words.text_of()[at]
                place = at - words.first[texts]
                keys = part.column("key").to_numpy()
                for message in _send(keys, hashes, texts, place, place % block == 0, buckets, np.uint32):
                    yield pa.RecordBatch.from_pylist([message], _schema(_MESSAGE))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("places").is_valid())
            for part in slices(batch, "text", SLICE_BYTES):
                words = split_words(part.column("text"))
                hashes, at = window_hashes(words, window)
                hits = np.bincount(_marks(part, words), minlength=len(words.hash) + 1)
                sums = np.r_[0, np.cumsum(hits)]
                near = sums[at + window - block + 1] > sums[at]  # holds a whole hit block
                hashes, at = hashes[near], at[near]
                texts = words.text_of()[at]
                keys = part.column("key").to_numpy()
                for message in _send(keys, hashes, texts, at - words.first[texts], np.ones(len(at), bool), buckets, np.uint64):
                    yield pa.RecordBatch.from_pylist([message], _schema(_MESSAGE))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = split_words(part.column("text"))
                gone = covered(_marks(part, words), window, len(words.hash))
                yield pa.RecordBatch.from_arrays(
                    [without_words(part.column("text"), words, gone), *_counts(words, gone), part.column(REST)],
                    ["text", "n_words", "n_removed", REST],
                )

    # Both joins read one and the same shuffle of the texts: the columns that
    # the first does not need are kept for that.
    hits = _repeated(rows.select("key", "text").mapInArrow(blocks, _MESSAGE), np.uint32)
    near = rows.join(hits, "key", "left").mapInArrow(windows, _MESSAGE)
    repeats = _repeated(near, np.uint64)
    out = T.StructType.fromDDL("text string, n_words long, n_removed long").add(rows.schema[REST])
    done = rows.join(repeats, "key", "left").mapInArrow(kept, out)
    return unpack(done.withColumnRenamed("text", text), docs, [text, "n_words", "n_removed"])


def _schema(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(n, kinds[t]) for n, t in (c.split() for c in ddl.split(", "))])


def _counts(words: Words, gone: np.ndarray) -> tuple[pa.Array, pa.Array]:
    removed = np.r_[0, np.cumsum(gone)]
    return pa.array(words.counts), pa.array(removed[words.first[1:]] - removed[words.first[:-1]])
