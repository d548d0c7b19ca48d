"""Groups of near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; each is set if most shingles of the text have it set
in their hash. Texts are linked when few bits differ.

Links are found through deletion variants. The fingerprint is cut into so few
segments that, within the allowed distance, one segment differs by at most one
bit. Every segment is indexed once for each of its bits, with that bit left
out, so two segments one bit apart share a key. Fingerprints with a common key
are compared in full.

Equal fingerprints are one node however many texts have them, and the tasks that
compare pairs return a tree for each group they find, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkids.llm.components import connected_components
from sparkids.llm.rows import stored
from sparkids.llm.words import LOWER, WHITE_SPACE
from sparkids.session import shuffle_partitions

BITS = 64
_MANY_SHINGLES = 1 << 16
_TILE = 1024


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of one text: A-Z folded, words split at ASCII white space,
    ``shingle`` words to a shingle, repeats counted. Fewer words make a single
    shingle; no words give 0."""
    data = LOWER[np.frombuffer(text, np.uint8)]
    space = WHITE_SPACE[data]
    keep = ~space
    keep[1:] |= ~space[:-1]  # one space after each word
    data = np.where(space, np.uint8(32), data)[keep & np.logical_or.accumulate(~space)]
    ends = np.flatnonzero(data == 32)
    if len(data) and data[-1] != 32:
        ends = np.r_[ends, len(data)]
    if not len(ends):
        return 0
    joined, width = data.tobytes(), min(shingle, len(ends))
    starts = np.r_[0, ends[:-1] + 1][: len(ends) - width + 1]
    ends = ends[width - 1 :]
    counts = np.zeros(2048, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(ends), _MANY_SHINGLES):
        some = zip(starts[at : at + _MANY_SHINGLES].tolist(), ends[at : at + _MANY_SHINGLES].tolist(), strict=True)
        hashes = np.frombuffer(b"".join([digest(joined[a:b], seed) for a, b in some]), np.uint8)
        counts += np.bincount((hashes.reshape(-1, 8) + np.arange(0, 2048, 256)).ravel(), minlength=2048)
    bits = counts.reshape(8, 256) @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    return int.from_bytes(np.packbits(2 * bits.ravel() > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (a signed long) of every text; null has none
    of the bits set, like a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint((t.as_buffer() or b"") if t.is_valid else b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], [id, "fingerprint"])

    schema = docs.select(id).schema.add("fingerprint", "long")
    return docs.select(id, F.col(text).cast("binary")).mapInArrow(run, schema)


def _close_pairs(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for at in range(0, len(values), _TILE):
        near = np.bitwise_count(values[at : at + _TILE, None] ^ values[None, at:]) <= distance
        a, b = np.nonzero(near)
        yield a[a < b] + at, b[a < b] + at


def _tree(values: np.ndarray, distance: int, pieces: list[tuple[int, int]]) -> np.ndarray:
    """For each value, the index of the first value of its group.

    Above one tile, values are first sorted by each of the ``pieces`` (shift,
    mask) in turn, one of which is equal in any two close values.
    """
    root = np.arange(len(values))

    def join(a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            if (low == high).all():
                return
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root[:] = root[root]

    if len(values) <= _TILE or not pieces:
        for a, b in _close_pairs(values, distance):
            join(a, b)
        return root
    for shift, mask in pieces:
        part = (values >> np.uint64(shift)) & np.uint64(mask)
        order = np.argsort(part, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            for a, b in _close_pairs(values[group], distance):
                join(group[a], group[b])
    return root


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges (``a``, ``b``) that join all fingerprints at most ``distance`` bits
    apart, directly or over others. ``prints`` has distinct fingerprints."""
    segments = distance // 2 + 1
    edges = np.linspace(0, BITS, segments + 1).astype(int).tolist()
    keys = []
    for s, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        segment = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        keys += [F.struct(F.lit(s * BITS + bit).cast("short").alias("variant"), segment.bitwiseAND(F.lit(~(1 << bit))).alias("value")) for bit in range(high - low)]
    variants = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("key.variant", "key.value", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            part = tuple(batch.column(i).to_numpy() for i in range(3))
            if not len(batch):
                continue
            new = np.flatnonzero((np.diff(part[0]) != 0) | (np.diff(part[1]) != 0)) + 1
            same = bool(held) and held[-1][0][-1] == part[0][0] and held[-1][1][-1] == part[1][0]
            if same and not len(new):  # one key goes on
                held.append(part)
                continue
            whole = new[-1] if len(new) else 0
            yield from links([*held, tuple(x[:whole] for x in part)])
            held = [tuple(x[whole:] for x in part)]
        yield from links(held)

    def links(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        if not parts:
            return
        variant, value, prints = (np.concatenate(x) for x in zip(*parts, strict=True))
        prints = prints.astype(np.int64).view(np.uint64)
        ends = np.r_[np.flatnonzero((np.diff(variant) != 0) | (np.diff(value) != 0)) + 1, len(value)]
        starts = np.r_[0, ends[:-1]]
        size = ends - starts
        found = [(np.zeros(0, np.uint64),) * 2]
        pairs = starts[size == 2]
        near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance if len(pairs) else np.zeros(0, bool)
        found.append((prints[pairs[near]], prints[pairs[near] + 1]))
        for start, end in zip(starts[size > 2].tolist(), ends[size > 2].tolist(), strict=True):
            low, high = edges[variant[start] // BITS], edges[variant[start] // BITS + 1]
            group = prints[start:end]
            root = _tree(group, distance, _pieces(low, high, distance))
            other = root != np.arange(len(root))
            found.append((group[other], group[root[other]]))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    count = shuffle_partitions(prints.sparkSession)
    dealt = variants.repartition(count, "variant", "value").sortWithinPartitions("variant", "value")
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _pieces(low: int, high: int, distance: int) -> list[tuple[int, int]]:
    """Cut the bits outside low..high into one piece more than may differ."""
    outside = [x for x in ((0, low), (high, BITS)) if x[1] > x[0]]
    if len(outside) != 1:  # none is left out, or the segment lies in the middle
        outside = [(0, BITS)]
    cuts = np.linspace(*outside[0], distance + 2).astype(int).tolist()
    return [(a, (1 << (b - a)) - 1) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``: the
    smallest id that links lead to, the document's own included.

    Links are transitive. Texts without words, null among them, have the
    fingerprint 0 and are linked like any others. A null id is kept and never
    becomes a component's id while another is there; repeated rows come back as
    often as they are given.
    """
    prints = stored(fingerprints(docs, shingle, id, text).toDF("id", "fingerprint"), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(nodes.select("fingerprint"), distance))
    member = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left")
    member = member.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = member.join(smallest, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id), digits.alias("fingerprint"), "component_id")
