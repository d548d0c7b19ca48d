"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

A split pattern cuts each text into pieces, and each task encodes a piece it has
not met before by one recursive query: rows of (piece, position, token) join the
merge table, every piece contracts its leftmost pair of lowest rank, and the
query ends when no pair can be merged. Decoding is an ordered aggregation of the
tokens' bytes. Texts never leave their task.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkids.llm.rows import REST, Shared, rest_of, unpack
from sparkids.llm.words import slices

# The published split pattern of the vocabularies in .tiktoken files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

KNOWN_PIECES = 500_000
QUERY_BYTES = 1 << 20
DECODE_TOKENS = 1 << 20
# The query takes one step for each merge of its longest piece. Longer pieces,
# which words never are, merge by the same rule with a heap.
LONG_PIECE = 200

# Each step contracts the leftmost pair of lowest rank in every piece and closes
# the gap; pieces without a pair are done and leave.
MERGE_SQL = """
WITH RECURSIVE work(piece, place, token, done) AS (
    SELECT piece, place, token, false FROM start
    UNION ALL
    SELECT
        rest.piece,
        CASE WHEN place > spot THEN place - 1 ELSE place END,
        CASE WHEN place = spot THEN merged ELSE token END,
        spot IS NULL
    FROM (SELECT piece, place, token FROM work WHERE NOT done) AS rest
    LEFT JOIN (
        SELECT piece, (best // 16777216)::INT AS merged, (best % 16777216)::INT AS spot
        FROM (
            SELECT a.piece, min(merges.merged::BIGINT * 16777216 + a.place) AS best
            FROM work AS a
            JOIN work AS b ON b.piece = a.piece AND b.place = a.place + 1
            JOIN merges ON merges.first = a.token AND merges.second = b.token
            WHERE NOT a.done AND NOT b.done
            GROUP BY a.piece
        )
    ) AS pick ON pick.piece = rest.piece
    WHERE spot IS NULL OR place <> spot + 1
)
SELECT piece, list(token ORDER BY place) AS tokens FROM work WHERE done GROUP BY piece
"""

DECODE_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY place)) AS data
FROM tokens JOIN vocabulary ON vocabulary.token = tokens.token
GROUP BY text ORDER BY text
"""


@dataclass
class Vocabulary:
    """Token bytes by id, and all pairs of tokens that make up another."""

    tokens: dict[bytes, int]
    merges: pa.Table


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a rank file: on each line a token in base 64 and its id, which is its
    merge rank. ``path`` defaults to a file in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    rows = [
        (tokens[t[:i]], tokens[t[i:]], rank)
        for t, rank in tokens.items() for i in range(1, len(t)) if t[:i] in tokens and t[i:] in tokens
    ]
    first, second, merged = np.array(rows, np.int32).reshape(-1, 3).T
    return Vocabulary(tokens, pa.table({"first": first, "second": second, "merged": merged}))


def _session() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})


class Encoder:
    """Encodes texts one after the other and remembers the pieces."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN) -> None:
        self.tokens = vocabulary.tokens
        self.bytes = np.array([self.tokens.get(bytes([b]), -1) for b in range(256)], np.int32)
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}  # each piece's ids as 32-bit integers
        self.db = _session()
        self.db.register("all_merges", vocabulary.merges)
        self.db.execute("CREATE TABLE merges AS FROM all_merges")

    def encode(self, texts: list[str | None]) -> pa.Array:
        """The token ids of every text; null has none."""
        split = [self.pieces(t) if t else [] for t in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        self._learn(set().union(*split).difference(self.known))
        ids = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def _learn(self, pieces: set[str]) -> None:
        rest, size = [], 0
        for piece in pieces:
            data = piece.encode()
            if data in self.tokens:
                self.known[piece] = np.int32(self.tokens[data]).tobytes()
            elif len(data) > LONG_PIECE:
                self.known[piece] = self._merge_long(data)
            else:
                rest.append((piece, data))
                size += len(data)
                if size >= QUERY_BYTES:
                    self._merge(rest)
                    rest, size = [], 0
        if rest:
            self._merge(rest)

    def _merge(self, pieces: list[tuple[str, bytes]]) -> None:
        data = np.frombuffer(b"".join(d for _, d in pieces), np.uint8)
        sizes = np.array([len(d) for _, d in pieces])
        piece = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        place = (np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        self.db.register("start", pa.table({"piece": piece, "place": place, "token": self.bytes[data]}))
        found = self.db.sql(MERGE_SQL).to_arrow_table().combine_chunks()
        tokens = found["tokens"].chunk(0)
        ids, ends = tokens.flatten().to_numpy().astype(np.int32).tobytes(), np.r_[0, np.cumsum(pc.list_value_length(tokens))] * 4
        for i, start, end in zip(found["piece"].to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            self.known[pieces[i][0]] = ids[start:end]

    def _merge_long(self, data: bytes) -> bytes:
        """Contract the leftmost pair of lowest rank until none is left."""
        ends = list(range(1, len(data) + 1))  # where the part that starts here ends; 0 once merged away
        before = list(range(-1, len(data)))
        heap = [(rank, i, i + 2) for i in range(len(data) - 1) if (rank := self.tokens.get(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = ends[i]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two parts has changed
            ends[i], ends[middle] = end, 0
            if end < len(data):
                before[end] = i
            for a, b in ((before[i], end), (i, ends[end] if end < len(data) else 0)):
                if a >= 0 and b and (rank := self.tokens.get(data[a:b])) is not None:
                    heapq.heappush(heap, (rank, a, b))
        return np.array([self.tokens[data[i:e]] for i, e in enumerate(ends) if e], np.int32).tobytes()


class Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self.db = _session()
        rows = {"token": pa.array(vocabulary.tokens.values(), pa.int32()), "hex": [t.hex() for t in vocabulary.tokens]}
        self.db.register("all_tokens", pa.table(rows))
        self.db.execute("CREATE TABLE vocabulary AS FROM all_tokens")

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of every id list; null and empty lists give no bytes."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        text = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        self.db.register("tokens", pa.table({"text": text, "place": np.arange(len(text)), "token": ids.flatten()}))
        found = self.db.sql(DECODE_SQL).to_arrow_table()
        out = [b""] * len(ids)
        for i, data in zip(found["text"].to_pylist(), found["data"].to_pylist(), strict=True):
            out[i] = data
        return pa.array(out, pa.binary())


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, pattern: str = PATTERN, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of each text, without special tokens.

    Null and empty texts have no ids. An existing column ``ids`` is replaced.
    """
    shared = Shared(docs.sparkSession, vocabulary)
    rows = docs.select(F.col(text).alias("text"), rest_of(docs, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, pattern)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])

    done = rows.mapInArrow(run, T.StructType([*rows.schema, *T.StructType.fromDDL("ids array<int>")]))
    return unpack(done.withColumnRenamed("text", text), docs, [text, "ids"])


def decode_ids(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``, the bytes that each list of ids stands for.

    Null and empty lists give no bytes. An existing column ``decoded`` is
    replaced.
    """
    shared = Shared(docs.sparkSession, vocabulary)
    rows = docs.select(F.col(ids).cast("array<int>").alias("ids"), rest_of(docs, ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch.column("ids")).fill_null(0).to_numpy())
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + DECODE_TOKENS, "right")))
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([*part.columns, decoder.decode(part.column("ids"))], [*part.schema.names, "decoded"])
                at = to

    done = rows.mapInArrow(run, T.StructType([*rows.schema, *T.StructType.fromDDL("decoded binary")]))
    return unpack(done.withColumnRenamed("ids", ids), docs, [ids, "decoded"])
