"""Words of many texts at once, as NumPy arrays.

A batch of texts is one long byte array. Words are found by a lookup table of
separator bytes and hashed by differences of a running polynomial sum, so the
work per byte is a few vector operations and no Python object per word exists.
Sequences of words are hashed the same way. Hashes have 64 bits and are equal
for equal bytes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BLOCK_BYTES = 1 << 20
_LETTERS = np.random.default_rng(20_240_611).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93

# The ASCII white-space bytes: space and \t \n \v \f \r.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True

# Every ASCII byte that is neither a digit nor a letter.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _inverse_powers(base: int, n: int) -> np.ndarray:
    return _powers(pow(base, -1, 1 << 64), n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch of texts in reading order.

    ``data`` holds the bytes, ``start`` and ``end`` each word's byte range in
    it, ``hash`` its hash, and ``first`` the index of each text's first word,
    with the number of words at the end (text i has words first[i]:first[i+1]).
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's offset; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each, so
    that working memory follows the slice and not the batch. One text is never
    cut."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    starts, ends, hashes = [], [], []
    inner = ~separators[data]
    longest = min(len(data), _BLOCK_BYTES + 4096)
    up, down = _powers(_BASE, longest), _inverse_powers(_BASE, longest)
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    at = 0
    while at < len(data):
        to = min(at + _BLOCK_BYTES, len(data))
        while to < len(data):  # end the block where no word goes on
            ahead = slice(to, min(to + 4096, len(data)))
            cut = np.flatnonzero(breaks[ahead] | ~inner[ahead])[:1]
            to = to + int(cut[0]) if len(cut) else ahead.stop
            if len(cut):
                break
        word, new = inner[at:to], breaks[at:to]
        begins = word.copy()
        begins[1:] &= ~word[:-1] | new[1:]
        stops = word.copy()
        stops[:-1] &= ~word[1:] | new[1:]
        start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        if to - at > len(up):
            up, down = _powers(_BASE, to - at), _inverse_powers(_BASE, to - at)
        sums = np.zeros(to - at + 1, np.uint64)
        np.cumsum(_LETTERS[data[at:to]] * up[: to - at], out=sums[1:])
        hashes.append(mix((sums[end] - sums[start]) * down[start]))
        starts.append(start + at)
        ends.append(end + at)
        at = to
    none = np.zeros(0, np.int64)
    start = np.concatenate([none, *starts])
    return Words(
        data,
        start,
        np.concatenate([none, *ends]),
        np.concatenate([none.astype(np.uint64), *hashes]),
        np.searchsorted(start, offsets, "left"),
    )


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and the index of each run's first
    word. Runs never cross from one text into the next."""
    n = len(words.hash)
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * _powers(_WORD_BASE, n), out=sums[1:])
    last = np.repeat(words.first[1:], words.counts)[: n - length + 1]
    at = np.arange(n - length + 1)
    whole = at + length <= last
    at = at[whole]
    return mix((sums[at + length] - sums[at]) * _inverse_powers(_WORD_BASE, n)[at] + np.uint64(length)), at


def covered(starts: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``length`` words at ``starts``."""
    edge = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + length, minlength=n + 1)[: n + 1]
    return np.cumsum(edge)[:n] > 0


def without_words(texts: pa.Array, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked ``gone`` and the space after them."""
    if not gone.any():
        return texts.cast(pa.string())
    offsets = text_bytes(texts)[1]
    last = np.repeat(offsets[1:], words.counts)
    until = np.minimum(np.r_[words.start[1:], len(words.data)], last)
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.start[gone]] += 1
    edge[until[gone]] -= 1
    keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
    sizes = np.r_[0, np.cumsum(keep)][offsets]
    nulls = texts.is_null().to_numpy(zero_copy_only=False)
    out = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(words.data[keep]))
    return pc.if_else(pa.array(nulls), pa.scalar(None, pa.large_string()), out).cast(pa.string())
