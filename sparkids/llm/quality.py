"""Quality rules that judge a text by how much of it repeats itself.

Rolling hashes find the runs of words that occur again within the same text,
for several lengths, and the lines that equal an earlier line. A text fails when
too large a share of its characters lies inside such repeats. The allowed shares
are those commonly used for web text; longer runs are allowed less.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkids.llm.rows import REST, rest_of, unpack
from sparkids.llm.words import WHITE_SPACE, Words, covered, mix, slices, split_words, text_bytes, window_hashes

# Largest share of a text's word characters inside repeated runs of n words.
REPEATED_RUNS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest share inside lines that equal an earlier line.
REPEATED_LINES = 0.20

BASE_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_LINE_END = np.zeros(256, bool)
_LINE_END[10] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, run_share double, line_share double, base_failed boolean, kept boolean"


def _seen(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur twice or more in their text, and which occurred in it
    before."""
    key = mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    again, twice = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, again


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return sums[first[1:]] - sums[first[:-1]]


def measure(texts: pa.Array, runs: Mapping[int, float], line_limit: float) -> dict[str, np.ndarray]:
    """The measures and verdicts of all texts of an array."""
    words = split_words(texts, WHITE_SPACE)
    lines = split_words(texts, _LINE_END)
    n, text = len(words.hash), words.text_of()
    points = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)]
    chars = points[words.end] - points[words.start]
    total = _per_text(chars, words.first)
    symbols = np.r_[0, np.cumsum(_SYMBOL[words.data], dtype=np.int64)]
    ends = text_bytes(texts)[1]

    worded = np.r_[0, np.cumsum(~WHITE_SPACE[lines.data], dtype=np.int64)]
    equal = _seen(lines.hash, lines.text_of())[1] & (worded[lines.end] > worded[lines.start])
    first_word = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    char_sums = np.r_[0, np.cumsum(chars)]
    line_chars = _per_text((char_sums[first_word[1]] - char_sums[first_word[0]]) * equal, lines.first)

    some = np.maximum(total, 1)
    worst, failed = np.zeros(len(texts)), line_chars > line_limit * some
    hashes, at = window_hashes(words, BASE_WINDOW)
    twice = _seen(hashes, text[at])[0]
    repeated = _per_text(covered(at[twice], BASE_WINDOW, n), words.first)
    maybe = np.zeros(n, bool)  # longer runs repeat only where the first words do
    maybe[at[twice]] = True
    for length, limit in runs.items():
        hashes, at = window_hashes(words, length)
        if length >= BASE_WINDOW:
            hashes, at = hashes[maybe[at]], at[maybe[at]]
        again = covered(at[_seen(hashes, text[at])[1]], length, n)
        share = _per_text(chars * again, words.first) / some
        worst = np.maximum(worst, share)
        failed |= share > limit
    count = words.counts
    base = (count < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * count)
    return {
        "n_words": count, "word_chars": total, "n_symbols": symbols[ends[1:]] - symbols[ends[:-1]],
        "n_dup_lines": _per_text(equal, lines.first), "n_repeat_words": repeated,
        "run_share": worst, "line_share": line_chars / some, "base_failed": base, "kept": ~(base | failed),
    }


def rate_quality(
    docs: DataFrame, runs: Mapping[int, float] = REPEATED_RUNS, line_limit: float = REPEATED_LINES, text: str = "text"
) -> DataFrame:
    """``docs`` with the measures of each text and ``kept``, the verdict.

    ``n_repeat_words`` counts words in 5-word windows found twice or more, the
    first included; ``run_share`` and ``line_share`` are the largest shares of
    characters in repeated runs and lines, the first of each not included.
    Texts of fewer than 10 words fail, so null, empty and blank texts do.
    Existing columns with the name of a measure are replaced.
    """
    made = T.StructType.fromDDL(MEASURES)
    rows = docs.select(F.col(text).alias("text"), rest_of(docs, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = measure(part.column("text"), runs, line_limit)
                yield pa.RecordBatch.from_arrays(
                    [part.column("text"), part.column(REST), *map(pa.array, found.values())], ["text", REST, *found]
                )

    rated = rows.mapInArrow(run, T.StructType([*rows.schema, *made]))
    return unpack(rated.withColumnRenamed("text", text), docs, [text, *made.names])
