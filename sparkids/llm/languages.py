"""Language identification by unigram models over word pieces.

The pieces are the letter sequences of a fixed public vocabulary. Each language
has a probability for every piece. A word's probability is the sum over all ways
to cut it into pieces, which the forward algorithm gives without listing them; a
text gets the language under which its words are most probable.

The probabilities come from two rounds of expectation maximisation over all
distinct words of the labelled texts, counted by Spark. Only piece counts, one
for each language and piece, reach the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkids.llm.rows import REST, Shared, rest_of, stored, unpack
from sparkids.llm.words import slices

ROUNDS = 2
NO_LANGUAGE = "und"

# A letter with all letters and marks (such as vowel signs) that follow it.
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_LETTERS_AT_ONCE = 160_000
_KNOWN_WORDS = 400_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SMOOTHING = 0.1


@dataclass
class LanguageModel:
    """``hashes`` of the pieces in order, and a row of probabilities for each
    piece with a column per language; the last row is for unknown letters.
    ``longest`` is the number of letters in the longest piece."""

    languages: list[str]
    hashes: np.ndarray
    chance: np.ndarray
    longest: int


def letter_pieces(tokens: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """Sorted hashes of all letter sequences in a byte-level vocabulary, and the
    length of the longest."""
    texts = {t.decode("utf-8", "replace").strip().lower() for t in tokens}
    pieces = [t for t in texts if regex.fullmatch(r"[\p{L}\p{M}]+", t)]
    out = np.zeros(len(pieces), np.uint64)
    for letters, index in _by_length(pieces):
        h = np.zeros(len(index), np.uint64)
        for column in letters.T:
            h = (h + column) * _BASE
        out[index] = h
    return np.unique(out), max(map(len, pieces), default=1)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as rows of letters, with their indexes."""
    lengths = np.array([len(w) for w in words], np.int64)
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        size = max(1, _LETTERS_AT_ONCE // int(lengths[same[0]])) if len(same) else 1
        for at in range(0, len(same), size):
            index = same[at : at + size]
            letters = np.frombuffer("".join(words[i] for i in index).encode("utf-32-le", "surrogatepass"), np.uint32)
            yield letters.reshape(len(index), -1).astype(np.uint64), index


def _forward(letters: np.ndarray, model: LanguageModel, chance, columns: int, trace: list | None = None) -> np.ndarray:
    """The logarithm of each word's probability, summed over all segmentations.

    ``chance(piece, words)`` gives the pieces' probabilities in ``columns``. The
    recursion goes from letter to letter and keeps the sums for the beginnings of a
    word relative to the latest one, so words of any length fit. ``trace`` receives,
    for each end, every piece that ends there with its share of the sum.
    """
    count, length = letters.shape
    width = min(model.longest, length)
    hashes, past = np.zeros((width + 1, count), np.uint64), np.zeros((width + 1, count, columns))
    past[0], total = 1.0, np.zeros((count, columns))
    for end in range(length):
        sizes = min(width, end + 1)
        hashes[1 : sizes + 1] = (hashes[:sizes] + letters[:, end]) * _BASE
        at = np.minimum(np.searchsorted(model.hashes, hashes[1 : sizes + 1]), len(model.hashes) - 1)
        known = model.hashes[at] == hashes[1 : sizes + 1]
        at[0], known[0] = np.where(known[0], at[0], len(model.hashes)), True
        step, parts = np.zeros((count, columns)), []
        for size in range(sizes):
            words = np.flatnonzero(known[size])
            if len(words):
                piece = at[size, words]
                share = past[size, words] * chance(piece, words)
                step[words] += share
                parts.append((size + 1, words, piece, share))
        if trace is not None:
            trace.append([(size, words, piece, share / step[words]) for size, words, piece, share in parts])
        total += np.log(step)
        past[1 : sizes + 1] = past[:sizes] / step
    return total


def _count_words(docs: DataFrame, text: str, language: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts: dict[str, list[str]] = {}
                for words, name in zip(part.column("text").to_pylist(), part.column("language").to_pylist(), strict=True):
                    texts.setdefault(name, []).append(words)
                for name, own in texts.items():
                    found = Counter(_WORDS.findall("\n".join(own).lower()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["language", "word", "n"]
                    )

    rows = docs.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language")).dropna()
    return rows.mapInArrow(run, "language string, word string, n long").groupBy("language", "word").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame, tokens: dict[bytes, int], text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from all rows that have a text and a language."""
    words = stored(_count_words(docs, text, language), "languages")
    names = sorted(r[0] for r in words.select("language").distinct().collect())
    hashes, longest = letter_pieces(tokens)
    chance = np.full((len(hashes) + 1, len(names)), 1.0 / (len(hashes) + 1))
    for _ in range(ROUNDS if names else 0):
        model = Shared(docs.sparkSession, LanguageModel(names, hashes, chance, longest))
        counts = np.full(chance.shape, _SMOOTHING)
        expected = words.mapInArrow(_expect(model), "language int, piece int, n double").groupBy("language", "piece").agg(F.sum("n").alias("n"))
        found = expected.toArrow()
        counts[found["piece"].to_numpy(), found["language"].to_numpy()] += found["n"].to_numpy()
        chance = counts / counts.sum(axis=0)
    return LanguageModel(names, hashes, chance, longest)


def _expect(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        number = {name: i for i, name in enumerate(model.languages)}
        counts = np.zeros(model.chance.shape)
        for batch in batches:
            words, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            language = np.array([number[x] for x in batch.column("language").to_pylist()], np.int64)
            for letters, index in _by_length(words):
                own, trace = language[index], []
                _forward(letters, model, lambda piece, some, own=own: model.chance[piece, own[some]][:, None], 1, trace)
                ends = np.zeros((letters.shape[1] + 1, len(index)))  # how often a piece ends there
                ends[-1] = n[index]
                for end in range(letters.shape[1], 0, -1):
                    for size, some, piece, share in trace.pop():
                        expected = ends[end, some] * share[:, 0]
                        ends[end - size, some] += expected
                        np.add.at(counts, (piece, own[some]), expected)
        piece, language = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language.astype(np.int32)), pa.array(piece.astype(np.int32)), pa.array(counts[piece, language])], ["language", "piece", "n"]
        )

    return run


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language
    if all are equally likely beforehand.

    Texts without a letter, null among them, get ``und`` and 0, as all do when
    nothing was learned. Ties go to the first language in alphabetical order.
    Existing columns ``lang_pred`` and ``score`` are replaced.
    """
    shared = Shared(docs.sparkSession, model)
    rows = docs.select(F.col(text).alias("text"), rest_of(docs, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        table = np.zeros((0, len(model.languages)))
        for batch in batches:
            for part in slices(batch, "text"):
                words = [_WORDS.findall(t.lower()) if t else [] for t in part.column("text").to_pylist()]
                if len(known) > _KNOWN_WORDS:
                    known, table = {}, table[:0]
                new = list(set().union(*words).difference(known))
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                table = np.concatenate([table, _log_chances(new, model)])
                names, scores = [], []
                for own in words:
                    if not own or not model.languages:
                        names.append(NO_LANGUAGE)
                        scores.append(0.0)
                        continue
                    total = table[list(map(known.__getitem__, own))].sum(axis=0)
                    best = int(total.argmax())
                    names.append(model.languages[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*part.schema.names, "lang_pred", "score"])

    done = rows.mapInArrow(run, T.StructType([*rows.schema, *T.StructType.fromDDL("lang_pred string, score double")]))
    return unpack(done.withColumnRenamed("text", text), docs, [text, "lang_pred", "score"])


def _log_chances(words: list[str], model: LanguageModel) -> np.ndarray:
    out = np.zeros((len(words), len(model.languages)))
    for letters, index in _by_length(words):
        out[index] = _forward(letters, model, lambda piece, _: model.chance[piece], len(model.languages))
    return out
