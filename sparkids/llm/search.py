"""Ranked search for many queries at once, without an index of the documents.

All terms of the queries form one Aho-Corasick automaton, which is broadcast. A
term has a guard at both ends, so it is found as a whole word only. The automaton
runs over the text of every document and counts the terms; each term leads to
the queries that hold it. One scan counts in how many documents a term occurs, a
second one scores the documents, and every task keeps the best few per query.

Queries are taken in blocks with a bounded number of terms, so the automaton and
what a task holds stay small however many queries there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkids.llm.ranking import best_rows, keep_best
from sparkids.llm.rows import stored
from sparkids.llm.words import LOWER, PUNCTUATION, slices, text_bytes

TERMS_AT_ONCE = 200_000
_CELLS = 1 << 21

# The terms of a text: runs of ASCII digits and letters and of all other characters beyond ASCII.
_TERM = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CLEAN = np.where(PUNCTUATION, 32, LOWER).astype(np.uint8)
_TEXTS, _LENGTH = -1, -2


def _count_terms(texts: pa.Array, automaton: ahocorasick.Automaton, terms: int) -> tuple[np.ndarray, ...]:
    """Terms in each text, then text, term and number of each query term found."""
    data, offsets = text_bytes(texts)
    data = _CLEAN[data]
    begins = data != 32
    new = np.zeros(len(data) + 1, bool)
    new[offsets] = True
    begins[1:] &= (data[:-1] == 32) | new[1:-1]
    sizes = np.diff(np.r_[0, np.cumsum(begins)][offsets])
    found = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        text = f" {data[start:end].tobytes().decode('latin-1')} "
        found.append(np.fromiter((term for _, term in automaton.iter(text)), np.int64))
    owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
    key, times = np.unique(owner * terms + np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
    return sizes, key // terms, key % terms, times


def _scores(found: tuple[np.ndarray, ...], weights: np.ndarray, texts: int, length: int, holders: np.ndarray, edges: np.ndarray, queries: int) -> np.ndarray:
    """A row for each text with its score for every query, in whole numbers."""
    sizes, owner, term, times = found
    damp = np.array([100 - 90 + 90 * n * texts // max(length, 1) for n in sizes.tolist()], np.int64)
    gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damp[owner]))
    spread = edges[term + 1] - edges[term]
    at = np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread) + np.repeat(edges[term], spread)
    out = np.zeros(len(sizes) * queries, np.int64)
    np.add.at(out, np.repeat(owner, spread) * queries + holders[at], np.repeat(gain, spread))
    return out.reshape(len(sizes), queries)


def _search(docs: DataFrame, block: pa.Table, k: int) -> DataFrame:
    """``query``, ``id``, ``score``: the best documents of each task for a block of queries."""
    context = docs.sparkSession.sparkContext
    terms, term = np.unique(np.array(block["terms"].combine_chunks().flatten().to_pylist(), object), return_inverse=True)
    query = np.repeat(np.arange(len(block)), block["terms"].combine_chunks().value_lengths().to_numpy())
    order = np.argsort(term, kind="stable")
    holders, edges = query[order], np.searchsorted(term[order], np.arange(len(terms) + 1))
    numbers, queries, count = block["query"].to_numpy(), len(block), len(terms)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, word in enumerate(terms):
        automaton.add_word(f" {word.encode().decode('latin-1')} ", number)
    automaton.make_automaton()
    shared = context.broadcast(automaton)

    def census(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, totals = np.zeros(count, np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, _, term, _ = _count_terms(part.column("text"), shared.value, count)
                holding += np.bincount(term, minlength=count)
                totals += (sizes > 0).sum(), sizes.sum()
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[_TEXTS, _LENGTH, seen]), pa.array(np.r_[totals, holding[seen]])], ["term", "n"])

    counted = docs.select("text").mapInArrow(census, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    number = dict(zip(counted["term"].to_pylist(), counted["n"].to_pylist(), strict=True))
    texts, length = number.get(_TEXTS, 0), number.get(_LENGTH, 0)
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * number.get(t, 0) + 1))) for t in range(count)], np.int64)
    measures = context.broadcast((weights, texts, length, holders, edges, queries))
    at_once = max(1, _CELLS // queries)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = None, np.ones(queries, np.int64)
        for batch in batches:
            for slice_ in slices(batch, "text"):
                for start in range(0, len(slice_), at_once):
                    part = slice_.slice(start, at_once)
                    scores = _scores(_count_terms(part.column("text"), shared.value, count), *measures.value)
                    if len(part) > k:
                        least = np.maximum(least, np.partition(scores, len(part) - k, axis=0)[len(part) - k])
                    row, column = np.nonzero(scores >= least)
                    new = pa.table({"place": column, "id": part.column("id").take(pa.array(row)), "score": scores[row, column]})
                    best = keep_best(pa.concat_tables([best, new]) if best else new, "place", k)
                    held = np.bincount(best["place"].to_numpy(), minlength=queries)
                    last = np.cumsum(held)[held == k] - 1
                    least[held == k] = np.maximum(least[held == k], best["score"].to_numpy()[last])
        if best:
            found = pa.table({"query": numbers[best["place"].to_numpy()], "id": best["id"], "score": best["score"]})
            yield from found.combine_chunks().to_batches()

    schema = docs.select(F.lit(0).cast("long").alias("query"), "id", F.lit(0).cast("long").alias("score")).schema
    return best_rows(docs.mapInArrow(rank, schema), "query", k)


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each item: ``item``, ``rank`` from 1, ``id``
    and ``score``, which is above 0.

    Terms are runs of digits and letters, A-Z folded. A term counts more if few
    documents hold it and less the more often it comes and the longer the
    document is. Equal scores are ranked by ``id``, a null id last.

    Null and empty texts have no terms: such documents are never found and such
    items find nothing. Rows that are repeated, in either table, count as rows of
    their own. Other columns of the tables are not read.
    """
    low = F.translate(item_text, _UPPER, _LOWER)
    terms = F.array_distinct(F.regexp_extract_all(low, F.lit(_TERM), F.lit(1))).alias("terms")
    asked = items.select(F.monotonically_increasing_id().alias("query"), F.col(item).alias("item"), terms)
    asked = stored(asked.where(F.size("terms") > 0), "search")
    total = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-total // TERMS_AT_ONCE)
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    results = [docs.select(F.lit(0).cast("long").alias("query"), "id", F.lit(0).cast("long").alias("score"), F.lit(0).alias("rank")).where("false")]
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number).select("query", "terms").toArrow()
        if len(block):
            results.append(_search(docs, block, k))
    found = reduce(DataFrame.unionByName, results).join(asked.select("query", "item"), "query")
    return found.select(F.col("item").alias(item), "rank", F.col("id").alias(id), "score")
