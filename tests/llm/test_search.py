import math
import random
import re
from collections import Counter

import pytest

from sparkids.llm import search
from sparkids.llm.search import rank_documents

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return _TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _by_hand(docs, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    texts, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c in counts:
            m = 10 + (90 * c.total() * texts // length if length else 0)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(_terms(text)) if t in c)
            if score > 0:
                found.append((-score, i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(found)[:k])]
    return sorted(out)


@pytest.mark.parametrize("at_once", [12, 200_000])
def test_equals_scoring_every_pair(spark, monkeypatch, at_once):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", at_once)
    rng = random.Random(3)
    words = ["the", "The", "café", "CAFÉ", "a", "aa", "a-a", "naïve_x", "日本", "x1", "1", "b", "𝄞clef", "tail's"]
    text = lambda n: rng.choice([" ", "\n", "--"]).join(rng.choices(words, k=n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(30)] + [(400, None), (401, ""), (402, "?! \n"), (403, "the " * 50_000)]
    items = [(i, text(rng.randrange(1, 6))) for i in range(20)] + [(20, None), (21, " "), (22, "unseen"), (23, "THE the")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string")
    found = rank_documents(frame.repartition(5), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.item_id, r.rank, r.doc_id, r.score) for r in found.collect()) == _by_hand(docs, items, 10)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (5, "a")], "item_id long, text string")
    got = sorted((r.item_id or 0, r.rank, r.doc_id) for r in rank_documents(docs, items).collect())
    assert got == [(0, 1, 1), (0, 2, 1), (0, 3, None), (5, 1, 1), (5, 2, 1), (5, 3, None)]
    assert rank_documents(docs.where("false"), items).collect() == []
    assert rank_documents(docs, items.where("false")).collect() == []
