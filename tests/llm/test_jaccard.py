import random

import pytest

from sparkids.llm import jaccard
from sparkids.llm.jaccard import similar_texts


def _set(text, n=4):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _by_hand(texts, percent=85):
    sets, root = [_set(t) for t in texts], list(range(len(texts)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return [(len(s), top(i)) for i, s in enumerate(sets)]


def _texts(rng):
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three four", "one two three four five"]
    common = [f"c{i}" for i in range(60)]
    for _ in range(30):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randrange(5, 200))]
        if rng.random() < 0.6:
            words += common
        for _ in range(rng.randrange(1, 6)):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(1, 4)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(50)}"
    base = [f"hot{i}" for i in range(120)]  # one large group of near copies, some only linked over others
    for _ in range(150):
        words = list(base)
        for _ in range(rng.randrange(0, 5)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(40)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("at_once", [1_000_000, 2_000])
def test_equals_comparing_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(jaccard, "GRAMS_AT_ONCE", at_once)
    texts = _texts(random.Random(2))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs.repartition(6)).collect()}
    assert [got[i] for i in range(len(texts))] == _by_hand(texts)


def test_very_long_text_repeated_rows_and_empty_table(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(3, long), (3, long), (2, long + " end"), (None, "a b"), (9, "a b"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.component_id or 0, r.n_shingles) for r in similar_texts(docs).collect()))
    assert got == [(0, 0, 0), (0, 9, 1), (2, 2, 299_998), (3, 2, 299_997), (3, 2, 299_997), (9, 9, 1)]
    assert similar_texts(docs.where("false")).collect() == []
