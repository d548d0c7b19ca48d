import random
from collections import Counter

from sparkids.llm.repeats import remove_repeated_passages


def _by_hand(texts, window):
    """Compare every window with every other, as Python tuples."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def _compare(spark, texts, window):
    docs = spark.createDataFrame([(i, t, "kept", i * 2) for i, t in enumerate(texts)], "doc_id long, text string, n_words string, key long")
    got = remove_repeated_passages(docs, window).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, " ".join((r.text or "").encode().decode().split())) for r in got] == _by_hand(texts, window)
    assert [r.key for r in got] == [i * 2 for i in range(len(texts))]
    return got


def test_equals_comparing_every_window(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(400)}" for _ in range(600)]
    texts = [None, "", "  \n ", "one two", "é " * 60]
    for _ in range(60):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 120))]
        if rng.random() < 0.6:  # a passage that other texts share, at any alignment
            at, size, to = rng.randrange(500), rng.randrange(5, 60), rng.randrange(len(words))
            words[to:to] = base[at : at + size]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += texts[10:14]
    for window in (9, 10, 35):
        _compare(spark, texts, window)


def test_text_without_repeats_is_unchanged_and_space_is_kept(spark):
    shared = " ".join(f"s{i}" for i in range(12))
    got = _compare(spark, [f"  a\tb\n\n{shared}\nc  d", f"x {shared}", "q  r\n s"], 10)
    assert [r.text for r in got] == ["  a\tb\n\nc  d", "x ", "q  r\n s"]


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"s{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(docs).collect()) == [0, 40, 40, 40]
    assert remove_repeated_passages(docs.where("false")).collect() == []
