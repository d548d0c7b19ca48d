import random
from collections import Counter

from sparkids.llm.quality import rate_quality


def _by_hand(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
    seen, equal = set(), 0
    for line in text.split("\n"):
        if line.encode().split():
            equal += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    chars = sum(len(w.decode()) for w in words)
    return len(words), chars, sum(c in "#*$%&|<>" for c in text), equal, len(repeated), failed


def test_measures_equal_counting_by_hand(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\n", "é", "a a a a a a a a a a a a", "x\ny\nx\n x\nx", "#" * 50]
    for _ in range(60):
        words = [rng.choice(["é", "a#", "bb", "c|c"]) + str(rng.randrange(rng.choice([2, 300]))) for _ in range(rng.randrange(200))]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t "]) for w in words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = rate_quality(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got] == [_by_hand(t) for t in texts]
    assert not any(r.kept for r in got if r.base_failed)


def test_verdict_follows_the_share_of_repeated_characters(spark):
    plain = " ".join(f"w{i}" for i in range(100, 200))
    line = "z" * 60 + " y"
    rows = [(0, plain), (1, plain + " " + " ".join(plain.split()[:11])), (2, plain + " " + " ".join(plain.split()[:4])), (3, f"{plain}\n{line}\n{line}\n{line}"), (4, f"{plain}\n{line}")]
    got = rate_quality(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.base_failed for r in got] == [False] * 5
    assert [r.kept for r in got] == [True, True, True, False, True]
    assert abs(got[1].run_share - 11 / 111) < 1e-9 and got[2].run_share == 0
    assert rate_quality(spark.createDataFrame([], "text string")).collect() == []
