import itertools
import math
import random
from collections import Counter

import numpy as np

from sparkids.llm import markov
from sparkids.llm.markov import fit_markov, score_texts


def _tokens(text):
    return [*(text or "").encode().lower().split(), None]


def _texts(rng, n):
    kinds = [[f"{k}{i}" for i in range(30)] for k in ("a", "B", "é")]
    out = []
    for _ in range(n):
        words = rng.choice(kinds)
        out.append(" ".join(rng.choice(words) if rng.random() > 0.05 else f"r{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 40))))
    return out


def _others(model):
    return [markov._from_planes(r.sums, np.float32).reshape(-1, len(model.start) + 1)[:, :-1] for r in model.others.collect()]


def test_forward_recursion_and_expected_counts_sum_over_all_paths():
    rng = np.random.default_rng(3)
    start, moves, emits = (x / x.sum(axis=-1, keepdims=True) for x in (rng.random(2), rng.random((2, 2)), rng.random((2, 4))))
    emits = emits.T
    seen = [np.array([0, 3, 1, 2]), np.array([2]), np.array([1, 1])]
    starts, used, moved = np.zeros(2), np.zeros((4, 2)), np.zeros((2, 2))
    want = []
    for s in seen:
        paths = {}
        for path in itertools.product([0, 1], repeat=len(s)):
            p = start[path[0]] * emits[s[0], path[0]]
            for a, b, x in zip(path, path[1:], s[1:], strict=False):
                p *= moves[a, b] * emits[x, b]
            paths[path] = p
        total = sum(paths.values())
        want.append(math.log(total))
        for path, p in paths.items():
            starts[path[0]] += p / total
            for x, k in zip(s, path, strict=True):
                used[x, k] += p / total
            for a, b in itertools.pairwise(path):
                moved[a, b] += p / total
    first = np.cumsum([0, *map(len, seen)])
    assert np.allclose(markov._likelihood(np.concatenate(seen), first, start, moves, emits), want)
    got = markov._expect(np.concatenate(seen), first, start, moves, emits)
    for a, b in zip(got, (starts, moved, used), strict=True):
        assert np.allclose(a, b, atol=1e-4)


def test_base_score_and_counts_by_hand_and_better_than_the_base(spark, monkeypatch):
    monkeypatch.setattr(markov, "COMMON_WORDS", 40)
    rng = random.Random(8)
    train, held_out = [*_texts(rng, 400), None, ""], [*_texts(rng, 60), None, "", "A0 a0\tnew"]
    count = Counter(t for text in train for t in _tokens(text))
    model = fit_markov(spark.createDataFrame([(t,) for t in train], "text string"), states=4)
    got = score_texts(spark.createDataFrame(list(enumerate(held_out)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    total, distinct = sum(count.values()), len(count)
    for r, text in zip(got, held_out, strict=True):
        tokens = _tokens(text)
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(count[t] > 0 for t in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    assert sum(r.score for r in got) > 0.85 * sum(r.base_score for r in got)
    emits = np.concatenate([model.emits, *_others(model)])
    assert len(emits) == distinct and len(model.emits) <= 40
    model_mass = ((emits + 0.1 / 4).sum(axis=0) + 0.1 / 4) / model.mass
    assert np.allclose(model_mass, 1) and np.allclose(model.moves.sum(axis=1), 1)


def test_rare_words_have_their_own_emissions_whichever_way_they_take(spark, monkeypatch):
    rng = random.Random(5)
    texts = []
    for i in range(150):  # each rare word occurs twice, always among words of one kind
        kind = "ab"[i // 2 % 2]
        texts.append(" ".join([*(f"{kind}{rng.randrange(9)}" for _ in range(12)), f"rare{i // 2}", *(f"{kind}{rng.randrange(9)}" for _ in range(12))]))
    train = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    mixed = [f"a1 a2 a3 rare{i} a4 a5" for i in range(4)]
    docs = spark.createDataFrame(list(enumerate(mixed)), "doc_id long, text string")
    scores = []
    for common in (0, 20, 10**6):
        monkeypatch.setattr(markov, "COMMON_WORDS", common)
        scores.append([r.score for r in score_texts(docs, fit_markov(train, states=2)).orderBy("doc_id").collect()])
    assert np.allclose(scores[0], scores[1], rtol=1e-3) and np.allclose(scores[0], scores[2], rtol=1e-3)
    even, odd = scores[0][::2], scores[0][1::2]
    assert min(even) > max(odd) + 0.5  # rare0 and rare2 belong to the a words


def test_every_round_sees_all_texts(spark):
    rng = random.Random(2)
    texts = [(" ".join(f"{kind}{rng.randrange(9)}" for kind in rng.choice(["aab", "bcc", "cab"]) for _ in range(4)),) for _ in range(1200)]
    once, often = (fit_markov(spark.createDataFrame(texts * n, "text string"), states=3) for n in (1, 4))
    assert np.allclose(once.moves, often.moves, atol=2e-3) and np.allclose(once.start, often.start, atol=2e-3)


def test_expected_counts_of_a_long_text_are_those_of_the_whole_sequence():
    rng = np.random.default_rng(4)
    start, moves, emits = np.array([1.0, 0.0]), np.array([[0.99, 0.01], [0.0, 1.0]]), np.array([[0.6, 0.5], [0.4, 0.5]])
    seen = [rng.integers(0, 2, n) for n in (700, 3, 300)]
    starts, moved, used = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 2))
    for s in seen:  # a path stays in the first state for some words, then in the second
        first, second = (np.r_[0, np.cumsum(np.log(emits[s, k]))] for k in (0, 1))
        stay = np.arange(1, len(s) + 1)
        chance = np.exp(first[stay] + (stay - 1) * np.log(0.99) + np.where(stay < len(s), np.log(0.01), 0) + second[-1] - second[stay])
        chance /= chance.sum()
        starts[0] += 1
        moved += [[chance @ (stay - 1), chance[:-1].sum()], [0, chance[:-1] @ (len(s) - stay[:-1] - 1)]]
        in_first = np.cumsum(chance[::-1])[::-1]
        used += np.stack([np.bincount(s, x, 2) for x in (in_first, 1 - in_first)], axis=1)
    got = markov._expect(np.concatenate(seen), np.cumsum([0, *map(len, seen)]), start, moves, emits)
    for a, b in zip(got, (starts, moved, used), strict=True):
        assert np.allclose(a, b, rtol=1e-3, atol=1e-2)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, None)], "doc_id long, text string")
    untrained = fit_markov(docs.where("false"))
    assert sorted(r.n_tokens for r in score_texts(docs, untrained).collect()) == [1, 3]
    assert score_texts(docs.where("false"), untrained).collect() == []


def test_cutting_texts_into_pieces_changes_no_expected_count(monkeypatch):
    rng = np.random.default_rng(6)
    start, moves, emits = rng.random(3), rng.random((3, 3)) + 9 * np.eye(3), rng.random((50, 3)) ** 4 + 1e-4
    start, moves = start / start.sum(), moves / moves.sum(axis=1, keepdims=True)
    sizes = [1, 2, 7, 8, 9, 64, 65, 500, 1, 333, 16]
    places, first = rng.integers(0, 50, sum(sizes)), np.cumsum([0, *sizes])
    results = []
    for piece, together in ((1000, 100), (8, 3), (64, 4), (1, 1000)):
        monkeypatch.setattr(markov, "PIECE", piece)
        monkeypatch.setattr(markov, "TOGETHER", together)
        results.append(markov._expect(places, first, start, moves, emits))
    for other in results[1:]:
        for a, b in zip(results[0], other, strict=True):
            assert np.allclose(a, b, rtol=1e-4, atol=1e-4)
