import itertools
import random

import numpy as np

from sparkids.llm import languages
from sparkids.llm.languages import LanguageModel, _log_chances, fit_languages, letter_pieces, predict_language


def test_word_probability_sums_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba", "é", "abababababababbbba"]
    hashes = [letter_pieces({p.encode(): 0})[0][0] for p in pieces]
    order = np.argsort(hashes)
    chance = np.random.default_rng(1).random((8, 2)) / 10
    model = LanguageModel(["x", "y"], np.array(hashes)[order], chance, 18)
    own = {pieces[p]: chance[i] for i, p in enumerate(order)}
    words = ["a", "abab", "ababa", "béa", "zab", "zz", pieces[-1]]
    for word, got in zip(words, _log_chances(words, model), strict=True):
        want = 0
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
            parts = [word[a:b] for a, b in itertools.pairwise(at)]
            want = want + np.prod([own.get(p, chance[7] if len(p) == 1 else 0 * chance[7]) for p in parts], axis=0)
        assert np.allclose(got, np.log(want))


def test_long_runs_of_letters_are_one_word_and_marks_stay():
    hashes, longest = letter_pieces({b"a": 0, b" aa": 1, "हि".encode(): 2, b"a1": 3})
    assert (len(hashes), longest) == (3, 2)
    assert languages._WORDS.findall("हिन्दी, aab1" + "é" * 100) == ["हिन्दी", "aab", "é" * 100]
    model = LanguageModel(["x"], hashes, np.full((4, 1), 1e-3), longest)
    sums = [1.0, 1e-3]  # of 0 and 1 letters; logarithms are added as the sums get too small
    shift = 0.0
    for _ in range(2, 5001):
        sums = [sums[1], 1e-3 * (sums[0] + sums[1])]
        shift, sums = shift + np.log(sums[1]), [sums[0] / sums[1], 1.0]
    assert np.allclose(_log_chances(["a" * 5000], model), shift)


def test_expected_counts_of_pieces_add_up_over_all_segmentations(spark):
    docs = spark.createDataFrame([("abab", "x"), ("ab abab", "x"), ("b", "y")], "text string, lang string")
    tokens = {b"a": 0, b"b": 1, b"ab": 2, b"bab": 3}
    hashes, _ = letter_pieces(tokens)
    names = {letter_pieces({t: 0})[0][0]: t.decode() for t in tokens}
    pieces, chance = [names[h] for h in hashes], {}
    for lang, words in {"x": ["abab", "ab", "abab"], "y": ["b"]}.items():
        own = dict.fromkeys([*pieces, "?"], 1 / 5)
        for _ in range(languages.ROUNDS):
            counts = dict.fromkeys(own, languages._SMOOTHING)
            for word in words:
                ways = []
                for cuts in itertools.product([0, 1], repeat=len(word) - 1):
                    at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
                    parts = [word[a:b] for a, b in itertools.pairwise(at)]
                    if all(p in own for p in parts):
                        ways.append((np.prod([own[p] for p in parts]), parts))
                for p, parts in ways:
                    for part in parts:
                        counts[part] += p / sum(w for w, _ in ways)
            own = {p: n / sum(counts.values()) for p, n in counts.items()}
        chance[lang] = [own[p] for p in [*pieces, "?"]]
    model = fit_languages(docs, tokens)
    assert np.allclose(model.chance, np.array([chance["x"], chance["y"]]).T)


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(3)
    syllables = {"aa": ["tha", "er", "ing", "on"], "bb": ["sch", "ei", "un", "er"], "cc": ["eau", "les", "on", "ai"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(30))
    rows = [(i, text(lang), lang, "x") for i in range(100) for lang in syllables]
    rows += [(7, None, "aa", "x"), (8, "text without a label", None, "x")]
    tokens = {s.encode(): i for i, s in enumerate([*"abcdefghijklmnopqrstuvwxyz", " th", "er", "ing", "sch", "ei", "eau", "les", "on", "ai"])}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = fit_languages(docs.where("doc_id < 50"), tokens)
    assert model.languages == ["aa", "bb", "cc"] and np.allclose(model.chance.sum(axis=0), 1)
    got = predict_language(docs.where("doc_id >= 50"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.98 and all(0 < r.score <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("er" * 5000,)], "text string")
    assert [r.lang_pred for r in predict_language(odd, model).collect()][:3] == ["und"] * 3
    assert predict_language(odd.where("false"), model).collect() == []
    nothing = fit_languages(docs.where("false"), tokens)
    assert {(r.lang_pred, r.score) for r in predict_language(odd, nothing).collect()} == {("und", 0.0)}
