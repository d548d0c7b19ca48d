import random

import pyarrow as pa

from sparkids.llm import words
from sparkids.llm.words import split_words, window_hashes


def test_words_across_blocks_and_texts(monkeypatch):
    monkeypatch.setattr(words, "_BLOCK_BYTES", 100)
    rng = random.Random(1)
    for size in (1, 30, 5000):  # words shorter and longer than a block and a look ahead
        texts = ["".join(rng.choice(["é", "b", " ", "\n"]) + "x" * rng.randrange(size) for _ in range(40)) for _ in range(9)]
        texts += [None, "", "x", "x"]
        got = split_words(pa.array(texts))
        found = [bytes(got.data[a:b]) for a, b in zip(got.start, got.end, strict=True)]
        assert found == [w for t in texts for w in (t or "").encode().split()]
        assert got.counts.tolist() == [len((t or "").encode().split()) for t in texts]
        by_hash = dict(zip(got.hash.tolist(), found, strict=True))
        assert len(by_hash) == len(set(found)) and all(by_hash[h] == w for h, w in zip(got.hash.tolist(), found, strict=True))
        hashes, at = window_hashes(got, 3)
        runs = [tuple(found[i : i + 3]) for i in at]
        assert len(runs) == sum(max(0, n - 2) for n in got.counts) and len(set(zip(hashes.tolist(), runs, strict=True))) == len(set(runs)) == len(set(hashes.tolist()))
