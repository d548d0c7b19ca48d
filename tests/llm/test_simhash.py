import random

import xxhash

from sparkids.llm.components import connected_components
from sparkids.llm.simhash import near_duplicates, near_links


def _print_by_hand(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups_by_hand(prints, distance):
    """Compare all pairs; the root is the smallest index of a group."""
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= distance:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "Aé B", "aÉ b", "one", "ONE"]
    for _ in range(25):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(3, 400))]
        for _ in range(rng.randrange(1, 4)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "new"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = [_print_by_hand(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == _groups_by_hand(prints, 3)


def test_links_join_every_close_pair_also_in_large_groups(spark):
    rng = random.Random(9)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(6)}
    centre = rng.getrandbits(64)
    prints |= {centre ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)}  # over 2,000 in one group
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    links = near_links(frame)
    assert links.count() < 64 * len(prints)
    found = {r.node: r.root for r in connected_components(links).collect()}
    parent = {s: s for s in signed}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 3:
                a, b = sorted((top(signed[i]), top(signed[j])))
                parent[b] = a
    assert all(found.get(s, s) == top(s) for s in signed)


def test_components_of_a_long_path(spark):
    path = list(range(200))
    random.Random(1).shuffle(path)
    edges = spark.createDataFrame([*zip(path[:-1], path[1:], strict=True), (300, 301), (5, 5), (None, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 200)}, 301: 300}


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(2, "a b c d"), (2, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(docs).collect()] == [2, 2, 2]
    assert near_duplicates(docs.where("false")).collect() == []
