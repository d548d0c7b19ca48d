import random
import re

from sparkids.llm.decontaminate import find_contamination, remove_contamination

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return _WORD.findall((text or "").encode().lower())


def _by_hand(text, items, size=10):
    words, hit, found = _words(text), set(), set()
    for item, content in items:
        own = _words(content)
        length = min(size, len(own))
        for i in range(len(own) - length + 1 if length else 0):
            for j in range(len(words) - length + 1):
                if words[j : j + length] == own[i : i + length]:
                    hit.update(range(j, j + length))
                    found |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(found)


def _data(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["é", "Word", "x", "7"]) + str(rng.randrange(300))
    items = [(i, ", ".join(word() for _ in range(rng.randrange(1, 40)))) for i in range(20)]
    items += [(3, items[5][1]), (100, "one"), (101, ""), (102, None), (None, "no id"), (11, "!!! ...")]
    texts = [None, "", "one", "ONE-no ID", "?"]
    for _ in range(60):
        words = [word() for _ in range(rng.randrange(60))]
        own = items[rng.randrange(20)][1].split(", ")
        at, to = rng.randrange(len(own)), rng.randrange(len(words) + 1)
        words[to:to] = own[at : at + 25]
        texts.append(rng.choice([" ", "-", "\n"]).join(words).upper())
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    return docs, texts, spark.createDataFrame(items, "item_id long, text string"), items


def test_equals_searching_every_window(spark):
    docs, texts, benchmark, items = _data(spark)
    want = [_by_hand(t, items) for t in texts]
    for block in (200_000, 60):  # one pass, and several
        got = find_contamination(docs, benchmark, block_windows=block).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"]) for r in got] == want
        assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in got)


def test_removing_documents_or_spans(spark):
    docs, texts, benchmark, items = _data(spark)
    clean = remove_contamination(docs, benchmark).collect()
    assert {r.doc_id for r in clean} == {i for i, t in enumerate(texts) if not _by_hand(t, items)[1]}
    assert all(r.text == texts[r.doc_id] and r["items"] == "mine" for r in clean)
    one = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    some = spark.createDataFrame([(1, "One, TWO  three! four"), (2, None), (3, "two, four")], "doc_id long, text string")
    assert [r.text for r in remove_contamination(some, one, spans_only=True).orderBy("doc_id").collect()] == ["One, four", None, "two, four"]


def test_empty_tables(spark):
    docs, _, benchmark, _ = _data(spark)
    assert remove_contamination(docs, benchmark.where("false")).count() == docs.count()
    assert remove_contamination(docs.where("false"), benchmark).collect() == []
