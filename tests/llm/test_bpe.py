import random

import pytest
import tiktoken

from sparkids.llm.bpe import PATTERN, decode_ids, encode_texts, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def test_equals_tiktoken_and_decodes_to_the_same_bytes(spark, vocabulary):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.tokens, special_tokens={})
    rng = random.Random(6)
    letters = "aeinorstl" * 3 + "éßñ漢字😀 \n\t'#12"
    texts = [None, "", " ", "\n\n  x ", "it's I'LL we'd", "<|endoftext|>", "a" * 5000, "é" * 300, " " * 999 + "x", "\x00\x7f"]
    texts.append("".join(rng.choice("abcdefgh") for _ in range(4000)))
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = decode_ids(encode_texts(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r.ids for r in got] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded).decode() for r in got] == [t or "" for t in texts]


def test_empty_table_and_null_lists(spark, vocabulary):
    assert encode_texts(spark.createDataFrame([], "text string"), vocabulary).collect() == []
    lists = spark.createDataFrame([(None,), ([],), ([64, 65],)], "ids array<int>")
    assert sorted(bytes(r.decoded) for r in decode_ids(lists, vocabulary).collect())[:2] == [b"", b""]
