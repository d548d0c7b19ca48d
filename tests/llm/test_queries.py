"""The jobs' digests and counts, worked out again in plain Python."""

import hashlib
import zlib

import pytest
import tiktoken

from sparkids.llm import queries
from sparkids.llm.bpe import PATTERN, read_vocabulary


@pytest.fixture(scope="module")
def texts(spark, data_root):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}


def _sha(data):
    return hashlib.sha256(data).hexdigest()


def test_shards(spark, sf_small, texts):
    got = queries.shard_documents(spark, sf_small).collect()
    want = {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == want
    assert {(r.law, r.grown_shard) for r in got} == {("bytes", None)} and {r.shard for r in got} == set(range(8))


def test_token_digests(spark, sf_small, texts):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_vocabulary().tokens, special_tokens={})
    for r in queries.encode_documents(spark, sf_small).collect():
        text = texts[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), _sha(",".join(map(str, ids)).encode()), _sha(text.encode()))


def test_kept_words_and_fingerprints_cover_all_documents(spark, sf_small, texts):
    for r in queries.remove_document_repeats(spark, sf_small).collect():
        words = (texts[r.doc_id] or "").encode().split()
        assert r.n_words == len(words)
        if r.n_removed == 0:
            assert r.kept_sha256 == _sha(b" ".join(words))
    groups = queries.group_near_duplicates(spark, sf_small).collect()
    assert sorted(r.doc_id for r in groups) == sorted(texts)


def test_held_out_documents_are_recognised_and_scored(spark, data_root, texts):
    found = queries.identify_languages(spark, f"{data_root}/sf0.01").collect()
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    right = [r.lang_pred == lang[r.doc_id] for r in found if r.held_out and lang[r.doc_id]]
    assert sum(right) > 0.95 * len(right)
    scores = [r for r in queries.score_documents(spark, f"{data_root}/sf0.01").collect() if r.held_out]
    assert sum(r.score for r in scores) > 0.95 * sum(r.base_score for r in scores)
    print("languages right", sum(right) / len(right), "log ratio", sum(r.score for r in scores) / sum(r.base_score for r in scores))
