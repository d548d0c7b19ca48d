import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    words = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    exam, shared = words(30), words(60)
    docs = {i: words(120) for i in range(10, 30)}
    docs |= {1: words(200), 3: "too short", 4: f"{words(80)} {shared}", 5: f"{words(80)} {shared} {words(9)}", 6: f"{words(50)} {exam}", 7: None, 8: "again and again and " * 20}
    docs[2] = docs[1]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 4, 5, *range(10, 30)}
    assert all(r.decodes and r.n_tokens == len(r.ids) > 0 and r.lang == "en" for r in got.values())
    assert all(got[i].text == docs[i] for i in (1, *range(10, 30)))
    assert shared not in got[4].text and len(got[5].text.split()) == 89


def test_near_dedup_keeps_one_of_repeated_rows_and_rows_without_id(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (7, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, texts[0]), (1, texts[1]), (None, texts[2]), (7, texts[3])], key=str)


def test_columns_of_any_name_come_back_unchanged(spark, tmp_path):
    rng = random.Random(4)
    names = ["ids", "n_tokens", "n_words", "n_removed", "row", "kept", "rest", "key", "decodes", "items"]
    text = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(50))
    rows = [(i, text() if i != 5 else None, *range(i, i + len(names))) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "an item of four words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [*docs.columns, "n_tokens_", "ids_", "decodes_"]
    assert sorted(tuple(r)[: len(docs.columns)] for r in got.collect()) == [r for r in rows if r[1]]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), str(tmp_path)).collect() == []
        assert stage(spark, docs, str(tmp_path)).columns[: len(docs.columns)] == docs.columns
