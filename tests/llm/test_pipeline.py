"""The corpus pipeline's stages on small documents made up here."""

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, n int"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", t and len(t), "mine", 7) for i, t, lang in rows], SCHEMA)


def ids(df):
    return Counter(r.doc_id for r in df.collect())


def test_languages_keep_the_columns_of_documents(spark):
    table = docs(spark, [(1, "the cat and the dog", "en"), (2, "el perro y la casa", "es"), (3, "the dog", None), (4, "½ 12", "en"), (5, None, None)])
    got = corpus_pipeline.identify_languages(spark, table, "")
    assert got.columns == table.columns and ids(got) == {1: 1, 2: 1, 3: 1}
    assert {(r.found, r.n) for r in got.collect()} == {("mine", 7)} and all(r.lang for r in got.collect())


def test_exact_duplicates_leave_one_row(spark):
    rows = [(1, "a b", "en"), (1, "a b", "en"), (1, "other", "en"), (2, "a  b", "en"), (3, "c", "en"), (3, "a b", "en"), (None, "c", "en"), (None, "d", "en")]
    got = corpus_pipeline.drop_exact_duplicates(spark, docs(spark, rows), "")
    assert sorted(((r.doc_id or 0), r.text) for r in got.collect()) == [(0, "c"), (0, "d"), (1, "a b"), (1, "other"), (3, "c")]


def test_near_duplicates_leave_one_document(spark):
    words = " ".join(f"word{i}" for i in range(3000))
    rows = [(4, words, "en"), (5, words.replace("word77 ", "changed "), "en"), (6, "something else entirely, on its own", "en")]
    assert ids(corpus_pipeline.drop_near_duplicates(spark, docs(spark, rows), "")) == {4: 1, 6: 1}


def test_the_whole_pipeline_packs_every_kept_document(spark, scratch):
    texts = ["the cat and the dog", "the cat and the dog", "el perro y la casa", "write to someone@example.org now", "12"]
    docs(spark, [(i, t, "en") for i, t in enumerate(texts)]).write.parquet(f"{scratch}/documents.parquet")
    assert set(ids(corpus_pipeline.run(spark, scratch))) == {0, 2, 3}
