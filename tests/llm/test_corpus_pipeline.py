"""Stages of the corpus pipeline on inputs with missing labels and repeated rows."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_without_language_labels_stay(spark):
    texts = ["some words", "12 é", "слово", "12 !?", "", None]
    docs = spark.createDataFrame([(i, text, None, "a", len(text or "")) for i, text in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.known_languages(spark, docs, "").collect()
    assert sorted(row["doc_id"] for row in kept) == [0, 1, 2]


def test_certain_languages_replace_wrong_labels(spark):
    rng = random.Random(9)
    letters = {"aa": "abcdefgh", "bb": "mnopqrst"}
    write = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))
    texts = [(write(lang, 60), lang) for lang in letters for _ in range(40)]
    # A wrong label, none, and one that a text of two words can't refute.
    texts += [(write("bb", 60), "aa"), (write("bb", 60), None), (write("bb", 2), "aa")]
    docs = spark.createDataFrame([(i, text, lang, "a", len(text)) for i, (text, lang) in enumerate(texts)], SCHEMA)
    found = {row["doc_id"]: row["lang"] for row in corpus_pipeline.known_languages(spark, docs, "").collect()}
    assert [found[i] for i in range(len(texts))] == ["aa"] * 40 + ["bb"] * 40 + ["bb", "bb", "aa"]


def test_repeated_rows_count_once(spark):
    rng = random.Random(7)
    write = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    first, second, third, shared = write(90), write(90), write(90), write(60)
    # Rows loaded twice, copies without an id, and two texts under one id that share a passage.
    texts = [(5, first), (5, first), (5, first), (None, first), (None, second), (None, second), (8, f"{third} {shared}"), (8, f"{shared} {write(200)}")]
    docs = spark.createDataFrame([(i, text, "aa", "a", len(text)) for i, text in texts], SCHEMA)
    single = corpus_pipeline.one_of_each_group(spark, docs, "").checkpoint()
    assert sorted((row["doc_id"] or 0, row["text"]) for row in single.collect()) == sorted([(5, first), (0, second), *texts[6:]])
    once = corpus_pipeline.passages_once(spark, single, "")
    assert once.columns == docs.columns
    assert " ".join(row["text"] for row in once.collect()).count(shared) == 1
