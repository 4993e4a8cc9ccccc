"""Runs of repeated words against a direct search for every period."""

import random

import pytest

from recordloom.llm import repeats


def brute_force(words: list, least_length: int, least_exponent: int) -> list:
    found = {}
    for period in range(1, len(words) // least_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_length, least_exponent * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts(seed: int) -> list:
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "a", "a a a a a a", "a " * 700, "a b " * 300 + "a", "x y " * 6 + "x", "é\né\té  é é é é"]
    for _ in range(250):
        words = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 7)
            words[at:at] = (words[at : at + period] or ["a"]) * rng.randint(2, 9)
        texts.append(" ".join(words))
    return texts + texts[-3:]


@pytest.mark.parametrize("least", [(6, 4), (2, 2)])
def test_runs_match_brute_force(spark, least):
    texts = made_up_texts(3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as runs", "2 as id")
    found = {row["doc_id"]: row for row in repeats.find_runs(docs, *least).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        want = brute_force(words, *least)
        assert [tuple(run) for run in found[i]["runs"]] == want
        gone = {j for start, length, period in want for j in range(start + period, start + length)}
        assert found[i]["collapsed"].encode() == b" ".join(w for j, w in enumerate(words) if j not in gone)
        assert found[i]["n_words"] == len(words)


def test_chunks_of_questions_find_the_same(monkeypatch):
    from recordloom.llm.words import word_hashes

    words = word_hashes([text or "" for text in made_up_texts(4)])
    whole = [part.tolist() for part in repeats.runs(*words, 6, 4)]
    monkeypatch.setattr(repeats, "_CHUNK", 50)
    assert [part.tolist() for part in repeats.runs(*words, 6, 4)] == whole


def test_an_empty_table_has_no_runs(spark):
    assert repeats.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
