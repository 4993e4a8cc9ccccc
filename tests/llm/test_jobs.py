"""Whole jobs over a folder of tables, against plain readings of what they return."""

import hashlib
import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from recordloom.llm import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def docs(root):
    return pq.read_table(f"{root}/documents.parquet").to_pylist()


def test_languages_are_learned_without_the_held_out_documents(spark, root, docs):
    found = {row["doc_id"]: row for row in jobs.identify_languages(spark, root).collect()}
    assert len(found) == len(docs)
    right = []
    for doc in docs:
        row = found[doc["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1
        if not any(c.isalpha() for c in doc["text"] or ""):
            assert row["lang_pred"] == "und"
        elif row["held_out"] and doc["lang"]:
            right.append(row["lang_pred"] == doc["lang"])
    assert len(right) > 100 and sum(right) > 0.9 * len(right)


def test_fingerprints_of_edited_texts(spark, root, docs):
    found = {row["doc_id"]: row for row in jobs.fingerprint_documents(spark, root).collect()}
    assert len(found) == len(docs)
    ordered = sorted(docs, key=lambda doc: -doc["doc_id"])
    prints = {}
    for doc, following in zip(ordered, ordered[1:] + ordered[:1]):
        text, other, row = doc["text"] or "", following["text"] or "", found[doc["doc_id"]]
        cut = len(text) // 3
        edited = text[:len(text) - cut] + other[:cut]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        assert prints.setdefault(edited, row["edited_fingerprint"]) == row["edited_fingerprint"]
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
    # Texts of the same lines in another order have the same fingerprint; all others differ.
    assert len(set(prints.values())) == len({tuple(sorted(text.split("\n"))) for text in prints})


def test_shards_of_documents(spark, root, docs):
    found = {row["doc_id"]: row for row in jobs.shard_documents(spark, root).collect()}
    assert len(found) == len(docs)
    for doc in docs:
        data = (doc["text"] or "").encode()
        assert (found[doc["doc_id"]]["size"], found[doc["doc_id"]]["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
    counts = Counter(row["shard"] for row in found.values())
    assert set(counts) == set(range(40)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(row["shard"], row["slot"]) for row in found.values()} == {(s, n) for s in counts for n in range(counts[s])}


def test_mixture_of_documents(spark, root, docs):
    copies = Counter(row["doc_id"] for row in jobs.mix_sources(spark, root).select("doc_id").collect())
    assert set(copies) == {doc["doc_id"] for doc in docs}
    # Sources are repeated evenly, twice at most.
    assert max(copies.values()) <= 2


def test_empty_tables(spark, root, tmp_path):
    for name in ("documents", "pages", "embeddings"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.judge_pages, jobs.fingerprint_documents, jobs.nearest_vectors, jobs.identify_languages, jobs.mix_sources):
        assert job(spark, str(tmp_path)).collect() == [], job.__name__


def test_last_stages_of_the_pipeline(spark, root):
    documents = spark.read.parquet(f"{root}/documents.parquet")
    mixed = corpus_pipeline.mixed_sources(spark, documents, root).checkpoint()
    assert mixed.columns == documents.columns
    copies = Counter(row["doc_id"] for row in mixed.select("doc_id").collect())
    assert len(copies) == documents.count() and max(copies.values()) <= 2
    packed = corpus_pipeline.packed_sequences(spark, mixed, root)
    assert {row["doc_id"] for row in packed.select("doc_id").distinct().collect()} == set(copies)
