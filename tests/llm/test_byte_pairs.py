"""Byte-pair encoding against a plain merge loop and another library, and back to the same bytes."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest

from recordloom.llm import byte_pairs


def merge_plainly(piece: bytes, ranks: dict) -> list:
    parts = [bytes([b]) for b in piece]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == 1 << 40:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


def test_merges_match_a_plain_loop():
    rng = random.Random(2)
    ranks = {bytes([b]): b for b in range(256)}
    known = [b"a", b"b", b"c"]
    while len(ranks) < 400:
        token = rng.choice(known) + rng.choice(known)
        if token not in ranks:
            ranks[token] = len(ranks)
            known.append(token)
    for _ in range(3000):
        piece = bytes(rng.choices(b"abcd", weights=[5, 3, 2, 1], k=rng.randint(1, 40)))
        assert byte_pairs.merge(piece, ranks) == merge_plainly(piece, ranks)


TEXTS = [
    None, "", " ", "It's 2024, isn't it?  Yes…\n\n\tWell ", "naïve Übung 中文字 🙂🙂 ́x", "<|endoftext|> is plain text",
    "a" * 5000, " \n " * 400, "\x00\x1f\x85\xa0﻿", "It's 2024, isn't it?  Yes…\n\n\tWell ",
]


def test_documents_encode_like_tiktoken_and_decode_to_themselves(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "x y")], "doc_id long, text string").selectExpr("*", "'x' as ids", "1 as id")
    encoded = byte_pairs.encode(docs)
    rows = byte_pairs.decode(encoded.selectExpr("*", "7 as decoded", "8 as rest")).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = "x y" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        assert row["ids"] == other.encode_ordinary(text) and row["n_tokens"] == len(row["ids"])
        assert bytes(row["decoded"]).decode() == text and row["rest"] == 8
        assert row["ids_sha256"] == sha256(np.array(row["ids"], "<u4").tobytes()).hexdigest()


def test_null_and_empty_ids(spark):
    rows = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [row["decoded"] for row in byte_pairs.decode(rows).orderBy("doc_id").collect()] == [None, b""]
    assert byte_pairs.encode(spark.createDataFrame([], "doc_id long, text string")).count() == 0
