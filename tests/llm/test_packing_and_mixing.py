"""Packing keeps every token once; mixing meets its weights and keeps every document."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest

from recordloom.llm import mixing, packing

TEXTS = [
    "It was the best of times, it was the worst of times!",
    "",
    None,
    "Ça va? L'été don't I'll 12345 …… naïve​ ﬁne",
    "odd\ttabs\n\nand  double  spaces <|endoftext|> Σίσυφος ΣΑΣ",
    "word " * 5000,
    "It was the best of times, it was the worst of times!",
]


def test_pieces_hold_each_token_once(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' as length", "1 as ids")
    pieces = defaultdict(list)
    rows = packing.pack(docs).collect()
    for row in sorted(rows, key=lambda row: row["start"]):
        assert row["start"] == len(pieces[row["doc_id"]]) and row["offset"] == 0
        assert row["length"] == len(row["ids"]) <= 4096 and row["length"] & (row["length"] - 1) == 0
        pieces[row["doc_id"]] += row["ids"]
    assert len({row["sequence_id"] for row in rows}) == len(rows)
    for doc, text in enumerate(TEXTS):
        assert pieces[doc] == whole.encode(text or "", add_special_tokens=False).ids + [2]


def test_empty_table_packs_to_nothing(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_weights_meet_their_limits():
    tokens = {"big": 9000, "mid": 900, "small": 100}
    exponent, weights = mixing.temperature_weights(tokens, max_repeats=3.0)
    passes = [weights[s] / tokens[s] for s in tokens]
    assert 0 < exponent < 1 and max(passes) / min(passes) == pytest.approx(3.0)
    _, weights = mixing.temperature_weights(tokens, entropy=0.6)
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(0.6 * math.log(3))
    assert mixing.temperature_weights({}) == (1.0, {})


def test_mixture_uses_every_document_and_meets_the_weights(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 40), None if i % 50 == 0 else "big" if i % 10 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "7 as block")
    mixed = mixing.mix(docs, max_repeats=2.0).collect()
    used = Counter(row["doc_id"] for row in mixed)
    assert set(used) == set(range(3000)) and max(used.values()) <= 2
    tokens = Counter()
    for _, text, source in rows:
        tokens[source] += len(text.split())
    drawn = Counter()
    for row in mixed:
        drawn[row["source"]] += row["n_tokens"]
        assert 0 <= row["position"] <= 1
    _, weights = mixing.temperature_weights(tokens, max_repeats=2.0)
    for source, weight in weights.items():
        assert drawn[source] / sum(drawn.values()) == pytest.approx(weight, rel=0.03)
