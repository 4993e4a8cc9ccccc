"""Hard negatives against brute force over all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from recordloom.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors() -> list:
    """Random vectors, clusters of near-equal ones, exact copies of different labels, and rows that take no part."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12)) * 2
    points = [rng.normal(size=12) * rng.uniform(0.1, 3) for _ in range(250)]
    points += [centres[i % 6] + rng.normal(size=12) * 0.02 for i in range(250)] + [centres[0]] * 80
    rows = [(i, np.float32(p).tolist(), int(rng.integers(4))) for i, p in enumerate(points)]
    rng.shuffle(rows)
    rows = [(int(i), list(map(float, p)), int(label)) for i, p, label in rows]
    odd = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [math.nan], [math.inf] * 12, [1.0] * 3]
    rows += [(1000 + i, vector, 1) for i, vector in enumerate(odd)]
    return rows + [(2000, [0.0] * 12, 2), (2010, [1.0] * 12, None), (None, [1.0] * 12, 1), (2020, [-9.0] * 12, 77)]


def brute_force(rows: list, positives: int, negatives: int) -> list:
    rows = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and len(r[1]) == 12 and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = {i: [math.floor(256 * x) for x in vector] for i, vector, _ in rows}
    label, found = {i: own for i, _, own in rows}, []
    for anchor in whole:
        if anchor % 10:
            continue
        scores = {i: sum(a * b for a, b in zip(whole[anchor], other)) for i, other in whole.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if label[i] == label[anchor]][:positives]:
            fit = [i for i in order if label[i] != label[anchor] and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            found += [(anchor, positive, rank + 1, i, scores[positive], scores[i]) for rank, i in enumerate(fit[:negatives])]
    return sorted(found)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "'x' as anchor", "2 as vector")
    want = brute_force(rows, 5, 10)
    assert len(want) > 1000
    for block in (hard_negatives.BLOCK, 100):
        monkeypatch.setattr(hard_negatives, "BLOCK", block)
        found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, found.collect())) == want


def test_the_descent_leaves_far_nodes_closed():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    vectors = np.floor(256 * (centres[np.arange(4000) % 40] + rng.normal(size=(4000, 16)) * 0.01))
    tree, opened = hard_negatives.CoverTree(vectors), []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            opened.append(np.size(rows))
            return np.asarray(self)[rows]

    tree.vectors = vectors.view(Counted)
    best = tree.search(vectors[0], np.ones(4000, bool), np.array([-np.inf]), np.array([np.inf]), 5, np.arange(4000))[0]
    scores = vectors @ vectors[0]
    assert best.tolist() == np.lexsort((np.arange(4000), -scores))[:5].tolist()
    assert sum(opened) < 800


def test_empty_tables_and_unknown_anchors_give_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0], 3), (2, [1.0, 2.0], 3)], SCHEMA)
    assert hard_negatives.mine(one, F.col("vec_id") == 7).count() == 0
    assert hard_negatives.mine(one, F.col("vec_id") == 1).count() == 0
