"""Nearest vectors by multi-index hashing.

Vectors become short binary codes: they are projected on the main directions of a sample
and turned so that the signs lose little (iterative quantisation). A code is split into
substrings, each with an index of its own. If two codes differ in at most r of their bits,
at least one of their m substrings differs in at most r/m. So looking up all such values
in the m indexes finds every code within r, and the original vectors rank what is found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32
PARTS = 4
SAMPLE = 4096


@dataclass(frozen=True)
class Codes:
    """How to make codes, and the radius within which the nearest vectors lie."""

    centre: np.ndarray
    turn: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """One row of `PARTS` bytes for each vector."""
        return np.packbits((vectors - self.centre) @ self.turn > 0, axis=1)


def learn(sample: np.ndarray, neighbours: int, recall: float) -> Codes:
    """Fit codes on a sample, with the smallest radius that holds `recall` of its own nearest neighbours.

    In the whole data neighbours are nearer than in a sample, so the radius errs on the safe side.
    """
    rng = np.random.default_rng(0)
    centre = sample.mean(0)
    _, axes = np.linalg.eigh(np.cov((sample - centre).T).reshape(sample.shape[1], -1))
    axes = axes[:, ::-1][:, :BITS]
    axes = np.pad(axes, ((0, 0), (0, BITS - axes.shape[1])))
    flat = (sample - centre) @ axes
    turn = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0]
    for _ in range(40):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = right.T @ left.T
    codes = Codes(centre, axes @ turn, 0)
    own = codes.of(sample)
    apart: list[int] = []
    for i in range(0, len(sample), max(1, len(sample) // 256)):
        far = ((sample - sample[i]) ** 2).sum(1)
        far[i] = np.inf
        near = np.argsort(far)[: min(neighbours, len(sample) - 1)]
        apart += np.bitwise_count(own[near] ^ own[i]).sum(1).tolist()
    radius = int(np.quantile(apart, recall, method="higher")) if apart else BITS
    return Codes(centre, codes.turn, radius)


class Index:
    """An index of each substring over a block of vectors."""

    def __init__(self, vectors: np.ndarray, codes: Codes):
        self.vectors, self.model = vectors, codes
        self.codes = codes.of(vectors)
        self.rows = [np.argsort(self.codes[:, part], kind="stable") for part in range(PARTS)]
        self.starts = [np.searchsorted(self.codes[rows, part], np.arange(257)) for part, rows in enumerate(self.rows)]
        self.bits = np.bitwise_count(np.arange(256, dtype=np.uint8))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every vector whose code differs from `code` in at most `radius` bits."""
        found = np.zeros(len(self.vectors), bool)
        probes = np.flatnonzero(self.bits <= radius // PARTS)
        for part in range(PARTS):
            rows, starts = self.rows[part], self.starts[part]
            for value in (probes ^ int(code[part])).tolist():
                found[rows[starts[value] : starts[value + 1]]] = True
        found = np.flatnonzero(found)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(1) <= radius]

    def nearest(self, query: np.ndarray, k: int, ids: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the k nearest vectors found, without the id `own`; the radius grows until there are k."""
        code, radius = self.model.of(query[None])[0], self.model.radius
        while True:
            found = self.within(code, radius)
            found = found[ids[found] != own]
            if len(found) >= k or radius >= BITS:
                break
            radius += PARTS
        apart = np.sqrt(((self.vectors[found] - query) ** 2).sum(1))
        best = np.lexsort((ids[found], apart))[:k]
        return found[best], apart[best]


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    block: int = 16384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """query_id, rank (from 1), the neighbour's id and score, its Euclidean distance, for each query's `k` nearest found.

    `queries` has the columns of `vectors`. A query's own id is no neighbour of it; equal
    distances go by the smaller id. With fewer than `k` other vectors all are returned.
    `recall` is the share of neighbours that the radius holds in a sample of 4096 vectors,
    on which the codes are fitted; all vectors are indexed. Null and zero vectors, and
    those with a null or non-finite component or another length than most of the sample,
    take no part, nor do rows without an id. Repeated rows are neighbours each. Queries
    and vectors meet in blocks of about `block` rows, whatever their number.
    """
    pick = lambda rows: rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).filter(
        usable(F.col("vector")) & F.col("id").isNotNull()
    )
    known, asked = pick(vectors), pick(queries)
    schema = f"query_id long, rank int, {id_column} long, score double"
    sample = [row["vector"] for row in known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()]
    if not sample:
        return vectors.sparkSession.createDataFrame([], schema)
    sizes = [len(vector) for vector in sample]
    width = max(set(sizes), key=sizes.count)
    codes = learn(np.array([vector for vector in sample if len(vector) == width]), k, recall)

    known, asked = (rows.filter(F.size("vector") == width) for rows in (known, asked))
    across, down = max(1, -(-known.count() // block)), max(1, -(-asked.count() // block))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = asked.withColumn("across", every(across)).withColumn("down", deal(down))
    right = known.withColumn("across", deal(across)).withColumn("down", every(down))

    def meet(questions: pa.Table, answers: pa.Table) -> pa.Table:
        rows = lambda table: table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width)
        found = {"query_id": [], id_column: [], "score": []}
        if questions.num_rows and answers.num_rows:
            ids, index = answers.column("id").to_numpy(), Index(rows(answers), codes)
            for own, query in zip(questions.column("id").to_pylist(), rows(questions)):
                near, apart = index.nearest(query, k, ids, own)
                found["query_id"] += [own] * len(near)
                found[id_column] += ids[near].tolist()
                found["score"] += apart.tolist()
        return pa.table([pa.array(found["query_id"], pa.int64()), pa.array(found[id_column], pa.int64()), pa.array(found["score"], pa.float64())], [*found])

    blocks = left.groupBy("across", "down").cogroup(right.groupBy("across", "down"))
    met = blocks.applyInArrow(meet, f"query_id long, {id_column} long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", id_column))
    return met.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", id_column, "score")
