"""Hard negatives by exact search in cover trees.

For an anchor and one of its positives, a hard negative is a vector of another label whose
inner product with the anchor lies within a window below the positive's. Vectors are made
whole numbers first, so that scores are exact in whatever order they are summed.

Candidates are dealt into blocks, each with a cover tree. One more component gives all
vectors of a block the same length, which turns the largest inner product into the
smallest angle. A node then covers a cone: its centre and the widest angle to anything
below it. The two edges of the cone bound every inner product in the node, so the descent
takes the most promising node first and skips those outside all windows.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block, and anchors that meet a block at a time.
BLOCK = 8192
#: So few vectors are scored with the node above, instead of having one of their own.
LEAF = 24
#: Scores are sums of doubles, which are exact below this; vectors that could pass it take no part.
LARGEST = 2.0**52


@dataclass
class Node:
    """`rows` are scored when the node is opened; each of `below` is a node around one of them, with the angle it covers."""

    rows: np.ndarray
    heads: np.ndarray
    angles: np.ndarray
    below: list[Node]


def spread(points: np.ndarray, gap: float) -> np.ndarray:
    """Places of points more than `gap` apart from each other, with every point within `gap` of one."""
    centres = np.zeros(0, np.int64)
    squares = (points**2).sum(1)
    for start in range(0, len(points), 512):
        part = np.arange(start, min(start + 512, len(points)))
        apart = lambda a, b: squares[a][:, None] + squares[b] - 2 * points[a] @ points[b].T
        if len(centres):
            part = part[apart(part, centres).min(1) > gap**2]
        near, free = apart(part, part) <= gap**2, np.ones(len(part), bool)
        for i in range(len(part)):
            if free[i]:
                free[i + 1 :] &= ~near[i, i + 1 :]
        centres = np.concatenate([centres, part[free]])
    return centres


class CoverTree:
    """Cover tree over the rows of `vectors`, whose levels halve the distance to their centres."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        squares = (vectors**2).sum(1)
        self.length = float(np.sqrt(squares.max(initial=0))) or 1.0
        # On a sphere of radius 1; the last component fills up what a vector lacks in length.
        missing = np.sqrt(np.maximum(self.length**2 - squares, 0))
        self.points = np.column_stack([vectors, missing]) / self.length
        self.root = self.build(np.arange(len(vectors)), 2.0)

    def build(self, rows: np.ndarray, radius: float) -> Node:
        """The node of `rows`, which lie within `radius` of their centre."""
        leaf = Node(rows, rows[:0], np.zeros(0), [])
        while len(rows) > LEAF and radius > 1e-6:
            radius /= 2
            centres = rows[spread(self.points[rows], radius)]
            if len(centres) > 1:
                break
        else:
            return leaf
        if len(centres) == len(rows):
            return leaf
        nearest = np.concatenate([(self.points[part] @ self.points[centres].T).argmax(1) for part in np.array_split(rows, len(rows) // 1024 + 1)])
        nearest[np.searchsorted(rows, centres)] = np.arange(len(centres))
        order = np.argsort(nearest, kind="stable")
        own, heads, angles, below = [centres], [], [], []
        for place, group in enumerate(np.split(rows[order], np.cumsum(np.bincount(nearest, minlength=len(centres)))[:-1])):
            others = group[group != centres[place]]
            if len(others) <= LEAF:
                own.append(others)
                continue
            far = float(np.sqrt(((self.points[others] - self.points[centres[place]]) ** 2).sum(1).max()))
            heads.append(place)
            angles.append(2 * np.arcsin(min(1.0, far / 2)))
            below.append(self.build(others, far))
        return Node(np.concatenate(own), np.array(heads, np.int64), np.array(angles), below)

    def search(self, query: np.ndarray, eligible: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, ids: np.ndarray) -> list[np.ndarray]:
        """For each window from `low` to `high` the rows with the `k` highest scores in it, best first, ties by smaller id.

        `eligible` marks the rows that may be returned.
        """
        scale = float(np.sqrt((query**2).sum())) * self.length
        found, floors = [np.zeros(0, np.int64) for _ in low], low.astype(float)
        scores = np.zeros(len(self.vectors))
        waiting, count = [(-np.inf, -np.inf, 0, self.root)], 1
        while waiting:
            upper, lower, _, node = heapq.heappop(waiting)
            if not ((-upper >= floors) & (lower <= high)).any():
                continue
            own = scores[node.rows] = self.vectors[node.rows] @ query
            fit = node.rows[eligible[node.rows] & (own >= floors.min()) & (own <= high.max())]
            for i in range(len(low)) if len(fit) else ():
                rows = np.concatenate([found[i], fit[(scores[fit] >= floors[i]) & (scores[fit] <= high[i])]])
                if len(rows) > k:
                    least = np.partition(scores[rows], len(rows) - k)[len(rows) - k]
                    rows = rows[scores[rows] >= least]
                found[i] = rows[np.lexsort((ids[rows], -scores[rows]))][:k]
                if len(found[i]) == k:
                    floors[i] = scores[found[i][-1]]
            if node.below:
                turned = np.arccos(np.clip(own[node.heads] / scale, -1, 1)) if scale else np.zeros(len(node.heads))
                # The margin is far above the rounding of angles and far below a score of 1 where it matters.
                margin = 1e-7 * scale
                most = np.cos(np.maximum(turned - node.angles, 0)) * scale + margin
                least = np.cos(np.minimum(turned + node.angles, np.pi)) * scale - margin
                for i in np.flatnonzero(most >= floors.min()).tolist():
                    heapq.heappush(waiting, (-most[i], least[i], count, node.below[i]))
                    count += 1
        return found


def whole_numbers(vector: Column, scale: float) -> Column:
    """The components of a vector times `scale`, rounded down, as doubles."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))).cast("double"))


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def mine(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: float = 256.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    `anchors` is a condition on the rows of `vectors`. Components are multiplied by `scale`
    and rounded down, and a score is the inner product with the anchor. An anchor's
    positives are the `positives` other vectors of its label with the highest scores; for
    each of them, the negatives are the `negatives` vectors of other labels with the
    highest scores from `low_percent` to `high_percent` per cent of the positive's. Ties go
    by the smaller id. Every vector is searched, and where fewer fit, all that do are
    returned.

    Rows take no part if the id, the label or the vector is null, if a component is null or
    not finite, if scores could pass 2**52, or if the vector isn't as long as most. Ids are
    whole numbers. Rows that repeat are candidates each, but an anchor's id counts once,
    with the smallest of its vectors, and is no partner of itself. Other columns are
    ignored, and an empty table gives no rows.
    """
    known = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"), anchors.alias("anchor"),
    ).filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    limit = F.lit(LARGEST / 2 / float(scale) ** 2)
    known = known.filter(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < limit)
    sizes = known.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = sizes["size"]
    known = known.filter(F.size("vector") == width).withColumn("vector", whole_numbers(F.col("vector"), scale))

    asked = known.filter("anchor").groupBy("id").agg(F.min(F.struct("vector", "label")).alias("own")).select("id", "own.*")
    across, down = -(-sizes["count"] // BLOCK), -(-max(1, asked.count()) // BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    right = known.select("id", "label", "vector", deal(across).alias("across"), every(down).alias("down")).groupBy("across", "down")

    def meet(questions: DataFrame, find, result: str) -> DataFrame:
        """`find` run on every block of candidates with every block of `questions`."""
        left = questions.withColumn("across", every(across)).withColumn("down", deal(down)).groupBy("across", "down")
        names = [part.split()[0] for part in result.split(", ")]

        def run(ours: pa.Table, theirs: pa.Table) -> pa.Table:
            rows = []
            if ours.num_rows and theirs.num_rows:
                tree, ids = CoverTree(flat(theirs)), theirs.column("id").to_numpy()
                labels = np.array(theirs.column("label").to_pylist(), object)
                marks = {label: labels == label for label in {*ours.column("label").to_pylist()}}
                for query, row in zip(flat(ours), ours.drop_columns(["vector"]).to_pylist()):
                    rows += find(tree, ids, marks[row["label"]], query, row)
            columns = list(zip(*rows)) if rows else [[] for _ in names]
            return pa.table([pa.array(column, pa.int64()) for column in columns], names)

        def flat(table: pa.Table) -> np.ndarray:
            return table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width)

        return left.cogroup(right).applyInArrow(run, result)

    def nearest_alike(tree: CoverTree, ids, alike, query, row):
        everything = np.array([-np.inf]), np.array([np.inf])
        best = tree.search(query, alike & (ids != row["id"]), *everything, positives, ids)[0]
        return [(row["id"], int(ids[i]), int(tree.vectors[i] @ query)) for i in best]

    def below_positives(tree: CoverTree, ids, alike, query, row):
        # Bounds are whole numbers, rounded so that exactly the scores within the share remain.
        low = np.array([-(-low_percent * p["score"] // 100) for p in row["pairs"]], float)
        high = np.array([high_percent * p["score"] // 100 for p in row["pairs"]], float)
        best = tree.search(query, ~alike & (ids != row["id"]), low, high, negatives, ids)
        return [
            (row["id"], p["id"], p["place"], int(ids[i]), p["score"], int(tree.vectors[i] @ query))
            for p, rows in zip(row["pairs"], best) for i in rows
        ]

    alike = meet(asked, nearest_alike, "anchor long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    pairs = alike.withColumn("place", place).filter(F.col("place") <= positives).groupBy("anchor").agg(
        F.collect_list(F.struct(F.col("place").cast("long").alias("place"), "id", "score")).alias("pairs"))
    # Both searches are exact and may run again after a loss, but not once for each block of the other.
    questions = asked.join(pairs, F.col("id") == F.col("anchor")).select("id", "label", "vector", "pairs").checkpoint()
    found = meet(questions, below_positives, "anchor_id long, positive_id long, place long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= negatives).select(*[part.split()[0] for part in schema.split(", ")])
