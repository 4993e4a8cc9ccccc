"""Runs of periodic text: stretches in which the same few words repeat over and over.

The words of a batch of documents are put in suffix order by prefix doubling, with
documents kept apart. Two places i and i + d that agree on exactly d words hold a square,
one stretch of d words twice, that ends where the period ends. In suffix order such places
lie in one interval of common prefix d, on either side of a position at which the common
prefix is d. So for each position, the suffixes of its smaller side are asked whether the
place d before or after them lies on the other side. That takes n log n questions in all,
which are asked for all positions at once. A square found is then rotated to the left as
far as the words allow, which gives the whole run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.llm.batches import bounded, texts
from recordloom.llm.words import word_hashes

#: Questions that are asked at once.
_CHUNK = 1 << 20


class Suffixes:
    """Suffix order of words, with the common prefix of neighbours.

    `levels[j]` numbers the places by their first 2**j words, or by fewer where the document ends.
    """

    def __init__(self, words: np.ndarray, docs: np.ndarray):
        n = len(words)
        order = np.lexsort((words, docs))
        new = np.concatenate([[True], (words[order][1:] != words[order][:-1]) | (docs[order][1:] != docs[order][:-1])])
        self.levels, size = [], 1
        last = np.searchsorted(docs, docs, side="right")
        while True:
            # A place is numbered by where its equals begin in the order.
            heads = np.flatnonzero(new)
            rank = np.empty(n, np.int32)
            sizes = np.diff(np.append(heads, n))
            rank[order] = np.repeat(heads, sizes)
            self.levels.append(rank)
            open_ = np.flatnonzero(np.repeat(sizes > 1, sizes))
            if not len(open_):
                break
            # Only places that still have equals are put in a finer order, by what follows.
            places = order[open_]
            after = places + size
            follows = np.where(after < last[places], rank[np.minimum(after, n - 1)], -1).astype(np.int64)
            finer = np.argsort(rank[places].astype(np.int64) * (n + 1) + follows + 1, kind="stable")
            order[open_] = places[finer]
            follows = follows[finer]
            new[open_[1:]] |= follows[1:] != follows[:-1]
            size *= 2
        self.order, self.rank, self.last = order, self.levels[-1], last
        self.common = np.zeros(n, np.int32)
        self.common[1:] = self.agree(order[:-1], order[1:])

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words two places have in common from there on."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int32)
        ends = self.last[a], self.last[b]
        for level in reversed(range(len(self.levels))):
            size, rank = 1 << level, self.levels[level]
            fit = np.flatnonzero((a + size <= ends[0]) & (b + size <= ends[1]))
            fit = fit[rank[a[fit]] == rank[b[fit]]]
            for moved in (a, b, total):
                moved[fit] += size
        return total

    def agree_before(self, a: np.ndarray, b: np.ndarray, first: np.ndarray) -> np.ndarray:
        """How many words two places of a document that begins at `first`, a before b, have in common up to there."""
        a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int32)
        for level in reversed(range(len(self.levels))):
            size, rank = 1 << level, self.levels[level]
            fit = np.flatnonzero(a - size >= first)
            fit = fit[rank[a[fit] - size] == rank[b[fit] - size]]
            a[fit] -= size
            b[fit] -= size
            total[fit] += size
        return total


def sides(deep: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position of `deep` where the suffixes on its left begin that share at least its `depth`, and where those on its right end.

    Of equal positions the first one counts as the smallest. Positions between those of `deep` share nothing.
    """
    left, right, stack, before = np.empty(len(deep), np.int64), np.empty(len(deep), np.int64), [], -1
    for i, (at, own) in enumerate(zip(deep.tolist(), depth.tolist())):
        if at != before + 1:
            for j, _, _ in stack:
                right[j] = before + 1
            stack = [(-1, at - 1, 0)]
        while stack[-1][2] > own:
            right[stack.pop()[0]] = at
        left[i] = stack[-1][1]
        stack.append((i, at, own))
        before = at
    for j, _, _ in stack:
        right[j] = before + 1
    return left, right


def squares(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Places i and lengths d for which i and i + d have exactly d words in common."""
    order, rank, common = suffixes.order, suffixes.rank, suffixes.common
    deep = np.flatnonzero(common > 0)
    if not len(deep):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    depth = common[deep].astype(np.int64)
    low, high = sides(deep, depth)
    smaller = deep - low <= high - deep
    begin, end = np.where(smaller, low, deep), np.where(smaller, deep, high)
    other = np.where(smaller, deep, low), np.where(smaller, high, deep)
    found, total = [], np.cumsum(end - begin)
    cuts = np.searchsorted(total, np.arange(0, total[-1] + _CHUNK, _CHUNK))
    for start, stop in zip(cuts, np.append(cuts[1:], len(deep))):
        sizes = (end - begin)[start:stop]
        asked = np.repeat(np.arange(start, stop), sizes)
        at = order[np.arange(len(asked)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[asked]].astype(np.int64)
        for step in (depth[asked], -depth[asked]):
            partner = at + step
            there = np.flatnonzero((partner >= 0) & (partner < len(order)))
            place = rank[partner[there]]
            there = there[(place >= other[0][asked[there]]) & (place < other[1][asked[there]])]
            found.append(np.stack([np.minimum(at, partner)[there], np.abs(step)[there]]))
    return tuple(np.concatenate(found, axis=1))


def runs(words: np.ndarray, counts: np.ndarray, least_length: int, least_exponent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word, length and period of every run, in this order."""
    docs = np.repeat(np.arange(len(counts)), counts)
    none = np.zeros(0, np.int64)
    if not len(words):
        return none, none, none, none
    suffixes = Suffixes(words, docs)
    at, period = squares(suffixes)
    doc = docs[at]
    firsts = (np.cumsum(counts) - counts)[doc]
    before = suffixes.agree_before(at, at + period, firsts)
    start, length = at - before - firsts, before + 2 * period
    # A run of period q shows up with 2q, 3q and so on as well; the smallest one counts.
    order = np.lexsort((period, length, start, doc))
    doc, start, length, period = doc[order], start[order], length[order], period[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    kept = np.flatnonzero(new & (length >= np.maximum(least_length, least_exponent * period)))
    kept = kept[np.lexsort((period[kept], start[kept], doc[kept]))]
    return doc[kept], start[kept], length[kept], period[kept]


def find_runs(
    docs: DataFrame,
    least_length: int = 6,
    least_exponent: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, n_words, runs and collapsed.

    A run is a stretch of words in which words a period apart are equal, with the smallest
    such period, of at least `least_length` words and `least_exponent` periods, that can't
    be extended to either side. runs lists start (from 0), length and period in words, by
    start, then period. collapsed is the text without what repeats: of each run only its
    first period stays, unless another run drops that too. Its words are joined by one
    space. Words are separated by white space of ASCII.

    A null text, an empty one and one of white space have no words. Repeated rows and rows
    without an id are treated each, and other columns are ignored. A very long text takes
    some 150 bytes of memory for each word while it is looked at, in one task.
    """
    if least_length < 2 or least_exponent < 2:
        raise ValueError("a run has at least two words and two periods")

    def find(batches):
        for batch in bounded(batches, "text"):
            rows = texts(batch, "text")
            hashes, counts = word_hashes(rows)
            doc, start, length, period = runs(hashes, counts, least_length, least_exponent)
            cuts = np.searchsorted(doc, np.arange(len(rows) + 1))
            collapsed = []
            for i, text in enumerate(rows):
                words = text.encode("utf-8", "surrogatepass").split()
                own = slice(cuts[i], cuts[i + 1])
                if cuts[i] < cuts[i + 1]:
                    stays = np.ones(len(words), bool)
                    for a, n, q in zip(start[own].tolist(), length[own].tolist(), period[own].tolist()):
                        stays[a + q : a + n] = False
                    words = [words[j] for j in np.flatnonzero(stays).tolist()]
                collapsed.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            spans = pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in (start, length, period)], ["start", "length", "period"])
            columns = [
                batch.column("id"), pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), spans), pa.array(collapsed, pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed"])

    kept = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {kept.schema['id'].dataType.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return kept.mapInArrow(find, schema).withColumnRenamed("id", id_column)
