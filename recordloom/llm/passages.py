"""Passages that repeat across documents, found by difference-cover anchors.

Two places that hold the same long window of words seldom stand at the same distance from
their documents' starts. The positions of a difference cover, repeated with its period,
meet all the same: for any two places there is a shift below the period that takes both
to a cover position. So it is enough to hash short runs of words at cover positions, a
fifth of all places. Whatever run occurs in two documents is an anchor, and only the
windows around anchors are hashed in full and compared.

Hashes meet by their value, many packed in one row. Every task first settles the repeats
among its own documents and passes on one document for each hash, so a passage that
stands in a third of all documents costs one entry for each task.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.llm.batches import bounded, texts
from recordloom.llm.words import run_hashes, word_hashes

#: Every difference modulo the period is one of two of these numbers.
COVER = (1, 5, 11, 24, 25, 27)
PERIOD = 31
_WORD = re.compile(rb"[^ \t-\r]+")
_CHUNK = 2 << 20
_ENTRIES = "part int, hash binary, doc binary, place binary"
_NAMES = ["part", "hash", "doc", "place"]


def _rows(part: np.ndarray, *columns: np.ndarray | None) -> pa.RecordBatch:
    """One row for each value of `part`, which is sorted, with the entries' values packed as binary."""
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.zeros(1, np.int64)
    packed = []
    for values in columns:
        if values is None:
            packed.append(pa.nulls(len(cuts) - 1, pa.binary()))
        else:
            packed.append(pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]], pa.int32()), *packed], _NAMES)


def _settle(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, later_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Order by hash and document; which entries, so ordered, repeat across documents, and which are of a hash's first document.

    `later_only`: the first document's own entries don't count as repeats.
    """
    order = np.lexsort((places, docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    group = np.cumsum(new) - 1
    first = docs == docs[new][group]
    later = ~first
    if later_only:
        return order, np.stack([later, first])
    return order, np.stack([np.bincount(group, later)[group] > 0, first])


def _emit(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, parts: int, later_only: bool):
    """Rows of repeats found here, and rows of first documents for the task that has their hash."""
    if not len(hashes):
        return
    order, (repeats, first) = _settle(hashes, docs, places, later_only)
    hashes, docs, places = hashes[order], docs[order], places[order]
    if repeats.any():
        yield _by_doc(docs[repeats], places[repeats], parts)
    part = (hashes[first] % np.uint64(parts)).astype(np.int32)
    by = np.argsort(part, kind="stable")
    yield _rows(part[by], hashes[first][by], docs[first][by], places[first][by])


def _meet(batches, parts: int, later_only: bool):
    """Rows of repeats by part of their document, from the rows of one part: those found before and those found now."""
    hashes, docs, places = [], [], []
    for batch in batches:
        found = batch.filter(pc.is_null(batch.column("hash")))
        if found.num_rows:
            yield found.drop_columns(["hash"])
        for row in batch.filter(pc.is_valid(batch.column("hash"))).to_pylist():
            hashes.append(np.frombuffer(row["hash"], np.uint64))
            docs.append(np.frombuffer(row["doc"], np.int64))
            places.append(np.frombuffer(row["place"], np.int32))
    if hashes:
        hash_, doc, place = map(np.concatenate, (hashes, docs, places))
        order, (repeats, _) = _settle(hash_, doc, place, later_only)
        yield _by_doc(doc[order][repeats], place[order][repeats], parts).drop_columns(["hash"])


def _by_doc(docs: np.ndarray, places: np.ndarray, parts: int) -> pa.RecordBatch:
    part = (docs % parts).astype(np.int32)
    order = np.argsort(part, kind="stable")
    return _rows(part[order], None, docs[order], places[order])


def _gather(batches):
    """One row for each document of a part, with all its places."""
    docs, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for batch in batches:
        docs += [np.frombuffer(value, np.int64) for value in batch.column("doc").to_pylist()]
        places += [np.frombuffer(value, np.int32) for value in batch.column("place").to_pylist()]
    doc, place = np.concatenate(docs), np.concatenate(places)
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    cuts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1], [True]])) if len(doc) else np.zeros(1, np.int64)
    for start in range(0, len(cuts) - 1, 10_000):
        some = cuts[start : start + 10_001]
        packed = pa.array([place[a:b].tobytes() for a, b in zip(some, some[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(doc[some[:-1]]), packed], ["doc", "places"])


def _repeats(entries: DataFrame, parts: int, later_only: bool) -> DataFrame:
    """doc, places: where each document holds what another one holds too."""
    met = entries.repartitionById(parts, F.col("part")).mapInArrow(
        partial(_meet, parts=parts, later_only=later_only), "part int, doc binary, place binary"
    )
    return met.repartitionById(parts, F.col("part")).mapInArrow(_gather, "doc long, places binary")


def _joined(places: bytes | None) -> np.ndarray:
    return np.unique(np.frombuffer(places or b"", np.int32))


def remove_repeats(
    docs: DataFrame,
    window: int = 50,
    layout: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """`docs` with n_words, n_removed, kept_text and removed (spans of words), without the text column.

    A word is removed if it lies in `window` consecutive words that also stand in a
    document with a smaller id, so each passage stays once, where the id is smallest. All
    windows are judged on the given texts. kept_text has the other words joined by one
    space or, with `layout`, with the white space that stood between them; removed lists
    [first word, word after the last]. A repeat within one document stays. A null text
    counts as empty and a document with fewer words than a window is never changed. Ids
    are whole numbers; rows with a null id are kept as they are and don't count for
    others, and repeated rows are treated alike. Columns already named like the new ones
    are replaced.
    """
    if window <= PERIOD:
        raise ValueError(f"a window must have more than {PERIOD} words")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchor = window - PERIOD + 1
    in_cover = np.isin(np.arange(PERIOD), COVER)

    def anchors(batches):
        for batch in bounded(batches, "text", _CHUNK):
            words, counts = word_hashes(texts(batch, "text"))
            starts = np.cumsum(counts) - counts
            place = np.arange(len(words)) - np.repeat(starts, counts)
            room = np.repeat(np.where(counts >= window, counts, 0), counts) - place
            at = np.flatnonzero(in_cover[place % PERIOD] & (room >= anchor))
            ids = np.repeat(batch.column("id").to_numpy(zero_copy_only=False), counts)
            yield from _emit(run_hashes(words, anchor)[at], ids[at], place[at].astype(np.int32), parts, False)

    def windows(batches):
        for batch in bounded(batches, "text", _CHUNK):
            words, counts = word_hashes(texts(batch, "text"))
            starts = np.cumsum(counts) - counts
            near = np.zeros(len(words) + 1, np.int32)
            for start, count, places in zip(starts, counts, batch.column("places").to_pylist()):
                at = _joined(places)
                np.add.at(near, start + np.maximum(at - PERIOD + 1, 0), 1)
                np.add.at(near, start + np.minimum(at, count - window) + 1, -1)
            place = np.arange(len(words)) - np.repeat(starts, counts)
            at = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (place + window <= np.repeat(counts, counts)))
            ids = np.repeat(batch.column("id").to_numpy(zero_copy_only=False), counts)
            yield from _emit(run_hashes(words, window)[at], ids[at], place[at].astype(np.int32), parts, True)

    def cut(batches):
        for batch in bounded(batches, "text"):
            rows = []
            for text, places in zip(texts(batch, "text"), batch.column("places").to_pylist()):
                data = text.encode("utf-8", "surrogatepass")
                words, spans = data.split(), []
                total = len(words)
                for at in _joined(places).tolist():
                    if spans and at <= spans[-1][1]:
                        spans[-1][1] = at + window
                    else:
                        spans.append([at, at + window])
                if layout and spans:
                    starts = [m.start() for m in _WORD.finditer(data)] + [len(data)]
                    edges = [0, *(starts[i] for span in spans for i in span), len(data)]
                    kept = b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])])
                for start, end in reversed(spans):
                    del words[start:end]
                if not layout:
                    kept = b" ".join(words)
                elif not spans:
                    kept = data
                rows.append((total, total - len(words), kept.decode("utf-8", "surrogatepass"), spans))
            n_words, n_removed, kept, removed = zip(*rows)
            columns = [batch.column("rest"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            spans = pa.array(removed, pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([*columns, spans], ["rest", "n_words", "n_removed", "kept_text", "removed"])

    new = ["n_words", "n_removed", "kept_text", "removed"]
    others = [name for name in docs.columns if name not in [text_column, *new]]
    text = F.coalesce(text_column, F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), F.struct(*others).alias("rest"))
    known = rows.filter("id is not null")
    found = _repeats(known.select("id", "text").mapInArrow(anchors, _ENTRIES), parts, False)
    # Both joins read the same columns by the same key, so the texts are shuffled once.
    around = known.join(found, F.col("id") == F.col("doc")).select("id", "text", "rest", "places")
    later = _repeats(around.mapInArrow(windows, _ENTRIES), parts, True)
    marked = known.join(later, F.col("id") == F.col("doc"), "left").select("id", "text", "rest", "places")
    unknown = rows.filter("id is null").withColumn("places", F.lit(None).cast("binary"))
    schema = f"rest {rows.schema['rest'].dataType.simpleString()}, n_words long, n_removed long, kept_text string, removed array<array<int>>"
    return marked.unionByName(unknown).mapInArrow(cut, schema).select("rest.*", *new)
