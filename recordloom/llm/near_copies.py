"""Groups of near-copies, found by an LSH forest and confirmed on full shingle sets.

Each text is the set of its five-word shingles. A tree of the forest describes a set by a
sequence of `DEPTH` minimum hashes and puts all sets in the order of these sequences, so
that similar sets share long prefixes and stand together. The candidates of a set are its
neighbours of longest common prefix. Where many sets are alike, these share all hashes;
where few are, a shorter prefix is the longest there is, down to `SHALLOW` hashes. So the
depth follows the density of each region. Neighbours, not all pairs, are linked, so the
links grow with the number of sets.

Candidates that hang together are then compared exactly. The sets of a large group are
dealt into blocks and compared within these first; what still stands apart is compared by
one set each, and only groups that stay apart are compared block by block. So a group of
near-copies costs in proportion to its size. Within a cell, two sets that are already known
to hang together are not compared again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.llm.batches import bounded, texts
from recordloom.llm.words import mix, run_hashes, word_hashes
from recordloom.operators.components import link_components

SHINGLE = 5
TREES = 48
DEPTH = 8
#: Neighbours share at least so many hashes.
SHALLOW = 6
#: Shingles of one block; a cell holds one block or two.
BLOCK = 4 << 20
_SEEDS = np.random.default_rng(20).integers(1, 1 << 32, (TREES * DEPTH, 2), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_sets(batch: list[str]) -> list[np.ndarray]:
    """Ascending distinct hashes of each text's shingles; a text with fewer words is one shingle as a whole."""
    words, counts = word_hashes(batch, lower=True)
    runs, sets, start = run_hashes(words, SHINGLE), [], 0
    for count in counts.tolist():
        if count >= SHINGLE:
            own = np.sort(runs[start : start + count - SHINGLE + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            own = run_hashes(words[start : start + count], count) if count else words[:0]
        sets.append(own)
        start += count
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16 bits of each minimum hash, by set (none empty) and hash function."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    base = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(sets), len(_SEEDS)), ">u2")
    for i, (factor, offset) in enumerate(_SEEDS):
        found[:, i] = mix(np.minimum.reduceat(base * factor + offset, starts).astype(np.uint64)) >> np.uint64(48)
    return found


def describe(docs: DataFrame) -> DataFrame:
    """id, n_shingles, set_hash (null if empty) and forest, the trees' sequences one after another."""

    def run(batches):
        for batch in bounded(batches, "text"):
            sets = shingle_sets(texts(batch, "text"))
            full = [i for i, own in enumerate(sets) if len(own)]
            hashes, forest = [None] * len(sets), [None] * len(sets)
            if full:
                found = signatures([sets[i] for i in full])
                for row, i in enumerate(full):
                    sums = mix(sets[i]).sum(dtype=np.uint64), mix(sets[i] ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64)
                    hashes[i] = sums[0].tobytes() + sums[1].tobytes()
                    forest[i] = found[row].tobytes()
            sizes = pa.array([len(own) for own in sets], pa.int64())
            columns = [batch.column("id"), sizes, pa.array(hashes, pa.binary()), pa.array(forest, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_hash", "forest"])

    return docs.mapInArrow(run, "id long, n_shingles long, set_hash binary, forest binary")


def neighbours(sets: DataFrame) -> DataFrame:
    """Links a, b between candidates, from the columns id and forest."""
    spark = sets.sparkSession
    width = 2 * DEPTH
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    orders = sets.select("id", "forest", tree.alias("tree")).select(
        "tree", F.substring("forest", F.col("tree") * width + 1, F.lit(width)).alias("key"), "id"
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sweep(batches):
        rows, settled = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if rows is None:
                yield _links(batch.column("id")[:1], batch.column("id")[:1], batch.column("tree")[:1], batch.column("key")[:1])
            rows = pa.Table.from_batches([*([rows] if rows else []), batch]).combine_chunks().to_batches()[0]
            # Whether the last pair is one of longest prefix shows when the next set is known.
            yield longest_pairs(rows, settled, rows.num_rows - 2)
            rows = rows.slice(max(0, rows.num_rows - 3))
            settled = max(0, rows.num_rows - 2)
        if rows is not None:
            yield longest_pairs(rows, settled, rows.num_rows - 1)
            last = rows.slice(rows.num_rows - 1)
            yield _links(last.column("id"), last.column("id"), last.column("tree"), last.column("key"))

    order = orders.repartitionByRange(parts, "tree", "key", "id").sortWithinPartitions("tree", "key", "id")
    swept = order.mapInArrow(sweep, "a long, b long, tree int, key binary").checkpoint()
    # The orders run on across tasks: the last set of one and the first of the next are neighbours too.
    ends = sorted(swept.filter("tree is not null").distinct().collect(), key=lambda row: (row["tree"], row["key"], row["a"]))
    across = [
        (left["a"], right["a"])
        for left, right in zip(ends, ends[1:])
        if left["tree"] == right["tree"] and left["key"][: 2 * SHALLOW] == right["key"][: 2 * SHALLOW]
    ]
    return swept.filter("tree is null").select("a", "b").union(spark.createDataFrame(across, "a long, b long"))


def longest_pairs(rows: pa.RecordBatch, start: int, stop: int) -> pa.RecordBatch:
    """Links between the neighbours number `start` to `stop` that are of longest common prefix for at least one of the two."""
    keys = np.frombuffer(b"".join(rows.column("key").to_pylist()), ">u2").reshape(-1, DEPTH)
    trees, ids = rows.column("tree").to_numpy(), rows.column("id").to_numpy()
    shared = np.cumprod(keys[1:] == keys[:-1], axis=1).sum(1) * (trees[1:] == trees[:-1])
    before, after = np.append(-1, shared[:-1]), np.append(shared[1:], -1)
    near = np.flatnonzero((shared >= SHALLOW) & ((shared >= before) | (shared >= after)))
    near = near[(near >= start) & (near < stop)]
    return _links(ids[near], ids[near + 1])


def _links(a, b, tree=None, key=None) -> pa.RecordBatch:
    columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64())]
    columns += [pa.nulls(len(a), pa.int32()) if tree is None else tree, pa.nulls(len(a), pa.binary()) if key is None else key]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "tree", "key"])


def exact_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first one that hangs together with it.

    Sets are linked if 100 times the shingles they share are at least `percent` times the
    shingles of both. One set at a time is compared with all others. That ends when all
    sets that were not yet compared hang together, since no other pair can join groups.
    """
    sizes = np.array([len(own) for own in sets])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    groups = np.arange(len(sets))
    # Sets of common shingles first: they are near the middle of their group.
    order = np.argsort(-np.add.reduceat(np.bincount(codes)[codes], starts) / sizes, kind="stable")
    marked, waiting = np.zeros(codes.max() + 1, np.int64), np.ones(len(sets), bool)
    for one in order.tolist():
        left = groups[waiting]
        if (left == left[0]).all():
            break
        waiting[one] = False
        own = codes[starts[one] : starts[one] + sizes[one]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        linked = np.unique(groups[100 * shared >= percent * (sizes + sizes[one] - shared)])
        if len(linked) > 1:
            groups[np.isin(groups, linked)] = linked[0]
    return groups


def confirmed(docs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Links a, b that join all sets of a candidate group that hang together.

    `candidates` has id, n_shingles and label, the candidate group.
    """
    large = candidates.groupBy("label").agg(F.sum("n_shingles").alias("size")).filter(F.col("size") > BLOCK).select("label").checkpoint()
    links = compared(docs, candidates, percent, across=False)
    if large.isEmpty():
        return links
    rest = candidates.join(large, "label", "left_semi").select(candidates.columns).checkpoint()
    links = links.checkpoint()
    # One set stands for each part of a group, at first a part of one block. Most parts are joined by these.
    links = links.union(compared(docs, one_of_each_part(rest, links), percent, across=True)).checkpoint()
    apart = one_of_each_part(rest, links).groupBy("label").count().filter("count > 1")
    return links.union(compared(docs, rest.join(apart, "label", "left_semi").select(rest.columns), percent, across=True))


def one_of_each_part(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """The candidates that have the smallest id of the sets that `links` join them with."""
    joined = link_components(links).select(F.col("node").alias("id"))
    return candidates.join(joined, "id", "left_anti").select(candidates.columns)


def compared(docs: DataFrame, candidates: DataFrame, percent: int, across: bool) -> DataFrame:
    """Links a, b that join the sets of each block of a candidate group that hang together or, with `across`, of the whole group."""
    sizes = candidates.groupBy("label").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    members = candidates.join(sizes, "label").select(F.col("id").alias("member"), "label", "blocks", block.alias("block"))

    def expand(batches):
        for batch in bounded(batches, "text"):
            rows = {"label": [], "cell": [], "id": [], "shingles": []}
            for row, own in zip(batch.drop_columns(["text"]).to_pylist(), shingle_sets(texts(batch, "text"))):
                for other in range(row["blocks"]) if across else [row["block"]]:
                    low, high = sorted((row["block"], other))
                    for name, value in zip(rows, (row["label"], low * row["blocks"] + high, row["member"], own.tobytes())):
                        rows[name].append(value)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), kinds)], [*rows])

    def compare(batches):
        cell, ids, sets = None, [], []
        for batch in batches:
            for row in batch.to_pylist():
                if (row["label"], row["cell"]) != cell:
                    yield from links_of(ids, sets)
                    cell, ids, sets = (row["label"], row["cell"]), [], []
                ids.append(row["id"])
                sets.append(np.frombuffer(row["shingles"], np.uint64))
        yield from links_of(ids, sets)

    def links_of(ids, sets):
        if len(ids) > 1:
            ids, groups = np.array(ids), exact_groups(sets, percent)
            apart = np.flatnonzero(groups != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[apart]), pa.array(ids[groups[apart]])], ["a", "b"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    sets = docs.join(members, F.col("id") == F.col("member")).select("text", "member", "label", "blocks", "block")
    cells = sets.mapInArrow(expand, "label long, cell long, id long, shingles binary").repartition("label", "cell")
    return cells.sortWithinPartitions("label", "cell", "id").mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles, component_id and kept.

    Documents whose shingle sets share at least `percent` per cent of their shingles are
    linked. component_id is the smallest id that links lead to; kept marks the documents
    that have it themselves, one in each group. Upper and lower case of A-Z count as
    equal. A null or empty text, or one of white space, has no shingles and no links. Ids
    are whole numbers; a row with a null id is kept and has no component. Repeated rows
    are linked to each other like any copies. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = describe(rows).checkpoint()
    # Equal sets are one; its smallest id stands for all.
    alike = described.filter("set_hash is not null and id is not null").groupBy("set_hash")
    classes = alike.agg(F.min("id").alias("first"), F.min("n_shingles").alias("n_shingles")).checkpoint()
    firsts = described.join(classes.select(F.col("first").alias("id")), "id", "left_semi").select("id", "forest")
    found = link_components(neighbours(firsts))
    tops = found.select(F.col("label").alias("node"), "label").distinct()
    candidates = found.union(tops).join(classes.select(F.col("first").alias("node"), "n_shingles"), "node").withColumnRenamed("node", "id")
    groups = link_components(confirmed(rows, candidates, percent))
    component = classes.join(groups, F.col("first") == F.col("node"), "left").select("set_hash", F.coalesce("label", "first").alias("component"))
    return described.join(component, "set_hash", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
