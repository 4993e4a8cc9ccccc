"""Near-copies, repeated passages, shards and vector search against brute force."""

import random

import numpy as np

from recordloom.llm import near_copies, nearest, passages, sharding


def made_up_texts(seed: int) -> list:
    """Random words with copies, edited copies and shared passages."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(3000)]
    write = lambda n: rng.choices(words, k=n)
    shared, texts = write(70), []
    for _ in range(120):
        own = write(rng.choice([3, 40, 150, 400]))
        if rng.random() < 0.3:
            own[10:10] = shared[rng.randint(0, 30) :]
        texts.append(" ".join(own))
        for _ in range(rng.choice([0, 0, 1, 6])):
            copy = list(own)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy).upper() if rng.random() < 0.1 else " ".join(copy))
    return texts + [None, "", " \n ", "one", "ONE", "a " * 300, "a " * 200]


def test_near_copies_match_brute_force(spark):
    texts = made_up_texts(7)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "one")], "doc_id long, text string").selectExpr("*", "0 as label")
    found = {row["doc_id"]: row for row in near_copies.near_copies(docs, percent=80).collect()}
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    for i, own in enumerate(sets):
        assert (found[i]["n_shingles"], found[i]["component_id"], found[i]["kept"]) == (len(own), group[i], group[i] == i)
    assert found[None]["kept"]


def test_cells_of_a_large_group_find_the_same(spark, monkeypatch):
    texts = made_up_texts(8)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(near_copies.near_copies(docs).collect())
    monkeypatch.setattr(near_copies, "BLOCK", 300)
    assert sorted(near_copies.near_copies(docs).collect()) == whole


def test_neighbours_of_longest_prefix_are_candidates():
    import pyarrow as pa

    prefixes = [(1, 8), (1, 7), (1, 7), (2, 6), (2, 6), (2, 5), (2, 5)]
    # Keys of ones that turn into the set's own number after so many hashes.
    keys = [np.array([kind] * same + [10 + i] * (8 - same), ">u2").tobytes() for i, (kind, same) in enumerate(prefixes)]
    rows = pa.RecordBatch.from_pydict({"tree": pa.array([0] * 7, pa.int32()), "key": keys, "id": range(7)})
    pairs = lambda start, stop: [(r["a"], r["b"]) for r in near_copies.longest_pairs(rows, start, stop).to_pylist()]
    assert pairs(0, 6) == [(0, 1), (1, 2), (3, 4)]
    assert pairs(1, 3) == [(1, 2)]


def test_work_on_a_large_group_grows_with_its_size(spark, monkeypatch):
    """Copies of one text with a word changed, in blocks: most sets are compared in two cells at most."""
    rng = random.Random(3)
    own, made = [f"w{i}" for i in range(200)], []
    for _ in range(160):
        copy = list(own)
        copy[rng.randrange(200)] = str(rng.random())
        made.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    monkeypatch.setattr(near_copies, "BLOCK", 2000)
    sizes, real = [], near_copies.compared

    def counted(docs, candidates, percent, across):
        sizes.append((candidates.count(), across))
        return real(docs, candidates, percent, across)

    monkeypatch.setattr(near_copies, "compared", counted)
    assert {row["component_id"] for row in near_copies.near_copies(docs).collect()} == {0}
    assert sizes[0] == (160, False) and sizes[1][0] <= 32 and sizes[2] == (0, True)


def test_repeated_passages_match_brute_force(spark):
    texts = made_up_texts(9)
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, texts[0])], "doc_id long, text string").selectExpr("*", "1 as places")
    found = {row["doc_id"]: row for row in passages.remove_repeats(docs, window=50).collect()}
    seen: set = set()
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + step for k, w in enumerate(windows) if w in seen for step in range(50)}
        seen.update(windows)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone))
        assert found[i]["kept_text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert found[None]["n_removed"] == 0
    kept = {row["doc_id"]: row for row in passages.remove_repeats(docs, window=50, layout=True).collect()}
    for i, text in enumerate(texts):
        assert kept[i]["kept_text"].split() == found[i]["kept_text"].split()
        assert found[i]["n_removed"] or kept[i]["kept_text"] == (text or "")


def test_hilbert_curve_steps_to_neighbours(spark):
    from pyspark.sql import functions as F

    for axes, bits in ((2, 3), (3, 2), (1, 3)):
        cell = [F.shiftright("id", bits * i).bitwiseAND(F.lit((1 << bits) - 1)) for i in range(axes)]
        rows = spark.range(1 << bits * axes).select(F.array(*cell).alias("cell"), sharding.hilbert_index(cell, bits).alias("at")).orderBy("at").collect()
        assert [row["at"] for row in rows] == list(range(1 << bits * axes))
        assert all(np.abs(np.subtract(a["cell"], b["cell"])).sum() == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(10)
    rows = [(i, rng.choice(["a", "b", None]), rng.randint(0, 5) if i % 3 else 1) for i in range(1003)] + [(5, "a", 1)]
    found = sharding.shard(spark.createDataFrame(rows, "doc_id long, source string, size long"), ["source", "size"], 7).collect()
    slots = {s: sorted(row["slot"] for row in found if row["shard"] == s) for s in range(7)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert sum(map(len, slots.values())) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard(spark.createDataFrame([], "doc_id long, size long"), ["size"], 7).count() == 0


def test_search_finds_nearly_all_nearest(spark):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(10, 16))[rng.integers(0, 10, 3000)]
    vectors[50:60] = vectors[40]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16), (9400, [1.0]), (None, [1.0] * 16), (9500, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "0 as rank")
    found: dict = {}
    for row in nearest.search(df, df.filter("vec_id % 100 = 0"), k=10, block=1000).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["score"], row["vec_id"]))
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for query, near in found.items():
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        true = sorted((d, i) for i, d in enumerate(apart.tolist()) if i != query)[:10]
        assert near == sorted(near) and len(near) == 10
        hits += len({i for _, i in true} & {i for _, i in near})
    assert hits >= 0.9 * 10 * len(found)
    few = nearest.search(df.limit(4), df.limit(1), k=10)
    assert few.count() == 3


def test_sets_in_a_crowd_are_candidates_too(spark, monkeypatch):
    rng = random.Random(8)
    base = [str(rng.random()) for _ in range(150)]
    texts = [" ".join(base[:at] + [f"w{i}"] + base[at + 1 :]) for i, at in enumerate(rng.choices(range(150), k=2000))]
    sets = near_copies.describe(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).checkpoint()
    width = len(sets.first()["forest"]) // near_copies.TREES
    monkeypatch.setattr(near_copies, "TREES", 1)
    group = {row["id"]: row["id"] for row in sets.collect()}
    for a, b in near_copies.neighbours(sets).collect():
        old, new = group[a], group[b]
        group = {i: new if label == old else label for i, label in group.items()}
    # Sets that share the first eight hashes of the tree hang together, however many they are.
    starts = {}
    for row in sets.collect():
        starts.setdefault(bytes(row["forest"][: min(16, width)]), set()).add(group[row["id"]])
    assert len(starts) < 1000 and all(len(labels) == 1 for labels in starts.values())


def test_shards_keep_columns_of_any_name(spark):
    names = ["slices", "_slice", "_n", "n", "id", "row", "dimension0", "_rank", "_total", "shard"]
    rows = spark.range(50).selectExpr("id as doc_id", "id % 7 as size", *[f"id as `{name}`" for name in names])
    found = sharding.shard(rows, ["size"], shards=4)
    assert found.columns == [*rows.drop("shard").columns, "hilbert", "shard", "slot"]
    assert all(row["slices"] == row["_rank"] == row["id"] == row["doc_id"] for row in found.collect())
    assert sorted((row["shard"], row["slot"]) for row in found.collect()) == [(s, i) for s in range(4) for i in range(13 if s in (0, 2) else 12)]
