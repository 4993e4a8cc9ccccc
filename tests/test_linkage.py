"""Identity linkage: both join plans agree with a plain-Python join, also on a hot key."""

from collections import Counter

import pytest

import brute
from recordloom.operators.linkage import hot_keys, link

KEYS = ["fname", "lname", "street_address", "district", "voivodship", "postcode"]


def _rows(side, n):
    """Made-up identities for the test."""
    rows = []
    for i in range(n):
        if i % 3 == 0:
            ident = ("", "HOT", "", "", "", "")  # one identity holding a third of the rows
        elif i % 7 == 0:
            ident = ("A", None, "S", "D", "V", "00001")  # a NULL field never matches
        else:
            ident = ("A", f"L{i % 11}", "S", "D", "V", f"{i % 5:05d}")
        rows.append((i if side == "l" else 1000 + i, *ident))
    return rows


@pytest.mark.parametrize("how", ["full", "left", "right", "inner"])
def test_link_plans_agree_with_plain_join(spark, how):
    schema = "{id} bigint, fname string, lname string, street_address string, district string, voivodship string, postcode string"
    left_rows, right_rows = _rows("l", 90), _rows("r", 45)
    left = spark.createDataFrame(left_rows, schema.format(id="l_id"))
    right = spark.createDataFrame(right_rows, schema.format(id="r_id"))
    dicts_l = [dict(zip(["l_id", *KEYS], r)) for r in left_rows]
    dicts_r = [dict(zip(["r_id", *KEYS], r)) for r in right_rows]
    want = Counter()
    for lrow, rrow in brute.full_link(dicts_l, dicts_r):
        if (how in ("left", "inner") and lrow is None) or (how in ("right", "inner") and rrow is None):
            continue
        side = lrow if lrow is not None else rrow
        want[(lrow and lrow["l_id"], rrow and rrow["r_id"], *[side[k] for k in KEYS])] += 1
    hot = hot_keys([left, right], KEYS, 45)
    assert len(hot) == 1
    for keys in (None, hot):
        got = Counter(tuple(r) for r in link(left, right, KEYS, how, hot=keys)
                      .select("l_id", "r_id", *KEYS).collect())
        assert got == want


def test_consolidation_plan_has_no_python_or_cartesian(spark, data_dir):
    import os

    from recordloom.plans.consolidation import consolidate_customers
    from recordloom.sources.landing import Landing

    df = consolidate_customers(Landing(spark, os.path.join(data_dir, "sf0.001")).sources)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    # No global sort: the VIP top-k is a per-partition top-k, never a range shuffle.
    assert "rangepartitioning" not in plan


def test_hot_key_is_split_in_an_outer_link(spark):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        key = "if(id % 2 = 0, 0, id) as k"
        left = spark.range(0, 20000, 1, 8).selectExpr(key, "uuid() as a")
        right = spark.range(0, 60, 1, 8).selectExpr(key, "id as b")
        linked = link(left, right, ["k"], "full", hot=hot_keys([left, right], ["k"], 5000))
        rows = linked.collect()
        plan = linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 10000 * 30 + 30 + (10000 - 30)
    assert "SortMergeJoin(skew=true)" in plan


def test_only_measured_hot_keys_are_joined_in_parts(spark, monkeypatch):
    from recordloom.operators import linkage

    joined = []
    in_parts = linkage.link_in_parts
    monkeypatch.setattr(linkage, "link_in_parts", lambda left, right, *rest: joined.append(
        (left.count(), right.count())) or in_parts(left, right, *rest))
    left = spark.range(1000).selectExpr("if(id < 400, 0, id) as k", "id as a")
    right = spark.range(500).selectExpr("id as k", "id as b")
    assert hot_keys([left, right], ["k"]) == []
    assert link(left, right, ["k"], hot=[]).count() == 400 + 600 + 399 and joined == []
    assert link(left, right, ["k"], hot=hot_keys([left, right], ["k"], 300)).count() == 400 + 600 + 399
    assert joined == [(400, 1)]
    assert hot_keys([left.limit(0)], ["k"]) == []
