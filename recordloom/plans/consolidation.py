"""Consolidation of customers across the three systems.

The consolidated table holds the high spenders (A plus B spend, linked by exact name
and address, above the spend threshold) and the high earners of C that remain after a
capped removal of top earners (VIPs), full-outer-joined on name and address.  Each row
carries a surviving id (A, else B, else C) and the system it came from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordloom.layouts import IDENTITY
from recordloom.operators.linkage import hot_keys, link, source_of, surviving_id
from recordloom.operators.selection import above, split_vips, top_k
from recordloom.operators.spend import customer_totals_a, customer_totals_b, exact, net_spend_a, spend_b, total, whole
from recordloom.sources.landing import Sources

OUTPUT_COLUMNS = [
    "id", "source", *IDENTITY, "preferred", "est_income", "own_or_rent", "purchases",
]


@dataclass(frozen=True)
class Thresholds:
    """Run parameters: all comparisons are strictly greater than."""

    income_threshold: int = 40000
    transaction_threshold: int = 100000
    vip_income: int = 80000
    max_reject: int = 200


DEFAULT = Thresholds()


def totals_a(src: Sources) -> DataFrame:
    """A customer records with their net A total."""
    return customer_totals_a(src.a_customers, net_spend_a(src.a_transactions))


def totals_b(src: Sources) -> DataFrame:
    """B totals with their customer records (NULL identity when the record is missing)."""
    return customer_totals_b(src.b_customers, spend_b(src.b_transactions))


def high_spenders_a(src: Sources, threshold: int = DEFAULT.transaction_threshold) -> DataFrame:
    return above(totals_a(src), "sum_a", threshold).drop("file", "line_no")


def high_spenders_b(src: Sources, threshold: int = DEFAULT.transaction_threshold) -> DataFrame:
    return above(totals_b(src), "sum_b", threshold)


def link_totals(totals_a: DataFrame, totals_b: DataFrame, hot: list[int] | None = None) -> DataFrame:
    """Every A total and B total linked by exact identity, before any threshold."""
    a = totals_a.select(F.col("custid").alias("a_custid"), *IDENTITY, "preferred", "sum_a")
    b = totals_b.select(F.col("custid").alias("b_custid"), *IDENTITY, "sum_b")
    return link(a, b, hot=hot).select("a_custid", "b_custid", *IDENTITY, "preferred", "sum_a", "sum_b")


def identity_link_ab(src: Sources) -> DataFrame:
    return link_totals(totals_a(src), totals_b(src), hot_keys([src.a_customers, src.b_customers]))


def combined_totals(linked: DataFrame) -> DataFrame:
    """Linked A and B totals with absent sides as 0 and purchases = A + B."""
    zero = F.lit(0).cast("bigint")
    return linked.select(
        "a_custid", "b_custid", *IDENTITY, "preferred",
        F.coalesce("sum_a", zero).alias("sum_a"),
        F.coalesce("sum_b", zero).alias("sum_b"),
    ).withColumn("purchases", whole(exact("sum_a") + exact("sum_b")))


def combined_spend(src: Sources) -> DataFrame:
    return combined_totals(identity_link_ab(src))


def high_spenders_combined(src: Sources, threshold: int = DEFAULT.transaction_threshold) -> DataFrame:
    """People whose combined A + B spend exceeds the threshold; only the total counts."""
    return above(combined_spend(src), "purchases", threshold)


def retained_and_removed(c_info: DataFrame, p: Thresholds = DEFAULT) -> tuple[DataFrame, DataFrame]:
    earners = above(c_info, "est_income", p.income_threshold).drop("file", "offset", "arrived_at")
    return split_vips(earners, p.vip_income, p.max_reject)


def retained_earners(src: Sources, p: Thresholds = DEFAULT) -> DataFrame:
    return retained_and_removed(src.c_info, p)[0]


def removed_vips(src: Sources, p: Thresholds = DEFAULT) -> DataFrame:
    return retained_and_removed(src.c_info, p)[1]


def consolidate(spenders: DataFrame, retained: DataFrame, hot: list[int] | None = None) -> DataFrame:
    """Full outer join of spenders and retained earners, shaped as the output table."""
    s = spenders.select("a_custid", "b_custid", *IDENTITY, "preferred", "purchases")
    e = retained.select(F.col("id").alias("c_id"), *IDENTITY, "est_income", "own_or_rent")
    joined = link(s, e, hot=hot)
    return joined.select(
        surviving_id("a_custid", "b_custid", "c_id").alias("id"),
        source_of([("A", "a_custid"), ("B", "b_custid"), ("C", "c_id")]).alias("source"),
        *IDENTITY,
        F.coalesce(F.nullif(F.col("preferred"), F.lit("")), F.lit("2")).alias("preferred"),
        "est_income",
        F.coalesce(F.col("own_or_rent"), F.lit("U")).alias("own_or_rent"),
        "purchases",
    )


def consolidate_customers(src: Sources, p: Thresholds = DEFAULT) -> DataFrame:
    """The consolidated customer table (high spenders OR non-VIP high earners)."""
    hot = hot_keys([src.a_customers, src.b_customers, src.c_info])
    spenders = above(combined_totals(link_totals(totals_a(src), totals_b(src), hot)), "purchases", p.transaction_threshold)
    return consolidate(spenders, retained_earners(src, p), hot)


def top_earner(src: Sources, p: Thresholds = DEFAULT) -> DataFrame:
    best = top_k(retained_earners(src, p), [F.desc("est_income"), F.asc("id")], 1)
    return best.select("id", *IDENTITY, "est_income", "own_or_rent")


def top_spender(src: Sources, threshold: int = DEFAULT.transaction_threshold) -> DataFrame:
    order = [F.desc("purchases"), F.asc_nulls_last("a_custid"), F.asc_nulls_last("b_custid")]
    best = top_k(high_spenders_combined(src, threshold), order, 1)
    return best.select("a_custid", "b_custid", *IDENTITY, "purchases")


def vip_reentries(src: Sources, p: Thresholds = DEFAULT) -> DataFrame:
    """Removed VIPs that still reach the consolidated table through A or B spend."""
    vips = removed_vips(src, p).select(F.col("id").alias("c_id"), *IDENTITY, "est_income")
    spenders = high_spenders_combined(src, p.transaction_threshold)
    pairs = link(vips, spenders.select("a_custid", "b_custid", *IDENTITY, "purchases"), how="inner")
    return pairs.select(
        "c_id",
        surviving_id("a_custid", "b_custid").alias("spender_id"),
        F.when(F.col("a_custid").isNotNull(), F.lit("A")).otherwise(F.lit("B")).alias("spender_source"),
        "est_income",
        "purchases",
    )


def join_coverage(src: Sources, threshold: int = DEFAULT.transaction_threshold) -> DataFrame:
    """Inner and outer join row counts of per-customer totals against the high spenders."""

    def coverage(system: str, totals: DataFrame, spenders: DataFrame) -> DataFrame:
        t = totals.select("custid", F.lit(True).alias("_t"))
        s = spenders.select("custid", F.lit(True).alias("_s"))
        j = t.join(s, "custid", "full")
        return j.agg(
            F.count_if(F.col("_t").isNotNull() & F.col("_s").isNotNull()).alias("inner_rows"),
            F.count(F.lit(1)).alias("outer_rows"),
            F.count_if(F.col("_s").isNull()).alias("totals_only"),
        ).select(F.lit(system).alias("system"), "inner_rows", "outer_rows", "totals_only")

    a = coverage("A", net_spend_a(src.a_transactions), high_spenders_a(src, threshold))
    b = coverage("B", spend_b(src.b_transactions), high_spenders_b(src, threshold))
    return a.unionByName(b)


def consolidated_summary(consolidated: DataFrame) -> DataFrame:
    return consolidated.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        total("purchases").alias("purchases"),
        F.sum("est_income").alias("est_income"),
        F.count("est_income").alias("with_income"),
    )


def spend_by_voivodship(consolidated: DataFrame) -> DataFrame:
    return consolidated.groupBy("voivodship").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("purchases").alias("spenders"),
        total("purchases").alias("purchases"),
        F.count("est_income").alias("earners"),
        F.avg("est_income").cast("double").alias("avg_income"),
    )


def spenders_also_earners(consolidated: DataFrame) -> DataFrame:
    return consolidated.filter(
        F.col("purchases").isNotNull() & F.col("est_income").isNotNull()
    ).select("id", "source", *IDENTITY, "purchases", "est_income", "own_or_rent")


def spender_rank_by_voivodship(consolidated: DataFrame, k: int = 10) -> DataFrame:
    """Top-k consolidated spenders per voivodship; equal purchases share a rank.

    ``rank() <= k`` lets Spark cut each group to its top rows inside every map task
    (a per-group limit before the shuffle), so a large voivodship never travels whole.
    """
    w = Window.partitionBy("voivodship").orderBy(F.desc("purchases"))
    return (
        consolidated.filter(F.col("purchases").isNotNull())
        .withColumn("rank", F.rank().over(w).cast("bigint"))
        .filter(F.col("rank") <= k)
        .select("voivodship", "id", "source", "purchases", "rank")
    )


SWEEP_SPEND = [50000, 100000, 200000, 500000]
SWEEP_INCOME = [30000, 40000, 60000]


def threshold_sweep(src: Sources, spend_thresholds: list[int] = SWEEP_SPEND,
                    income_thresholds: list[int] = SWEEP_INCOME,
                    vip_income: int = DEFAULT.vip_income, max_reject: int = DEFAULT.max_reject) -> DataFrame:
    """Consolidated row counts by source for every pair of spend and income thresholds.

    Rather than running the consolidation once per pair, spenders and earners are
    counted per identity and threshold, and the identity-level counts are joined once.
    For an identity with ``sa`` A rows, ``sb`` B-only rows and ``e`` earner rows, the
    consolidated table holds ``sa * max(e, 1)`` A rows, ``sb * max(e, 1)`` B rows and,
    when there is no spender, ``e`` C rows.  No pairs are materialized.
    """
    spend = combined_spend(src)
    has_a = F.col("a_custid").isNotNull()
    spend_aggs = []
    for t in spend_thresholds:
        over = F.col("purchases") > F.lit(t)
        spend_aggs += [F.count_if(over & has_a).alias(f"sa_{t}"), F.count_if(over & ~has_a).alias(f"sb_{t}")]
    spend_keys = spend.groupBy(*IDENTITY).agg(*spend_aggs)

    # The VIPs above any threshold are the first of the same ranking, so one ranking serves all: an id is
    # a VIP for a threshold if one of its ranked incomes is above it.
    ranked = top_k(above(src.c_info, "est_income", vip_income), [F.desc("est_income"), F.asc("id")], max_reject)
    vips = ranked.groupBy("id").agg(F.max("est_income").alias("_vip"))
    earners = above(src.c_info, "est_income", min(income_thresholds)).join(F.broadcast(vips), "id", "left")
    kept = lambda i: (F.col("est_income") > i) & ~F.coalesce(F.col("_vip") > i, F.lit(False))
    earn_keys = earners.groupBy(*IDENTITY).agg(*[F.count_if(kept(i)).alias(f"e_{i}") for i in income_thresholds])

    joined = link(spend_keys, earn_keys)
    z = F.lit(0).cast("bigint")
    sums, grid = [], []
    for t in spend_thresholds:
        for i in income_thresholds:
            sa, sb, e = (F.coalesce(F.col(c), z) for c in (f"sa_{t}", f"sb_{t}", f"e_{i}"))
            mult = F.greatest(e, F.lit(1))
            suffix = f"{t}_{i}"
            sums += [F.sum(sa * mult).alias(f"a_{suffix}"), F.sum(sb * mult).alias(f"b_{suffix}"),
                     F.sum(F.when(sa + sb == 0, e).otherwise(z)).alias(f"c_{suffix}")]
            grid.append(F.struct(
                F.lit(t).cast("bigint").alias("transaction_threshold"),
                F.lit(i).cast("bigint").alias("income_threshold"),
                F.col(f"a_{suffix}").alias("rows_a"), F.col(f"b_{suffix}").alias("rows_b"),
                F.col(f"c_{suffix}").alias("rows_c")))
    totals = joined.agg(*sums)
    out = totals.select(F.explode(F.array(*grid)).alias("g")).select("g.*")
    return out.select(
        "transaction_threshold", "income_threshold",
        (F.col("rows_a") + F.col("rows_b") + F.col("rows_c")).cast("bigint").alias("rows"),
        F.col("rows_a").cast("bigint"), F.col("rows_b").cast("bigint"), F.col("rows_c").cast("bigint"))
