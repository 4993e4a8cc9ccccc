"""Approximate statistics and sampling with bounded error, computed in one pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordloom.layouts import IDENTITY
from recordloom.operators.linkage import all_present
from recordloom.sources.landing import Sources

INCOME_QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_identities(src: Sources, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct complete identities per system and overall."""
    parts = {
        "A": src.a_customers.select(*IDENTITY),
        "B": src.b_customers.select(*IDENTITY),
        "C": src.c_info.select(*IDENTITY),
    }
    tagged = reduce(DataFrame.unionByName,
                    [df.filter(all_present(IDENTITY)).withColumn("system", F.lit(s)) for s, df in parts.items()])
    ident = F.struct(*IDENTITY)
    per_system = tagged.groupBy("system").agg(F.approx_count_distinct(ident, rsd).alias("estimate"))
    overall = tagged.agg(F.approx_count_distinct(ident, rsd).alias("estimate")).select(
        F.lit("ALL").alias("system"), "estimate")
    return per_system.unionByName(overall).select("system", F.col("estimate").cast("double"))


def approx_quantiles(df: DataFrame, column: str, qs: list[float], out: str,
                     accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles; the rank error is at most n / accuracy."""
    arr = df.filter(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, qs, accuracy).alias("_v"))
    qarr = F.array(*[F.lit(q).cast("double") for q in qs])
    return arr.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("_v").alias(out))).alias("z")).select(
        F.col("z.q").alias("q"), F.col(f"z.{out}").cast("bigint").alias(out))


def approx_income_quantiles(c_info: DataFrame) -> DataFrame:
    return approx_quantiles(c_info, "est_income", INCOME_QUANTILES, "income")


def approx_spend_quantiles(net: DataFrame) -> DataFrame:
    return approx_quantiles(net, "net", DECILES, "net")


def frequent_products(src: Sources, min_share: float = 0.002) -> DataFrame:
    """Products holding at least ``min_share`` of all A and B transaction lines.

    Line counts per product are combined map-side, so the shuffle carries one row per
    product and task; the grand total is a scalar subquery over the same counts.  The shares are
    exact, which is within any error bound.
    """
    lines = src.a_transactions.select("prodid").unionByName(src.b_transactions.select("prodid"))
    counts = lines.groupBy("prodid").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.select("prodid", (F.col("_n") / total).cast("double").alias("share")).filter(
        F.col("share") >= F.lit(min_share))


def stratified_sample(df: DataFrame, stratum: str, key: list[str], fraction: float,
                      seed: int = 17) -> DataFrame:
    """A uniform sample of round(fraction * n) rows from every stratum of n rows.

    Each row gets a uniform number from a hash of its key and the seed, so a retried
    task draws the same sample.  Rows below a per-stratum cut-off (fraction plus six
    standard deviations) are candidates; only those are ranked, so a stratum holding a
    large share of the rows never travels to one task whole.
    """
    bits = F.xxhash64(*[F.col(k) for k in key], F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits / F.lit(float(1 << 53))
    sizes = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    want = F.round(F.col("_n") * fraction).cast("bigint")
    cut = F.lit(fraction) + F.lit(6.0) * F.sqrt(F.lit(fraction) / F.col("_n")) + F.lit(8.0) / F.col("_n")
    sizes = sizes.select(F.col(stratum).alias("_stratum"), want.alias("_k"), cut.alias("_cut"))
    # One row per stratum; adaptive execution broadcasts it when it is measured small.
    scored = df.withColumn("_u", u).join(sizes, F.col(stratum).eqNullSafe(F.col("_stratum")))
    scored = scored.drop("_stratum")
    candidates = scored.filter(F.col("_u") < F.col("_cut"))
    w = Window.partitionBy(stratum).orderBy("_u", *key)
    return candidates.withColumn("_r", F.row_number().over(w)).filter(
        F.col("_r") <= F.col("_k")).drop("_u", "_k", "_cut", "_r")
