"""Reports over the typed sources: transactions, products, arrivals and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordloom.functions.dates import a_date, b_date
from recordloom.layouts import IDENTITY
from recordloom.operators.spend import PURCHASE, RETURN, line_amount, net_spend_a, spend_b, total_or_zero
from recordloom.sources.landing import Sources


def transaction_dates(src: Sources) -> DataFrame:
    """A and B transactions with system, calendar date and signed net amount.

    A lines count PUR positive and RET negative (other types 0); every B line is a
    purchase.  ``counted`` marks the lines that count towards spend.
    """
    kind = F.col("transtype")
    a = src.a_transactions.select(
        F.lit("A").alias("system"), "file", "line_no", "arrived_at", "transid", "custid",
        a_date(F.col("transdate")).alias("tdate"),
        F.when(kind == PURCHASE, line_amount()).when(kind == RETURN, -line_amount()).alias("amount"),
        kind.isin(PURCHASE, RETURN).alias("counted"),
    )
    b = src.b_transactions.select(
        F.lit("B").alias("system"), "file", "line_no", "arrived_at", "transid", "custid",
        b_date(F.col("transdate")).alias("tdate"),
        line_amount().alias("amount"),
        F.lit(True).alias("counted"),
    )
    return a.unionByName(b)


def income_bands(c_info: DataFrame) -> DataFrame:
    band = (F.floor(F.col("est_income") / 10000) * 10000).cast("bigint")
    return c_info.groupBy(band.alias("band"), "own_or_rent").agg(F.count(F.lit(1)).alias("records"))


def late_arrivals(src: Sources, days: int = 14) -> DataFrame:
    t = transaction_dates(src).filter(F.col("tdate").isNotNull())
    late = F.datediff(F.to_date("arrived_at"), F.col("tdate")).cast("bigint")
    return t.select(
        "system", "file", "line_no", "transid", "custid",
        F.col("tdate").alias("transdate"), "arrived_at", late.alias("days_late"),
    ).filter(F.col("days_late") > days)


def hot_customers(src: Sources, k: int = 10) -> DataFrame:
    """Top-k custids by line count per system, with their share of all lines.

    Lines are counted once per custid, NULL included; the per-system totals are sums of
    these counts. NULL is ranked last rather than filtered out, since the filter would
    make the counts differ from those behind the totals, and Spark would parse all lines
    a second time.
    """
    lines = src.a_transactions.select(F.lit("A").alias("system"), "custid").unionByName(
        src.b_transactions.select(F.lit("B").alias("system"), "custid"))
    counts = lines.groupBy("system", "custid").agg(F.count(F.lit(1)).alias("lines"))
    totals = counts.groupBy("system").agg(F.sum("lines").alias("_all"))
    w = Window.partitionBy("system").orderBy(F.col("custid").isNull(), F.desc("lines"), F.asc("custid"))
    top = counts.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(
        (F.col("rank") <= k) & F.col("custid").isNotNull())
    return top.join(F.broadcast(totals), "system").select(
        "system", "custid", "lines", (F.col("lines") / F.col("_all")).cast("double").alias("share"), "rank")


def transaction_type_mix(a_transactions: DataFrame) -> DataFrame:
    return a_transactions.groupBy("transtype").agg(
        F.count(F.lit(1)).alias("lines"),
        total_or_zero(line_amount()).alias("amount"),
        F.count_distinct("custid").alias("customers"),
        F.count_if(F.col("custid").isNull()).alias("null_custid_lines"),
    )


def monthly_spend_by_system(src: Sources) -> DataFrame:
    t = transaction_dates(src).filter(F.col("counted") & F.col("tdate").isNotNull())
    return t.groupBy("system", F.trunc("tdate", "month").alias("month")).agg(
        total_or_zero("amount").alias("amount"), F.count(F.lit(1)).alias("lines"))


def return_rate_by_product(a_transactions: DataFrame) -> DataFrame:
    kind = F.col("transtype")
    agg = a_transactions.filter(kind.isin(PURCHASE, RETURN)).groupBy("prodid").agg(
        total_or_zero(F.when(kind == PURCHASE, F.col("quantity"))).alias("bought_qty"),
        total_or_zero(F.when(kind == RETURN, F.col("quantity"))).alias("returned_qty"),
    )
    rate = F.when(F.col("bought_qty") != 0, F.col("returned_qty") / F.col("bought_qty"))
    return agg.withColumn("return_rate", rate.cast("double"))


def return_reasons(a_transactions: DataFrame) -> DataFrame:
    return a_transactions.filter(F.col("transtype") == RETURN).groupBy("reason").agg(
        F.count(F.lit(1)).alias("returns"),
        total_or_zero(line_amount()).alias("amount"),
        F.count_if(F.col("returnid") != F.lit("")).alias("with_returnid"),
    )


def orphan_transactions(src: Sources) -> DataFrame:
    """Transactions whose custid is NULL or matches no customer record of its system."""

    def orphans(system: str, trans: DataFrame, customers: DataFrame) -> DataFrame:
        # Totals per custid first: a hot account collapses to one row before the join.
        per_id = trans.groupBy("custid").agg(
            F.count(F.lit(1)).alias("lines"), total_or_zero(line_amount()).alias("amount"))
        known = customers.select("custid").distinct()
        return per_id.join(known, "custid", "left_anti").select(
            F.lit(system).alias("system"), "custid", "lines", "amount")

    return orphans("A", src.a_transactions, src.a_customers).unionByName(
        orphans("B", src.b_transactions, src.b_customers))


def customers_without_spend(src: Sources) -> DataFrame:
    a = src.a_customers.join(net_spend_a(src.a_transactions).select("custid"), "custid", "left_anti")
    b = src.b_customers.join(spend_b(src.b_transactions).select("custid"), "custid", "left_anti")
    cols = ["file", "line_no", "custid", *IDENTITY]
    return a.select(F.lit("A").alias("system"), *cols).unionByName(
        b.select(F.lit("B").alias("system"), *cols))


def top_products(src: Sources, k: int = 20) -> DataFrame:
    """The k products with the highest purchase value over A purchases and all B lines."""
    a = src.a_transactions.filter(F.col("transtype") == PURCHASE).select("prodid", line_amount().alias("amt"))
    b = src.b_transactions.select("prodid", line_amount().alias("amt"))
    amounts = a.unionByName(b).groupBy("prodid").agg(total_or_zero("amt").alias("amount"))
    top = amounts.orderBy(F.desc("amount"), F.asc("prodid")).limit(k)
    w = Window.orderBy(F.desc("amount"), F.asc("prodid"))
    return top.select("prodid", "amount", F.row_number().over(w).cast("bigint").alias("rank"))
