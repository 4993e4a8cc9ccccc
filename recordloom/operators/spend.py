"""Per-customer spend totals.

Totals are plain ``groupBy`` aggregations, so Spark combines them map-side before the
shuffle: a customer holding a large share of all lines (a wholesale account) costs one
partial row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordloom.layouts import IDENTITY

PURCHASE = "PUR"
RETURN = "RET"

#: Amounts and totals end here and at its negative, so that no single line can stop a job.
LARGEST = 2**63 - 1


def line_amount(price: str = "price", quantity: str = "quantity") -> Column:
    """Price times quantity; NULL when either is NULL (the discount is not applied)."""
    beyond = F.when(F.signum(price) * F.signum(quantity) > 0, LARGEST).otherwise(-LARGEST)
    known = F.col(price).isNotNull() & F.col(quantity).isNotNull()
    # The lowest BIGINT counts as beyond the range: it has no negative.
    return F.coalesce(F.nullif(F.try_multiply(price, quantity), F.lit(-LARGEST - 1)), F.when(known, beyond))


def exact(amount: Column | str) -> Column:
    """A BIGINT as a decimal, in which sums and differences don't overflow."""
    return F.col(amount).cast("decimal(19,0)") if isinstance(amount, str) else amount.cast("decimal(19,0)")


def whole(amount: Column) -> Column:
    """A decimal sum as BIGINT, held at the largest or smallest amount."""
    return F.when(amount > LARGEST, LARGEST).when(amount < -LARGEST, -LARGEST).otherwise(amount.cast("bigint"))


def total(amount: Column | str) -> Column:
    """Aggregate: the sum of BIGINT amounts, NULL without any."""
    return whole(F.sum(exact(amount)))


def total_or_zero(amount: Column | str) -> Column:
    """Aggregate: the sum of BIGINT amounts, 0 without any."""
    return F.coalesce(total(amount), F.lit(0).cast("bigint"))


def net_spend_a(a_transactions: DataFrame) -> DataFrame:
    """Purchases, returns and net spend per A custid.

    Only PUR and RET lines count; a custid with neither has no row.  Lines with a NULL
    custid are dropped.  Returns are valued at their own price and quantity.
    """
    amount = line_amount()
    kind = F.col("transtype")
    return (
        a_transactions
        .filter(F.col("custid").isNotNull() & kind.isin(PURCHASE, RETURN))
        .groupBy("custid")
        .agg(
            total_or_zero(F.when(kind == PURCHASE, amount)).alias("purchases"),
            total_or_zero(F.when(kind == RETURN, amount)).alias("returns"),
        )
        .withColumn("net", whole(exact("purchases") - exact("returns")))
    )


def spend_b(b_transactions: DataFrame) -> DataFrame:
    """Total spend and line count per non-NULL B custid; every B line is a purchase."""
    return (
        b_transactions
        .filter(F.col("custid").isNotNull())
        .groupBy("custid")
        .agg(total_or_zero(line_amount()).alias("sum_b"), F.count(F.lit(1)).alias("lines"))
    )


def customer_totals_a(a_customers: DataFrame, net: DataFrame) -> DataFrame:
    """A customer records with their net A total (inner join on custid)."""
    return a_customers.join(net.select("custid", F.col("net").alias("sum_a")), "custid", "inner").select(
        "file", "line_no", "custid", *IDENTITY, "preferred", "sum_a"
    )


def customer_totals_b(b_customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Every B total with its customer records; a total without a record keeps NULL identity."""
    return totals.select("custid", "sum_b").join(
        b_customers.select("custid", *IDENTITY), "custid", "left"
    ).select("custid", *IDENTITY, "sum_b")
