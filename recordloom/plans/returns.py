"""Returns checked against the purchases they claim to undo."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.functions.text import parse_bigint
from recordloom.operators.spend import PURCHASE, RETURN, exact, line_amount
from recordloom.session import ensure_checkpoint_dir


def return_audit(a_transactions: DataFrame) -> DataFrame:
    """One row for each return of system A, with the first fault found in ``status``.

    ``uncited``: the return names no purchase; ``unknown``: there is no such purchase;
    ``other_customer`` and ``other_product``: it was someone else's, or of something else;
    ``over_refunded``: all returns of that purchase, customer and product together are
    worth more than was paid; ``ok``: none of these.

    Purchases and returns are summed once for each purchase, customer and product, and only
    these sums meet the returns. The lines are checkpointed, so that they are parsed once.
    """
    ensure_checkpoint_dir(a_transactions.sparkSession)
    returned, kind = F.col("transtype") == RETURN, F.col("transtype")
    cited, _ = parse_bigint(F.col("returnid"))
    lines = a_transactions.filter(kind.isin(PURCHASE, RETURN)).select(
        "transtype", "file", "line_no", "transid", "custid", "returnid", "prodid",
        F.coalesce(line_amount(), F.lit(0)).alias("amount"),
        F.when(returned, cited).otherwise(F.col("transid")).alias("purchase")).checkpoint()

    paid, refunded = F.sum(F.when(~returned, exact("amount"))), F.sum(F.when(returned, exact("amount")))
    bought = (
        lines.filter("purchase IS NOT NULL").groupBy("purchase", "custid", "prodid")
        .agg(paid.alias("paid"), refunded.alias("refunded")).filter("paid IS NOT NULL")
    )
    products = bought.select("purchase", "custid", "prodid", (F.col("refunded") > F.col("paid")).alias("over"))
    customers = bought.select("purchase", "custid", F.lit(True).alias("same_customer")).distinct()
    purchases = bought.select("purchase", F.lit(True).alias("known")).distinct()
    status = (
        F.when(F.col("purchase").isNull(), "uncited").when(F.col("known").isNull(), "unknown")
        .when(F.col("same_customer").isNull(), "other_customer")
        .when(F.col("bought").isNull(), "other_product").when(F.col("over"), "over_refunded").otherwise("ok")
    )
    return (
        lines.filter(returned)
        .join(products.withColumn("bought", F.lit(True)), ["purchase", "custid", "prodid"], "left")
        .join(customers, ["purchase", "custid"], "left")
        .join(purchases, "purchase", "left")
        .select("file", "line_no", "transid", "custid", "returnid", "amount", status.alias("status"))
    )
