"""One record for each real person, from customer records that differ in small ways.

Names and addresses are compared without padding and cut to the narrowest system's
fields.  Two records also belong together when one of them leaves a single address field
blank.  Such pairs are never formed: records share a key that leaves the field out, and
the key counts only if one of its records has the field blank.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordloom.functions.text import trim_ws
from recordloom.layouts import A_IDENTITY_WIDTHS, IDENTITY
from recordloom.operators.components import connected_components
from recordloom.operators.spend import net_spend_a, spend_b, total
from recordloom.plans.identity import identity_records
from recordloom.session import ensure_checkpoint_dir
from recordloom.sources.landing import Sources

ADDRESS = [c for c in IDENTITY if c not in ("fname", "lname")]


def compared(field: str) -> Column:
    """A name or address field without padding, cut to the narrowest system's width; NULL as blank."""
    text = trim_ws(F.coalesce(field, F.lit("")))
    return trim_ws(F.substring(text, 1, A_IDENTITY_WIDTHS[field])) if field in A_IDENTITY_WIDTHS else text


def _key(left_out: str | None) -> Column:
    values = [F.lit("").alias(c) if c == left_out else F.col(c) for c in IDENTITY]
    return F.struct(F.lit(left_out or "").alias("left_out"), *values)


def same_person_keys(records: DataFrame) -> DataFrame:
    """``node, key`` for records with ``node`` and IDENTITY: records that share a key are one person."""
    named = records.filter((F.col("fname") != "") & (F.col("lname") != ""))
    partial = named.select("node", F.explode(F.array(*[
        F.struct(_key(c).alias("key"), (F.col(c) == "").alias("blank")) for c in ADDRESS])).alias("k")).select("node", "k.*")
    bridged = partial.join(partial.filter("blank").select("key").distinct(), "key", "left_semi")
    return named.select("node", _key(None).alias("key")).unionByName(bridged.select("node", "key"))


def golden_customers(src: Sources) -> DataFrame:
    """One row for each person across the three systems, with all ids, total spend and income."""
    ensure_checkpoint_dir(src.a_customers.sparkSession)
    node = F.struct("system", "id").alias("node")
    records = identity_records(src).select(
        node, "file", "position", *[compared(c).alias(c) for c in IDENTITY]).checkpoint()
    keys = same_person_keys(records)
    alone = records.select("node", F.lit(None).cast(keys.schema["key"].dataType).alias("key"))
    labels = connected_components(keys.unionByName(alone), "node", "key")

    blanks = reduce(lambda a, b: a + b, [(F.col(c) == "").cast("int") for c in IDENTITY])
    fullest = records.groupBy("node").agg(
        F.min(F.struct(blanks.alias("blanks"), "node", "file", "position", *IDENTITY)).alias("fullest"))
    none = F.lit(None).cast("bigint")
    money = reduce(DataFrame.unionByName, [
        net_spend_a(src.a_transactions).select(F.lit("A").alias("system"), F.col("custid").alias("id"), F.col("net").alias("spend"), none.alias("income")),
        spend_b(src.b_transactions).select(F.lit("B").alias("system"), F.col("custid").alias("id"), F.col("sum_b").alias("spend"), none.alias("income")),
        src.c_info.groupBy("id").agg(F.max("est_income").alias("income")).select(F.lit("C").alias("system"), "id", none.alias("spend"), "income"),
    ]).select(node, "spend", "income")

    def ids(system: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("node.system") == system, F.col("node.id"))))

    people = labels.join(fullest, "node").join(money, "node", "left").groupBy("label").agg(
        ids("A").alias("a_custids"), ids("B").alias("b_custids"), ids("C").alias("c_ids"),
        F.min("fullest").alias("fullest"), total("spend").alias("purchases"), F.max("income").alias("est_income"))
    return people.select(
        F.col("label.system").alias("source"), F.col("label.id").alias("id"), "a_custids", "b_custids", "c_ids",
        *[F.col(f"fullest.{c}").alias(c) for c in IDENTITY], "purchases", "est_income")
