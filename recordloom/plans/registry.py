"""Durable ids for people over the archive of extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.layouts import IDENTITY
from recordloom.operators.components import link_components
from recordloom.operators.linkage import all_present
from recordloom.plans.extracts import EXTRACTS, dated_records
from recordloom.session import ensure_checkpoint_dir
from recordloom.sources.landing import Landing


def person_registry(landing: Landing) -> DataFrame:
    """Which person each customer id belonged to, and from which extract to which.

    Ids that ever had the same complete name and address are one person, directly or through
    others. The id known first stands for the person, so a newer extract can merge two
    people but never renames or splits one: it only adds rows and ends open ones.

    The work on each extract date is on the links that are new with it. They join people
    already found, not their records.
    """
    ensure_checkpoint_dir(landing.spark)
    records = reduce(DataFrame.unionByName, [
        dated_records(landing, s).select(F.lit(s).alias("system"), "id", "extract_date", *IDENTITY) for s in EXTRACTS])
    held = records.groupBy("system", "id", *IDENTITY).agg(F.min("extract_date").alias("day")).checkpoint()
    # Ids in the order in which they may stand for a person.
    ids = held.groupBy("system", "id").agg(F.min("day").alias("first")).select(
        "system", "id", F.struct("first", "system", "id").alias("node")).checkpoint()

    # Everyone with an identity links to whoever had it first, on the day of getting it.
    holders = held.filter(all_present(IDENTITY)).join(ids, ["system", "id"]).select("day", "node", *IDENTITY)
    hubs = holders.groupBy(*IDENTITY).agg(F.min(F.struct("day", "node"))["node"].alias("hub"))
    links = holders.join(hubs, IDENTITY).filter("node != hub").groupBy("node", "hub").agg(F.min("day").alias("day")).checkpoint()

    current, ended = None, []
    for (day,) in held.select("day").distinct().orderBy("day").collect():  # one for each extract date
        on = F.lit(day)
        added = ids.filter(F.col("node.first") == on).select("node", F.col("node").alias("person"), on.alias("valid_from"))
        present = added if current is None else current.unionByName(added)
        one = present.select("node", F.col("person").alias("one"))
        other = present.select(F.col("node").alias("hub"), F.col("person").alias("other"))
        merged = link_components(links.filter(F.col("day") == on).join(one, "node").join(other, "hub").select("one", "other"))
        found = present.join(merged.toDF("person", "merged_into"), "person", "left").checkpoint()
        moved = F.col("merged_into").isNotNull()
        ended.append(found.filter(moved & (F.col("valid_from") < on)).select("node", "person", "valid_from", on.alias("valid_to")))
        current = found.select("node", F.coalesce("merged_into", "person").alias("person"),
                               F.when(moved, on).otherwise(F.col("valid_from")).alias("valid_from"))
    if current is None:
        current = ids.select("node", F.col("node").alias("person"), F.lit(None).cast("date").alias("valid_from"))
    rows = reduce(DataFrame.unionByName, ended, current.withColumn("valid_to", F.lit(None).cast("date")))
    return rows.select("node.system", "node.id", F.col("person.system").alias("person_system"),
                       F.col("person.id").alias("person_id"), "valid_from", "valid_to")
