"""Customer extracts over time: what changed, since when, and what it means downstream.

An extract table is an archive: each system lands a full customer extract every few
months, and ``extract_date`` names the day it describes.  An id may occur several times
in one extract; its last record by file and position stands for it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordloom.layouts import IDENTITY
from recordloom.operators.spend import total, total_or_zero
from recordloom.plans.consolidation import DEFAULT, OUTPUT_COLUMNS, Thresholds, consolidate_customers
from recordloom.plans.reports import transaction_dates
from recordloom.sources.landing import Landing, Sources, invalid_records, parse_landing, valid_once

# System -> (extract table, landing table with the same record format).
EXTRACTS = {
    "A": ("a_customer_extracts", "a_customer_lines"),
    "B": ("b_customer_extracts", "b_customer_lines"),
    "C": ("c_info_extracts", "c_info_files"),
}


def dated_records(landing: Landing, system: str) -> DataFrame:
    """Valid records of a system's extracts: id, extract_date, file, position, arrived_at and IDENTITY."""
    table, source = EXTRACTS[system]
    # The parsers hand `file` on as it is, so the extract's date travels inside it.
    dated = landing.raw(table).withColumn("file", F.struct("file", "extract_date"))
    number, position = ("id", "offset") if system == "C" else ("custid", "line_no")
    return valid_once(dated, source).select(
        F.col(number).alias("id"), F.col("file.extract_date").alias("extract_date"), F.col("file.file").alias("file"),
        F.col(position).alias("position"), "arrived_at", *IDENTITY)


def standing_records(landing: Landing, system: str) -> DataFrame:
    """``system, id, extract_date, arrived_at`` and IDENTITY: one record for each id and extract."""
    last = F.max_by(F.struct("arrived_at", *IDENTITY), F.struct("file", "position"))
    return (
        dated_records(landing, system).groupBy("id", "extract_date").agg(last.alias("last"))
        .select(F.lit(system).alias("system"), "id", "extract_date", "last.*")
    )


def quarantined_extracts(landing: Landing) -> DataFrame:
    """Every invalid record of the extract tables with its rejection reason."""
    return reduce(DataFrame.unionByName, [
        invalid_records(parse_landing(landing.raw(table), source), table) for table, source in EXTRACTS.values()])


def _differs(before: str) -> Column:
    """Whether any identity field differs from the one in the struct ``before`` (NULL equals NULL)."""
    return reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"{before}.{c}")) for c in IDENTITY])


def extract_changes(landing: Landing) -> DataFrame:
    """Ids whose name or address differs between two consecutive extracts of their system."""
    by_id = Window.partitionBy("id").orderBy("extract_date")
    parts = []
    for system, (table, _) in EXTRACTS.items():
        # One row for each extract of the system, so the window over all of them is small.
        dates = landing.raw(table).select("extract_date").distinct().withColumn(
            "previous_date", F.lag("extract_date").over(Window.orderBy("extract_date")))
        records = standing_records(landing, system).withColumn(
            "before", F.lag(F.struct("extract_date", *IDENTITY)).over(by_id))
        pairs = records.join(dates, "extract_date").filter(F.col("before.extract_date") == F.col("previous_date"))
        parts.append(pairs.filter(_differs("before")))
    fields = F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(f"before.{c}").alias("old"), F.col(c).alias("new")) for c in IDENTITY])
    changes = F.filter(fields, lambda f: ~f["old"].eqNullSafe(f["new"]))
    return reduce(DataFrame.unionByName, parts).withColumn("changes", changes).select(
        "system", "id", "previous_date", "extract_date", F.col("changes.name").alias("changed"),
        F.col("changes.old").alias("old_values"), F.col("changes.new").alias("new_values"))


def customer_history(landing: Landing, systems: str = "ABC") -> DataFrame:
    """The name and address versions of every id, in the order of the extracts.

    A version lasts over all consecutive records with the same identity; extracts that
    lack the id do not end it.
    """
    records = reduce(DataFrame.unionByName, [standing_records(landing, s) for s in systems])
    by_id = Window.partitionBy("system", "id").orderBy("extract_date")
    whole = Window.partitionBy("system", "id")
    starts = (
        records.withColumn("before", F.lag(F.struct("extract_date", *IDENTITY)).over(by_id))
        .withColumn("final_date", F.max("extract_date").over(whole))
        .filter(F.col("before").isNull() | _differs("before"))
    )
    return starts.select(
        "system", "id", F.row_number().over(by_id).cast("bigint").alias("version"), *IDENTITY,
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(by_id).alias("valid_to"),
        F.coalesce(F.lead("before.extract_date").over(by_id), "final_date").alias("last_seen"))


def spend_by_residence(landing: Landing) -> DataFrame:
    """Monthly net spend per voivodship in which the customer lived on the day of the transaction.

    Lines are summed per customer and day first, so a wholesale account brings one row a
    day to the join, and the versions of a customer travel as one short array.
    """
    lines = transaction_dates(landing.sources).filter(F.col("counted") & F.col("tdate").isNotNull())
    days = lines.groupBy("system", "custid", "tdate").agg(
        total("amount").alias("amount"), F.count(F.lit(1)).alias("lines"))
    version = F.struct("version", F.to_date("valid_from").alias("since"), "voivodship")
    homes = customer_history(landing, "AB").groupBy("system", F.col("id").alias("custid")).agg(
        F.array_sort(F.collect_list(version)).alias("homes"))
    known = F.filter("homes", lambda home: home["since"] <= F.col("tdate"))
    home = F.coalesce(F.get(known, F.size(known) - 1), F.get("homes", F.lit(0)))
    return (
        days.join(homes, ["system", "custid"], "left")
        .groupBy("system", F.trunc("tdate", "month").alias("month"), home["voivodship"].alias("voivodship"))
        .agg(total_or_zero("amount").alias("amount"),
             F.sum("lines").alias("lines"), F.count_distinct("custid").alias("customers"))
    )


def sources_as_of(landing: Landing, day: dt.date) -> Sources:
    """Each system's latest extract up to ``day``, and the transactions landed by its end."""

    def extract(system: str) -> DataFrame:
        table, source = EXTRACTS[system]
        raw = landing.raw(table)
        latest = raw.filter(F.col("extract_date") <= F.lit(day)).agg(F.max("extract_date")).first()[0]
        return valid_once(raw.filter(F.col("extract_date") == F.lit(latest).cast("date")).drop("extract_date"), source)

    def landed(table: str) -> DataFrame:
        end = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
        return valid_once(landing.raw(table).filter(F.col("arrived_at") < end), table)

    return Sources(extract("A"), landed("a_transaction_lines"), extract("B"), landed("b_transaction_lines"), extract("C"))


def newest_dates(landing: Landing, until: dt.date | None = None) -> list[dt.date]:
    """The newest two extract dates of all systems together, up to ``until`` if given, newest first."""
    dates = reduce(DataFrame.union, [landing.raw(table).select("extract_date") for table, _ in EXTRACTS.values()])
    if until is not None:
        dates = dates.filter(F.col("extract_date") <= F.lit(until))
    return [r[0] for r in dates.distinct().orderBy(F.desc("extract_date")).limit(2).collect()]


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of which ``new`` holds more copies (added) or fewer (removed) than ``old``."""
    copies = new.withColumn("n", F.lit(1)).unionByName(old.withColumn("n", F.lit(-1)))
    surplus = copies.groupBy(*new.columns).agg(F.sum("n").alias("n")).filter("n != 0")
    return surplus.select(
        F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("copies"), *new.columns)


def consolidated_delta(landing: Landing, p: Thresholds = DEFAULT, day: dt.date | None = None,
                       previous: dt.date | None = None) -> DataFrame:
    """What changes in the consolidated table between ``previous`` and ``day``.

    By default ``day`` is the newest extract date and ``previous`` the newest one before
    ``day``.  Without an earlier extract, the old table is empty.
    """
    if day is None:
        day = next(iter(newest_dates(landing)), dt.date.min)
    if previous is None:
        previous = next((date for date in newest_dates(landing, day) if date < day), None)
    new = consolidate_customers(sources_as_of(landing, day), p).select(OUTPUT_COLUMNS)
    old = new.limit(0) if previous is None else consolidate_customers(sources_as_of(landing, previous), p).select(OUTPUT_COLUMNS)
    return table_changes(old, new)
