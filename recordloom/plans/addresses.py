"""Addresses: a directory of dwellings, and corrections that one system can give another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordloom.functions.text import WHITESPACE
from recordloom.layouts import IDENTITY
from recordloom.plans.extracts import EXTRACTS, standing_records
from recordloom.plans.identity import identity_records
from recordloom.plans.people import compared
from recordloom.sources.landing import Landing, Sources

# Words that say what kind of road or estate a street name is.
STREET_KINDS = ["UL.", "AL.", "OS."]

ADDRESS_PARTS = ["kind", "street", "house_number", "flat_number"]


def address_parts(street_address: str) -> list[Column]:
    """The kind of street, its name, the house and the flat number, each NULL if missing.

    The house number is the first word after the name's first that begins with a digit, so
    ``UL. 3 MAJA 5/7`` is house 5, flat 7 in 3 MAJA. A flat follows a slash or ``M.``.
    """
    words = F.split(street_address, f"[{WHITESPACE}]+")
    kind = F.when(F.get(words, F.lit(0)).isin(STREET_KINDS) & (F.size(words) > 1), F.get(words, F.lit(0)))
    others = F.when(kind.isNotNull(), F.slice(words, 2, F.size(words))).otherwise(words)
    # Counted from 1; 0 without a number.
    at = F.array_position(F.transform(others, lambda word, i: (i > 0) & word.rlike("^[0-9]")), True).cast("int")
    name = F.when(at > 0, F.slice(others, F.lit(1), at - 1)).otherwise(others)
    number = F.when(at > 0, F.get(others, at - 1))
    house = F.substring_index(number, "/", 1)
    after_slash = F.nullif(F.substring(number, F.length(house) + 2, F.length(number)), F.lit(""))
    after_mark = F.when((at > 0) & (F.get(others, at) == "M."), F.get(others, at + 1))
    values = [kind, F.array_join(name, " "), house, F.coalesce(after_slash, after_mark)]
    return [value.alias(part) for value, part in zip(values, ADDRESS_PARTS)]


def address_directory(src: Sources) -> DataFrame:
    """One row for each dwelling, with the ids of all customers registered there and the number of people."""
    records = identity_records(src).select("system", "id", *[compared(c).alias(c) for c in IDENTITY])
    dwellings = records.filter("street_address != ''").select(
        "system", "id", "fname", "lname", "voivodship", "district", "postcode", *address_parts("street_address"))

    def ids(system: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("system") == system, F.col("id"))))

    return dwellings.groupBy("voivodship", "district", "postcode", *ADDRESS_PARTS).agg(
        ids("A").alias("a_custids"), ids("B").alias("b_custids"), ids("C").alias("c_ids"),
        F.count_distinct(F.struct("fname", "lname")).alias("people"))


def address_corrections(landing: Landing) -> DataFrame:
    """Ids whose name or address is out of date, with the newer values that another system has.

    An id is out of date if an id of another system once had the same name and address and
    has since changed to values that the first never had. Changes are first gathered by old
    and new values, so people who share a name and address are never paired with each other.
    """
    values = F.struct(*[compared(c).alias(c) for c in IDENTITY])
    people, current = [], []
    for system, (table, _) in EXTRACTS.items():
        # One entry for each extract that lists the id, oldest first.
        seen = F.array_sort(F.collect_list(F.struct("extract_date", values.alias("values"))))
        ids = standing_records(landing, system).groupBy("system", "id").agg(seen.alias("seen")).select(
            "*", F.element_at("seen", -1)["extract_date"].alias("last_date"), F.element_at("seen", -1)["values"].alias("latest"))
        ids = ids.filter(reduce(lambda a, b: a & b, [F.col("latest")[c] != "" for c in IDENTITY]))
        newest = landing.raw(table).agg(F.max("extract_date").alias("last_date"))
        people.append(ids)
        current.append(ids.join(newest, "last_date", "left_semi"))

    latest = F.col("latest")
    since = F.array_min(F.filter("seen", lambda s: s["values"] == latest))["extract_date"]
    before = F.array_distinct(F.filter(F.col("seen.values"), lambda v: v != latest))
    changes = (
        reduce(DataFrame.unionByName, people)
        .select(F.col("system").alias("knows"), latest.alias("newer"), since.alias("since"), F.explode(before).alias("latest"))
        .groupBy("latest", "newer", "knows").agg(F.min("since").alias("since"))
    )
    outdated = reduce(DataFrame.unionByName, current).join(changes, "latest").filter(
        (F.col("system") != F.col("knows")) & ~F.array_contains(F.col("seen.values"), F.col("newer")))
    changed = F.array_compact(F.array(*[F.when(latest[c] != F.col("newer")[c], F.lit(c)) for c in IDENTITY]))
    return (
        outdated.groupBy("system", "id", "latest", "newer")
        .agg(F.array_sort(F.collect_set("knows")).alias("known_to"), F.min("since").alias("known_since"))
        .select("system", "id", "newer.*", changed.alias("changed"), "known_to", "known_since")
    )
