"""Erasing the records of customers who have left, from every landing table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.layouts import C_INFO
from recordloom.plans.extracts import EXTRACTS
from recordloom.sources.landing import Landing, valid_once

# Landing table -> (system, table with the same record format, id column, position column).
HOLDINGS = {
    "a_customer_lines": ("A", "a_customer_lines", "custid", "line_no"),
    "a_transaction_lines": ("A", "a_transaction_lines", "custid", "line_no"),
    "a_customer_extracts": ("A", "a_customer_lines", "custid", "line_no"),
    "b_customer_lines": ("B", "b_customer_lines", "custid", "line_no"),
    "b_transaction_lines": ("B", "b_transaction_lines", "custid", "line_no"),
    "b_customer_extracts": ("B", "b_customer_lines", "custid", "line_no"),
    "c_info_files": ("C", "c_info_files", "id", "offset"),
    "c_info_extracts": ("C", "c_info_files", "id", "offset"),
}


def departed_customers(landing: Landing) -> DataFrame:
    """``system, id`` of customers that their system's extracts once listed, but not the newest two.

    One extract may skip a customer or lose a record, so absence from a single one is no sign.
    """
    parts = []
    for system, (table, source) in EXTRACTS.items():
        raw = landing.raw(table)
        # One row for each extract of the system.
        recent = raw.select("extract_date").distinct().orderBy(F.desc("extract_date")).limit(2)
        old = raw.join(recent, "extract_date", "left_anti")
        new = raw.join(recent, "extract_date", "left_semi")
        number = F.col(HOLDINGS[table][2]).alias("id")
        gone = valid_once(old, source).select(number).distinct().join(valid_once(new, source).select(number), "id", "left_anti")
        parts.append(gone.select(F.lit(system).alias("system"), "id"))
    return reduce(DataFrame.unionByName, parts)


def records_of(landing: Landing, customers: DataFrame) -> DataFrame:
    """Every valid landed record of ``customers`` (``system, id``): source, file, position, system, id."""
    parts = []
    for table, (system, source, number, position) in HOLDINGS.items():
        records = valid_once(landing.raw(table), source).select(
            F.lit(table).alias("source"), "file", F.col(position).alias("position"),
            F.lit(system).alias("system"), F.col(number).alias("id"))
        wanted = customers.filter(F.col("system") == system).select("id")
        parts.append(records.join(wanted, "id", "left_semi").select("source", "file", "position", "system", "id"))
    return reduce(DataFrame.unionByName, parts)


def without_lines(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """Landed lines but those at an erased ``file, position``; the others keep bytes and number."""
    return lines.join(erased.select("file", F.col("position").alias("line_no")), ["file", "line_no"], "left_anti").select(lines.columns)


def without_pieces(files: DataFrame, erased: DataFrame) -> DataFrame:
    """Landed C files with the records at the erased ``file, position`` cut out.

    What is left of a file is put together as hexadecimal text, so the content of one file
    must stay below a gigabyte.
    """
    cuts = erased.groupBy("file").agg(F.array_sort(F.collect_set(F.col("position").cast("int"))).alias("cuts"))
    width = C_INFO.record_length
    joined = files.join(cuts, "file", "left")
    # The stretches between the cuts: from the end of one to the start of the next.
    starts = F.concat(F.array(F.lit(0)), F.transform("cuts", lambda at: at + width))
    ends = F.concat(F.col("cuts"), F.array(F.length("content")))
    kept = F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda s: F.hex(
        F.substring(F.col("content"), s["start"] + 1, F.greatest(s["end"] - s["start"], F.lit(0)))))
    content = F.when(F.col("cuts").isNull(), F.col("content")).otherwise(F.unhex(F.array_join(kept, "")))
    return joined.withColumn("content", content).select(files.columns)
