"""Landing tables and the typed source tables parsed from them.

A landing table holds raw file drops as Parquet: ``file, line_no, arrived_at, record``
for line files and ``file, arrived_at, content`` for C files.  A row landed twice
(same file and line number, or the same C file) counts once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.layouts import A_CUSTOMERS, A_TRANSACTIONS, B_CUSTOMERS, B_TRANSACTIONS, C_INFO
from recordloom.sources.parsing import (
    BOOKKEEPING,
    parse_delimited_lines,
    parse_fixed_length_records,
    parse_fixed_width_lines,
)

LINE_KEY = ["file", "line_no"]
RECORD_KEY = ["file", "offset"]

# Landing table -> (parser, layout, record key) for each source.
SOURCES = {
    "a_customer_lines": (parse_fixed_width_lines, A_CUSTOMERS, LINE_KEY),
    "a_transaction_lines": (parse_fixed_width_lines, A_TRANSACTIONS, LINE_KEY),
    "b_customer_lines": (parse_delimited_lines, B_CUSTOMERS, LINE_KEY),
    "b_transaction_lines": (parse_delimited_lines, B_TRANSACTIONS, LINE_KEY),
    "c_info_files": (parse_fixed_length_records, C_INFO, RECORD_KEY),
}


def each_key_once(rows: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with one row of each ``key``, which ends with a position.

    Rows are dealt out by key before copies are looked for, so they are sorted once and not
    in the sending tasks as well.  Positions come first in that order: few are equal, whereas
    file names start alike and are slow to compare.
    """
    order = key[::-1]
    return rows.repartition(*order).dropDuplicates(order)


def parse_landing(raw: DataFrame, table: str) -> DataFrame:
    """Parse one landing table; every landed record once, with bookkeeping columns."""
    parser, layout, key = SOURCES[table]
    return each_key_once(parser(raw, layout), key)


def valid_records(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid records (blank lines and invalid records removed)."""
    return parsed.filter(~F.col("_skipped") & F.col("_reason").isNull()).drop(*BOOKKEEPING)


def valid_once(raw: DataFrame, table: str) -> DataFrame:
    """Valid records of landed rows in ``table``'s format, each once.

    Copies are removed before invalid records. Spark moves a filter past a projection by
    copying the expressions it needs, so a filter right above the parser would parse each
    record twice; none moves past the aggregation that removes copies.
    """
    return valid_records(parse_landing(raw, table))


def invalid_records(parsed: DataFrame, source: str) -> DataFrame:
    """Quarantine rows: source, file, position, reason, field, record."""
    position = "offset" if "offset" in parsed.columns else "line_no"
    return parsed.filter(F.col("_reason").isNotNull()).select(
        F.lit(source).alias("source"),
        "file",
        F.col(position).alias("position"),
        F.col("_reason").alias("reason"),
        F.col("_field").alias("field"),
        F.col("_record").alias("record"),
    )


@dataclass
class Landing:
    """The five landing tables under one folder, ``<root>/<table>.parquet``."""

    spark: SparkSession
    root: str

    def raw(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}.parquet")

    def parsed(self, table: str) -> DataFrame:
        return parse_landing(self.raw(table), table)

    def valid(self, table: str) -> DataFrame:
        return valid_once(self.raw(table), table)

    @cached_property
    def sources(self) -> "Sources":
        return Sources(
            a_customers=self.valid("a_customer_lines"),
            a_transactions=self.valid("a_transaction_lines"),
            b_customers=self.valid("b_customer_lines"),
            b_transactions=self.valid("b_transaction_lines"),
            c_info=self.valid("c_info_files"),
        )


@dataclass
class Sources:
    """Valid typed records of the five sources, however they were obtained."""

    a_customers: DataFrame
    a_transactions: DataFrame
    b_customers: DataFrame
    b_transactions: DataFrame
    c_info: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> "Sources":
        """Typed tables written by the load jobs under ``root``, with :func:`sinks.append_new`."""
        return cls(*(spark.read.parquet(f"{root}/{name}") for name in TYPED_TABLES))


# Names of the typed tables that the load jobs write, in Sources field order.
TYPED_TABLES = ["a_customers", "a_transactions", "b_customers", "b_transactions", "c_info"]
