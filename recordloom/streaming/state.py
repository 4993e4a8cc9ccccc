"""State that streaming jobs keep between batches, as tables in the output folder.

A state table is a sum of changes: every batch adds a few rows, and rows that belong
together can be folded into one. After every few batches all rows so far are folded into a
base, so a reader opens one base and a bounded number of later batches, however long the
job has been running. A batch that runs again after a failure sees only what came before
it and replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordloom.sources.folders import children
from recordloom.sources.landing import each_key_once
from recordloom.sources.versions import current_folder, current_slot_folders, current_slots, write_version


@dataclass
class StateTable:
    """Rows of ``schema`` under ``path``; ``fold`` brings rows of several batches together, in any grouping."""

    spark: SparkSession
    path: str
    schema: T.StructType
    fold: Callable[[DataFrame], DataFrame]
    #: Batches from one base to the next.
    every: int = 10

    def _era(self, number: int) -> str:
        return f"{self.path}/era={number}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of one batch; every ``every`` batches, start anew from a folded base."""
        number = batch_id // self.every
        if number and current_folder(self.spark, f"{self._era(number)}/base") is None:
            self._commit(self.fold(self.read(batch_id - 1)), f"{self._era(number)}/base")
        self._commit(rows, self._era(number), {"batch_id": batch_id})

    def _commit(self, rows: DataFrame, path: str, parts: dict | None = None) -> None:
        write_version(self.spark, path, lambda folder: rows.select(self.schema.names).write.parquet(folder), parts)

    def last_batch(self) -> int:
        """The last batch written, or -1."""
        number = self._last_era()
        return max(current_slots(self.spark, self._era(number), "batch_id"), default=number * self.every - 1)

    def _last_era(self) -> int:
        eras = [int(name.removeprefix("era=")) for name in children(self.spark, self.path) if name.startswith("era=")]
        return max(eras, default=0)

    def folders(self, last: int | None = None) -> list[str]:
        """What a reader opens for the state after batch ``last``, by default the last one."""
        if last is None:
            number = self._last_era()
        else:
            number = max(last, 0) // self.every
        base = current_folder(self.spark, f"{self._era(number)}/base")
        later = current_slot_folders(self.spark, self._era(number), "batch_id", number * self.every, last)
        if number and base is None:
            # No batch of this era was written yet, since the base comes first.
            return self.folders(number * self.every - 1)
        return ([base] if base else []) + later

    def read(self, last: int | None = None) -> DataFrame:
        """All rows up to batch ``last``, not yet folded."""
        return self._open(self.folders(last))

    def since(self, batch_id: int) -> DataFrame:
        """The rows of all batches after ``batch_id``."""
        eras = range((batch_id + 1) // self.every, self._last_era() + 1)
        return self._open([f for n in eras for f in current_slot_folders(self.spark, self._era(n), "batch_id", batch_id + 1)])

    def _open(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return reduce(DataFrame.unionByName, [self.spark.read.schema(self.schema).parquet(f) for f in folders])


# --- which landed records have been counted -------------------------------------------

#: Positions of one file are kept as ranges within stretches of this length, so no task has to order a whole large file.
STRETCH = 1 << 16

LANDED = T.StructType([
    T.StructField("system", T.StringType()), T.StructField("file", T.StringType()),
    T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
])


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of positions with those that touch joined, within each stretch of a file."""
    stretch = Window.partitionBy("system", "file", F.floor(F.col("first") / STRETCH)).orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(stretch) + 1, F.lit(True)).cast("int")
    numbered = ranges.withColumn("_start", starts).withColumn("_range", F.sum("_start").over(stretch))
    return numbered.groupBy("system", "file", F.floor(F.col("first") / STRETCH), "_range").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).select(LANDED.names)


def spans_of(positions: DataFrame) -> DataFrame:
    """First, last and number of the distinct positions (``system, file, place``) in each stretch of a file."""
    return positions.groupBy("system", "file", F.floor(F.col("place") / STRETCH).alias("_stretch")).agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.count("place").alias("_places"))


def ranges_of(positions: DataFrame, spans: DataFrame) -> DataFrame:
    """The ranges that distinct positions form within each stretch of a file, given their ``spans_of``.

    A stretch that landed without a gap is one range; only positions of the others are put in order.
    """
    whole = F.col("_places") == F.col("last") - F.col("first") + 1
    ranges, broken = spans.filter(whole).select(LANDED.names), spans.filter(~whole)
    if broken.isEmpty():
        return ranges
    key = ["system", "file", "_stretch"]
    rest = positions.withColumn("_stretch", F.floor(F.col("place") / STRETCH)).join(broken.select(*key), key, "left_semi")
    single = rest.select("system", "file", F.col("place").alias("first"), F.col("place").alias("last"))
    return ranges.unionByName(joined_ranges(single))


def landed_ledger(spark: SparkSession, path: str) -> StateTable:
    """The ledger of a stream: for every landed file the ranges of positions that have been counted."""
    return StateTable(spark, path, LANDED, joined_ranges)


def each_once(write: Callable[[DataFrame, int], None], path: str, step: int = 1) -> Callable[[DataFrame, int], None]:
    """``write`` for batches of parsed records, given only records that were not counted before.

    Batches have system, file and a position: line_no, or offset, which grows by ``step``.
    A record landed again, in the same batch or any later one, is left out.  What has been
    counted is kept in the ledger under ``path``, which grows with the files landed.  A batch
    is kept while it is written, so streams should hold only the columns that ``write`` uses.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        ledger = landed_ledger(batch.sparkSession, path)
        position = "offset" if "offset" in batch.columns else "line_no"
        place = F.floor(F.col(position) / step)
        counted = ledger.read(batch_id - 1) if batch_id else None
        fresh = each_key_once(batch, ["system", "file", position])
        if counted is not None:
            known = counted.select(F.col("system").alias("_system"), F.col("file").alias("_file"), "first", "last")
            same = (F.col("system") == F.col("_system")) & (F.col("file") == F.col("_file"))
            fresh = fresh.join(known, same & place.between(F.col("first"), F.col("last")), "left_anti")
        fresh = fresh.persist()
        positions = fresh.select("system", "file", place.alias("place"))
        spans = spans_of(positions).persist()
        try:
            write(fresh, batch_id)
            ledger.write(ranges_of(positions, spans), batch_id)
        finally:
            spans.unpersist()
            fresh.unpersist()

    return run
