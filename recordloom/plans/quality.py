"""Data quality over the landings: quarantine, per-file validation and transcoding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.functions.text import strip_cr
from recordloom.sources.codepages import decode, from_latin1, latin1
from recordloom.sources.landing import LINE_KEY, SOURCES, Landing, each_key_once, invalid_records
from recordloom.sources.parsing import frame_records


def quarantine_records(landing: Landing) -> DataFrame:
    """Every invalid landed record of the five sources with its rejection reason."""
    parts = [invalid_records(landing.parsed(t), t) for t in SOURCES]
    return reduce(DataFrame.unionByName, parts)


def validation_summary(landing: Landing) -> DataFrame:
    """Per landed file: records, valid, invalid, skipped and repeated landings.

    One pass per source: parsed records are grouped by record key, which removes
    repeated landings and counts them in the same aggregation; a small per-file
    aggregate follows.
    """
    parts = []
    for table, (parser, layout, key) in SOURCES.items():
        per_record = parser(landing.raw(table), layout).groupBy(*key).agg(
            F.min("arrived_at").alias("arrived_at"),
            F.first("_skipped").alias("_skipped"),
            F.first("_reason").alias("_reason"),
            F.count(F.lit(1)).alias("_copies"),
        )
        # A C file lands whole, so each of its records has as many copies as landings.
        repeats = (F.max("_copies") - 1) if layout.record_length else F.sum(F.col("_copies") - 1)
        per_file = per_record.groupBy("file").agg(
            F.min("arrived_at").alias("arrived_at"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_skipped")).alias("skipped"),
            F.count_if(F.col("_reason").isNotNull()).alias("invalid"),
            repeats.cast("bigint").alias("repeats"),
        )
        if layout.record_length:
            per_file = _with_empty_files(per_file, landing.raw(table))
        parts.append(per_file.select(
            F.lit(table).alias("source"), "file", "arrived_at", "records",
            (F.col("records") - F.col("skipped") - F.col("invalid")).alias("valid"),
            "invalid", "skipped", "repeats",
        ))
    return reduce(DataFrame.unionByName, parts)


def _with_empty_files(per_file: DataFrame, files: DataFrame) -> DataFrame:
    """Add the landed files without content, which have no record to count."""
    zero = F.lit(0).cast("bigint")
    empty = files.filter(F.length("content") == 0).groupBy("file").agg(
        F.min("arrived_at").alias("arrived_at"), zero.alias("records"), zero.alias("skipped"), zero.alias("invalid"),
        (F.count(F.lit(1)) - 1).alias("repeats"))
    return per_file.unionByName(empty)


def files_for_review(summary: DataFrame) -> DataFrame:
    """Files of the validation summary that hold at least one invalid record."""
    return summary.filter(F.col("invalid") > 0)


def transcode_source(landing: Landing, table: str) -> DataFrame:
    """file, position and text of every distinct record landed in ``table``, otherwise untouched.

    Lines lose one trailing CR; C files are cut into 307-byte records (plus any partial
    tail).  Nothing is trimmed or re-cased, and blank lines stay.
    """
    _, layout, _ = SOURCES[table]
    raw = landing.raw(table)
    if layout.record_length:
        records = frame_records(raw.dropDuplicates(["file"]), layout.record_length)
        return records.select("file", F.col("offset").alias("position"), decode(F.col("record"), layout.codepage).alias("text"))
    text = from_latin1(strip_cr(latin1(F.col("record"))), layout.codepage)
    lines = each_key_once(raw.select(*LINE_KEY, "record"), LINE_KEY)
    return lines.select("file", F.col("line_no").alias("position"), text.alias("text"))


def transcode_to_utf8(landing: Landing) -> DataFrame:
    """The records of all five sources as Unicode text (see :func:`transcode_source`)."""
    return reduce(DataFrame.unionByName, [
        transcode_source(landing, table).select(F.lit(table).alias("source"), "*") for table in SOURCES])
