"""Sinks: the headerless pipe-delimited export and typed Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from recordloom.plans.consolidation import OUTPUT_COLUMNS
from recordloom.sources.folders import replace_folder


def delimited_value(col: Column, is_text: bool) -> Column:
    """One field as written: NULL and '' as nothing; quoted when it holds |, ", CR or LF."""
    text = F.coalesce(col.cast("string"), F.lit(""))
    if not is_text:
        return text
    needs_quotes = text.rlike('[|"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def delimited_lines(df: DataFrame, columns: list[str] = OUTPUT_COLUMNS, sep: str = "|") -> DataFrame:
    """One text line per row: the columns joined by ``sep`` with minimal quoting."""
    types = {f.name: f.dataType for f in df.schema.fields}
    values = [delimited_value(F.col(c), isinstance(types[c], StringType)) for c in columns]
    return df.select(F.concat_ws(sep, *values).alias("line"))


def write_lines(lines: DataFrame, path: str) -> str:
    """Write a folder of UTF-8 text part files, one line per record, no header.

    The folder replaces the one of an earlier run (see :mod:`recordloom.sources.folders`),
    so any reader of ``path`` gets each line once.  Returns ``path``.
    """
    return replace_folder(lines.sparkSession, path,
                          lambda folder: lines.write.option("lineSep", "\n").text(folder))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a typed Parquet table that replaces the one of an earlier run.  Returns ``path``."""

    def write(folder: str) -> None:
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(folder)

    return replace_folder(df.sparkSession, path, write)


def append_new(df: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet.

    Re-running a load over the same landings therefore adds nothing.  ``key`` starts
    with ``file``: only the existing keys of the files being loaded are compared, so a
    large table is not shuffled whole for a small new drop.  An interrupted run leaves
    no partial output behind (Spark commits a write job as a whole).
    """
    spark = df.sparkSession
    try:
        existing = spark.read.parquet(path).select(*key)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        df.write.mode("append").parquet(path)
        return
    files = df.select("file").distinct()
    relevant = existing.join(files, "file", "left_semi")
    df.join(relevant, key, "left_anti").write.mode("append").parquet(path)
