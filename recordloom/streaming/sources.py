"""Landing tables read as streams and parsed as rows arrive.

A landing table is a folder that receives Parquet files as legacy drops land; the file
source reads new files in arrival order and never splits one file across micro-batches.
A landing row can arrive twice, however far apart; the streams hold every arrival, and
:func:`recordloom.streaming.state.each_once` counts each row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordloom.sources.landing import SOURCES

LINE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("record", T.BinaryType()),
])
FILE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

TRANSACTION_COLUMNS = [
    "system", "file", "line_no", "arrived_at", "transid", "transtype", "transdate", "custid",
    "prodid", "quantity", "price", "discount", "returnid", "reason",
]


def landing_stream(spark: SparkSession, root: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw landing rows of ``table``, which may be files or folders of part files under ``root``."""
    _, layout, _ = SOURCES[table]
    schema = FILE_SCHEMA if layout.record_length else LINE_SCHEMA
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root}/{table}*")


def parsed_stream(spark: SparkSession, root: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed rows of one landing table as they arrive, repeats included."""
    parser, layout, _ = SOURCES[table]
    return parser(landing_stream(spark, root, table, max_files_per_trigger), layout)


def transaction_stream(spark: SparkSession, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed A and B transaction lines in one stream, aligned to one schema.

    B lines are purchases; they have no discount, return id or reason.
    """
    a = parsed_stream(spark, root, "a_transaction_lines", max_files_per_trigger).withColumn(
        "system", F.lit("A"))
    b = parsed_stream(spark, root, "b_transaction_lines", max_files_per_trigger).select(
        "*",
        F.lit("B").alias("system"),
        F.lit("PUR").alias("transtype"),
        *[F.lit(None).cast("string").alias(c) for c in ("discount", "returnid", "reason")],
    )
    keep = TRANSACTION_COLUMNS + ["_skipped", "_reason", "_field", "_record"]
    return a.select(*keep).unionByName(b.select(*keep))
