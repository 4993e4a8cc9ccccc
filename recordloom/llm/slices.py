"""Even slices of groups, so that no task has to hold a whole hot group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slice_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group: its keys, n (rows) and slices, the number of slices to deal it into.

    A slice holds no more rows than a shuffle partition does on average. The slices of all
    groups together are at most as many as the groups and the partitions.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 1
    return counts.withColumn("slices", F.ceil(F.col("n") * parts / F.lit(total)).cast("long"))
