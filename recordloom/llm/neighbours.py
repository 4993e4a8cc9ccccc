"""The next row in a total order, without bringing all rows to one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """`rows` with the column `name`: the value of the row with the next smaller key; after the smallest key, the largest.

    Keys are numbers without repeats. Rows with a null key follow one another and get null
    at their end. The rows are dealt into ranges of the key, each of which also gets a copy
    of the row that follows its last one; only one key for each range reaches the driver.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    number = rows.select(F.col(key).cast("double").alias("_number"))
    cuts = sorted(set(number.approxQuantile("_number", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    # A table without keys, or a single range, has no cuts; the bucketizer needs one, and any will do.
    splits = [-float("inf"), *(cuts or [0.0]), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="_number", outputCol="_range", handleInvalid="keep")
    dealt = ranges.transform(rows.withColumn("_number", F.col(key).cast("double"))).drop("_number")
    dealt = dealt.withColumn("_range", F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.col("_range")).cast("int"))

    tops = dealt.select(key, "_range").filter("_range >= 0").groupBy("_range").agg(F.max(key).alias("top")).collect()
    tops = sorted((row["_range"], row["top"]) for row in tops)
    # The largest key of a range follows the last row of the range above it, and that of the topmost the smallest key of all.
    follows = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    ends = spark.createDataFrame(follows, f"{key} {dict(rows.dtypes)[key]}, _to int")
    copies = dealt.join(F.broadcast(ends), key).select(*rows.columns, F.col("_to").alias("_range"), F.lit(True).alias("_end"))
    own = dealt.withColumn("_end", F.lit(False))
    order = Window.partitionBy("_range").orderBy("_end", F.col(key).desc_nulls_last())
    both = own.unionByName(copies)
    return both.withColumn(name, F.lead(value).over(order)).filter(~F.col("_end")).select(*rows.columns, name)
