"""Streaming jobs.

Every job writes through ``foreachBatch`` into a committed version per micro-batch
(``.../batch_id=N/version=V``); a batch that runs again after a failure commits a new
version of its slot and readers take one version per batch.  Together with the
checkpoint, which records the batches that completed, each landed line is counted
exactly once however often the job stops and restarts, and nothing is deleted.  A ledger of
the positions counted in each landed file keeps out what lands again.  Running totals are
state tables: a batch writes only the customers it touched, and now and then all changes
are folded into one base (see :mod:`recordloom.streaming.state`).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordloom.functions.dates import a_date, b_date
from recordloom.operators.spend import PURCHASE, RETURN, exact, line_amount, total, total_or_zero, whole
from recordloom.sources.versions import current_slot_folders, write_version
from recordloom.streaming.state import StateTable, each_once
from recordloom.streaming.sources import TRANSACTION_COLUMNS, parsed_stream, transaction_stream

BatchWriter = Callable[[DataFrame, int], None]


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a committed version of slot ``batch_id``.

    A batch that runs again after a failure writes a new version of the same slot;
    readers take one committed version per batch, so nothing is counted twice.
    """
    write_version(df.sparkSession, path, lambda folder: df.write.mode("errorifexists").parquet(folder),
                  parts={"batch_id": batch_id})


def run(stream: DataFrame, write: BatchWriter, checkpoint: str, name: str,
        available_now: bool = True, output_mode: str = "append"):
    """Start ``stream`` with a per-batch writer; with ``available_now`` wait until done."""
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 last: int | None = None, first: int = 0) -> DataFrame:
    """The committed rows of the micro-batches ``first`` to ``last`` (by default all) under ``path`` as one table."""
    folders = current_slot_folders(spark, path, "batch_id", first, last)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders).select(*schema.names)


# --- typed transactions ---------------------------------------------------------------


def load_transactions(spark: SparkSession, root: str, out: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append typed A and B transactions to ``out/transactions`` and quarantine to
    ``out/quarantine`` as files land."""

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter(~F.col("_skipped") & F.col("_reason").isNull()).select(*TRANSACTION_COLUMNS)
        bad = batch.filter(F.col("_reason").isNotNull()).select(
            F.when(F.col("system") == "A", F.lit("a_transaction_lines"))
            .otherwise(F.lit("b_transaction_lines")).alias("source"),
            "file", F.col("line_no").alias("position"), F.col("_reason").alias("reason"),
            F.col("_field").alias("field"), F.col("_record").alias("record"))
        _write_batch(valid, f"{out}/transactions", batch_id)
        _write_batch(bad, f"{out}/quarantine", batch_id)

    stream = transaction_stream(spark, root, max_files_per_trigger)
    return run(stream, each_once(write, f"{out}/landed/transactions"), f"{checkpoint}/transactions",
               "load_transactions", available_now)


TYPED_TRANSACTIONS = T.StructType([
    T.StructField("system", T.StringType()), T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("transid", T.LongType()), T.StructField("transtype", T.StringType()),
    T.StructField("transdate", T.StringType()), T.StructField("custid", T.LongType()),
    T.StructField("prodid", T.StringType()), T.StructField("quantity", T.LongType()),
    T.StructField("price", T.LongType()), T.StructField("discount", T.StringType()),
    T.StructField("returnid", T.StringType()), T.StructField("reason", T.StringType()),
])


def typed_transactions(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/transactions", TYPED_TRANSACTIONS)


# --- running spend totals -------------------------------------------------------------


def _counts() -> Column:
    """Whether a line is valid, names a customer and counts towards spend."""
    spends = (F.col("system") != "A") | F.col("transtype").isin(PURCHASE, RETURN)
    return ~F.col("_skipped") & F.col("_reason").isNull() & F.col("custid").isNotNull() & spends


def _signed_amount() -> Column:
    return F.when((F.col("system") == "A") & (F.col("transtype") == RETURN), -line_amount()).otherwise(line_amount())


def _counted(df: DataFrame) -> DataFrame:
    """Valid lines that count towards spend, with their signed amount."""
    return df.filter(_counts()).withColumn("amount", _signed_amount())


SPEND_DELTAS = T.StructType([
    T.StructField("system", T.StringType()), T.StructField("custid", T.LongType()),
    T.StructField("net", T.LongType()), T.StructField("lines", T.LongType()),
])


def summed_spend(sums: DataFrame) -> DataFrame:
    return sums.groupBy("system", "custid").agg(total("net").alias("net"), F.sum("lines").cast("bigint").alias("lines"))


def spend_state(spark: SparkSession, out: str) -> StateTable:
    """Spend per customer and batch."""
    return StateTable(spark, f"{out}/spend", SPEND_DELTAS, summed_spend)


def net_spend(spark: SparkSession, root: str, out: str, checkpoint: str,
              available_now: bool = True, max_files_per_trigger: int | None = None,
              after_batch: Callable[[int], None] | None = None):
    """Keep per-customer A net and B spend current: each batch adds its sums;
    ``after_batch(batch_id)`` runs after each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        deltas = batch.filter("custid is not null").groupBy("system", "custid").agg(
            total_or_zero("amount").alias("net"),
            F.count(F.lit(1)).alias("lines"))
        spend_state(spark, out).write(deltas, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    lines = transaction_stream(spark, root, max_files_per_trigger)
    # Lines that do not count stay, without a customer, since the ledger needs their places.
    stream = lines.select("system", "file", "line_no", F.when(_counts(), F.col("custid")).alias("custid"), _signed_amount().alias("amount"))
    return run(stream, each_once(write, f"{out}/landed/net_spend"), f"{checkpoint}/net_spend", "net_spend", available_now)


def current_spend(spark: SparkSession, out: str) -> DataFrame:
    """Totals as of the last completed batch."""
    return summed_spend(spend_state(spark, out).read())


# --- weekly spend closed 28 days after the week ---------------------------------------

WEEK_DELTAS = T.StructType([
    T.StructField("system", T.StringType()), T.StructField("week_start", T.DateType()),
    T.StructField("amount", T.LongType()), T.StructField("lines", T.LongType()),
    T.StructField("dropped_late", T.LongType()),
])
CLOSE_AFTER_DAYS = 35  # a week closes 28 days after it ends


def summed_weeks(sums: DataFrame) -> DataFrame:
    return sums.groupBy("system", "week_start").agg(*[total(c).alias(c) for c in ("amount", "lines", "dropped_late")])


def week_state(spark: SparkSession, out: str) -> StateTable:
    """Spend per transaction week and batch."""
    return StateTable(spark, f"{out}/weeks", WEEK_DELTAS, summed_weeks)


def weekly_spend(spark: SparkSession, root: str, out: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None):
    """Weekly spend by transaction week; lines landing after the week closed are dropped.

    Whether a line is on time depends only on its own transaction date and arrival, so
    the weekly figures are final once the arrival clock passes the week's close, and
    later lines only raise ``dropped_late``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        kind = F.col("transtype")
        is_a = F.col("system") == "A"
        # Spend lines only: A purchases and returns (other A types are ignored), all of B.
        valid = batch.filter(~F.col("_skipped") & F.col("_reason").isNull()
                             & (~is_a | kind.isin(PURCHASE, RETURN)))
        tdate = F.when(F.col("system") == "A", a_date(F.col("transdate"))).otherwise(b_date(F.col("transdate")))
        dated = valid.withColumn("_date", tdate).filter(F.col("_date").isNotNull())
        week = F.date_trunc("week", F.col("_date")).cast("date")
        dated = dated.withColumn("week_start", week)
        on_time = F.col("arrived_at") < F.date_add("week_start", CLOSE_AFTER_DAYS).cast("timestamp_ntz")
        amount = F.when(is_a & (kind == RETURN), -line_amount()).otherwise(line_amount())
        deltas = dated.groupBy("system", "week_start").agg(
            total_or_zero(F.when(on_time, amount)).alias("amount"),
            F.count_if(on_time).alias("lines"),
            F.count_if(~on_time).alias("dropped_late"))
        week_state(spark, out).write(deltas, batch_id)

    stream = transaction_stream(spark, root, max_files_per_trigger).select(
        "system", "file", "line_no", "arrived_at", "transtype", "transdate", "quantity", "price", "_skipped", "_reason")
    return run(stream, each_once(write, f"{out}/landed/weekly_spend"), f"{checkpoint}/weekly_spend", "weekly_spend", available_now)


def current_weekly_spend(spark: SparkSession, out: str) -> DataFrame:
    return summed_weeks(week_state(spark, out).read())


# --- first crossing of the spend threshold ---------------------------------------------

ALERTS = T.StructType([
    T.StructField("custid", T.LongType()), T.StructField("crossed_at", T.TimestampNTZType()),
    T.StructField("net_at_crossing", T.LongType()), T.StructField("batch_id", T.LongType()),
])
ARRIVALS = T.StructType([
    T.StructField("custid", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
])


def first_crossings(arrivals: DataFrame, threshold: int) -> DataFrame:
    """Per custid the first arrival time after which its running amount passes ``threshold``."""
    so_far = Window.partitionBy("custid").orderBy("arrived_at")
    over = summed_arrivals(arrivals).withColumn("net", whole(F.sum(exact("amount")).over(so_far))).filter(F.col("net") > threshold)
    return over.groupBy("custid").agg(
        F.min("arrived_at").alias("crossed_at"), F.min_by("net", "arrived_at").alias("net_at_crossing"))


def summed_arrivals(sums: DataFrame) -> DataFrame:
    return sums.groupBy("custid", "arrived_at").agg(total("amount").alias("amount"))


def newest_alerts(alerts: DataFrame) -> DataFrame:
    """The newest row of every custid."""
    newest = F.max_by(F.struct("crossed_at", "net_at_crossing", "batch_id"), "batch_id")
    return alerts.groupBy("custid").agg(newest.alias("newest")).select("custid", "newest.*")


def arrival_state(spark: SparkSession, out: str) -> StateTable:
    """Net spend per A customer, arrival time and batch."""
    return StateTable(spark, f"{out}/arrivals", ARRIVALS, summed_arrivals)


def alert_state(spark: SparkSession, out: str) -> StateTable:
    """Alerts as emitted: a customer's first one, and a correction for each change since."""
    return StateTable(spark, f"{out}/alerts", ALERTS, newest_alerts)


def spend_alerts(spark: SparkSession, root: str, out: str, checkpoint: str, threshold: int = 100000,
                 available_now: bool = True, max_files_per_trigger: int | None = None):
    """Emit, once per A custid, the arrival time at which its running net first passes
    ``threshold``.

    Each batch adds its net per customer and arrival time to the state, so even a
    wholesale account is a few rows, and takes the running net anew for its own customers.
    Files may be read in another order than they arrived.  If one turns out to change when
    a customer crossed, or whether, a correction is emitted, which replaces the alert for
    :func:`current_alerts`; its crossed_at is NULL if there is no crossing any more.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        arrivals, alerts = arrival_state(spark, out), alert_state(spark, out)
        arrivals.write(summed_arrivals(_counted(batch)), batch_id)
        touched = _counted(batch).select("custid").distinct()
        # A batch that runs again must not see the alerts of its first run.
        emitted = newest_alerts(alerts.read(batch_id - 1)) if batch_id else spark.createDataFrame([], ALERTS)
        found = first_crossings(arrivals.read(batch_id).join(touched, "custid", "left_semi"), threshold)
        before = emitted.select("custid", F.struct("crossed_at", "net_at_crossing").alias("before"))
        now = touched.join(found, "custid", "left").join(before, "custid", "left")
        differs = ~F.struct("crossed_at", "net_at_crossing").eqNullSafe(
            F.coalesce("before", F.struct(*[F.lit(None).cast(ALERTS[c].dataType).alias(c) for c in ("crossed_at", "net_at_crossing")])))
        alerts.write(now.filter(differs).withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    stream = parsed_stream(spark, root, "a_transaction_lines", max_files_per_trigger).select(
        F.lit("A").alias("system"), "file", "line_no", "arrived_at", "transtype", "custid", "quantity", "price", "_skipped", "_reason")
    return run(stream, each_once(write, f"{out}/landed/alerts"), f"{checkpoint}/spend_alerts", "spend_alerts", available_now)


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that stand after the last completed batch."""
    return newest_alerts(alert_state(spark, out).read()).filter("crossed_at is not null").drop("batch_id")
