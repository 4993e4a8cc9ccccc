"""The consolidated customer table kept current as landings arrive.

Customer extracts and C files stream into typed tables; of the transaction files only
each batch's net spend per customer is kept.  After every transaction micro-batch a new
version is published that holds the table and its export, so readers always see one
complete and consistent result.

A row of the table depends only on the records that share its name and address, apart from
the VIPs, who are ranked over all of C.  So an update finds the names and addresses that
new records, new spend and a changed VIP set touch, consolidates these anew, and takes all
other rows over from the version before.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from recordloom.layouts import IDENTITY
from recordloom.operators.linkage import all_present, hot_keys
from recordloom.operators.selection import above, vip_ids
from recordloom.operators.spend import customer_totals_a, customer_totals_b
from recordloom.plans.consolidation import DEFAULT, Thresholds, combined_totals, consolidate, link_totals
from recordloom.sources.landing import SOURCES, valid_records
from recordloom.sources.sinks import delimited_lines
from recordloom.sources.versions import current_folder, current_slots, write_version
from recordloom.streaming.jobs import _write_batch, current_spend, net_spend, read_batches, run, spend_state, summed_spend
from recordloom.streaming.state import each_once
from recordloom.streaming.sources import FILE_SCHEMA, LINE_SCHEMA, parsed_stream

CUSTOMER_TABLES = {"a_customer_lines": "a_customers", "b_customer_lines": "b_customers",
                   "c_info_files": "c_info"}
LANDINGS = {name: table for table, name in CUSTOMER_TABLES.items()}


def _typed_schema(spark: SparkSession, table: str):
    parser, layout, _ = SOURCES[table]
    empty = spark.createDataFrame([], FILE_SCHEMA if layout.record_length else LINE_SCHEMA)
    return valid_records(parser(empty, layout)).schema


def load_customers(spark: SparkSession, root: str, out: str, checkpoint: str, table: str,
                   available_now: bool = True):
    """Append valid typed customer records of one landing table to ``out/<name>``."""
    name = CUSTOMER_TABLES[table]

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(valid_records(batch).drop("system"), f"{out}/{name}", batch_id)

    stream = parsed_stream(spark, root, table).withColumn("system", F.lit(name[0].upper()))
    once = each_once(write, f"{out}/landed/{name}", SOURCES[table][1].record_length or 1)
    return run(stream, once, f"{checkpoint}/{name}", f"load_{name}", available_now)


@dataclass
class Inputs:
    """Typed customers and spend sums written so far."""

    spark: SparkSession
    out: str

    def customers(self, name: str, first: int = 0) -> DataFrame:
        """Records of one customer table, from batch ``first`` on."""
        return read_batches(self.spark, f"{self.out}/{name}", _typed_schema(self.spark, LANDINGS[name]), first=first)

    def last_batches(self) -> dict[str, int]:
        """The last batch of each customer table and of the spend sums; -1 without any."""
        found = {name: max(current_slots(self.spark, f"{self.out}/{name}", "batch_id"), default=-1) for name in LANDINGS}
        return found | {"spend": spend_state(self.spark, self.out).last_batch()}

    def totals(self, a_customers: DataFrame, b_customers: DataFrame, spend: DataFrame) -> tuple[DataFrame, DataFrame]:
        """A and B customer records with their totals."""
        a = customer_totals_a(a_customers, spend.filter("system = 'A'"))
        return a, customer_totals_b(b_customers, spend.filter("system = 'B'").withColumnRenamed("net", "sum_b"))


def _vips(c_info: DataFrame, p: Thresholds) -> DataFrame:
    return vip_ids(above(c_info, "est_income", p.income_threshold), p.vip_income, p.max_reject)


def _consolidate(a: DataFrame, b: DataFrame, c_info: DataFrame, vips: DataFrame, p: Thresholds, hot: list[int]) -> DataFrame:
    spenders = above(combined_totals(link_totals(a, b, hot)), "purchases", p.transaction_threshold)
    earners = above(c_info, "est_income", p.income_threshold).drop("file", "offset", "arrived_at")
    return consolidate(spenders, earners.join(F.broadcast(vips), "id", "left_anti"), hot)


def consolidated(inputs: Inputs, vips: DataFrame, p: Thresholds = DEFAULT) -> DataFrame:
    """The consolidated table from everything written so far."""
    a, b = inputs.totals(inputs.customers("a_customers"), inputs.customers("b_customers"), current_spend(inputs.spark, inputs.out))
    return _consolidate(a, b, inputs.customers("c_info"), vips, p, hot_keys([inputs.customers(name) for name in LANDINGS]))


def updated(inputs: Inputs, before: str, done: dict[str, int], vips: DataFrame, p: Thresholds = DEFAULT) -> DataFrame:
    """The consolidated table from the version in the folder ``before``, which holds the batches ``done``."""
    spark = inputs.spark
    a_customers, b_customers, c_info = (inputs.customers(name) for name in LANDINGS)
    new = {name: inputs.customers(name, done[name] + 1) for name in LANDINGS}
    sums = spend_state(spark, inputs.out).since(done["spend"]).select("system", "custid")
    ids_a = sums.filter("system = 'A'").select("custid").union(new["a_customers"].select("custid")).distinct()
    # Totals of B that no full name and address belongs to stand alone, so their ids are all that an update has to know.
    ids_b = sums.filter("system = 'B'").select("custid").union(new["b_customers"].select("custid")).distinct().checkpoint()
    old_vips = spark.read.parquet(f"{before}/vips")
    moved = vips.join(old_vips, "id", "left_anti").union(old_vips.join(vips, "id", "left_anti"))
    touched = reduce(DataFrame.union, [part.select(*IDENTITY) for part in (
        a_customers.join(ids_a, "custid", "left_semi"), b_customers.join(ids_b, "custid", "left_semi"),
        new["c_info"], c_info.join(F.broadcast(moved), "id", "left_semi"))]).filter(all_present(IDENTITY)).distinct().checkpoint()

    near_a, near_b, near_c = (rows.join(touched, IDENTITY, "left_semi") for rows in (a_customers, b_customers, c_info))
    wanted_b = near_b.select("custid").union(ids_b).distinct()
    wanted = near_a.select(F.lit("A").alias("system"), "custid").distinct().union(wanted_b.select(F.lit("B").alias("system"), "custid"))
    spend = summed_spend(spend_state(spark, inputs.out).read().join(wanted, ["system", "custid"], "left_semi"))
    a, b = inputs.totals(near_a, b_customers.join(wanted_b, "custid", "left_semi"), spend)
    whole = b.filter(all_present(IDENTITY)).join(touched, IDENTITY, "left_semi").select(b.columns)
    alone = b.filter(~all_present(IDENTITY)).join(ids_b, "custid", "left_semi").select(b.columns)
    anew = _consolidate(a, whole.union(alone), near_c, vips, p, hot_keys([a_customers, b_customers, c_info]))

    table = spark.read.parquet(f"{before}/table")
    kept = table.filter(all_present(IDENTITY)).join(touched, IDENTITY, "left_anti").select(table.columns)
    kept_alone = table.filter(~all_present(IDENTITY)).join(ids_b.withColumnRenamed("custid", "id"), "id", "left_anti")
    return anew.union(kept).union(kept_alone.select(table.columns))


def publish(spark: SparkSession, out: str, p: Thresholds = DEFAULT) -> str:
    """Publish a new version of ``out/consolidated``: ``table`` and its pipe-delimited ``export``."""
    inputs, before = Inputs(spark, out), current_folder(spark, f"{out}/consolidated")
    now = {**inputs.last_batches(), **asdict(p)}
    done = spark.read.json(f"{before}/progress").first().asDict() if before else {}
    # Other thresholds can change any row, and a batch that ran again may have changed since.
    follows = bool(before) and all(done[name] == value for name, value in asdict(p).items()) and all(
        done[name] <= now[name] for name in (*LANDINGS, "spend"))

    def write(folder: str) -> None:
        _vips(inputs.customers("c_info"), p).write.parquet(f"{folder}/vips")
        vips = spark.read.parquet(f"{folder}/vips")
        table = updated(inputs, before, done, vips, p) if follows else consolidated(inputs, vips, p)
        table.write.parquet(f"{folder}/table")
        delimited_lines(spark.read.parquet(f"{folder}/table")).write.option("lineSep", "\n").text(f"{folder}/export")
        spark.createDataFrame([Row(**now)]).write.json(f"{folder}/progress")

    return write_version(spark, f"{out}/consolidated", write)


def stream_consolidate(spark: SparkSession, root: str, out: str, checkpoint: str,
                       p: Thresholds = DEFAULT, max_files_per_trigger: int | None = None) -> str:
    """Bring customers and spend up to date with the landings and publish the result.

    Returns the folder of the last published version, which holds ``table`` and ``export``.
    """
    published = []

    def after_batch(batch_id: int) -> None:
        published.append(publish(spark, out, p))

    for table in CUSTOMER_TABLES:
        load_customers(spark, root, out, checkpoint, table)
    net_spend(spark, root, out, checkpoint, max_files_per_trigger=max_files_per_trigger, after_batch=after_batch)
    if not published:
        published.append(publish(spark, out, p))
    return published[-1]
