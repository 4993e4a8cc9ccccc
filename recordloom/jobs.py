"""Jobs over a folder of landing tables: one function per query, taking (spark, root).

``root`` holds the five landing tables as ``<root>/<table>.parquet``.  Each job parses
the landings it needs and returns its result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.plans import consolidation as cons
from recordloom.sources.landing import Landing


def _sources(spark: SparkSession, root: str):
    return Landing(spark, root).sources


def load_a_customers(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).valid("a_customer_lines")


def load_a_transactions(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).valid("a_transaction_lines")


def load_b_customers(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).valid("b_customer_lines")


def load_b_transactions(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).valid("b_transaction_lines")


def load_c_info(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).valid("c_info_files")


def net_spend_a(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.operators.spend import net_spend_a as net

    return net(_sources(spark, root).a_transactions)


def spend_b(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.operators.spend import spend_b as total

    return total(_sources(spark, root).b_transactions)


def customer_totals_a(spark: SparkSession, root: str) -> DataFrame:
    return cons.totals_a(_sources(spark, root))


def customer_totals_b(spark: SparkSession, root: str) -> DataFrame:
    return cons.totals_b(_sources(spark, root))


def high_spenders_a(spark: SparkSession, root: str) -> DataFrame:
    return cons.high_spenders_a(_sources(spark, root))


def high_spenders_b(spark: SparkSession, root: str) -> DataFrame:
    return cons.high_spenders_b(_sources(spark, root))


def high_spenders_combined(spark: SparkSession, root: str) -> DataFrame:
    return cons.high_spenders_combined(_sources(spark, root))


def identity_link_ab(spark: SparkSession, root: str) -> DataFrame:
    return cons.identity_link_ab(_sources(spark, root))


def removed_vips(spark: SparkSession, root: str) -> DataFrame:
    return cons.removed_vips(_sources(spark, root))


def retained_earners(spark: SparkSession, root: str) -> DataFrame:
    return cons.retained_earners(_sources(spark, root))


def consolidate_customers(spark: SparkSession, root: str) -> DataFrame:
    return cons.consolidate_customers(_sources(spark, root))


def top_earner(spark: SparkSession, root: str) -> DataFrame:
    return cons.top_earner(_sources(spark, root))


def top_spender(spark: SparkSession, root: str) -> DataFrame:
    return cons.top_spender(_sources(spark, root))


def vip_reentries(spark: SparkSession, root: str) -> DataFrame:
    return cons.vip_reentries(_sources(spark, root))


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    return cons.join_coverage(_sources(spark, root))


def consolidated_summary(spark: SparkSession, root: str) -> DataFrame:
    return cons.consolidated_summary(consolidate_customers(spark, root))


def spend_by_voivodship(spark: SparkSession, root: str) -> DataFrame:
    return cons.spend_by_voivodship(consolidate_customers(spark, root))


def spenders_also_earners(spark: SparkSession, root: str) -> DataFrame:
    return cons.spenders_also_earners(consolidate_customers(spark, root))


def spender_rank_by_voivodship(spark: SparkSession, root: str) -> DataFrame:
    return cons.spender_rank_by_voivodship(consolidate_customers(spark, root))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return cons.threshold_sweep(_sources(spark, root))


def export_consolidated_file(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.sources.sinks import delimited_lines

    return delimited_lines(consolidate_customers(spark, root))


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.plans.quality import quarantine_records as quarantine

    return quarantine(Landing(spark, root))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.plans.quality import validation_summary as summary

    return summary(Landing(spark, root))


def review_files(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.plans.quality import files_for_review, validation_summary as summary

    return files_for_review(summary(Landing(spark, root)))


def transcode_to_utf8(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.plans.quality import transcode_to_utf8 as transcode

    return transcode(Landing(spark, root))


def _reports():
    from recordloom.plans import reports

    return reports


def income_bands(spark: SparkSession, root: str) -> DataFrame:
    return _reports().income_bands(_sources(spark, root).c_info)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return _reports().late_arrivals(_sources(spark, root))


def hot_customers(spark: SparkSession, root: str) -> DataFrame:
    return _reports().hot_customers(_sources(spark, root))


def transaction_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return _reports().transaction_type_mix(_sources(spark, root).a_transactions)


def monthly_spend_by_system(spark: SparkSession, root: str) -> DataFrame:
    return _reports().monthly_spend_by_system(_sources(spark, root))


def return_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    return _reports().return_rate_by_product(_sources(spark, root).a_transactions)


def return_reasons(spark: SparkSession, root: str) -> DataFrame:
    return _reports().return_reasons(_sources(spark, root).a_transactions)


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _reports().orphan_transactions(_sources(spark, root))


def customers_without_spend(spark: SparkSession, root: str) -> DataFrame:
    return _reports().customers_without_spend(_sources(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return _reports().top_products(_sources(spark, root))


def _identity():
    from recordloom.plans import identity

    return identity


def system_overlap(spark: SparkSession, root: str) -> DataFrame:
    return _identity().system_overlap(_sources(spark, root))


def duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    return _identity().duplicate_ids(_sources(spark, root))


def ambiguous_identities(spark: SparkSession, root: str) -> DataFrame:
    return _identity().ambiguous_identities(_sources(spark, root))


def blank_identity_records(spark: SparkSession, root: str) -> DataFrame:
    return _identity().blank_identity_records(_sources(spark, root))


def padding_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return _identity().padding_mismatches(_sources(spark, root))


def truncation_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return _identity().truncation_mismatches(_sources(spark, root))


def match_rate_by_voivodship(spark: SparkSession, root: str) -> DataFrame:
    return _identity().match_rate_by_voivodship(_sources(spark, root))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.operators.spend import net_spend_a as net, spend_b as total

    src = _sources(spark, root)
    return _identity().customer_360(src, net(src.a_transactions), total(src.b_transactions))


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return _identity().identity_clusters(_sources(spark, root))


def _approx():
    from recordloom.plans import approximate

    return approximate


def approx_distinct_identities(spark: SparkSession, root: str) -> DataFrame:
    return _approx().approx_distinct_identities(_sources(spark, root))


def approx_income_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return _approx().approx_income_quantiles(_sources(spark, root).c_info)


def approx_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.operators.spend import net_spend_a as net

    return _approx().approx_spend_quantiles(net(_sources(spark, root).a_transactions))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return _approx().frequent_products(_sources(spark, root))


def sample_c_by_voivodship(spark: SparkSession, root: str) -> DataFrame:
    c = _sources(spark, root).c_info
    return _approx().stratified_sample(c, "voivodship", ["file", "offset"], 0.01).select(*c.columns)


def golden_customers(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.plans.people import golden_customers as golden

    return golden(_sources(spark, root))


def _extracts():
    from recordloom.plans import extracts

    return extracts


def extract_changes(spark: SparkSession, root: str) -> DataFrame:
    return _extracts().extract_changes(Landing(spark, root))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    return _extracts().customer_history(Landing(spark, root))


def spend_by_residence(spark: SparkSession, root: str) -> DataFrame:
    return _extracts().spend_by_residence(Landing(spark, root))


def consolidated_delta(spark: SparkSession, root: str) -> DataFrame:
    return _extracts().consolidated_delta(Landing(spark, root))


def return_audit(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.plans.returns import return_audit as audit

    return audit(_sources(spark, root).a_transactions)


def address_directory(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.plans.addresses import address_directory as directory

    return directory(_sources(spark, root))


def address_corrections(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.plans.addresses import address_corrections as corrections

    return corrections(Landing(spark, root))


def person_registry(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.plans.registry import person_registry as registry

    return registry(Landing(spark, root))


def erase_departed_customers(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.plans.erasure import departed_customers, records_of

    landing = Landing(spark, root)
    return records_of(landing, departed_customers(landing))


# --- jobs that write their result; a rerun replaces it or adds nothing -----------------


def write_consolidated(spark: SparkSession, root: str, out: str, p: cons.Thresholds = cons.DEFAULT) -> str:
    """Consolidate the landings and write the table and its pipe-delimited export.

    They take the place of an earlier run's ``out/consolidated`` and ``out/export``.
    Returns the folder of the table.
    """
    from recordloom.sources.sinks import delimited_lines, write_lines, write_table

    folder = write_table(cons.consolidate_customers(_sources(spark, root), p), f"{out}/consolidated")
    write_lines(delimited_lines(spark.read.parquet(folder)), f"{out}/export")
    return folder


def write_consolidated_delta(spark: SparkSession, root: str, out: str, p: cons.Thresholds = cons.DEFAULT,
                             day: dt.date | None = None, previous: dt.date | None = None) -> str:
    """Write what changed in the consolidated table from ``previous`` to ``day`` to ``out/consolidated_delta``.

    A rerun replaces the changes.  The dates are those of
    :func:`recordloom.plans.extracts.consolidated_delta`.  Returns the folder.
    """
    from recordloom.sources.sinks import write_table

    changes = _extracts().consolidated_delta(Landing(spark, root), p, day, previous)
    return write_table(changes, f"{out}/consolidated_delta")


def write_transcoded(spark: SparkSession, root: str, out: str) -> list[str]:
    """Write the records of every source as UTF-8 text, a folder ``out/<landing table>`` each.

    A file of text has one record a line, in the order of the landed files and positions.
    Line breaks inside a record (C records may hold some) are written as spaces, since
    downstream tools read by line; :func:`transcode_to_utf8` has the records untouched.
    Returns the folders.
    """
    from recordloom.plans.quality import transcode_source
    from recordloom.sources.landing import SOURCES
    from recordloom.sources.sinks import write_lines

    folders = []
    for table in SOURCES:
        records = transcode_source(Landing(spark, root), table)
        ordered = records.repartitionByRange("file", "position").sortWithinPartitions("file", "position")
        folders.append(write_lines(ordered.select(F.translate("text", "\r\n", "  ").alias("text")), f"{out}/{table}"))
    return folders


def load_source(spark: SparkSession, root: str, table: str, out: str) -> None:
    """Load one landing table: valid records to its typed table, invalid ones to ``out/quarantine``.

    Only records that these tables do not hold yet are added.
    """
    from recordloom.sources.landing import SOURCES, invalid_records
    from recordloom.sources.sinks import append_new

    landing = Landing(spark, root)
    _, layout, key = SOURCES[table]
    append_new(landing.valid(table), f"{out}/{layout.name}", key)
    append_new(invalid_records(landing.parsed(table), table), f"{out}/quarantine", ["file", "source", "position"])


def write_history(spark: SparkSession, root: str, out: str) -> str:
    """Write the customer history over all extracts landed so far, and the invalid records.

    They take the place of an earlier run's ``out/history`` and ``out/history_quarantine``.
    """
    from recordloom.sources.sinks import write_table

    landing = Landing(spark, root)
    write_table(_extracts().quarantined_extracts(landing), f"{out}/history_quarantine")
    return write_table(_extracts().customer_history(landing), f"{out}/history")


def write_person_registry(spark: SparkSession, root: str, out: str) -> str:
    """Write the registry of people over all extracts landed so far to ``out/person_registry``.

    A newly landed extract adds its ids and merges; without one, a rerun changes nothing.
    Returns the folder.
    """
    from recordloom.sources.sinks import write_table

    return write_table(person_registry(spark, root), f"{out}/person_registry")


def write_erased(spark: SparkSession, root: str, out: str, also: DataFrame | None = None) -> None:
    """Write all eight landing tables to ``out`` without the records of departed customers.

    ``also`` names further customers to erase (``system, id``). The landings under ``root``
    are only read, so after a stop a rerun does the whole erasure again, and jobs read
    ``out`` as they read ``root``. The records are gone only once ``root``, and the folder
    ``out/_replaced`` that a rerun leaves, have been deleted by whoever keeps them.
    """
    from recordloom.plans import erasure
    from recordloom.session import ensure_checkpoint_dir
    from recordloom.sources.sinks import write_table

    ensure_checkpoint_dir(spark)
    landing = Landing(spark, root)
    customers = erasure.departed_customers(landing)
    if also is not None:
        customers = customers.unionByName(also.select("system", "id"))
    erased = erasure.records_of(landing, customers.distinct().checkpoint()).checkpoint()
    for table, (system, *_) in erasure.HOLDINGS.items():
        cut = erasure.without_pieces if system == "C" else erasure.without_lines
        write_table(cut(landing.raw(table), erased.filter(F.col("source") == table)), f"{out}/{table}.parquet")


# --- streaming jobs, run until every landed row is processed -------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh output and checkpoint folders below the session's shared folder."""
    import uuid

    from recordloom.session import ensure_checkpoint_dir, shared_dir

    ensure_checkpoint_dir(spark)
    base = f"{shared_dir(spark)}/streams/{name}-{uuid.uuid4().hex}"
    return f"{base}/out", f"{base}/checkpoint"


def stream_load_transactions(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.streaming import jobs as st

    out, ckpt = _stream_dirs(spark, "load_transactions")
    st.load_transactions(spark, root, out, ckpt)
    return st.typed_transactions(spark, out)


def stream_net_spend(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.streaming import jobs as st

    out, ckpt = _stream_dirs(spark, "net_spend")
    st.net_spend(spark, root, out, ckpt)
    return st.current_spend(spark, out)


def stream_spend_alerts(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.streaming import jobs as st

    out, ckpt = _stream_dirs(spark, "spend_alerts")
    st.spend_alerts(spark, root, out, ckpt)
    return st.current_alerts(spark, out)


def stream_weekly_spend(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.streaming import jobs as st

    out, ckpt = _stream_dirs(spark, "weekly_spend")
    st.weekly_spend(spark, root, out, ckpt)
    return st.current_weekly_spend(spark, out)


def stream_consolidate(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.streaming.consolidate import stream_consolidate as run

    out, ckpt = _stream_dirs(spark, "consolidate")
    return spark.read.parquet(f"{run(spark, root, out, ckpt)}/table")


def income_prediction(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.plans.modeling import income_prediction as predict

    return predict(_sources(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    from recordloom.plans.modeling import customer_segments as segments

    return segments(_sources(spark, root))
