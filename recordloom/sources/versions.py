"""Versioned output folders: replace a result without deleting anything.

A write goes to a new folder ``<path>/version=<id>``; when it has completed, a commit
marker ``<path>/_committed/version=<id>`` is written.  Readers take the newest committed
version, so a rerun replaces the result for every reader, and a run that stopped
half-way (no marker) is never seen.  Earlier versions stay until an operator prunes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A fresh version id that sorts after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _prefix(parts: dict[str, object] | None) -> str:
    return "".join(f"{k}={v}/" for k, v in (parts or {}).items())


def write_version(spark: SparkSession, path: str, write: Callable[[str], None],
                  parts: dict[str, object] | None = None) -> str:
    """Run ``write(folder)`` into a new version folder of ``path`` and commit it.

    ``parts`` nests the version below key=value folders (e.g. a micro-batch id); each
    such slot has its own current version.
    """
    version = new_version()
    folder = f"{path}/{_prefix(parts)}version={version}"
    write(folder)
    spark.createDataFrame([(version,)], "committed string").write.mode("errorifexists").json(
        f"{path}/_committed/{_prefix(parts)}version={version}")
    return folder


def committed(spark: SparkSession, path: str) -> DataFrame | None:
    """Commit markers of ``path``: ``committed`` plus the slot columns, or None."""
    try:
        return spark.read.json(f"{path}/_committed")
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def current_folder(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of ``path``, or None."""
    markers = committed(spark, path)
    if markers is None:
        return None
    row = markers.agg({"committed": "max"}).first()
    return f"{path}/version={row[0]}" if row and row[0] else None


def current_slot_folders(spark: SparkSession, path: str, slot: str, first: int = 0,
                         last: int | None = None) -> list[str]:
    """For every value of ``slot`` (e.g. batch_id) from ``first`` to ``last``, the folder of its newest version.

    One small marker row per slot reaches the driver, never data.
    """
    markers = committed(spark, path)
    if markers is None:
        return []
    wanted = F.col(slot) >= first if last is None else F.col(slot).between(first, last)
    rows = markers.filter(wanted).groupBy(slot).agg({"committed": "max"}).collect()
    return [f"{path}/{slot}={r[0]}/version={r[1]}" for r in rows]


def current_slots(spark: SparkSession, path: str, slot: str) -> list[int]:
    """The values of ``slot`` that have a committed version."""
    markers = committed(spark, path)
    return [] if markers is None else [r[0] for r in markers.select(slot).distinct().collect()]
