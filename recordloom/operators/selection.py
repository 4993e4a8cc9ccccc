"""Thresholds, top-k and the capped removal of top earners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def above(df: DataFrame, column: str, threshold: int) -> DataFrame:
    """Rows strictly above ``threshold``; NULL never qualifies."""
    return df.filter(F.col(column) > F.lit(threshold))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Planned as a per-partition top-k merged on one task, so at most k rows per
    partition ever leave their task.
    """
    return df.orderBy(*order).limit(k)


def vip_ids(earners: DataFrame, vip_income: int, cap: int) -> DataFrame:
    """Distinct ids of the ``cap`` highest-income rows above ``vip_income``.

    Ties in income go to the lowest id.  The result has at most ``cap`` rows.
    """
    candidates = above(earners, "est_income", vip_income)
    top = top_k(candidates, [F.desc("est_income"), F.asc("id")], cap)
    return top.select("id").distinct()


def split_vips(earners: DataFrame, vip_income: int, cap: int) -> tuple[DataFrame, DataFrame]:
    """(retained, removed) earner rows; every row of a VIP id is removed.

    The VIP id set is bounded by ``cap``, so it is broadcast to the anti and semi joins.
    """
    ids = F.broadcast(vip_ids(earners, vip_income, cap))
    retained = earners.join(ids, "id", "left_anti")
    removed = earners.join(ids, "id", "left_semi")
    return retained, removed
