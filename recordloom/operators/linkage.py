"""Linking records across systems by exact name and address.

Matching is plain equality on all six IDENTITY columns: NULL equals nothing and ``''``
equals ``''``.  A row with a NULL in any key can never match, so its other values
decide which task joins it.  This keeps the many B totals without a customer record (all
of them share one all-NULL key) out of a single hot join partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordloom.layouts import IDENTITY
from recordloom.session import ensure_checkpoint_dir

#: Rows from which on a key counts as hot. Its rows then no longer fit one task well.
HOT_ROWS = 100_000


def all_present(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def hot_keys(records: list[DataFrame], keys: list[str] = IDENTITY, rows: int = HOT_ROWS) -> list[int]:
    """Hashes of the complete keys that ``rows`` or more of the records share.

    Each task keeps a sketch of the most frequent keys, so nothing is shuffled but sketches.
    Keys with more than about a 7,500th of all records are always found, up to a thousand of
    them. A key that is missed is joined right all the same, only by a single task.
    """
    hashes = reduce(DataFrame.union, [r.filter(all_present(keys)).select(F.xxhash64(*keys).alias("key")) for r in records])
    found = hashes.agg(F.expr("approx_top_k(key, 1000, 10000)")).first()[0]
    return sorted(key for key, count in found or [] if count >= rows)


def _with_null_columns(df: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    missing = [F.lit(None).cast(f.dataType).alias(f.name)
               for f in other.schema.fields if f.name not in keys]
    return df.select("*", *missing)


def link(left: DataFrame, right: DataFrame, keys: list[str] = IDENTITY, how: str = "full",
         hot: list[int] | None = None) -> DataFrame:
    """Join two record sets on ``keys`` by plain equality.

    ``how`` is ``full``, ``left``, ``right`` or ``inner``.  Non-key columns of the two
    sides must have distinct names.  Key columns come from whichever side has them.
    Every matching pair is a row (m x n for repeated keys).  Adaptive execution splits a
    hot key in an inner join but not in an outer one. For outer joins, give the keys found
    by :func:`hot_keys` as ``hot``: only their rows are then joined by :func:`link_in_parts`.
    """
    if hot and how != "inner":
        is_hot = all_present(keys) & F.xxhash64(*keys).isin(hot)
        plain = link(left.filter(~is_hot), right.filter(~is_hot), keys, how)
        return plain.unionByName(link_in_parts(left.filter(is_hot), right.filter(is_hot), keys, how))
    # Rows with a NULL key find no partner. Their other values spread them over all tasks.
    spread = [F.when(~all_present(keys), F.xxhash64(F.lit(0), *[c for c in side.columns if c not in keys])).otherwise(0) for side in (left, right)]
    sides = [side.withColumn("_spread", value) for side, value in zip((left, right), spread)]
    return sides[0].join(sides[1], [*keys, "_spread"], how).drop("_spread")


def link_in_parts(left: DataFrame, right: DataFrame, keys: list[str] = IDENTITY,
                  how: str = "full") -> DataFrame:
    """:func:`link` for inputs that may hold very hot keys.

    The pairs come from an inner join, and the rows without a partner from one anti join
    for each outer side.  Adaptive execution can split a hot key in all of them.  Both
    inputs are checkpointed to the shared folder, so each is computed once.
    """
    ensure_checkpoint_dir(left.sparkSession)
    left, right = left.checkpoint(), right.checkpoint()
    pairs = left.join(right, keys, "inner")
    parts = [pairs]
    if how in ("full", "left"):
        alone = left.join(right.select(*keys), keys, "left_anti")
        parts.append(_with_null_columns(alone, right, keys).select(*pairs.columns))
    if how in ("full", "right"):
        alone = right.join(left.select(*keys), keys, "left_anti")
        parts.append(_with_null_columns(alone, left, keys).select(*pairs.columns))
    return reduce(DataFrame.unionByName, parts)


def surviving_id(*ids: str) -> Column:
    """The first id present, in the order given."""
    return F.coalesce(*[F.col(i) for i in ids])


def source_of(ids_by_source: list[tuple[str, str]]) -> Column:
    """Label of the first source whose id is present."""
    expr = None
    for label, col in ids_by_source[:-1]:
        cond = F.col(col).isNotNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(ids_by_source[-1][0]))
