"""Connected components of a graph given as links or as records that share keys.

Each round replaces the links of every node by links to the smallest node near it: first
each larger neighbour is linked to the node's smallest neighbour, then each node and its
smaller neighbours are. Components end as stars around their smallest node. The number of
rounds grows with the logarithm of the longest chain, and the number of links never grows.
Each round is checkpointed to cut the lineage, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.session import ensure_checkpoint_dir


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and all its neighbours."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
    smallest = both.groupBy("node").agg(F.min("near").alias("least"))
    pulled = both.filter(F.col("near") > F.col("node")).join(smallest, "node")
    return pulled.select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").filter(F.col("low") > F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select("high", F.col("least").alias("low"))).distinct()


def link_components(links: DataFrame) -> DataFrame:
    """node, label for every node of `links` but the smallest of each component, which is the label.

    ``links`` has two columns of one orderable type, the ends of each link. Links with a
    null end or two equal ends are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(name) for name in links.columns)
    current = links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    seen = None
    while True:
        # The same links as after the round before mean that every component is a star.
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("label"))
        seen = state
        current = _smaller_to_smallest(_larger_to_smallest(current)).checkpoint()


def connected_components(edges: DataFrame, node: str, key: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` holds one row per (node, key) incidence, with ``node`` an orderable
    column (e.g. a struct) and ``key`` any groupable column; nodes without keys must
    be given with a NULL key. A key shared by very many nodes costs one link for each of
    them, to the smallest. Returns ``node, label``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct().checkpoint()
    smallest = edges.filter(F.col("key").isNotNull()).groupBy("key").agg(F.min("node").alias("least"))
    found = link_components(edges.join(smallest, "key").select("node", "least"))
    nodes = edges.select("node").distinct()
    return nodes.join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
