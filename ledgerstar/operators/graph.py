"""Connected components by alternating star contraction.

Each round first links every node's larger neighbours to the smallest node it
knows, then does the same with its smaller neighbours. Paths shorten by a
constant factor, so the number of rounds grows with the logarithm of the longest
chain, and the loop runs until nothing moves. Every step is a map-side reducible
minimum and a join, so a node with very many neighbours is never gathered; lineage
is cut with ``checkpoint()`` after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame) -> DataFrame:
    """``links``: (u, v). Links every v, and u itself, to the smallest of u and its neighbours."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).filter("u <> v")


def edge_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``edges``: pairs of nodes. Returns (node, component) for every node of an edge between two
    different nodes; the component is the smallest node that can be reached. Nulls link nothing."""
    links = (edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .distinct().checkpoint())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        links = _star(large).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def connected_components(edges: DataFrame, node: str = "node", value: str = "value") -> DataFrame:
    """``edges``: (node, value) pairs. Returns (node, component) where the
    component is the smallest node id reachable through shared values."""
    edges = edges.select(F.col(node).alias("node"), F.col(value).alias("value")).distinct().checkpoint()
    # A value's nodes all link to its smallest node, so no pairs of nodes are formed.
    first = edges.groupBy("value").agg(F.min("node").alias("first"))
    joined = edge_components(edges.join(first, "value").select("node", "first"), "node", "first")
    labels = edges.select("node").distinct().join(joined, "node", "left")
    return labels.select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
