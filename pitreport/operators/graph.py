"""Connected components, as joins whose number grows with the logarithm of the longest chain.

Edges are rewired in two alternating steps until every node hangs directly
on the smallest node of its component: first each node's larger neighbours
move to its smallest neighbour, then its smaller ones do.  Both steps are a
grouped minimum, combined map-side, and an equi-join, so a node with very
many neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitreport.sources.sinks import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Per node with an edge: ``node`` and ``root``, the smallest node of its component.

    ``edges`` holds undirected (a, b) pairs of orderable ids; rows with null
    or equal ends are ignored.
    """
    a, b = edges.columns[:2]
    ends = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (F.col(a) != F.col(b)).alias("link"))
    links = materialize(ends.where("link").select("u", "v").distinct())
    seen = _fingerprint(links)
    while True:
        links = materialize(_lift_smaller(_lift_larger(links)))
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first())


def _lift_larger(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _lift_smaller(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest).distinct()


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Per node: ``component`` (smallest node id in its component) and ``size``.

    ``edges`` holds (node, link value) pairs; nodes that share a link value
    are connected, a null link value connects nothing.
    """
    e = materialize(edges.select(F.col(node).alias("n"), F.col(link).alias("l")).where(F.col("n").isNotNull()).distinct())
    shared = e.where(F.col("l").isNotNull())
    pairs = shared.join(shared.groupBy("l").agg(F.min("n").alias("first")), "l").select("n", "first")
    roots = component_roots(pairs).select(F.col("node").alias("n"), "root")
    labels = e.select("n").distinct().join(roots, "n", "left").select("n", F.coalesce("root", "n").alias("c"))
    sizes = labels.groupBy("c").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "c").select(F.col("n").alias(node), F.col("c").alias("component"), "size")
