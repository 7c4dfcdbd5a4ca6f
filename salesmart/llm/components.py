"""Connected components of a graph that is only ever held as Spark tables.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then its smaller neighbours likewise.  The
graph ends as stars around the smallest node of each component, after a number
of rounds that grows with the logarithm of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.scratch import materialize


def _link_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step on edges (``a`` > ``b``), over each node's larger or smaller neighbours."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    seen = edges.union(back) if larger else edges
    smallest = seen.groupBy("a").agg(F.min("b").alias("low"))
    centre = F.least("a", "low") if larger else F.col("low")
    joined = (back if larger else edges).join(smallest, "a").select("b", centre.alias("centre"))
    out = joined.where("b > centre").select(F.col("b").alias("a"), F.col("centre").alias("b"))
    if not larger:
        out = out.union(smallest.select("a", F.col("low").alias("b")))
    return out.distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and its ``component`` (the smallest node reachable) for every node that has a link.

    Self-links and repeated links change nothing; links with a null end are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges = materialize(edges, "links")
    state = None
    while True:
        checksum = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if checksum == state or checksum[0] == 0:
            break
        state = checksum
        edges = materialize(_link_to_smallest(_link_to_smallest(edges, larger=True), larger=False), "links")
    centres = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
