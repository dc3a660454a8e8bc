"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node's larger neighbours are
linked to the smallest neighbour, then its smaller ones are.  Each step keeps
at most as many links as before and shortens paths, so a few steps suffice
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour or itself."""
    near = links.select("u", "v")
    if larger:
        near = near.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    # Nodes grow with the links, so neither side is sent whole to every machine.
    joined = near.join(least.hint("merge"), "u")
    kept = joined.where("v > u") if larger else joined.union(least.select("u", F.col("u").alias("v"), "m"))
    return kept.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b): node, component (its smallest reachable node).

    Nodes without a link to another node are absent.  Every step is written to
    the shared checkpoint folder.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        links = materialize(_to_smallest(_to_smallest(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = now
