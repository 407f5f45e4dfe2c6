"""Connected components of a graph given as links, without bringing it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that the
    two columns of ``links`` name beside another one.

    Each turn hangs the neighbours of every node onto the smallest of them,
    first those above the node and then those below it. Components flatten to
    stars in a number of turns that grows with the logarithm of their size. A
    node with very many links is only ever aggregated, never gathered. Each
    turn is written to the checkpoint folder.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .filter("node != component").distinct().checkpoint())
    while not _all_stars(edges):
        both = edges.toDF("node", "near").union(edges.select(F.col("component"), F.col("node")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
        above = both.filter("near > node").join(lowest, "node").select(F.col("near").alias("node"), "low")
        lowest = above.groupBy("node").agg(F.min("low").alias("component"))
        below = above.join(lowest, "node").filter("low != component").select(F.col("low").alias("node"), "component")
        edges = below.union(lowest).distinct().checkpoint()
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.union(roots)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge only, to a node that has none itself."""
    ends = (edges.select("node", F.lit(1).alias("below"), F.lit(0).alias("above"))
            .union(edges.select(F.col("component"), F.lit(0), F.lit(1))))
    tangled = ends.groupBy("node").agg(F.sum("below").alias("n"), F.max("above").alias("m")).filter("n + m > 1")
    return tangled.isEmpty()
