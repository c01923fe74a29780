"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabspark.operators.lineage import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (columns ``a``, ``b``) with the smallest vertex it can reach.

    Returns ``vertex`` and ``component``, one row per vertex of an edge
    between different vertices; null ends are ignored. Edges are rewired in
    rounds until each vertex hangs directly from its component's smallest:
    first every vertex hands its larger neighbours to its smallest one, then
    its smaller neighbours. Each round only aggregates minima and joins them
    back, so a vertex with very many edges is combined before the shuffle
    and its join can be split; the number of rounds grows with the logarithm
    of the longest path.
    """
    links = cut_lineage(_tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "components")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
            )
        seen = state
        # Larger neighbours go to the smallest vertex in reach.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        handed = links.select(F.col("b").alias("a"), F.col("a").alias("far")).join(least, "a")
        larger = _tidy(handed.select(F.col("far").alias("a"), F.col("low").alias("b")))
        # Smaller neighbours, and the vertex itself, go to the smallest of them.
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(_tidy(smaller.unionByName(lowest.select("a", F.col("low").alias("b")))), "components")


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a > b").distinct()
