"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.workspace import removed, written


def _hang_on_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours to the least node around: the larger ones (upward), or the smaller ones.

    Minima are combined before they are shuffled, and the join may split a node
    with very many links, so no node needs all its links in one place.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    hung = both.join(least, "a")
    if upward:
        out = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with; isolated nodes are left out.

    ``links`` has columns a and b of whole numbers. The number of passes grows with
    the logarithm of the longest chain.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        before, edges = edges, written(_hang_on_least(_hang_on_least(edges, upward=True), upward=False), "links")
        removed(before)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
