"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, its smallest reachable node, for the nodes of `edges` (columns `a`, `b`).

    Every round links the neighbours of each node to the smallest of them, first the
    larger ones, then the smaller ones, until all point at their component's smallest
    node.  Rounds grow with the logarithm of the longest chain, and no node's
    neighbours are ever gathered in one place.
    """

    def to_smallest(links: DataFrame) -> DataFrame:
        smallest = links.groupBy("a").agg(F.min("b").alias("least"))
        return links.join(smallest, "a").select("a", "b", F.least("a", "least").alias("least"))

    links = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = written(links, "component-links"), None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        large = to_smallest(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = to_smallest(large.distinct())
        small = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(near.select("a", F.col("least").alias("b")))
        links = written(small.where(F.col("a") != F.col("b")).distinct(), "component-links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
