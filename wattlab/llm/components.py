"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlab.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """One row `node, component` for each node of edges `a, b`; a component is named by its smallest node.

    Every round points all neighbours of a node at the smallest of them, first
    the larger neighbours, then the smaller ones, until nothing changes. Minima
    are taken before the shuffle, so a node with very many edges is no burden.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Stored here as well: three steps read it, and small plans are made much faster than one large one.
        edges = saved(both.join(least, "a").filter("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(),
                      "component-edges")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = saved(
            edges.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct(), "component-edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
