"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for all nodes of ``a, b``.

    Every pass hangs a node's larger neighbours, then its smaller ones, onto the
    smallest.  Components turn into stars after a number of passes that grows
    with the logarithm of their size; each pass is written out.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "edges")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        # nodes whose neighbours are all larger keep their edges through those neighbours
        large = large.filter("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        edges = stored(small.select("node", F.col("least").alias("root")).unionByName(
            small.filter("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))).distinct(), "edges")
    return edges


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one root, and no root hangs on another."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("root").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    open_ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 or up = 1 and down = 1")
    return open_ends.count() == 0
