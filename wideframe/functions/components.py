"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideframe.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every node of ``edges``: columns ``node`` and ``component`` (its smallest node).

    Each round, every node is merged into whichever of itself and its
    neighbours comes first in a pseudo-random order, and edges are redrawn
    between what is left.  The order keeps long chains from shrinking one
    node at a time: the number of rounds grows with the logarithm of the
    graph, whatever its shape.  Nodes only meet in aggregates with partial
    sums and in joins against one row for each node, so a hub with very many
    neighbours is no problem.  Nodes without another node are in no edge and
    so not in the result; self-edges give a component of one.
    """
    live = cut_lineage(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).distinct())
    nodes = cut_lineage(live.select(F.col("a").alias("node")).union(live.select("b")).distinct()
                        .withColumn("label", F.col("node")))
    live = live.where("a <> b")
    while not live.isEmpty():
        both = live.union(live.select("b", "a"))

        def order(c: str) -> F.Column:
            return F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))

        into = cut_lineage(both.groupBy("a").agg(F.least(F.min(order("b")), order("a"))["v"].alias("into")))
        of_a, of_b = (into.select(F.col("a").alias(c), F.col("into").alias(f"to_{c}")) for c in "ab")
        live = cut_lineage(live.join(of_a, "a").join(of_b, "b")
                           .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct())
        nodes = cut_lineage(nodes.join(into.withColumnRenamed("a", "label"), "label", "left")
                            .select("node", F.coalesce("into", "label").alias("label")))
    least = nodes.groupBy("label").agg(F.min("node").alias("component"))
    return nodes.join(least, "label").select("node", "component")
