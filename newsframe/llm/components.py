"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.llm.tables import merge_join, stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b`` (longs, not null).

    Each round points every node at the least of itself and its neighbours and
    contracts the graph accordingly.  Node ids should be hash-like, so that the
    graph shrinks by a constant factor a round even where it is a long chain.
    The component's name is one of its nodes.  All state is in stored tables.
    """
    ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    left = stored(edges.where("a != b").select(*ends).distinct(), "edges")
    steps = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = stored(both.groupBy("a").agg(F.min("b").alias("to")).select(
            F.col("a").alias("node"), F.least("a", "to").alias("to")), "targets")
        steps.append(to)
        moved = merge_join(left, to.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        moved = merge_join(moved, to.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        left = stored(moved.where("x != y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0].withColumnRenamed("to", "component")
    for to in steps[1:]:
        found = merge_join(found, to.withColumnRenamed("node", "component"), "component", "left").select(
            "node", F.coalesce("to", "component").alias("component"))
    return found
