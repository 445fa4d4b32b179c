"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.staging import staged


def connected(links: DataFrame) -> DataFrame:
    """`(node, root)` for every node that columns `a` and `b` link; root is the smallest node in reach.

    Each pass points every node at its smallest neighbour, then merges nodes that
    point at each other's place. What is left is a smaller graph, so a few passes
    do. All steps are joins and partial aggregates, and nothing is collected.
    Links with a null end, links to itself and repeated links change nothing.
    """
    edges = staged(links.select("a", "b").where("a <> b").distinct())
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")).withColumnRenamed("a", "node"))
        steps.append(step)
        left = edges.join(step, edges.a == step.node).select(F.col("up").alias("a"), "b")
        moved = left.join(step, left.b == step.node).select("a", F.col("up").alias("b"))
        edges = staged(moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[-1].select("node", F.col("up").alias("root"))
    for step in reversed(steps[:-1]):
        above = found.select(F.col("node").alias("up"), "root")
        found = step.join(above, "up", "left").select("node", F.coalesce("root", "up").alias("root"))
    return found
