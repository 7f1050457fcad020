"""Connected components of large graphs by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes of ``links`` (``a``, ``b``).

    In each round every node joins the first of its neighbours and itself, by
    node number or, in every other round, in a random order that shortens long
    chains; what has joined is one node in the next round. Only aggregates meet
    at a node, so one with very many links is no burden to a single task.
    """
    work = stored(links.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "components-links")
    labels = work.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("label"))
    turn = 0
    while not work.isEmpty():
        order = F.col("b") if turn % 2 == 0 else F.xxhash64("b", F.lit(turn))
        sides = work.union(work.select("b", "a")).union(work.select("a", "a")).union(work.select("b", "b")).toDF("a", "b")
        joined = stored(sides.groupBy("a").agg(F.min(F.struct(order.alias("order"), "b"))["b"].alias("into")), "components-joined")
        into = lambda name: joined.select(F.col("a").alias(name), F.col("into").alias(f"{name}_into"))
        labels = stored(labels.join(into("label"), "label", "left").select("node", F.coalesce("label_into", "label").alias("label")), "components-labels")
        moved = work.join(into("a"), "a").join(into("b"), "b").select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
        work = stored(moved.where(F.col("a") != F.col("b")).distinct(), "components-links")
        turn += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
