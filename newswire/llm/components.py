"""Connected components of a graph given by its edges, found by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newswire.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``), the component being its smallest node.

    Each round maps every node to the neighbour, or itself, that comes first in some order, and
    contracts the graph by that map.  The first order is the nodes' own, which takes in groups around their smallest
    node at once; later ones are drawn anew, so that a constant share of the nodes goes with each round.
    Nothing but the test for remaining edges reaches the driver.
    """
    rest = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = stored(rest.select(F.col("a").alias("node")).union(rest.select("b")).distinct()
                    .withColumn("label", F.col("node")), "labels")
    turn = 0
    while not rest.isEmpty():
        order = (lambda node: F.lit(0)) if turn == 0 else (lambda node, turn=turn: F.xxhash64(F.lit(turn), node))
        turn += 1
        rank = F.struct(order("near"), "near")
        both = rest.select("a", F.col("b").alias("near")).union(rest.select("b", "a"))
        first = F.least(F.min(rank), F.struct(order("a"), F.col("a").alias("near")))
        moved = stored(both.groupBy("a").agg(first["near"].alias("to")).where("a <> to")
                       .withColumnRenamed("a", "old"), "moves")
        rest = stored(_follow(_follow(rest, moved, "a"), moved, "b").where("a <> b").distinct(), "edges")
        labels = stored(_follow(labels, moved, "label"), "labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")


def _follow(df: DataFrame, moved: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` replaced where ``moved`` (``old, to``) maps it."""
    return (df.join(moved, F.col(column) == F.col("old"), "left")
            .withColumn(column, F.coalesce("to", column)).drop("old", "to"))
