"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges`` (a, b): the smallest node reachable from it.

    In each round every node takes the smallest label among its neighbours, then the label of
    its label, so labels travel in doubling steps. Only the number of changes reaches the driver.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
    both = stored(both, "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")), "labels")
    changed = True
    while changed:
        seen = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        near = labels.join(seen, F.col("node") == F.col("a"), "left").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        # A label is itself a node, and its label before this round is at most itself.
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("next"))
        moved = near.join(jump, F.col("label") == F.col("at"), "left").select("node", "old", F.least("label", "next").alias("component"))
        moved = stored(moved, "labels")
        changed = moved.where("old != component").limit(1).count() > 0
        labels = moved.drop("old")
    return labels
