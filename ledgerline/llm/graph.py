"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (columns ``a`` and ``b``, both long) the
    smallest node it can reach, as ``node`` and ``component``.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so path lengths halve. Nothing is gathered on the
    driver; each round's labels are checkpointed.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("a", "b").distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")
    ).checkpoint()
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
            .withColumnRenamed("a", "node")
        )
        stepped = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("via")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        found = (
            stepped.join(jump, "via")
            .select("node", "before", F.least("via", "far").alias("component"))
            .checkpoint()
        )
        labels = found.select("node", "component")
        if found.where("component <> before").isEmpty():
            return labels
