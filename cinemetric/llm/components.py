"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for every node of edges(a, b).

    component is the smallest id that can be reached. Each round gives a node
    the smallest label among its neighbours and then follows that label's own
    label, so long chains shorten by half or more per round. Every round is
    stored, and the loop ends when no label changes.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.where("a <> b").distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
    labels = stored(labels.select("id", F.least("id", "near").alias("component")), "labels")
    while True:
        heard = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("heard"))
        )
        lower = labels.join(heard, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "heard").alias("step")
        )
        jump = labels.select(F.col("id").alias("step"), F.col("component").alias("beyond"))
        moved = stored(
            lower.join(jump, "step").select("id", "old", F.least("step", "beyond").alias("component")), "labels"
        )
        labels = moved.select("id", "component")
        if moved.where("component < old").isEmpty():
            return labels
