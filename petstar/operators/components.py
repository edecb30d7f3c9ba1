"""What is connected by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.sinks.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b) but the smallest of
    each component, which names it.

    Each round, every node points to the smallest one that it or its neighbours point to,
    and then to where that one points. Chains so shrink by more than half each time. The
    pointers are stored before they are joined, so that adaptive planning can split the
    links of a node that has very many."""
    once = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    ends = written(once.select(F.inline(both)), "link-ends")
    points = written(ends.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        of_neighbour = points.select(F.col("node").alias("b"), F.col("component").alias("near"))
        near = ends.join(of_neighbour, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        lower = written(points.join(near, "node").select("node", "component", F.least("component", "near").alias("lower")), "components")
        # Where the node pointed to has found a smaller one, that is taken over.
        target = lower.select(F.col("node").alias("lower"), F.col("lower").alias("further"))
        moved = written(
            lower.join(target, "lower", "left").select("node", F.least("lower", "further").alias("component"), (F.least("lower", "further") != F.col("component")).alias("moved")),
            "components",
        )
        points = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return points.where("node != component")
