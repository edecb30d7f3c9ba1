"""Connected components of a graph given as rows of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.llm.stored import stored


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its group) that connect the same nodes as
    the links ``a[i] - b[i]``; at most one per node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        # The labels' own nodes are lowered too, which joins whole groups.
        for ends_of in (x, y, label[x], label[y]):
            np.minimum.at(new, ends_of, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (columns a, b: long)
    but the smallest of each component; component is that smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then every node links its smaller
    neighbours to the smallest. The number of links never grows, and the number
    of rounds grows with the logarithm of the longest chain. Self links and null
    ends are ignored.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links"
    )
    mark = _mark(edges)
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        # Stored before they are joined, so that the links of one node can be split.
        least = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "links")
        handed = stored(both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct(), "links")
        lowest = stored(handed.groupBy("hi").agg(F.min("lo").alias("m")), "links")
        linked = handed.join(lowest, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = stored(linked.union(lowest).distinct(), "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _mark(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
