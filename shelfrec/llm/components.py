"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrec.llm.common import Workspace


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it reaches.

    Each pass points every node at its smallest neighbour, follows the pointers
    to their ends by doubling, and contracts the edges to what they reached. A
    pass at least halves the nodes that still have edges, so the number of
    passes is logarithmic. Returns (node, component); nodes without an edge to
    another node are absent.
    """
    edges = work.keep(edges.where("a <> b").select("a", "b").distinct(), f"{name}-edges-0")
    labels = None
    step = 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointers = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        pointers = pointers.select("node", F.least("node", "least").alias("component"))
        pointers = _follow(work.keep(pointers, f"{name}-pointers-{step}"), work, f"{name}-{step}")
        if labels is None:
            labels = pointers
        else:
            # labels point at nodes of this pass, or at nodes that had no edges left
            moved = pointers.select(F.col("node").alias("component"), F.col("component").alias("target"))
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("target", "component").alias("component")
            )
            labels = work.keep(labels, f"{name}-labels-{step}")
        ends = pointers.select(F.col("node").alias("a"), F.col("component").alias("to_a"))
        edges = edges.join(ends, "a").join(ends.toDF("b", "to_b"), "b")
        edges = edges.where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct()
        step += 1
        edges = work.keep(edges, f"{name}-edges-{step}")
    return labels if labels is not None else edges.toDF("node", "component")


def _follow(pointers: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Replace every pointer by the end of its chain, doubling the reach each time."""
    hop = 0
    while True:
        onward = pointers.select(F.col("node").alias("component"), F.col("component").alias("target"))
        joined = pointers.join(onward, "component").select("node", "target", F.col("component").alias("before"))
        joined = work.keep(joined, f"{name}-hop-{hop}")
        pointers = joined.select("node", F.col("target").alias("component"))
        if joined.where("target <> before").isEmpty():
            return pointers
        hop += 1
