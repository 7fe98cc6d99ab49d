"""Connected components of a graph held as an edge table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from seatwise.llm.common import materialize

TASK_EDGES = 1 << 20


def _stars_of_task(batches):
    """Replace the edges that a task holds by one edge from each node to the smallest it reaches through them."""
    parts = [np.stack([c.to_numpy() for c in batch.columns], 1) for batch in batches if batch.num_rows]
    if not parts:
        return
    nodes, ends = np.unique(np.concatenate(parts), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        low = np.minimum(before[a], before[b])
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(root)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], ["a", "b"])


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node around it.

    With ``larger_only``, only neighbours above the node move; else only those
    below it, and the node itself.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = both.join(least, "a")
    if larger_only:
        pairs = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        pairs = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
    return pairs.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node with an edge.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter. Tasks first shorten the paths among the edges they
    hold, at most about ``TASK_EDGES`` each; edges that fit one task are done
    then. For more, the job alternates two hooking steps until every node
    points straight at its component's smallest node, which takes about the
    logarithm of the longest path. A node with a great many edges is only ever
    the key of a sum or of a join, both of which Spark can split.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                        "components")
    tasks = edges.count() // TASK_EDGES + 1
    edges = materialize(edges.repartition(tasks).mapInArrow(_stars_of_task, "a long, b long"), "components")
    mark = None
    while tasks > 1:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
        edges = materialize(_hook(_hook(edges, True), False), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
