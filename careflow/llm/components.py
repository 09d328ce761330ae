"""Connected components: of a distributed edge list, and of index arrays within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Add ``m``, the smallest ``v`` of each ``u`` (or ``u`` itself if that is smaller).

    A minimum combines before the shuffle and the join splits a busy node's
    rows, so the centre of a large component does not land in one task.
    """
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(lowest, "u").withColumn("m", F.least("u", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``, both long).

    ``component`` is the smallest node reachable. Alternates two rewrites, each
    of which links nodes to the smallest neighbour they know, until every
    component is a star around its smallest node; the number of rounds grows
    with the logarithm of the longest chain. Edges with a null end or from a
    node to itself are ignored. Every round is written to the shared folder.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs, before = stored(pairs, "edges"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct()
            )
        before = state
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = _to_smallest(larger)
        smaller = low.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(smaller.union(low.select("u", F.col("m").alias("v"))).distinct(), "edges")


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[k]`` and ``b[k]`` in place; ``root`` holds each element's smallest group member."""
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root[:] = root[root]
