"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.session import materialize


def local_roots(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of a small edge list and the least node that each is connected with."""
    nodes, at = np.unique(np.concatenate([one, two]), return_inverse=True)
    a, b = at[: len(one)], at[len(one) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (one, two): component is the least node it is connected with.

    Alternates two steps until nothing changes: every larger neighbour of a node, then
    every smaller one, is linked to the least of them. The number of rounds grows with the
    logarithm of the longest path. Edges from a node to itself are ignored.
    """
    def apart(least: DataFrame) -> DataFrame:  # shuffled for itself, so that adaptive execution can split a hub's edges in the join
        return least.repartition(F.xxhash64("one"))

    pairs = edges.where("one <> two").select(F.greatest("one", "two").alias("one"), F.least("one", "two").alias("two"))
    pairs, before = materialize(pairs.distinct()), None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("one", "two") % 1_000_000_007)).first())
        if state == before or not state[0]:
            return pairs.select(F.col("one").alias("node"), F.col("two").alias("component")).union(pairs.select("two", "two").distinct())
        before = state
        both = pairs.union(pairs.select("two", "one"))
        least = both.groupBy("one").agg(F.least("one", F.min("two")).alias("least"))
        large = both.join(apart(least), "one").where("two > one").select(F.col("two").alias("one"), F.col("least").alias("two"))
        least = large.groupBy("one").agg(F.min("two").alias("least"))
        small = large.join(apart(least), "one").where("two <> least").select(F.col("two").alias("one"), F.col("least").alias("two"))
        pairs = materialize(small.union(least).distinct())
