"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.storage import stored


def local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1 linked by the pairs (a, b), the smallest node that each can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest id reachable, for every linked node that isn't a root itself.

    ``links`` has integer columns ``a`` and ``b``.  Each round hangs the
    neighbours of every node on the smallest of them, first the larger ones,
    then the smaller ones, until only stars are left; the rounds grow with the
    logarithm of the longest path.  Each round's links are stored, so lost
    executors cost no earlier rounds.  Pairs with a null or of one node with
    itself link nothing.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        digest = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state or not digest[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = digest
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = stored(small.select("x.*").where("a <> b").distinct())
