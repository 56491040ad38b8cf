"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

The anchors of a block are joined by a spanning tree of least total distance.  A
row's score with an anchor, their inner product, differs from its score with the
tree's parent by at most the distance of the two anchors times the row's length.
So each anchor starts from bounds on all scores, and only rows whose bounds
overlap what is asked for are scored: first those that may be among the positives,
then those that may lie between the limits that the positives set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.llm.storage import stored

#: Anchors of one tree, and rows whose bounds are held at once for all of them.
BLOCK_ANCHORS, HELD_ROWS = 1024, 2048

#: Rows that meet a block of anchors in one task, on average; small tables still use a few tasks.
SHARD_ROWS, MIN_SHARDS = 50_000, 6


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order in which nodes join the tree, each one's parent (-1 for the first) and its distance to it."""
    squares = (vectors**2).sum(1)
    order, parents = [0], np.full(len(vectors), -1)
    nearest, source = np.full(len(vectors), np.inf), np.zeros(len(vectors), int)
    distances, outside = np.zeros(len(vectors)), np.ones(len(vectors), bool)
    outside[0] = False
    while outside.any():
        last = order[-1]
        gaps = squares + squares[last] - 2 * vectors @ vectors[last]
        closer = gaps < nearest
        nearest[closer], source[closer] = gaps[closer], last
        node = int(np.where(outside, nearest, np.inf).argmin())
        order.append(node)
        outside[node], parents[node] = False, source[node]
        distances[node] = np.sqrt(((vectors[node] - vectors[source[node]]) ** 2).sum())
    return np.array(order), parents, distances


def overlapping_scores(
    anchors: np.ndarray, rows: np.ndarray, wanted: Callable[[int, slice, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor and part of the rows, the rows that ``wanted`` chooses by their bounds, and their exact scores.

    ``wanted`` gets the anchor, the part, and the least and largest score each of its rows may have.
    """
    order, parents, distances = spanning_tree(anchors)
    lengths = np.sqrt((rows**2).sum(1))
    for begin in range(0, len(rows), HELD_ROWS):
        part = slice(begin, min(begin + HELD_ROWS, len(rows)))
        some = rows[part]
        least, most = np.empty((2, len(anchors), len(some)))
        for node in order:
            if parents[node] < 0:
                least[node], most[node] = -np.inf, np.inf
            else:
                reach = distances[node] * lengths[part] * (1 + 1e-9)
                least[node], most[node] = least[parents[node]] - reach, most[parents[node]] + reach
            chosen = np.flatnonzero(wanted(node, part, least[node], most[node]))
            # Picking rows costs more than scoring them, unless they are few.
            scores = some[chosen] @ anchors[node] if 4 * len(chosen) < len(some) else (some @ anchors[node])[chosen]
            least[node, chosen] = most[node, chosen] = scores
            yield node, begin + chosen, scores


def _with_rows(rows: DataFrame, anchors: DataFrame, find: Callable, schema: str) -> DataFrame:
    """``find`` of every block of anchors with every shard of rows."""
    shards = max(MIN_SHARDS, -(-rows.count() // SHARD_ROWS))
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    asked = anchors.withColumn("block", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))

    def both(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(anchors):
            return pd.DataFrame({x.split()[0]: [] for x in schema.split(", ")})
        return find(rows, anchors)

    return dealt.groupBy("block", "shard").cogroup(asked.groupBy("block", "shard")).applyInPandas(both, schema)


def _first(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    """``found`` with ``rank`` up to ``n``: highest score first, ties to the smaller row_id."""
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def mine_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels within the limits.

    ``vectors`` has id, label and vector, ``anchors`` the ids of some of its rows.  An
    anchor's positives are the other rows of its label with the highest scores; its
    negatives have another label and score ``least_percent`` to ``most_percent`` of the
    positive's score.  Ties go to the smaller id.  Rows with a null id, label or vector,
    or a null or non-finite component, take no part.  Scores of whole-number vectors are exact.

    Returns anchor_id, positive_id, ``rank`` from 1, negative_id, positive_score and negative_score.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("id", "label", F.col("vector").cast("array<double>").alias("vector"))
    rows = stored(rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite).dropDuplicates(["id"]))
    asked = stored(rows.join(anchors.select("id").distinct(), "id", "left_semi"))

    def find_positives(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        labels, ids = rows["label"].to_numpy(), rows["id"].to_numpy()
        own, anchor_ids = anchors["label"].to_numpy(), anchors["id"].to_numpy()

        def wanted(node: int, part: slice, least: np.ndarray, most: np.ndarray) -> np.ndarray:
            alike = (labels[part] == own[node]) & (ids[part] != anchor_ids[node])
            if alike.sum() <= positives:
                return alike
            return alike & (most >= np.partition(least[alike], -positives)[-positives])

        parts = []
        for node, found, scores in overlapping_scores(np.stack(anchors["vector"]), np.stack(rows["vector"]), wanted):
            first = np.lexsort((ids[found], -scores))[:positives]
            parts.append((np.full(len(first), anchor_ids[node]), ids[found[first]], scores[first]))
        return pd.DataFrame(dict(zip(("anchor_id", "row_id", "score"), map(np.concatenate, zip(*parts)))))

    found = _with_rows(rows, asked, find_positives, "anchor_id bigint, row_id bigint, score double")
    best = _first(found, ["anchor_id"], positives).groupBy("anchor_id").agg(F.collect_list(F.struct("row_id", "score")).alias("positives"))
    limited = stored(asked.join(best.withColumnRenamed("anchor_id", "id"), "id"))

    def find_negatives(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        labels, ids = rows["label"].to_numpy(), rows["id"].to_numpy()
        own, anchor_ids = anchors["label"].to_numpy(), anchors["id"].to_numpy()
        limits = [np.array([x["score"] for x in found]) for found in anchors["positives"]]
        # Bounds are compared with a little room for rounding, exact scores without.
        room = 1e-6

        def wanted(node: int, part: slice, least: np.ndarray, most: np.ndarray) -> np.ndarray:
            inside = np.zeros(len(least), bool)
            for score in limits[node]:
                inside |= (100 * most >= least_percent * score - room) & (100 * least <= most_percent * score + room)
            return inside & (labels[part] != own[node])

        parts = []
        for node, found, scores in overlapping_scores(np.stack(anchors["vector"]), np.stack(rows["vector"]), wanted):
            order = np.lexsort((ids[found], -scores))
            found, scores = found[order], scores[order]
            for positive in anchors["positives"][node]:
                fits = (100 * scores >= least_percent * positive["score"]) & (100 * scores <= most_percent * positive["score"])
                first = np.flatnonzero(fits)[:negatives]
                head = [np.full(len(first), x) for x in (anchor_ids[node], positive["row_id"], positive["score"])]
                parts.append((*head, ids[found[first]], scores[first]))
        names = ("anchor_id", "positive_id", "positive_score", "row_id", "score")
        return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*parts)))))

    found = _with_rows(rows, limited, find_negatives, "anchor_id bigint, positive_id bigint, positive_score double, row_id bigint, score double")
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
