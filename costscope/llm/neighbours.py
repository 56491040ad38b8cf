"""Approximate nearest neighbours by inner product, with a pruned graph per shard.

Equal vectors become one node first, so copies can't fill a neighbourhood.  Nodes
are dealt to shards by a hash.  Each shard's graph grows in batches: a greedy
search from the entry node proposes neighbours for each new node, and pruning
keeps only those that no kept neighbour is clearly closer to, which leaves long
and short edges in all directions.  A query searches every shard's graph with a
beam and the results are ranked by exact inner products.

Largest inner product is turned into smallest distance by one more dimension
that gives all nodes of a shard the same length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.llm.storage import stored

#: Nodes of a shard, on average; a few tens of MB with their graph.
SHARD_NODES = 50_000

#: Shards are not made fewer than this, so that small tables use several cores too.
MIN_SHARDS = 6

#: Queries that search one shard in one task.
BLOCK_QUERIES = 4096

DEGREE = 32

#: Nodes that a search keeps: while the graph grows, and for queries, which need more to find most neighbours in a full shard.
BEAM, QUERY_BEAM = 48, 192
RELAXATION = 1.2


def _distances(vectors: np.ndarray, ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Squared distance of each row's target to the nodes with that row's ids; infinite for id -1."""
    gaps = vectors[ids] - targets[:, None, :]
    found = np.einsum("ijk,ijk->ij", gaps, gaps)
    found[ids < 0] = np.inf
    return found


def _beam_search(vectors: np.ndarray, edges: np.ndarray, entry: int, targets: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For all targets at once, the ``beam`` nearest nodes that greedy search reaches and their distances."""
    ids = np.full((len(targets), beam), -1)
    ids[:, 0] = entry
    near = _distances(vectors, ids, targets)
    done = ids < 0
    rows = np.arange(len(targets))
    while True:
        best = np.where(done, np.inf, near).argmin(1)
        active = rows[~done[rows, best]]
        if not len(active):
            return ids, near
        done[active, best[active]] = True
        new = edges[ids[active, best[active]]]
        new[(new[:, :, None] == ids[active][:, None, :]).any(2)] = -1
        gaps = _distances(vectors, new, targets[active])
        every = np.concatenate([near[active], gaps], 1)
        order = np.argsort(every, 1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(every, order, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], new], 1), order, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], new < 0], 1), order, 1)


def _prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours of each node among its row of candidates."""
    candidates = np.where(candidates == nodes[:, None], -1, candidates)
    near = _distances(vectors, candidates, vectors[nodes])
    between = vectors[candidates]
    kept = np.full((len(nodes), DEGREE), -1)
    for k in range(DEGREE):
        best = near.argmin(1)
        alive = np.isfinite(near[np.arange(len(nodes)), best])
        if not alive.any():
            break
        chosen = candidates[np.arange(len(nodes)), best]
        kept[alive, k] = chosen[alive]
        gaps = between - vectors[chosen][:, None, :]
        near[RELAXATION**2 * np.einsum("ijk,ijk->ij", gaps, gaps) <= near] = np.inf
        near[np.arange(len(nodes)), best] = np.inf
    return kept


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each vector, filled up with -1; node 0 is the entry."""
    n, slots = len(vectors), 2 * DEGREE
    edges = np.full((n, slots), -1)
    done = 1
    while done < n:
        batch = np.arange(done, min(n, done + min(1024, max(1, done // 4))))
        found, _ = _beam_search(vectors, edges, 0, vectors[batch], BEAM)
        edges[batch, :DEGREE] = _prune(vectors, batch, found)
        source = np.repeat(batch, DEGREE)
        target = edges[batch, :DEGREE].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        used = (edges[nodes] >= 0).sum(1)
        fits = np.repeat(used + counts <= slots, counts)
        edges[target[fits], np.repeat(used, counts)[fits] + place[fits]] = source[fits]
        for node, begin, count in zip(nodes[used + counts > slots], first[used + counts > slots], counts[used + counts > slots]):
            candidates = np.concatenate([edges[node], source[begin : begin + count]])[None, :]
            edges[node] = -1
            edges[node, :DEGREE] = _prune(vectors, np.array([node]), candidates)[0]
        done = batch[-1] + 1
    return edges


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that have both, the vector neither zero nor with a null or non-finite number."""
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, id_column: str, vector_column: str, copies: int) -> DataFrame:
    """A stored table of shard, node, ids (the ``copies`` smallest of equal vectors), vector and edges.

    Every ``usable`` row is indexed.
    """
    rows = usable(vectors, id_column, vector_column)
    # Keeping the smallest ids only drops all others before the shuffle.
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("rank") <= copies)
    nodes = stored(ranked.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    shards = max(MIN_SHARDS, -(-nodes.count() // SHARD_NODES))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("order", kind="stable").reset_index(drop=True)
        plain = np.stack(group["vector"]).astype(np.float64)
        squares = (plain**2).sum(1)
        lifted = np.column_stack([plain, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)
        return group[["shard", "ids", "vector"]].assign(node=np.arange(len(group)), edges=list(build_graph(lifted)))

    order = F.xxhash64(F.col("ids")[0])
    dealt = nodes.withColumn("order", order).withColumn("shard", F.pmod(order, F.lit(shards)))
    return stored(dealt.groupBy("shard").applyInPandas(build, "shard bigint, ids array<bigint>, vector array<double>, node bigint, edges array<bigint>"))


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` nearest found for each query.

    ``queries`` has query_id and vector; a node whose id is the query's own is left
    out.  The score is the inner product in double precision; ties go to the smaller id.
    """
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    last_shard = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    every = lambda last: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last).cast("bigint")))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).withColumn("shard", every(last_shard))
    dealt = index.withColumn("block", every(blocks - 1))

    def search(nodes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0)})
        if not len(nodes) or not len(asked):
            return none
        nodes = nodes.sort_values("node")
        plain, targets = np.stack(nodes["vector"]), np.stack(asked["vector"])
        squares = (plain**2).sum(1)
        lifted = np.column_stack([plain, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)
        lengths = np.sqrt((targets**2).sum(1, keepdims=True))
        aims = np.column_stack([targets / lengths * np.sqrt(squares.max()), np.zeros(len(targets))]).astype(np.float32)
        edges, ids = np.stack(nodes["edges"]), nodes["ids"].to_numpy()
        beam = max(QUERY_BEAM, 2 * k)
        parts = [none]
        for at in range(0, len(targets), 512):
            found, _ = _beam_search(lifted, edges, 0, aims[at : at + 512], beam)
            row, column = np.nonzero(found >= 0)
            node = found[row, column]
            scores = np.einsum("ij,ij->i", plain[node], targets[at + row])
            counts = np.array([len(ids[x]) for x in node])
            part = pd.DataFrame({"query_id": np.repeat(asked["query_id"].to_numpy()[at + row], counts), "id": np.concatenate([ids[x] for x in node]), "score": np.repeat(scores, counts)})
            part = part[part["query_id"] != part["id"]].sort_values(["query_id", "score", "id"], ascending=[True, False, True])
            parts.append(part.groupby("query_id").head(k))
        return pd.concat(parts)

    found = dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search, "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
