from __future__ import annotations

import numpy as np

from costscope.llm import neighbours

SCHEMA = "id bigint, v array<float>"


def nearest(spark, rows, queries, k):
    table = spark.createDataFrame(rows, SCHEMA)
    asked = neighbours.usable(table.where(f"id in ({queries})"), "id", "v").withColumnRenamed("id", "query_id")
    found = neighbours.search_index(neighbours.build_index(table, "id", "v", copies=k + 1), asked, k)
    result = {}
    for row in found.orderBy("query_id", "rank").collect():
        result.setdefault(row.query_id, []).append((row.id, row.score))
    return result


def exact(rows, query, k):
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    scores = [(i, float(v @ vectors[query])) for i, v in vectors.items() if i != query]
    return sorted(scores, key=lambda x: (-x[1], x[0]))[:k]


def test_recall_on_vectors_of_many_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(1)
    rows = [(i, v) for i, v in enumerate((rng.normal(size=(3000, 12)) * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32).tolist())]
    found = nearest(spark, rows, ",".join(map(str, range(0, 3000, 60))), 10)
    assert len(found) == 50 and all(len(x) == 10 for x in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in exact(rows, q, 10)}) for q in found)
    assert hits / 500 >= 0.95


def test_copies_ties_and_odd_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(30)]
    rows += [(30, [0.0, 1.0]), (31, [2.0, -1.0]), (32, None), (33, [0.0, 0.0]), (34, [float("nan"), 1.0]), (35, [None, 1.0]), (36, [float("inf"), 0.0])]
    found = nearest(spark, rows, "0,5,29,30,32,33", 4)
    assert set(found) == {0, 5, 29, 30}
    for query, neighbours_found in found.items():
        assert neighbours_found == exact(rows, query, 4)


def test_fewer_candidates_than_asked_for_and_none(spark):
    assert nearest(spark, [(1, [1.0]), (2, [3.0])], "1,2", 5) == {1: [(2, 3.0)], 2: [(1, 3.0)]}
    assert nearest(spark, [(1, None)], "1", 5) == {}
