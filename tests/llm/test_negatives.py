from __future__ import annotations

import numpy as np
import pytest

from costscope.llm import negatives


def expected(rows: dict[int, tuple[int, np.ndarray]], anchors: list[int]) -> set[tuple]:
    """The result by scoring all rows."""
    found = set()
    for a in anchors:
        label, vector = rows[a]
        ranked = sorted((-int(v @ vector), i, other) for i, (other, v) in rows.items() if i != a)
        for minus, positive, _ in [x for x in ranked if x[2] == label][:5]:
            fits = [(i, -s) for s, i, other in ranked if other != label and 50 * -minus <= 100 * -s <= 95 * -minus][:3]
            found |= {(a, positive, k, i, -minus, s) for k, (i, s) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("spread", [3, 40])
def test_negatives_equal_those_of_scoring_all_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "HELD_ROWS", 64)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(3)
    centres = rng.integers(-60, 60, (8, 6))
    made = {i: (int(c % 4), centres[c] + rng.integers(-spread, spread, 6)) for i, c in enumerate(rng.integers(0, 8, 500))}
    made |= {i: made[7] for i in range(500, 640)}  # a large group of equal rows
    rows = [(i, label, [float(x) for x in v], "extra") for i, (label, v) in made.items()]
    odd = [(None, 1, [1.0] * 6, ""), (900, None, [1.0] * 6, ""), (901, 1, None, ""), (902, 1, [None] + [1.0] * 5, ""), (903, 1, [float("nan")] * 6, ""), rows[3]]
    table = spark.createDataFrame(rows + odd, "id bigint, label int, vector array<double>, rank string")
    found = [tuple(r) for r in negatives.mine_negatives(table, table.where("id % 9 = 0 or id > 900")).collect()]
    want = expected(made, [i for i in made if i % 9 == 0])
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 50


def test_bounds_hold_and_spare_scoring():
    rng = np.random.default_rng(1)
    anchors = np.repeat(rng.normal(size=(4, 8)), 25, 0) + rng.normal(size=(100, 8)) / 100
    rows = rng.normal(size=(300, 8))
    limit, scored = 3.0, 0

    def wanted(node, part, least, most):
        exact = rows[part] @ anchors[node]
        assert (least <= exact + 1e-9).all() and (exact <= most + 1e-9).all()
        return most >= limit

    for node, found, scores in negatives.overlapping_scores(anchors, rows, wanted):
        assert np.allclose(scores, rows[found] @ anchors[node])
        assert set(np.flatnonzero(rows @ anchors[node] >= limit)) <= set(found)
        scored += len(found)
    assert scored < len(anchors) * len(rows) / 2


def test_no_rows(spark):
    table = spark.createDataFrame([], "id bigint, label int, vector array<double>")
    assert negatives.mine_negatives(table, table).count() == 0
