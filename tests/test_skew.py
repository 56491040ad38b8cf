"""Skewed input: one service and one repeated line hold a large share of all rows.

The answers must stay exact, and every shuffle of the aggregating operators
must sit on a map-side partial aggregate, so a hot key is reduced within
each task before anything crosses the network.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from costscope.operators import spend
from tests.builders import billing

HOT_SERVICE_ROWS = 600
HOT_LINE_COPIES = 400
COLD_SERVICES = 40


def skewed_rows():
    rows = []
    # The hot service: many lines across days and SKUs.
    for i in range(HOT_SERVICE_ROWS):
        rows.append({"start": f"2024-03-{1 + i % 28:02d} {i % 24:02d}:00", "service": "Compute",
                     "sku": f"core-{i % 7}", "cost": (i % 97) / 100})
    # One line repeated many times (identical in every column).
    for _ in range(HOT_LINE_COPIES):
        rows.append({"start": "2024-03-05 10:00", "service": "Storage", "sku": "standard", "cost": 0.25})
    # Many small services, one with a NULL description and one with negative rows.
    for s in range(COLD_SERVICES):
        for d in range(3):
            rows.append({"start": f"2024-03-{10 + d:02d} 08:00", "service": f"svc-{s:02d}", "cost": s / 10 + d})
    rows.append({"start": "2024-03-11 08:00", "service": None, "cost": 4.5})
    rows.append({"start": "2024-03-12 08:00", "service": "svc-03", "cost": -2.0})
    return rows


@pytest.fixture
def skewed(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return billing(spark, skewed_rows())


def cents(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")) + 0.0


def test_hot_service_totals_are_exact(skewed):
    totals = defaultdict(Decimal)
    for r in skewed_rows():
        totals[r["service"]] += Decimal(str(r["cost"]))
    grand = sum(totals.values())
    ranked = sorted(totals.items(), key=lambda kv: (-cents(kv[1]), kv[0] is None, kv[0] or ""))[:10]
    want = [(s, cents(t), float((t * 100 / grand).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")))
            for s, t in ranked]
    got = [tuple(r) for r in spend.cost_by_service(skewed).collect()]
    assert [(s, t) for s, t, _ in got] == [(s, t) for s, t, _ in want]
    assert [p for _, _, p in got] == pytest.approx([p for _, _, p in want], abs=0.01)


def executed_tree(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def exchanges_without_partial_step(df) -> list[str]:
    lines = executed_tree(df)
    bad = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "Aggregate" not in child or "partial_" not in child:
                bad.append(line.strip() + " <- " + child.strip())
    return bad
