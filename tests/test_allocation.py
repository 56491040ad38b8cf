"""Chargeback, change drivers, commitments and listing history on small worked examples."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from costscope.operators import allocation, commitments, history
from costscope.sources.metrics import cpu_metric_points
from tests.builders import UTC, addresses, billing, disks, instances, series, ts


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in rows}


def test_unlabelled_cost_follows_positive_direct_cost(spark):
    export = billing(spark, [
        {"start": "2026-10-01", "cost": 30.0, "labels": [("team", "Red "), ("TEAM", "blue"), (" team", "red")]},
        {"start": "2026-10-02", "cost": 15.0, "labels": [("team", "red")]},
        {"start": "2026-10-02", "cost": -4.0, "labels": [("team", "green")]},
        {"start": "2026-10-03", "cost": 12.0, "credits": [("c", -3.0, "PROMOTION")], "labels": [("team", "  "), ("env", "x")]},
        {"start": "2026-11-01", "cost": 7.0},
        {"start": "2026-11-01", "cost": -2.0, "labels": [("team", "red")]},
    ])
    got = by(allocation.team_chargeback(export).collect(), "invoice_month", "team")
    figures = {k: (r["direct_cost"], r["shared_cost"], r["total_cost"]) for k, r in got.items()}
    assert figures == {
        ("202610", "red"): pytest.approx((30.0, 6.0, 36.0)),
        ("202610", "blue"): pytest.approx((15.0, 3.0, 18.0)),
        ("202610", "green"): pytest.approx((-4.0, 0.0, -4.0)),
        ("202611", "red"): pytest.approx((-2.0, 0.0, -2.0)),
        ("202611", None): pytest.approx((0.0, 7.0, 7.0)),
    }


def test_a_split_that_does_not_add_up_fails(spark):
    split = spark.createDataFrame(
        [("a", "202610", "USD", 1.0, 3.0), ("a", "202610", "USD", 1.0, 3.0)],
        "billing_account_id string, invoice_month string, currency string, total_cost double, invoice_net double",
    )
    with pytest.raises(Exception, match="do not add up to the invoice: a 202610 USD"):
        allocation._check_shares(split).collect()
    assert allocation._check_shares(split.withColumn("invoice_net", F.lit(2.0))).count() == 2


def test_change_splits_into_quantity_price_and_rest(spark):
    export = billing(spark, [
        {"start": "2026-10-05", "sku": "s", "cost": 20.0, "usage": (10.0, "h")},
        {"start": "2026-11-05", "sku": "s", "cost": 36.0, "usage": (12.0, "h")},
        {"start": "2026-11-06", "sku": "s", "cost": -1.0, "usage": (5.0, "h"), "cost_type": "adjustment"},
        {"start": "2026-11-06", "sku": "new", "cost": 4.0, "usage": (None, None)},
        {"start": "2027-01-06", "sku": "s", "cost": 9.0, "usage": (1.0, "h")},
    ])
    got = by(allocation.spend_change_drivers(export).collect(), "month", "sku_id")
    november = dt.date(2026, 11, 1)
    assert set(got) == {(november, "sku-id-s"), (november, "sku-id-new")}
    names = ["prev_cost", "cost", "quantity_effect", "price_effect", "other_effect"]
    assert [got[november, "sku-id-s"][n] for n in names] == [20.0, 35.0, 4.0, 12.0, -1.0]
    assert [got[november, "sku-id-new"][n] for n in names] == [0.0, 4.0, 0.0, 0.0, 4.0]


@pytest.mark.parametrize("busy_hours", [5, 17, 18, 24])
def test_commitment_beats_every_other_one(spark, busy_hours):
    draw = random.Random(busy_hours)
    spend = [round(draw.uniform(-1, 9), 2) for _ in range(busy_hours)]
    start = ts("2026-12-31")
    rows = [{"start": start + dt.timedelta(hours=h), "service": "Virtual Machines", "cost": c} for h, c in enumerate(spend)]
    covered = {"service": "Virtual Machines", "cost": 99.0, "credits": [("c", -9.0, "COMMITTED_USAGE_DISCOUNT")]}
    rows += [{"start": start, **covered}, {"start": "2027-01-01", "service": "Virtual Machines", "cost": 99.0}]
    got = commitments.committed_use_savings(billing(spark, rows), "2027-01-01", days=1).collect()[0]

    spend = [max(c, 0.0) for c in spend]
    tried = {c: sum(min(s, c) for s in spend) - 0.72 * 24 * c for c in [0.0, *spend]}
    assert got["on_demand_cost"] == pytest.approx(sum(spend))
    assert got["saving"] == pytest.approx(max(tried.values()), abs=1e-9)
    assert tried[got["commit_per_hour"]] == pytest.approx(got["saving"], abs=1e-9)


def listings(build, spark, pages):
    """Pages (time, project, scope, resources) as one table of listings."""
    parts = [build(spark, [page[1:]]).withColumn("listed_at", F.lit(ts(page[0]))) for page in pages]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def test_unused_spells_end_as_used_gone_or_open(spark):
    free, taken = {"id": 1, "users": []}, {"id": 1, "users": ["vm"]}
    d = listings(disks, spark, [
        ("2026-12-01", "p", "zones/a", [free, {"id": 2}, {"id": None}]),
        ("2026-12-02", "p", "zones/a", [free, free]),
        ("2026-12-03", "p", "zones/a", [free, taken]),
        ("2026-12-04", "p", "zones/a", None),
        ("2026-12-05", "p", "zones/a", [free]),
        ("2026-12-05 06:00", "p", "zones/a", [free]),
        ("2026-12-09", "q", "zones/a", []),
    ])
    a = listings(addresses, spark, [
        ("2026-12-01", "p", "global", [{"id": 1}, {"id": 3, "status": "IN_USE"}, {"id": 4, "status": None}]),
    ])
    got = by(history.waste_history(d, a).collect(), "kind", "id", "unused_from")

    def at(text):
        return ts(text).replace(tzinfo=None)

    assert {(k[0], k[1], k[2]): (r["unused_until"], r["outcome"], r["hours"]) for k, r in got.items()} == {
        ("disk", 1, at("2026-12-01")): (at("2026-12-03"), "used", 48.0),
        ("disk", 2, at("2026-12-01")): (at("2026-12-02"), "gone", 24.0),
        ("disk", 1, at("2026-12-05")): (None, "open", 6.0),
        ("address", 1, at("2026-12-01")): (None, "open", 0.0),
    }


def test_checks_count_vms_on_outside_and_off_within_hours(spark):
    opted = {"name": "v", "labels": {"finops-schedule": "business-hours"}}
    monday, night = "2026-12-07 15:00", "2026-12-08 03:00"
    table = listings(instances, spark, [
        (monday, "p", "zones/z", [{**opted, "status": "TERMINATED"}, {**opted, "status": "RUNNING"}]),
        (monday, "p", "zones/z", [{**opted, "status": "TERMINATED"}]),
        (night, "p", "zones/z", [{**opted, "status": "RUNNING"}, {"name": "w", "status": "RUNNING"}]),
        ("2026-12-08 15:00", "p", "zones/z", [{**opted, "status": "SUSPENDED"}]),
        ("2026-12-09 15:00", "p", "zones/z", [{"name": "v", "status": "TERMINATED"}]),
    ])
    rows = [tuple(r) for r in history.schedule_compliance(table).collect()]
    assert rows == [("p", "z", "v", 3, 1, 1, ts(night).astimezone(UTC).replace(tzinfo=None))]


def test_cpu_is_averaged_within_each_spell_of_a_status(spark):
    on, off = {"name": "v", "id": 7, "status": "RUNNING"}, {"name": "v", "id": 7, "status": "TERMINATED"}
    table = listings(instances, spark, [
        ("2026-12-01 10:00", "p", "zones/z", [off, on, {**on, "status": None}, {"name": None, "id": 8}, {"name": "w", "id": None}]),
        ("2026-12-02 10:00", "p", "zones/z", [on]),
        ("2026-12-02 10:00", "p", "zones/z", [on]),
        ("2026-12-03 10:00", "p", "zones/z", [off]),
        ("2026-12-04 10:00", "p", "zones/y", None),
        ("2026-12-05 10:00", "p", "zones/z", [{**off, "status": None}]),
        ("2026-12-06 10:00", "q", "zones/z", []),
    ])
    points = cpu_metric_points(series(spark, [
        {"project": "p", "zone": "z", "instance_id": "v", "points": [
            ("2026-12-01 09:59", 0.9), ("2026-12-01 10:00", 0.1), ("2026-12-03 09:00", 0.2), ("2026-12-03 10:00", 0.5), ("2026-12-05 10:00", 0.9)]},
        {"project": "p", "zone": "z", "instance_id": "7", "points": [("2026-12-02 23:00", 0.6), ("2026-12-02 23:00", 0.4)]},
        {"project": "p", "zone": None, "instance_id": "v", "points": [("2026-12-02 23:00", 0.9)]},
    ]))
    result = history.cpu_by_vm_state(table, points)
    got = sorted((r["spell_start"].day, r["spell_end"].day, r["status"] or "", r["points"], r["avg_cpu_percent"]) for r in result.collect())
    assert got == [(1, 3, "RUNNING", 3, pytest.approx(30.0)), (3, 4, "TERMINATED", 1, 50.0), (5, 5, "", 0, None)]

    # One shuffle by VM serves a spell's groupings, and the period of the listings limits the points that are read.
    spells = history.vm_status_spells(table)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(project_id#\d+, zone#\d+, ", spells)) == 1
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[project_id#\d+, instance_id.*\n(.*Project.*\n)*.*Filter .*scalar-subquery", plan)
