"""Jobs that write tables: ingestion, merges, scheduler log and reports."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from costscope.operators import budgets as b
from costscope.operators.spend import daily_service_totals
from costscope.plans import reports, state
from costscope.sources import lookback
from tests.builders import addresses, billing, budgets, disks, instances, ts


def export_rows():
    rows = [
        {"start": f"2024-01-{d:02d} 10:00", "export": f"2024-01-{d:02d} 15:00", "service": "a", "cost": float(d)}
        for d in range(1, 11)
    ]
    rows.append(dict(rows[3]))  # an identical line, kept twice
    rows.append({"start": None, "end": "2024-01-05 11:00", "export": "2024-01-05 16:00", "service": "a",
                 "cost": 9.0, "invoice": "202401"})
    rows.append({"start": "2024-01-06 10:00", "export": "2024-01-06 15:00", "service": "a", "cost": None})
    return rows


def partition_filters(plan_text):
    """The PartitionFilters lines of a formatted plan, joined."""
    return "\n".join(line for line in plan_text.splitlines() if line.startswith("PartitionFilters:"))


def listing(spark, vm_names, disk_names):
    return (
        instances(spark, [("p1", "zones/z1", [{"name": n, "id": i} for i, n in enumerate(vm_names)])]),
        disks(spark, [("p1", "zones/z1", [{"name": n} for n in disk_names])]),
        addresses(spark, [("p1", "global", [])]),
    )


def test_inventory_state_tracks_first_last_seen_and_deletions(spark, scratch_dir):
    state.inventory_state_merge(spark, *listing(spark, ["a", "b"], ["d1"]), "2024-01-01", scratch_dir)
    out = state.inventory_state_merge(spark, *listing(spark, ["b", "c"], ["d1"]), "2024-01-08", scratch_dir)
    rows = {(r["kind"], r["name"]): r for r in out.collect()}
    assert rows[("instance", "a")]["deleted_at"] == ts("2024-01-08").replace(tzinfo=None)
    assert rows[("instance", "a")]["last_seen"] == ts("2024-01-01").replace(tzinfo=None)
    assert rows[("instance", "b")]["first_seen"] == ts("2024-01-01").replace(tzinfo=None)
    assert rows[("instance", "b")]["last_seen"] == ts("2024-01-08").replace(tzinfo=None)
    assert rows[("instance", "c")]["first_seen"] == ts("2024-01-08").replace(tzinfo=None)
    assert not rows[("disk", "d1")]["is_deleted"]
    again = state.inventory_state_merge(spark, *listing(spark, ["a", "b", "c"], []), "2024-01-15", scratch_dir)
    rows = {(r["kind"], r["name"]): r for r in again.collect()}
    assert rows[("instance", "a")]["deleted_at"] is None and rows[("disk", "d1")]["is_deleted"]


def test_alert_sync_adds_only_new_alerts(spark, scratch_dir):
    bud = budgets(spark, [{"budget": "b", "amount": 100}])
    first = billing(spark, [{"start": "2024-01-02 10:00", "cost": 60.0}])
    more = billing(spark, [{"start": "2024-01-02 10:00", "cost": 60.0}, {"start": "2024-01-01 10:00", "cost": 50.0}])
    state.budget_alert_sync(spark, first, bud, scratch_dir)
    state.budget_alert_sync(spark, first, bud, scratch_dir)
    out = state.budget_alert_sync(spark, more, bud, scratch_dir).collect()
    got = sorted((float(r["threshold"]), r["crossed_on"].day, r["spend_usd"]) for r in out)
    assert got == [(0.5, 2, 60.0), (0.9, 2, 110.0), (1.0, 2, 110.0)]
    full = b.budget_threshold_alerts(more, bud).collect()
    assert len(full) == len(out)


def test_scheduler_run_replaces_its_own_log_partition(spark, scratch_dir):
    vms = instances(spark, [("p1", "zones/z1", [
        {"name": "a", "status": "RUNNING", "labels": {"finops-schedule": "business-hours"}}])])
    for _ in range(2):
        out = state.vm_scheduler_run(spark, vms, "2024-01-27T15:00:00", scratch_dir)
    assert [(r["vm"], r["action"]) for r in out.collect()] == [("a", "STOPPED")]
    state.vm_scheduler_run(spark, vms, "2024-01-27T16:00:00", scratch_dir)
    log = state.read_scheduler_log(spark, scratch_dir)
    assert log.count() == 2 and log.select("run").distinct().count() == 2
    summary = state.read_scheduler_log(spark, scratch_dir, "summary").where(F.col("run") == "20240127T150000Z").collect()
    assert [(r["scheduled_vms"], r["actions_taken"]) for r in summary] == [(1, 1)]


def test_cost_report_round_trip_keeps_nulls_and_empty_lists(spark, scratch_dir):
    rows = [{"start": f"2024-01-{d:02d} 10:00", "service": None if d == 3 else "flat", "cost": 5.0} for d in range(1, 10)]
    daily = daily_service_totals(lookback(billing(spark, rows), "2024-01-10"))
    path = os.path.join(scratch_dir, "report")
    for _ in range(2):
        reports.write_cost_report(reports.cost_report(daily, "2024-01-10"), path)
    back = reports.read_cost_report(spark, path).collect()
    assert len(back) == 1
    doc = back[0]
    assert len(doc["daily_trend"]) == 9 and doc["daily_trend"][0]["date"] == "2024-01-01"
    assert doc["anomalies"] == [] and doc["lookback_days"] == 30
    assert [s["service"] for s in doc["cost_by_service"]] == ["flat", None]
    text = "".join(open(p).read() for p in glob.glob(os.path.join(path, "*.json")))
    parsed = json.loads(text)
    assert parsed["anomalies"] == [] and parsed["cost_by_service"][1]["service"] is None
    assert "sku" not in text
