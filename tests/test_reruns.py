"""Jobs that keep tables give the same answer on a second run, a later input, or after a stop."""

from __future__ import annotations

import os

import pytest

from costscope import jobs
from costscope.operators import anomalies, budgets as batch_budgets
from costscope.plans import state
from costscope.streaming import budget_alerts, daily_service_cost
from tests.builders import addresses, billing, budgets, disks, instances, series, ts

VM = {"name": "vm", "status": "RUNNING", "labels": {"finops-schedule": "business-hours"}}


def test_a_scheduler_rerun_without_actions_replaces_earlier_rows(spark, scratch_dir):
    night = "2024-01-03 04:00"
    first = state.vm_scheduler_run(spark, instances(spark, [("p", "zones/z", [VM])]), night, scratch_dir).collect()
    again = state.vm_scheduler_run(spark, instances(spark, [("p", "zones/z", [])]), night, scratch_dir).collect()
    assert (len(first), len(again)) == (1, 0)


def test_an_unfinished_state_version_is_written_anew(spark, scratch_dir):
    listing = instances(spark, [("p", "zones/z", [VM])]), disks(spark, []), addresses(spark, [])
    state.inventory_state_merge(spark, *listing, "2024-01-01", scratch_dir)
    os.makedirs(os.path.join(scratch_dir, "state", "version=2", "_temporary"))
    assert state.inventory_state_merge(spark, *listing, "2024-01-02", scratch_dir).count() == 1


def test_idle_reports_of_departed_projects_are_not_returned(spark, scratch_dir):
    for projects in (("a", "b"), ("b",)):
        pages = [(p, "zones/z", [VM]) for p in projects]
        instances(spark, pages).write.mode("overwrite").parquet(f"{scratch_dir}/scoped_instances.parquet")
        disks(spark, []).write.mode("overwrite").parquet(f"{scratch_dir}/scoped_disks.parquet")
        addresses(spark, []).write.mode("overwrite").parquet(f"{scratch_dir}/scoped_addresses.parquet")
        series(spark, []).write.mode("overwrite").parquet(f"{scratch_dir}/metric_series.parquet")
        assert sorted(r.project_id for r in jobs.idle_report(spark, scratch_dir).collect()) == list(projects)


def test_usage_dated_ahead_makes_no_later_row_late(spark, scratch_dir):
    files = [[{"start": "2024-03-10 10:00", "export": "2024-01-01 12:00", "cost": 1.0}], [{"start": "2024-01-02 10:00", "cost": 95.0}]]
    files.append([{"start": "2023-06-01 10:00", "export": "2024-01-03 12:00", "cost": 200.0}])
    account = budgets(spark, [{"budget": "b", "amount": 100}])
    source, target = f"{scratch_dir}/billing_export", f"{scratch_dir}/out"
    for rows in files:
        billing(spark, rows).coalesce(1).write.mode("append").parquet(source)
        got = budget_alerts.run_available(spark, source, account, target)
    expected = batch_budgets.budget_threshold_alerts(billing(spark, files[0] + files[1]), account)
    assert sorted(map(tuple, got.drop("batch_id").collect())) == sorted(map(tuple, expected.collect())) != []
    assert spark.read.parquet(f"{target}/late").count() == 1


def test_streams_ignore_siblings_of_their_input(spark, scratch_dir):
    for name in ("billing_export.parquet", "billing_export.parquet.bak"):
        billing(spark, [{"start": "2024-01-01 01:00", "cost": 2.0}]).write.parquet(f"{scratch_dir}/{name}")
    table = daily_service_cost.run_available(spark, f"{scratch_dir}/billing_export.parquet", f"{scratch_dir}/out", f"{scratch_dir}/cp")
    assert [r.daily_cost for r in table.collect()] == [2.0]


def test_means_are_not_rounded(spark):
    rows = billing(spark, [{"start": f"2024-01-0{d} 10:00", "service": "s", "cost": c} for d, c in ((1, 0.5), (2, 0.25), (3, 0.25))])
    assert abs(anomalies.service_cost_stats(rows).first().avg_cost - 1 / 3) < 1e-12
    assert {abs(r.avg_cost - 1 / 3) < 1e-12 for r in anomalies.cost_zscores(rows).collect()} == {True}


def test_a_spike_is_flagged_at_the_fewest_days_the_model_takes(spark):
    rows = [{"start": f"2024-01-{d:02d} 10:00", "cost": 1e5 if d == 9 else 1.0 + d % 2} for d in range(1, 17)]
    assert [r.date.day for r in anomalies.cost_anomaly_model(billing(spark, rows)).where("is_anomaly").collect()] == [9]


def test_budgets_join_on_account_and_project(spark):
    account = budgets(spark, [{"budget": "b", "amount": 100}])
    plan = batch_budgets.budget_forecast_alerts(billing(spark, []), account, ts("2024-01-15"))._jdf.queryExecution().optimizedPlan().toString()
    assert " OR " not in plan and "2024-01-15" in plan and "2024-01-01" in plan
