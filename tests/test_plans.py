"""Physical plans: filters reach the scan, columns are pruned, no Python runs in batch jobs."""

from __future__ import annotations

import pytest

from costscope import jobs
from costscope.functions import utc_date
from costscope.operators import cpu
from costscope.sources.metrics import cpu_metric_points
from tests.builders import series


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lookback_bound_reaches_the_parquet_scan(spark, sf0001):
    text = formatted(jobs.cost_by_service(spark, sf0001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert len(pushed) == 1 and "GreaterThanOrEqual(usage_start_time,2026-12-02 00:00:00" in pushed[0]


def test_only_needed_nested_fields_are_read(spark, sf0001):
    text = formatted(jobs.cost_by_service(spark, sf0001))
    assert "ReadSchema: struct<service:struct<description:string>,usage_start_time:timestamp,cost:double>" in text


def test_budget_scopes_are_broadcast_after_the_size_check(spark, sf0001):
    text = formatted(jobs.budget_threshold_alerts(spark, sf0001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


BATCH_JOBS = [
    "cost_by_service", "cost_anomalies", "project_service_anomalies", "rolling_cost_anomalies", "cost_anomaly_model",
    "billing_quality_checks", "label_coverage", "cost_by_label", "idle_vms_by_instance_id", "rightsizing_candidates",
    "cpu_p95_approx", "budget_threshold_alerts", "unbudgeted_project_spend", "schedule_label_audit",
    "daily_spend_forecast", "distinct_skus_approx", "vm_cost_attribution",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_run_without_python_udfs(spark, sf0001, name):
    text = formatted(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text, f"{name} runs Python: {marker}"


def test_vm_matching_is_an_equi_join(spark, sf0001):
    text = formatted(jobs.idle_vms_by_instance_id(spark, sf0001))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def shuffles(df) -> list[str]:
    return [line for line in plan_text(df).splitlines() if "Exchange" in line]


# Points that come again with another value or name, and labels, values and names that are missing.
ODD_PAGES = [
    {"instance_id": "a", "points": [("2024-01-01 10:00", 0.1), ("2024-01-01 23:59", 0.2), ("2024-01-02 00:00", None)]},
    {"instance_id": "a", "instance_name": "b", "points": [("2024-01-01 10:00", 0.3), ("2024-01-02 00:00", 0.1)]},
    {"instance_id": "a", "instance_name": None, "points": [("2024-01-01 10:00", 0.3)]},
    {"instance_id": None, "points": [("2024-01-01 10:00", 0.5), ("2024-01-01 10:00", 0.5)]},
    {"instance_id": "a", "zone": None, "points": [("2024-01-01 10:00", 0.6), ("2024-01-03 10:00", 0.7)]},
    {"instance_id": "c", "points": []},
]


@pytest.mark.parametrize("in_order", [True, False])
def test_points_are_made_distinct_in_the_shuffle_that_deals_them_by_day(spark, in_order):
    pages = series(spark, ODD_PAGES)
    by_day = cpu_metric_points(pages, parts={"usage_date": utc_date("ts")}, in_order=in_order)
    assert len(shuffles(by_day)) == 1
    assert ("rangepartitioning" in shuffles(by_day)[0]) == in_order
    assert sorted(map(str, by_day.collect())) == sorted(map(str, cpu_metric_points(pages).collect()))


def test_the_weekly_profile_shuffles_points_once(spark, sf0001):
    job = jobs.cpu_hour_of_week_profile(spark, sf0001)
    assert len(shuffles(job)) == 1 and "HashAggregate" not in plan_text(job)
    pages = series(spark, ODD_PAGES)
    got = cpu.cpu_hour_of_week_profile(cpu_metric_points(pages, parts=cpu.hour_of_week())).collect()
    assert sorted(map(str, got)) == sorted(map(str, cpu.cpu_hour_of_week_profile(cpu_metric_points(pages)).collect()))
    assert {(r.weekday, r.hour, r.points) for r in got if (r.instance_id, r.zone) == ("a", "z1")} == {(1, 5, 1), (1, 18, 1), (1, 19, 1)}
