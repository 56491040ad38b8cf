"""Budget scope, spend and threshold alerts on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from costscope.operators import budgets as b
from tests.builders import billing, budgets

D = dt.date


def alerts(spark, rows, budget_rows):
    out = b.budget_threshold_alerts(billing(spark, rows), budgets(spark, budget_rows)).collect()
    return sorted((r["budget"], r["threshold"], r["crossed_on"], r["spend_usd"]) for r in out)


def test_thresholds_use_month_to_date_actual_spend(spark):
    rows = [
        {"start": "2024-01-01 10:00", "cost": 50.0},
        {"start": "2024-01-02 10:00", "cost": -10.0},
        {"start": "2024-01-03 10:00", "cost": 65.0},
    ]
    got = alerts(spark, rows, [{"budget": "b", "amount": 100}])
    assert got == [
        ("b", Decimal("0.5000"), D(2024, 1, 1), 50.0),
        ("b", Decimal("0.9000"), D(2024, 1, 3), 105.0),
        ("b", Decimal("1.0000"), D(2024, 1, 3), 105.0),
    ]


def test_spend_never_carries_across_months(spark):
    rows = [{"start": "2024-01-31 10:00", "cost": 40.0}, {"start": "2024-02-01 10:00", "cost": 40.0}]
    assert alerts(spark, rows, [{"budget": "b", "amount": 100}]) == []


def test_scope_accounts_projects_and_repeated_entries(spark):
    rows = [
        {"start": "2024-01-05", "cost": 30.0, "project": ("p1", "1", "one")},
        {"start": "2024-01-05", "cost": 20.0, "project": ("p2", "2", "two")},
        {"start": "2024-01-05", "cost": 100.0, "project": ("p1", "1", "one"), "account": "OTHER"},
        {"start": "2024-01-05", "cost": 7.0, "project": None},
    ]
    bud = [
        {"budget": "listed", "amount": 100, "projects": ["projects/1", "projects/1"]},
        {"budget": "wide", "amount": 100, "projects": []},
    ]
    spend = {r["budget"]: r["spend_usd"] for r in b.budget_spend(billing(spark, rows), budgets(spark, bud)).collect()}
    assert spend == {"listed": 30.0, "wide": 57.0}


def test_forecast_basis_is_ignored_by_actual_alerts_and_used_by_forecasts(spark):
    rows = [{"start": f"2024-01-{d:02d} 10:00", "cost": 10.0} for d in range(1, 11)]
    bud = [{"budget": "b", "amount": 250, "thresholds": [(1.2, "FORECASTED_SPEND"), (0.5, "CURRENT_SPEND")]}]
    assert [a[1] for a in alerts(spark, rows, bud)] == []
    out = b.budget_forecast_alerts(billing(spark, rows), budgets(spark, bud), "2024-01-11").collect()
    assert [(r["threshold"], r["mtd_spend"], r["forecast_usd"]) for r in out] == [(Decimal("1.2000"), 100.0, 310.0)]


def test_budget_without_spend_forecasts_zero(spark):
    rows = [{"start": "2024-01-02", "cost": 10.0, "account": "OTHER"}]
    bud = [{"budget": "b", "amount": 250, "thresholds": [(0.0, "FORECASTED_SPEND"), (0.5, "FORECASTED_SPEND")]}]
    out = b.budget_forecast_alerts(billing(spark, rows), budgets(spark, bud), "2024-01-11").collect()
    assert [(r["threshold"], r["forecast_usd"]) for r in out] == [(Decimal("0.0000"), 0.0)]


def test_daily_burn_accumulates_within_the_month(spark):
    rows = [{"start": "2024-01-30", "cost": 10.0}, {"start": "2024-01-31", "cost": 5.0}, {"start": "2024-02-01", "cost": 1.0}]
    out = b.budget_daily_burn(billing(spark, rows), budgets(spark, [{"budget": "b", "amount": 50}])).orderBy("date").collect()
    assert [(r["day_spend"], r["mtd_spend"], r["pct_of_amount"]) for r in out] == [
        (10.0, 10.0, 20.0), (5.0, 15.0, 30.0), (1.0, 1.0, 2.0)]


def test_unbudgeted_projects(spark):
    rows = [
        {"start": "2024-01-05", "cost": 1.0, "project": ("p1", "1", "one")},
        {"start": "2024-01-05", "cost": 2.0, "project": ("p2", "2", "two")},
        {"start": "2024-01-05", "cost": 4.0, "project": None},
        {"start": "2024-01-05", "cost": 8.0, "project": ("p9", "9", "nine"), "account": "WIDE"},
    ]
    bud = [{"budget": "one", "amount": 10, "projects": ["projects/1"]},
           {"budget": "all", "amount": 10, "projects": [], "account": "WIDE"}]
    out = sorted(((r["project_id"] or ""), r["spend_usd"]) for r in
                 b.unbudgeted_project_spend(billing(spark, rows), budgets(spark, bud)).collect())
    assert out == [("", 4.0), ("p2", 2.0)]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=-20, max_value=60), min_size=1, max_size=20))
def test_a_higher_threshold_is_never_reached_before_a_lower_one(spark, costs):
    rows = [{"start": f"2024-03-{i + 1:02d} 10:00", "cost": float(c)} for i, c in enumerate(costs)]
    got = alerts(spark, rows, [{"budget": "b", "amount": 100}])
    crossed = {t: d for _, t, d, _ in got}
    thresholds = sorted(crossed)
    for lo, hi in zip(thresholds, thresholds[1:]):
        assert crossed[lo] <= crossed[hi]
    running, first = 0.0, {}
    for i, c in enumerate(costs):
        running += c
        for t in (0.5, 0.9, 1.0):
            if running >= t * 100 and t not in first:
                first[t] = D(2024, 3, i + 1)
    assert {float(t): d for t, d in crossed.items()} == first
