"""Cost questions on small hand-built exports with worked answers."""

from __future__ import annotations

import datetime as dt

import pytest

from costscope.operators import anomalies, spend
from costscope.sources import billing_lookback, lookback
from tests.builders import billing

AS_OF = "2024-02-02T00:00:00"


def days(spark, costs, service="svc", start="2024-01-10", extra=None):
    """One billing row per day with the given costs, starting at ``start``."""
    d0 = dt.date.fromisoformat(start)
    rows = [{"start": f"{d0 + dt.timedelta(days=i)} 12:00", "service": service, "cost": c} for i, c in enumerate(costs)]
    return rows + (extra or [])


def test_lookback_is_inclusive_and_open_ended(spark):
    df = billing(spark, [
        {"start": "2024-01-02 23:59:59", "service": "a", "cost": 1.0},
        {"start": "2024-01-03 00:00:00", "service": "a", "cost": 2.0},
        {"start": "2024-02-05 00:00:00", "service": "a", "cost": 3.0},
        {"start": None, "service": "a", "cost": 4.0, "end": "2024-01-20", "export": "2024-01-21", "invoice": "202401"},
    ])
    got = sorted(r["cost"] for r in billing_lookback(df, AS_OF, 30).collect())
    assert got == [2.0, 3.0]


def test_daily_trend_sums_then_rounds_and_skips_empty_days(spark):
    df = billing(spark, [
        {"start": "2024-01-20 01:00", "service": "a", "cost": 0.004},
        {"start": "2024-01-20 02:00", "service": "b", "cost": 0.004},
        {"start": "2024-01-22 01:00", "service": "a", "cost": 10.0},
        {"start": "2024-01-22 02:00", "service": "a", "cost": -3.0},
    ])
    rows = [tuple(r) for r in spend.daily_spend_trend(lookback(df, AS_OF)).collect()]
    assert rows == [(dt.date(2024, 1, 20), 0.01), (dt.date(2024, 1, 22), 7.0)]


def test_services_group_by_description(spark):
    df = billing(spark, [
        {"start": "2024-01-20", "service": "Compute", "service_id": "id-1", "cost": 1.0},
        {"start": "2024-01-20", "service": "Compute", "service_id": "id-2", "cost": 2.0},
    ])
    rows = spend.cost_by_service(lookback(df, AS_OF)).collect()
    assert [(r["service"], r["total_cost_usd"], r["cost_percentage"]) for r in rows] == [("Compute", 3.0, 100.0)]


def test_share_is_taken_before_the_limit(spark):
    df = billing(spark, [{"start": "2024-01-20", "service": f"s{i:02d}", "cost": 10.0} for i in range(11)])
    rows = spend.cost_by_service(lookback(df, AS_OF)).collect()
    assert len(rows) == 10
    assert {r["cost_percentage"] for r in rows} == {9.09}
    assert [r["service"] for r in rows] == [f"s{i:02d}" for i in range(10)]


def test_shares_are_rounded_once(spark):
    rows = [{"service": "a", "start": "2026-12-10", "cost": 1_234_499.96},
            {"service": "b", "start": "2026-12-10", "cost": 8_765_500.04},
            {"service": "c", "start": "2026-12-10", "cost": -1_234_500.0},
            {"service": "d", "start": "2026-12-10", "cost": 1_234_500.0}]
    got = {r["service"]: r["cost_percentage"] for r in spend.cost_by_service(billing(spark, rows)).collect()}
    assert got == {"a": 12.34, "b": 87.66, "c": -12.35, "d": 12.35}


def test_share_is_null_when_total_spend_is_zero(spark):
    df = billing(spark, [
        {"start": "2024-01-20", "service": "a", "cost": 5.0},
        {"start": "2024-01-20", "service": "b", "cost": -5.0},
    ])
    rows = spend.cost_by_service(lookback(df, AS_OF)).collect()
    assert [r["cost_percentage"] for r in rows] == [None, None]


def test_null_service_is_a_group_sorted_last_on_ties(spark):
    df = billing(spark, [
        {"start": "2024-01-20", "service": None, "cost": 4.0},
        {"start": "2024-01-20", "service": "z", "cost": 4.0},
    ])
    rows = spend.cost_by_service(lookback(df, AS_OF)).collect()
    assert [r["service"] for r in rows] == ["z", None]


def test_five_days_cannot_flag_an_anomaly(spark):
    df = billing(spark, days(spark, [10, 10, 10, 10, 100]))
    assert anomalies.cost_anomalies(lookback(df, AS_OF)).count() == 0


def test_six_days_flag_the_spike(spark):
    df = billing(spark, days(spark, [10, 10, 10, 10, 10, 100]))
    rows = anomalies.cost_anomalies(lookback(df, AS_OF)).collect()
    assert [(r["daily_cost"], r["avg_cost"], r["z_score"]) for r in rows] == [(100.0, 25.0, 2.04)]


def test_constant_single_day_and_null_services_are_never_flagged(spark):
    rows = (
        days(spark, [7, 7, 7, 7, 7, 7], service="flat")
        + days(spark, [50], service="once")
        + days(spark, [10, 10, 10, 10, 10, 100], service=None)
    )
    df = billing(spark, rows)
    assert anomalies.cost_anomalies(lookback(df, AS_OF)).count() == 0
    z = {r["service"]: r["z_score"] for r in anomalies.cost_zscores(lookback(df, AS_OF)).collect()}
    assert None not in z and z["flat"] is None and z["once"] is None


def test_drops_sort_after_spikes_and_are_cut_by_the_limit(spark):
    rows = days(spark, [100, 100, 100, 100, 100, 10], service="drop")
    rows += [r for i in range(10) for r in days(spark, [10, 10, 10, 10, 10, 100], service=f"spike{i}")]
    df = billing(spark, rows[:6])
    only_drop = anomalies.cost_anomalies(lookback(df, AS_OF)).collect()
    assert [(r["avg_cost"], r["z_score"]) for r in only_drop] == [(85.0, -2.04)]
    df = billing(spark, rows)
    top = anomalies.cost_anomalies(lookback(df, AS_OF)).collect()
    assert len(top) == 10 and all(r["z_score"] > 0 for r in top)


def test_recent_daily_spend_takes_rows_not_calendar_days(spark):
    df = billing(spark, [{"start": f"2024-01-{d:02d}", "service": "a", "cost": float(d)} for d in (5, 9, 10, 12, 20, 21, 25, 30)])
    rows = spend.recent_daily_spend(spend.daily_spend_trend(lookback(df, AS_OF))).collect()
    assert [r["date"].day for r in rows] == [9, 10, 12, 20, 21, 25, 30]


def test_top_skus_rank_without_ties(spark):
    df = billing(spark, [
        {"start": "2024-01-20", "service": "a", "sku": sku, "cost": c}
        for sku, c in [("x", 5.0), ("y", 5.0), ("z", 9.0), ("w", 1.0), (None, 5.0)]
    ])
    rows = spend.top_skus_per_service(lookback(df, AS_OF)).orderBy("rank").collect()
    assert [(r["rank"], r["sku"]) for r in rows] == [(1, "z"), (2, "x"), (3, "y")]


def test_monthly_change_needs_the_immediately_preceding_month(spark):
    df = billing(spark, [
        {"start": "2024-01-10", "service": "a", "cost": 10.0},
        {"start": "2024-02-10", "service": "a", "cost": 15.0},
        {"start": "2024-04-10", "service": "a", "cost": 30.0},
    ])
    rows = {r["month"].month: r for r in spend.monthly_service_spend(df).collect()}
    assert rows[2]["prev_spend_usd"] == 10.0 and rows[2]["change_pct"] == 50.0
    assert rows[4]["prev_spend_usd"] is None and rows[4]["change_pct"] is None


def test_label_values_are_normalised_and_counted_once_per_row(spark):
    df = billing(spark, [
        {"start": "2024-01-20", "service": "a", "cost": 1.0, "labels": [("team", " Orbit "), ("team", "orbit")]},
        {"start": "2024-01-21", "service": "a", "cost": 2.0, "labels": [("team", "ORBIT")]},
        {"start": "2024-01-21", "service": "a", "cost": 4.0, "labels": []},
    ])
    rows = [tuple(r) for r in spend.cost_by_label(lookback(df, AS_OF)).collect()]
    assert rows == [("team", "orbit", 3.0, 2)]


def test_label_coverage_counts_only_non_empty_team_labels(spark):
    df = billing(spark, [
        {"start": "2024-01-20", "service": "a", "cost": 3.0, "labels": [(" Team", "x")]},
        {"start": "2024-01-20", "service": "a", "cost": 1.0, "labels": [("team", "  ")]},
    ])
    r = spend.label_coverage(df).collect()[0]
    assert (r["total_cost"], r["labelled_cost"], r["labelled_pct"]) == (4.0, 3.0, 75.0)


def test_net_cost_converts_currency_and_credits(spark):
    df = billing(spark, [
        {"start": "2024-01-20", "service": "a", "cost": 20.0, "currency": "EUR", "rate": 2.0,
         "credits": [("promo", -4.0, "PROMOTION"), ("cud", -2.0, "COMMITTED_USAGE_DISCOUNT")]},
    ])
    r = spend.net_cost_by_service_usd(lookback(df, AS_OF)).collect()[0]
    assert (r["gross_usd"], r["credits_usd"], r["net_usd"]) == (10.0, -3.0, 7.0)


def test_business_hours_share_uses_new_york_time(spark):
    df = billing(spark, [
        {"start": "2024-01-29 14:00", "service": "a", "cost": 3.0},  # Monday 09:00 in New York
        {"start": "2024-01-27 15:00", "service": "a", "cost": 1.0},  # Saturday 10:00 in New York
    ])
    r = spend.business_hours_spend_share(lookback(df, AS_OF)).collect()[0]
    assert (r["in_hours_cost"], r["off_hours_cost"], r["in_hours_pct"]) == (3.0, 1.0, 75.0)


def test_rolling_baseline_excludes_the_day_and_needs_seven_days(spark):
    costs = [10, 11, 10, 11, 10, 11, 10, 500]
    df = billing(spark, days(spark, costs, start="2024-03-01"))
    rows = anomalies.rolling_cost_anomalies(df).collect()
    assert [(r["date"], r["base_days"]) for r in rows] == [(dt.date(2024, 3, 8), 7)]
    assert rows[0]["base_mean"] == pytest.approx(10.43, abs=0.005)


def test_distinct_skus_estimate_is_exact_for_small_counts(spark):
    df = billing(spark, [{"start": "2024-01-20", "service": "a", "sku_id": f"k{i % 37}", "cost": 1.0} for i in range(200)])
    r = spend.distinct_skus_approx(df).collect()[0]
    assert (r["rows"], r["skus_estimate"]) == (200, 37)


def test_forecast_fits_a_straight_line(spark):
    rows = [{"start": f"{dt.date(2024, 1, 3) + dt.timedelta(days=i)} 06:00", "service": "a", "cost": 5.0 + 2.0 * i}
            for i in range(30)]
    df = billing(spark, rows + [{"start": "2024-02-05", "service": "a", "cost": 1000.0}])
    out = spend_forecast(df)
    assert [r["date"] for r in out] == [dt.date(2024, 2, 2) + dt.timedelta(days=i) for i in range(7)]
    assert out[0]["slope_per_day"] == pytest.approx(2.0)
    assert out[0]["forecast_usd"] == pytest.approx(5.0 + 2.0 * 30)


def spend_forecast(df):
    from costscope.operators.forecast import daily_spend_forecast

    return daily_spend_forecast(df, "2024-02-02", 30).orderBy("date").collect()


def test_cost_anomaly_model_flags_an_outlying_day(spark):
    rows = []
    for i in range(30):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        n = 3 + (i % 2)
        cost = 100.0 if i == 20 else 10.0 + (i % 3)
        rows += [{"start": f"{day} 0{h}:00", "service": "a", "cost": cost / n} for h in range(n)]
    out = anomalies.cost_anomaly_model(billing(spark, rows)).where("is_anomaly").collect()
    assert [r["date"] for r in out] == [dt.date(2024, 1, 21)]


def test_service_forecast_matches_a_least_squares_fit_per_service(spark, sf001):
    import numpy as np

    from costscope.operators.forecast import service_spend_forecast
    from costscope.sources import read_table

    export = read_table(spark, sf001, "billing_export")
    got = {(r["service"], r["date"]): r["forecast_usd"] for r in service_spend_forecast(export, "2027-01-01").collect()}
    daily = {}
    for r in lookback(export, "2027-01-01").where("usage_start_time < timestamp'2027-01-01 00:00:00Z'").select(
        "service.description", "usage_start_time", "cost").collect():
        key = (r[0], r[1].date() if r[1].tzinfo is None else r[1].astimezone(dt.timezone.utc).date())
        daily[key] = daily.get(key, 0.0) + r[2]
    services = {s for s, _ in daily}
    assert len(got) == 7 * len(services)
    start = dt.date(2026, 12, 2)
    for s in services:
        pts = sorted((d, y) for (k, d), y in daily.items() if k == s)
        x = np.array([(d - start).days for d, _ in pts], dtype=float)
        y = np.array([v for _, v in pts])
        if len(pts) > 1:
            b, a = np.polyfit(x, y, 1)
        else:
            b, a = 0.0, y[0]
        for i in range(7):
            day = dt.date(2027, 1, 1) + dt.timedelta(days=i)
            assert got[(s, day)] == pytest.approx(a + b * (day - start).days, rel=1e-6, abs=1e-6)


def test_cost_anomaly_model_matches_a_numpy_fit_per_pair(spark, sf001):
    import inspect
    import math
    from collections import defaultdict
    from decimal import ROUND_HALF_UP, Decimal

    import numpy as np
    from pyspark.sql import functions as F

    from costscope.sources.tables import read_table

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    export = read_table(spark, sf001, "billing_export")
    flat = export.where(F.col("usage_start_time").isNotNull()).select(
        F.to_date("usage_start_time").alias("date"),
        F.col("project.id").alias("project_id"),
        F.col("service.description").alias("service"),
        "cost",
    )
    days = defaultdict(lambda: [Decimal(0), 0])
    for r in flat.collect():
        cell = days[(r["project_id"], r["service"], r["date"])]
        if r["cost"] is not None:
            cell[0] += Decimal(repr(r["cost"])).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        cell[1] += 1
    pairs = defaultdict(list)
    for (project, service, date), (cost, n) in days.items():
        pairs[(project, service)].append((date, float(cost), float(n)))
    ridge, cutoff = 1e-6, anomalies.CHI2_2DOF_999
    min_days = inspect.signature(anomalies.cost_anomaly_model).parameters["min_days"].default
    want = {}
    for (project, service), rows in pairs.items():
        if len(rows) < min_days:
            continue
        xy = np.array([[x, y] for _, x, y in rows])
        mx, my = xy.mean(axis=0)
        cov = np.cov(xy, rowvar=False, ddof=1)
        a = cov[0, 0] + ridge * (mx * mx + 1.0)
        c = cov[1, 1] + ridge * (my * my + 1.0)
        b = cov[0, 1]
        det = a * c - b * b
        for date, x, y in rows:
            dx, dy = x - mx, y - my
            d2 = None if det == 0 else (c * dx * dx - 2 * b * dx * dy + a * dy * dy) / det
            want[(date, project, service)] = d2
    got = {
        (r["date"], r["project_id"], r["service"]): (r["distance2"], r["is_anomaly"])
        for r in anomalies.cost_anomaly_model(export).collect()
    }
    assert set(got) == set(want) and len(want) > 100
    for key, d2 in want.items():
        g, flagged = got[key]
        if d2 is None:
            assert g is None and not flagged
            continue
        assert math.isclose(g, d2, rel_tol=1e-6, abs_tol=1e-6), key
        if abs(d2 - cutoff) > 1e-6 * cutoff:
            assert flagged == (d2 > cutoff), key
