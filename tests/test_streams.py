"""Streams: ordered replay equals the batch answer; restarts and replays count nothing twice."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

from pyspark.sql import functions as F

from costscope.operators import budgets as batch_budgets
from costscope.operators import spend
from costscope.streaming import budget_alerts, cpu_hourly, daily_service_cost, export_freshness
from costscope.streaming.common import run_to_completion
from tests.builders import billing, budgets, series, ts
from tests.compare import diff_rows


def append_files(dfs, folder):
    """Write each DataFrame as new files of one growing dataset folder."""
    for df in dfs:
        df.coalesce(1).write.mode("append").parquet(folder)


def drop_last_commit(checkpoint):
    """Forget that the last micro-batch committed, as after a crash just before the commit."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_daily_service_cost_stream_equals_batch_and_survives_replay(spark, scratch_dir):
    days = [
        [{"start": "2024-01-01 01:00", "service": "a", "cost": 1.25}, {"start": "2024-01-01 02:00", "service": None, "cost": 2.0}],
        [{"start": "2024-01-01 03:00", "service": "a", "cost": 1.25}, {"start": "2024-01-02 01:00", "service": "b", "cost": -1.0}],
        [{"start": "2024-01-01 03:00", "service": "a", "cost": 1.25}],
    ]
    src = os.path.join(scratch_dir, "billing_export")
    append_files([billing(spark, d) for d in days], src)
    target, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    q = daily_service_cost.start(spark, src, target, cp, max_files_per_trigger=1)
    q.awaitTermination()
    everything = billing(spark, [r for d in days for r in d])
    want = rows_of(spend.daily_service_cost(everything))
    assert not diff_rows(rows_of(daily_service_cost.read_table(spark, target)), want)

    drop_last_commit(cp)
    daily_service_cost.run_available(spark, src, target, cp)
    assert not diff_rows(rows_of(daily_service_cost.read_table(spark, target)), want)

    more = [{"start": "2024-01-02 05:00", "service": "b", "cost": 4.0}]
    append_files([billing(spark, more)], src)
    got = daily_service_cost.run_available(spark, src, target, cp)
    want = rows_of(spend.daily_service_cost(billing(spark, [r for d in days for r in d] + more)))
    assert not diff_rows(rows_of(got), want)


def test_cpu_hourly_stream_counts_each_point_once_with_the_largest_value(spark, scratch_dir):
    pages = [
        [{"instance_id": "vm", "points": [("2024-01-01 10:05", 0.10), ("2024-01-01 10:35", 0.30)]}],
        [{"instance_id": "vm", "points": [("2024-01-01 10:35", 0.50), ("2024-01-01 11:05", None)]}],
        [{"instance_id": "vm", "points": [("2024-01-01 10:05", 0.10), ("2024-01-01 11:10", 0.20)]}],
    ]
    src = os.path.join(scratch_dir, "metric_series")
    append_files([series(spark, p) for p in pages], src)
    target, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    q = cpu_hourly.start(spark, src, target, cp, max_files_per_trigger=1)
    q.awaitTermination()
    got = {r["hour"].hour: (round(r["avg_cpu_percent"], 6), r["points"]) for r in cpu_hourly.read_table(spark, target).collect()}
    assert got == {10: (30.0, 2), 11: (20.0, 1)}
    drop_last_commit(cp)
    again = cpu_hourly.run_available(spark, src, target, cp)
    assert {r["hour"].hour: (round(r["avg_cpu_percent"], 6), r["points"]) for r in again.collect()} == got


def test_budget_alert_stream_replay_equals_batch(spark, scratch_dir):
    by_day = [[{"start": f"2024-01-{d:02d} 10:00", "cost": c}] for d, c in [(1, 30.0), (2, 25.0), (3, -5.0), (4, 45.0), (5, 20.0)]]
    bud = budgets(spark, [{"budget": "b", "amount": 100}, {"budget": "other", "amount": 60, "account": "X"}])
    src = os.path.join(scratch_dir, "billing_export")
    append_files([billing(spark, d) for d in by_day], src)
    target, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    q = budget_alerts.start(spark, src, bud, target, cp, max_files_per_trigger=1)
    q.awaitTermination()
    got = rows_of(budget_alerts.read_alerts(spark, target).drop("batch_id"))
    want = rows_of(batch_budgets.budget_threshold_alerts(billing(spark, [r for d in by_day for r in d]), bud))
    assert len(want) == 3
    assert not diff_rows(got, want)
    drop_last_commit(cp)
    budget_alerts.run_available(spark, src, bud, target, cp)
    assert not diff_rows(rows_of(budget_alerts.read_alerts(spark, target).drop("batch_id")), want)


def test_late_row_raises_an_alert_but_never_revises_one(spark, scratch_dir):
    bud = budgets(spark, [{"budget": "b", "amount": 100}])
    src = os.path.join(scratch_dir, "billing_export")
    target, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    append_files([billing(spark, [{"start": "2024-01-10 10:00", "cost": 40.0}])], src)
    budget_alerts.run_available(spark, src, bud, target, cp)
    assert budget_alerts.read_alerts(spark, target).count() == 0
    append_files([billing(spark, [{"start": "2024-01-05 10:00", "cost": 15.0}])], src)
    budget_alerts.run_available(spark, src, bud, target, cp)
    budget_alerts.run_available(spark, src, bud, target, cp)
    rows = budget_alerts.read_alerts(spark, target).select("threshold", "crossed_on", "spend_usd").collect()
    assert [(float(r[0]), r[1].day, r[2]) for r in rows] == [(0.5, 10, 55.0)]
    append_files([billing(spark, [{"start": "2024-01-03 10:00", "cost": 60.0}])], src)
    budget_alerts.run_available(spark, src, bud, target, cp)
    rows = budget_alerts.read_alerts(spark, target).orderBy("threshold").select("threshold", "crossed_on").collect()
    assert [(float(r[0]), r[1].day) for r in rows] == [(0.5, 10), (0.9, 10), (1.0, 10)]
    assert budget_alerts.read_alerts(spark, target).where(F.col("threshold") == 0.5).count() == 1


def test_compaction_keeps_the_table_and_later_batches_apply_on_top(spark, scratch_dir):
    days = [[{"start": "2024-01-01 01:00", "service": "a", "cost": float(i)}] for i in range(1, 5)]
    src = os.path.join(scratch_dir, "billing_export")
    append_files([billing(spark, d) for d in days[:3]], src)
    target, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    daily_service_cost.start(spark, src, target, cp, max_files_per_trigger=1).awaitTermination()
    before = rows_of(daily_service_cost.read_table(spark, target))
    assert daily_service_cost.compact_table(spark, target) == 2
    assert daily_service_cost.compact_table(spark, target) == 2
    assert rows_of(daily_service_cost.read_table(spark, target)) == before == [(before[0][0], "a", 6.0)]
    append_files([billing(spark, days[3])], src)
    got = daily_service_cost.run_available(spark, src, target, cp, compact_every=1)
    assert [r["daily_cost"] for r in got.collect()] == [10.0]
    assert glob.glob(os.path.join(target, "updates_base", "upto=3"))


def test_budget_stream_with_a_compacted_day_log_equals_batch(spark, scratch_dir):
    # The late January row arrives after January's days were compacted; it
    # crosses 100% after the days that crossed 50% and 90%.
    by_file = [
        [{"start": "2024-01-10 10:00", "cost": 55.0}],
        [{"start": "2024-01-20 10:00", "cost": 40.0}, {"start": "2024-02-01 10:00", "cost": 20.0}],
        [{"start": "2024-02-02 10:00", "cost": 35.0}, {"start": "2024-01-25 12:00", "cost": 10.0}],
        [{"start": "2024-02-03 10:00", "cost": 50.0}],
    ]
    bud = budgets(spark, [{"budget": "b", "amount": 100}])
    src = os.path.join(scratch_dir, "billing_export")
    target, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    for rows in by_file:
        append_files([billing(spark, rows)], src)
        budget_alerts.run_available(spark, src, bud, target, cp, compact_every=1)
    assert glob.glob(os.path.join(target, "days_base", "upto=*", "month=2024-02-01"))
    want = rows_of(batch_budgets.budget_threshold_alerts(billing(spark, [r for f in by_file for r in f]), bud))
    assert len(want) == 6
    got = rows_of(budget_alerts.read_alerts(spark, target).drop("batch_id"))
    assert not diff_rows(got, want)
    drop_last_commit(cp)
    budget_alerts.run_available(spark, src, bud, target, cp, compact_every=1)
    assert not diff_rows(rows_of(budget_alerts.read_alerts(spark, target).drop("batch_id")), want)


def arrivals_of(rows):
    """Rows, delays and silent hours per account and hour, counted one by one."""
    hours = {}
    for r in rows:
        export, end = ts(r["export"]), ts(r["start"]) + dt.timedelta(hours=1)
        hours.setdefault((r["account"], export.replace(minute=0, second=0)), []).append((export - end).total_seconds() / 3600)
    found = []
    for account, hour in sorted(hours):
        delays = hours[account, hour]
        before = [h for a, h in hours if a == account and h < hour]
        silent = int((hour - max(before)).total_seconds() // 3600) - 1 if before else None
        found.append((account, hour, len(delays), sum(delays) / len(delays), max(delays), silent))
    return found


def exported(n, seed=4):
    rng = random.Random(seed)
    at = [dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(3000)) for _ in range(n)]
    return [{"account": rng.choice("AB"), "export": str(t), "start": str(t - dt.timedelta(hours=rng.randrange(-3, 40)))} for t in at]


def test_hours_of_an_export_do_not_depend_on_how_its_replay_is_split(spark, scratch_dir):
    rows = exported(120)
    export = billing(spark, rows + rows[:10]).repartition(5)
    want = arrivals_of(rows + rows[:10])
    for slices in (1, 3):
        target = os.path.join(scratch_dir, f"out{slices}")
        assert not diff_rows(rows_of(export_freshness.replay(spark, export, target, slices)), want)
        drop_last_commit(f"{target}/_checkpoint")
        assert not diff_rows(rows_of(export_freshness.replay(spark, export, target, slices)), want)
    later = [dict(r, export=r["export"].replace("-01-", "-02-"), start=r["start"].replace("-01-", "-02-")) for r in exported(20, 5) if r["start"] > "2024-01-01"]
    grown = export_freshness.replay(spark, billing(spark, rows + rows[:10] + later), target)
    assert not diff_rows(rows_of(grown), arrivals_of(rows + rows[:10] + later))
    assert export_freshness.replay(spark, export.limit(0), os.path.join(scratch_dir, "none")).count() == 0


def test_closed_hours_leave_the_state(spark, scratch_dir):
    source, target = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "out")
    held = []
    for day in range(1, 7):
        rows = [{"account": a, "export": f"2024-01-0{day} {hour}:30", "start": f"2024-01-0{day} 01:00"} for a in "AB" for hour in range(10, 20)]
        append_files([billing(spark, rows).select(export_freshness.ARRIVAL.names)], source)
        query = export_freshness.start(spark, source, target, f"{target}/_checkpoint")
        run_to_completion(query)
        held.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert held == [2] * 6
    assert export_freshness.read_hours(spark, target).count() == 6 * 20 - 2
