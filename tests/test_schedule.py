"""Business hours and start/stop decisions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from costscope.operators import schedule
from costscope.sources import instance_inventory
from tests.builders import instances, ts

IN_HOURS = "2024-01-29T14:00:00"  # Monday 09:00 in New York
OUT_OF_HOURS = "2024-01-27T15:00:00"  # Saturday 10:00 in New York


@pytest.mark.parametrize(
    "instant, expected",
    [
        ("2024-01-29 12:59:59", False),
        ("2024-01-29 13:00:00", True),
        ("2024-01-29 22:59:59", True),
        ("2024-01-29 23:00:00", False),
        ("2024-03-08 12:30:00", False),  # before the March clock change: 07:30 local
        ("2024-03-11 12:30:00", True),  # after it: 08:30 local
        ("2024-11-01 12:30:00", True),  # before the November clock change: 08:30 local
        ("2024-11-04 12:30:00", False),  # after it: 07:30 local
        ("2024-11-04 22:59:59", True),  # 17:59:59 local
        ("2024-11-04 23:00:00", False),  # 18:00 local ends the day
    ],
)
def test_business_hours_follow_new_york_time(spark, instant, expected):
    df = spark.createDataFrame([(ts(instant),)], "t timestamp")
    assert schedule.business_hours(df, "t").collect()[0]["business_hours"] is expected


def test_business_hours_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([(ts("2024-01-29 13:00:00"),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert schedule.business_hours(df, "t").collect()[0]["business_hours"] is True
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def fleet(spark):
    return instances(spark, [("p1", "zones/z1", [
        {"name": "run", "status": "RUNNING", "labels": {"finops-schedule": "business-hours"}},
        {"name": "term", "status": "TERMINATED", "labels": {"finops-schedule": "business-hours"}},
        {"name": "susp", "status": "SUSPENDED", "labels": {"finops-schedule": "business-hours"}},
        {"name": "case", "status": "TERMINATED", "labels": {"finops-schedule": "Business-Hours"}},
        {"name": "blank", "status": "RUNNING", "labels": {"finops-schedule": "business-hours "}},
        {"name": "key", "status": "RUNNING", "labels": {"FinOps-Schedule": "business-hours"}},
        {"name": "none", "status": "RUNNING", "labels": None},
        {"name": "empty", "status": "RUNNING", "labels": {}},
    ]), ("p2", "zones/z2", [])])


def test_only_the_exact_label_opts_in(spark):
    names = sorted(r["name"] for r in schedule.scheduled_vms(fleet(spark)).collect())
    assert names == ["run", "susp", "term"]


def test_actions_in_and_out_of_hours(spark):
    sched = schedule.scheduled_vms(fleet(spark))
    inside = [(r["vm"], r["action"]) for r in schedule.schedule_actions(sched, IN_HOURS).collect()]
    outside = [(r["vm"], r["action"]) for r in schedule.schedule_actions(sched, OUT_OF_HOURS).collect()]
    assert inside == [("term", "STARTED")]
    assert outside == [("run", "STOPPED")]


def test_applying_the_actions_leaves_nothing_to_do(spark):
    sched = schedule.scheduled_vms(fleet(spark))
    acts = schedule.schedule_actions(sched, IN_HOURS)
    applied = sched.join(acts.select(F.col("vm").alias("name"), "action"), "name", "left").select(
        "project_id", "name", "zone",
        F.when(F.col("action") == "STARTED", F.lit("RUNNING"))
        .when(F.col("action") == "STOPPED", F.lit("TERMINATED")).otherwise(F.col("status")).alias("status"),
    )
    assert schedule.schedule_actions(applied, IN_HOURS).count() == 0


def test_summary_lists_every_project(spark):
    rows = {r["project_id"]: tuple(r)[1:] for r in schedule.schedule_summary(fleet(spark), OUT_OF_HOURS).collect()}
    assert rows == {"p1": (False, 3, 1), "p2": (False, 0, 0)}


def test_label_audit_finds_near_matches(spark):
    rows = sorted((r["name"], r["label_key"], r["label_value"], r["opted_in"])
                  for r in schedule.schedule_label_audit(fleet(spark)).collect())
    assert rows == [
        ("blank", "finops-schedule", "business-hours ", False),
        ("case", "finops-schedule", "Business-Hours", False),
        ("key", "FinOps-Schedule", "business-hours", False),
    ]


def test_inventory_keeps_the_label_value_as_written(spark):
    rows = {r["name"]: r["schedule_label"] for r in instance_inventory(fleet(spark)).collect()}
    assert rows["blank"] == "business-hours " and rows["key"] is None and rows["none"] is None
