"""Jobs that keep persistent state: the scheduler log, budget alerts, resource state.

Each job writes through Spark's file commit protocol, so a task or executor
lost mid-write leaves no visible partial output, and each is written so that
running it again on the same input leaves the same result:

* ``vm_scheduler_run`` replaces the log partition of its own run time;
* ``budget_alert_sync`` appends only alerts absent from the table;
* ``inventory_state_merge`` writes each merged state as a new version and
  never rewrites an old one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.functions import utc_instant
from costscope.operators.budgets import budget_threshold_alerts
from costscope.operators.schedule import SchedulePolicy, DEFAULT_POLICY, schedule_actions, schedule_summary, scheduled_vms
from costscope.plans.ingest import _read_or_none, flat_inventory


def _run_tag(run_at: dt.datetime) -> str:
    return utc_instant(run_at).strftime("%Y%m%dT%H%M%SZ")


def vm_scheduler_run(spark: SparkSession, scoped_instances: DataFrame, run_at: dt.datetime | str,
                     target: str, policy: SchedulePolicy = DEFAULT_POLICY) -> DataFrame:
    """Decide and record the start/stop actions of one run; act on nothing.

    Actions go to ``target/actions`` and the run summary to
    ``target/summary``, both partitioned by run; rerunning the same run time
    replaces that run's partition.  Returns this run's actions as stored.
    """
    at = utc_instant(run_at)
    tag = _run_tag(at)
    actions = schedule_actions(scheduled_vms(scoped_instances, policy), at, policy).select(
        "project_id", "vm", "zone", "action", F.lit(at).alias("run_at"), F.lit(tag).alias("run")
    )
    summary = schedule_summary(scoped_instances, at, policy).select(
        "*", F.lit(at).alias("run_at"), F.lit(tag).alias("run")
    )
    # The run's own folder is overwritten, so a rerun without any action replaces earlier rows too.
    for df, sub in ((actions, "actions"), (summary, "summary")):
        df.drop("run").write.mode("overwrite").parquet(f"{target}/{sub}/run={tag}")
    return read_scheduler_log(spark, target).where(F.col("run") == tag).drop("run")


def read_scheduler_log(spark: SparkSession, target: str, part: str = "actions") -> DataFrame:
    schema = (
        "project_id string, vm string, zone string, action string, run_at timestamp, run string"
        if part == "actions"
        else "project_id string, business_hours boolean, scheduled_vms bigint, actions_taken bigint, "
        "run_at timestamp, run string"
    )
    return spark.read.schema(schema).parquet(f"{target}/{part}")


ALERT_KEY = ["budget", "month", "threshold"]
ALERTS = "budget string, month date, threshold decimal(5,4), crossed_on date, spend_usd double, amount_usd double"


def merge_new_alerts(spark: SparkSession, alerts: DataFrame, target: str) -> DataFrame:
    """Append the alerts whose (budget, month, threshold) is not stored yet.

    A stored alert is never revised.  Returns the stored table.
    """
    existing = _read_or_none(lambda p: spark.read.schema(ALERTS).parquet(p), target)
    new = alerts if existing is None else alerts.join(existing.select(*ALERT_KEY), ALERT_KEY, "left_anti")
    new.select(*[c.split(" ")[0] for c in ALERTS.split(", ")]).write.mode("append").parquet(target)
    return spark.read.schema(ALERTS).parquet(target)


def budget_alert_sync(spark: SparkSession, export: DataFrame, budgets: DataFrame, target: str) -> DataFrame:
    """Evaluate all budget thresholds and merge newly reached alerts into ``target``."""
    return merge_new_alerts(spark, budget_threshold_alerts(export, budgets), target)


STATE_KEY = ["kind", "project_id", "location", "name"]
STATE_ATTRS = ["id", "status", "size_gb", "address", "user_count", "schedule_label"]


def latest_state_version(spark: SparkSession, target: str) -> tuple[int, DataFrame | None]:
    versions = _read_or_none(lambda p: spark.read.parquet(p), f"{target}/state")
    if versions is None:
        return 0, None
    v = versions.agg(F.max("version")).first()[0]
    return int(v), versions.where(F.col("version") == v).drop("version")


def inventory_state_merge(spark: SparkSession, scoped_instances: DataFrame, scoped_disks: DataFrame,
                          scoped_addresses: DataFrame, listed_at: dt.datetime | str, target: str) -> DataFrame:
    """Upsert one listing into the current-state resource table.

    Key: (kind, project_id, location, name).  A resource in the listing gets
    its current attributes, ``last_seen`` = listed_at and, when new,
    ``first_seen`` = listed_at; a stored resource missing from the listing
    keeps its attributes and gets ``deleted_at`` (the first listing that
    missed it).  A resource that reappears is live again.  The merged state
    is written as the next version; returns it.
    """
    at = utc_instant(listed_at)
    snap = flat_inventory(scoped_instances, scoped_disks, scoped_addresses).select(
        *STATE_KEY, *STATE_ATTRS
    )
    version, prev = latest_state_version(spark, target)
    ts = F.lit(at)
    if prev is None:
        merged = snap.select(
            *STATE_KEY, *STATE_ATTRS,
            ts.alias("first_seen"), ts.alias("last_seen"), F.lit(None).cast("timestamp").alias("deleted_at"),
        )
    else:
        n, o = snap.alias("n"), prev.alias("o")
        j = n.join(o, [F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}")) for k in STATE_KEY], "full_outer")
        listed = F.col("n.kind").isNotNull()
        merged = j.select(
            *[F.when(listed, F.col(f"n.{k}")).otherwise(F.col(f"o.{k}")).alias(k) for k in STATE_KEY],
            *[F.when(listed, F.col(f"n.{a}")).otherwise(F.col(f"o.{a}")).alias(a) for a in STATE_ATTRS],
            F.coalesce(F.col("o.first_seen"), ts).alias("first_seen"),
            F.when(listed, F.greatest(ts, F.coalesce(F.col("o.last_seen"), ts))).otherwise(F.col("o.last_seen"))
            .alias("last_seen"),
            F.when(listed, F.lit(None).cast("timestamp"))
            .otherwise(F.coalesce(F.col("o.deleted_at"), ts))
            .alias("deleted_at"),
        )
    out = f"{target}/state/version={version + 1}"
    # A run that stopped half-way may have left a folder without rows; it is written anew.
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).withColumn("is_deleted", F.col("deleted_at").isNotNull())
