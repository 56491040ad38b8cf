"""Business-hours start/stop decisions for opted-in VMs.

The policy decides, for one instant, which VMs should be started or stopped.
The result is a decision table; nothing is started or stopped.  The instant
is a literal, so "is it business hours now" is folded to a constant by
Catalyst and the decision is a narrow projection with no shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costscope.functions import in_business_hours, last_segment, trim_blanks, utc_instant
from costscope.sources.inventory import SCHEDULE_LABEL, instance_entries, instance_inventory

# The label value that opts a VM in.
SCHEDULE_VALUE = "business-hours"


@dataclass(frozen=True)
class SchedulePolicy:
    """Local working time during which opted-in VMs should run."""

    tz: str = "America/New_York"
    days: tuple[int, ...] = field(default=(0, 1, 2, 3, 4))  # Monday is 0
    start: int = 8
    end: int = 18
    label_key: str = SCHEDULE_LABEL
    label_value: str = SCHEDULE_VALUE

    def flag(self, ts: Column | str) -> Column:
        return in_business_hours(ts, self.tz, self.days, self.start, self.end)


DEFAULT_POLICY = SchedulePolicy()


def business_hours(df: DataFrame, ts: str, policy: SchedulePolicy = DEFAULT_POLICY,
                   name: str = "business_hours") -> DataFrame:
    """Add a boolean column flagging instants of ``ts`` inside local business hours."""
    return df.withColumn(name, policy.flag(ts))


def usage_start_business_hours(export: DataFrame, policy: SchedulePolicy = DEFAULT_POLICY) -> DataFrame:
    """Each distinct billing usage start instant with its business-hours flag."""
    ts = export.select(F.col("usage_start_time").alias("ts")).where(F.col("ts").isNotNull()).distinct()
    return business_hours(ts, "ts", policy)


def opted_in(policy: SchedulePolicy) -> Column:
    """True for listed VMs (column ``vm``) that carry the policy's exact label."""
    value = F.try_element_at("vm.labels", F.lit(policy.label_key))
    return F.coalesce(value == F.lit(policy.label_value), F.lit(False))


def scheduled_vms(scoped_instances: DataFrame, policy: SchedulePolicy = DEFAULT_POLICY) -> DataFrame:
    """VMs opted in by an exact label match, any status, one row per (project, zone, name).

    zone is the instance's own zone field after its last '/'.
    """
    e = instance_entries(scoped_instances).where(opted_in(policy)).select(
        "project_id",
        F.col("vm.name").alias("name"),
        last_segment("vm.zone").alias("zone"),
        F.col("vm.status").alias("status"),
    )
    return e.groupBy("project_id", "zone", "name").agg(F.max("status").alias("status")).select(
        "project_id", "name", "zone", "status"
    )


def _in_hours_at(as_of: dt.datetime | str, policy: SchedulePolicy) -> Column:
    return policy.flag(F.lit(utc_instant(as_of)))


def _action(in_hours: Column) -> Column:
    status = F.col("status")
    return F.when(in_hours & (status == "TERMINATED"), F.lit("STARTED")).when(
        ~in_hours & (status == "RUNNING"), F.lit("STOPPED")
    )


def schedule_actions(scheduled: DataFrame, as_of: dt.datetime | str,
                     policy: SchedulePolicy = DEFAULT_POLICY) -> DataFrame:
    """The start/stop decision for each opted-in VM at ``as_of``.

    In hours a TERMINATED VM is STARTED; out of hours a RUNNING VM is
    STOPPED; every other case gives no row.
    """
    return (
        scheduled.withColumn("action", _action(_in_hours_at(as_of, policy)))
        .where(F.col("action").isNotNull())
        .select("project_id", F.col("name").alias("vm"), "zone", "action")
    )


def schedule_summary(scoped_instances: DataFrame, as_of: dt.datetime | str,
                     policy: SchedulePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per listed project: business_hours at as_of, opted-in VMs and actions.

    Projects whose pages list nothing still get a row with zero counts.
    """
    in_hours = _in_hours_at(as_of, policy)
    projects = scoped_instances.select("project_id").distinct()
    counts = (
        scheduled_vms(scoped_instances, policy)
        .withColumn("action", _action(in_hours))
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count("action").alias("a"))
    )
    return projects.join(counts, ["project_id"], "left").select(
        "project_id",
        in_hours.alias("business_hours"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("scheduled_vms"),
        F.coalesce(F.col("a"), F.lit(0)).cast("bigint").alias("actions_taken"),
    )


def fleet_status_summary(inventory: DataFrame) -> DataFrame:
    """VM counts per project, zone, machine type and status (``instance_inventory`` input)."""
    return inventory.groupBy("project_id", "zone", "machine_type", "status").agg(
        F.count(F.lit(1)).alias("vms")
    )


def schedule_label_audit(scoped_instances: DataFrame, policy: SchedulePolicy = DEFAULT_POLICY) -> DataFrame:
    """VMs whose schedule label nearly matches the opt-in but misses the exact rule.

    A label nearly matches when key and value, trimmed of surrounding white
    space and lower-cased, equal the opt-in key and value, yet the pair is not
    exactly the opt-in pair.  opted_in tells whether the VM also carries the
    exact label.
    """
    e = instance_entries(scoped_instances).select(
        "project_id",
        last_segment("vm.zone").alias("zone"),
        F.col("vm.name").alias("name"),
        F.col("vm.status").alias("status"),
        F.col("vm.labels").alias("labels"),
    )
    vms = e.groupBy("project_id", "zone", "name").agg(
        F.max("status").alias("status"),
        F.max(F.coalesce(F.try_element_at("labels", F.lit(policy.label_key)) == F.lit(policy.label_value),
                         F.lit(False))).alias("opted_in"),
        F.flatten(F.collect_set(F.map_entries(F.coalesce("labels", F.create_map().cast("map<string,string>")))))
        .alias("entries"),
    )
    labels = vms.select(
        "project_id", "zone", "name", "status", "opted_in", F.explode(F.array_distinct("entries")).alias("l")
    )
    k, v = F.col("l.key"), F.col("l.value")
    near = (
        (F.lower(trim_blanks(k)) == policy.label_key.lower())
        & (F.lower(trim_blanks(v)) == policy.label_value.lower())
        & ~((k == policy.label_key) & F.coalesce(v == policy.label_value, F.lit(False)))
    )
    return labels.where(near).select(
        "project_id",
        "zone",
        "name",
        "status",
        k.alias("label_key"),
        v.alias("label_value"),
        "opted_in",
    )


__all__ = [
    "DEFAULT_POLICY",
    "SCHEDULE_VALUE",
    "SchedulePolicy",
    "business_hours",
    "fleet_status_summary",
    "instance_inventory",
    "schedule_actions",
    "schedule_label_audit",
    "schedule_summary",
    "scheduled_vms",
    "usage_start_business_hours",
]
