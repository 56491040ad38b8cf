"""CPU utilization statistics per instance and per VM.

Inputs are point tables from ``costscope.sources.metrics``: ``cpu_points``
(trailing window) or ``cpu_metric_points`` (all times).  Matching points to
VMs goes through ``instance_match_keys``, which lists every text a collector
may have written into the ``instance_id`` label (the name or the numeric id),
so the match is an equi-join on (project_id, zone, key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions import local_time, utc_date
from costscope.sources.inventory import instance_match_keys

VM_KEY = ["project_id", "zone", "name"]


def avg_cpu_utilization(points: DataFrame) -> DataFrame:
    """Mean CPU percent per (project_id, instance_id) pooled over all points.

    Zones are pooled; the mean is over points, not over series, and is not
    time-weighted.
    """
    return points.groupBy("project_id", "instance_id").agg(
        F.avg("cpu_percent").alias("avg_cpu_percent"), F.count(F.lit(1)).alias("points")
    )


def cpu_daily_avg(points: DataFrame) -> DataFrame:
    """Daily mean, minimum, maximum and count of CPU points per instance label and zone."""
    return points.groupBy(
        "project_id", "instance_id", "zone", utc_date("ts").alias("date")
    ).agg(
        F.avg("cpu_percent").alias("avg_cpu_percent"),
        F.min("cpu_percent").alias("min_cpu_percent"),
        F.max("cpu_percent").alias("max_cpu_percent"),
        F.count(F.lit(1)).alias("points"),
    )


def hour_of_week(tz: str = "America/New_York") -> dict[str, Column]:
    """Local weekday (1 = Monday .. 7 = Sunday) and hour of a point."""
    lt = local_time("ts", tz)
    return {"weekday": F.weekday(lt) + F.lit(1), "hour": F.hour(lt)}


def cpu_hour_of_week_profile(points: DataFrame, tz: str = "America/New_York",
                             start: int = 8, end: int = 18) -> DataFrame:
    """Mean CPU per instance by local weekday (1 = Monday .. 7 = Sunday) and hour.

    Points made with ``hour_of_week(tz)`` as their parts lie together and sorted by
    hour of the week, so windows over them need neither a shuffle nor hash tables.
    Other points are grouped, with partial sums before the shuffle.
    """
    key = ["project_id", "instance_id", "zone", "weekday", "hour"]
    mean, count = F.avg("cpu_percent"), F.count(F.lit(1))
    if {"weekday", "hour"} <= {*points.columns}:
        in_hour = Window.partitionBy(*key).orderBy("ts")
        whole = in_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        g = points.select(
            *key, mean.over(whole).alias("avg_cpu_percent"), count.over(whole).alias("points"), F.row_number().over(in_hour).alias("n")
        ).where("n = 1").drop("n")
    else:
        g = points.withColumns(hour_of_week(tz)).groupBy(*key).agg(mean.alias("avg_cpu_percent"), count.alias("points"))
    return g.withColumn(
        "in_business_hours",
        (F.col("weekday") <= 5) & (F.col("hour") >= start) & (F.col("hour") < end),
    )


def cpu_p95_approx(points: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 95th percentile of CPU percent per (project_id, instance_id).

    ``percentile_approx`` keeps a bounded quantile sketch per group and
    merges it map-side; its answer is an actual point value with rank error
    at most n / accuracy.
    """
    return points.groupBy("project_id", "instance_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.percentile_approx("cpu_percent", 0.95, accuracy).alias("p95_cpu_percent"),
    )


def matched_vm_points(vms: DataFrame, points: DataFrame) -> DataFrame:
    """The points of each VM: same project and zone, label equal to its name or id text.

    ``vms`` is (a filter of) ``instance_inventory``; the result has the VM
    key and ``cpu_percent``, one row per matched point.
    """
    keys = instance_match_keys(vms).select(*VM_KEY, "match_key")
    p = points.select(
        "project_id", "zone", F.col("instance_id").alias("match_key"), "cpu_percent"
    )
    return keys.join(p, ["project_id", "zone", "match_key"]).select(*VM_KEY, "cpu_percent")


def vm_cpu_stats(vms: DataFrame, points: DataFrame) -> DataFrame:
    """Per VM of ``vms``: all its inventory columns, ``points`` (0 when none) and the mean.

    Points are first reduced to (sum, count) per label and zone, so the join
    moves one row per series, not one per point.  Each VM row is repeated
    once per text it may be labelled by, left-joined to those sums, and
    folded back to one row per VM; the inventory is read once.
    """
    per_label = points.groupBy("project_id", "zone", F.col("instance_id").alias("match_key")).agg(
        F.sum("cpu_percent").alias("s"), F.count(F.lit(1)).alias("n")
    )
    cols = vms.columns
    return (
        instance_match_keys(vms, keep_unmatchable=True)
        .join(per_label, ["project_id", "zone", "match_key"], "left")
        .groupBy(*cols)
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        .withColumn("points", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
        .withColumn("avg_cpu_percent", F.try_divide(F.col("s"), F.col("n").cast("double")))
        .drop("s", "n")
    )


def running(inventory: DataFrame) -> DataFrame:
    return inventory.where(F.col("status") == "RUNNING")


def cpu_utilization_histogram(inventory: DataFrame, points: DataFrame, band_width: int = 10) -> DataFrame:
    """Running VMs per project and ten-percent band of mean CPU (NULL band: no points)."""
    s = vm_cpu_stats(running(inventory), points)
    band = (F.floor(F.col("avg_cpu_percent") / band_width) * band_width).cast("int")
    band = F.when(band > 100, 100).otherwise(band)
    return s.groupBy("project_id", band.alias("band")).agg(F.count(F.lit(1)).alias("vms"))


def rightsizing_candidates(
    inventory: DataFrame,
    points: DataFrame,
    min_points: int = 24,
    min_mean: float = 5.0,
    max_p95: float = 40.0,
) -> DataFrame:
    """Running VMs busy enough not to be idle whose peak load stays low.

    p95 is the nearest-rank percentile, the ceil(0.95 n)-th smallest value,
    which is what ``percentile_disc`` computes.
    """
    vms = running(inventory)
    stats = matched_vm_points(vms, points).groupBy(*VM_KEY).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("cpu_percent").alias("mean"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY cpu_percent)").alias("p95"),
    )
    return (
        vms.join(stats, VM_KEY)
        .where((F.col("points") >= min_points) & (F.col("mean") >= min_mean) & (F.col("p95") < max_p95))
        .select(
            "project_id",
            "zone",
            "name",
            "machine_type",
            "points",
            (F.round("mean", 2) + F.lit(0.0)).alias("avg_cpu_percent"),
            (F.round("p95", 2) + F.lit(0.0)).alias("p95_cpu_percent"),
        )
    )


def vms_without_cpu_samples(inventory: DataFrame, points: DataFrame) -> DataFrame:
    """Running VMs with no point under their name or id in their project and zone."""
    s = vm_cpu_stats(running(inventory), points)
    return s.where(F.col("points") == 0).select("project_id", "zone", "name", "id", "machine_type")


def orphan_cpu_series(points: DataFrame, inventory: DataFrame) -> DataFrame:
    """CPU series (project, label, zone) matching no listed VM in any status."""
    series = points.groupBy("project_id", "instance_id", "zone").agg(
        F.count(F.lit(1)).alias("points"), F.max("ts").alias("last_ts")
    )
    keys = instance_match_keys(inventory).select(
        "project_id", "zone", F.col("match_key").alias("instance_id")
    )
    return series.join(keys, ["project_id", "zone", "instance_id"], "left_anti").select(
        "project_id", "instance_id", "zone", "points", "last_ts"
    )


def vm_busy_sessions(points: DataFrame, limit: float = 60.0, gap_hours: int = 4) -> DataFrame:
    """Stretches of high load per instance label and zone: points above ``limit`` percent less than ``gap_hours`` apart.

    Quieter points within a stretch neither end it nor count.  ``session_end`` is the
    time of the last high point, so a single one makes a session of no length.
    """
    # Session windows also join points that are exactly the gap apart.
    gap = f"{gap_hours * 3_600_000_000 - 1} microseconds"
    sessions = points.where(F.col("cpu_percent") > limit).groupBy(
        "project_id", "instance_id", "zone", F.session_window("ts", gap).alias("session")
    ).agg(F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("points"), F.avg("cpu_percent").alias("avg_cpu_percent"),
          F.max("cpu_percent").alias("max_cpu_percent"))
    return sessions.select(
        "project_id", "instance_id", "zone", F.col("session.start").alias("session_start"), "session_end", "points", "avg_cpu_percent", "max_cpu_percent"
    )
