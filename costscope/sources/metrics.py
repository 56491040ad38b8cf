"""CPU utilization series flattened to points.

A series is paged: one row holds up to ~50 points, a series spans several
rows, and pages overlap or repeat.  Points are identified by (project_id,
instance_id label, zone label, end of interval); copies count once and the
largest value wins.  Filters on the metric type and on time are applied
before the de-duplicating aggregation, so only wanted points are shuffled,
and the aggregation combines map-side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions import utc_date, utc_instant

# The monitoring metric type that carries CPU utilization as a fraction.
CPU_METRIC = "compute.googleapis.com/instance/cpu/utilization"

POINT_KEY = ["project_id", "instance_id", "zone", "ts"]


def _raw_points(series: DataFrame, metric_type: str) -> DataFrame:
    return (
        series.where(F.col("metric.type") == metric_type)
        .select(
            "project_id",
            F.try_element_at("resource.labels", F.lit("instance_id")).alias("instance_id"),
            F.try_element_at("resource.labels", F.lit("zone")).alias("zone"),
            F.try_element_at("metric.labels", F.lit("instance_name")).alias("instance_name"),
            F.explode("points").alias("p"),
        )
        .select(
            "project_id",
            "instance_id",
            "zone",
            "instance_name",
            F.col("p.interval.end_time").alias("ts"),
            (F.col("p.value.double_value") * F.lit(100.0)).alias("cpu_percent"),
        )
        .where(F.col("cpu_percent").isNotNull())
    )


def _distinct_points(points: DataFrame, *parts: str) -> DataFrame:
    return points.groupBy(*parts, *POINT_KEY).agg(
        F.max("cpu_percent").alias("cpu_percent"), F.max("instance_name").alias("instance_name")
    )


def _distinct_points_by_sorting(points: DataFrame, *parts: str) -> DataFrame:
    """As ``_distinct_points``, for points whose copies share a partition already.

    One sort replaces the hash tables of a grouping, and its order serves later
    windows over series and parts too.
    """
    copies = Window.partitionBy("project_id", "instance_id", "zone", *parts, "ts")
    return (
        points.withColumn("instance_name", F.max("instance_name").over(copies))
        .withColumn("copy", F.row_number().over(copies.orderBy(F.desc("cpu_percent"))))
        .where("copy = 1")
    )


def cpu_metric_points(series: DataFrame, metric_type: str = CPU_METRIC,
                      parts: dict[str, Column] | None = None, in_order: bool = False) -> DataFrame:
    """All CPU points of all times, one row per distinct point.

    Columns: project_id, instance_id, instance_name, zone, ts, cpu_percent
    (the fraction times 100), usage_date (UTC date of ts).

    ``parts`` names columns computed from ``ts``, which the result has too.  All
    points of a series that agree in them come out in one partition, so grouping
    or joining by series and parts needs no further shuffle.  With ``in_order``
    the partitions are ranges of the parts instead, and of points within them,
    which suits writing a table partitioned by the parts.
    """
    parts, distinct = parts or {}, _distinct_points
    points = _raw_points(series, metric_type)
    if in_order:
        points = points.repartitionByRange(*parts.values(), *POINT_KEY)
    elif parts:
        points = points.repartition("project_id", "instance_id", "zone", *parts.values())
        distinct = _distinct_points_by_sorting
    points = points.withColumns(parts)  # only now, so that they aren't shuffled
    derived = {"usage_date": utc_date("ts")} | {name: F.col(name) for name in parts}
    return distinct(points, *parts).select(
        "project_id",
        "instance_id",
        "instance_name",
        "zone",
        "ts",
        "cpu_percent",
        *[column.alias(name) for name, column in derived.items()],
    )


def cpu_window(as_of: dt.datetime | str, days: int = 7) -> tuple[dt.datetime, dt.datetime]:
    """The rolling interval (as_of - days, as_of] in whole seconds."""
    end = utc_instant(as_of).replace(microsecond=0)
    return end - dt.timedelta(days=days), end


def cpu_points(series: DataFrame, as_of: dt.datetime | str, days: int = 7,
               metric_type: str = CPU_METRIC) -> DataFrame:
    """CPU points of the trailing ``days`` before as_of, as percent values.

    Keeps points with as_of - days < ts <= as_of, one row per distinct
    (project_id, instance_id, zone, ts), the largest value among copies.
    """
    start, end = cpu_window(as_of, days)
    raw = _raw_points(series, metric_type).where(
        (F.col("ts") > F.lit(start)) & (F.col("ts") <= F.lit(end))
    )
    return _distinct_points(raw).select(*POINT_KEY, "cpu_percent")


def window_points(points_table: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """The trailing-window points of a loaded CPU point table, as ``cpu_points`` returns them.

    ``points_table`` is the table written by ``costscope.plans.ingest``
    (already one row per distinct point, partitioned by ``usage_date``).  The
    window is put on ``usage_date`` as well as on ``ts``, so only the dates of
    the window are read, however long the history.
    """
    start, end = cpu_window(as_of, days)
    return points_table.where(
        (F.col("usage_date") >= F.lit(start.date()))
        & (F.col("usage_date") <= F.lit(end.date()))
        & (F.col("ts") > F.lit(start))
        & (F.col("ts") <= F.lit(end))
    ).select(*POINT_KEY, "cpu_percent")
