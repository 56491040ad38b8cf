"""Report documents: the cost report and per-project idle-resource reports.

A report is a one-row DataFrame of scalars and arrays of structs.  Sections
are assembled without joins: each section's rows are tagged, the tagged rows
are unioned, and one aggregation collects each section into an array sorted
by an explicit key.  ``groupBy()`` with no keys always yields one row, so an
empty section becomes an empty list, never NULL.

Every section is bounded before it is collected (top-k lists, one row per
day, or one project's findings), so no array grows with the billing data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from costscope.functions import utc_instant
from costscope.operators.anomalies import anomalies_from_daily
from costscope.operators.spend import services_from_daily, trend_from_daily


def _st(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SERVICE_ENTRY = _st(("service", StringType()), ("total_cost_usd", DoubleType()), ("cost_percentage", DoubleType()))
TREND_ENTRY = _st(("date", StringType()), ("daily_cost_usd", DoubleType()))
ANOMALY_ENTRY = _st(
    ("date", StringType()),
    ("service", StringType()),
    ("daily_cost", DoubleType()),
    ("avg_cost", DoubleType()),
    ("z_score", DoubleType()),
)
COST_REPORT = _st(
    ("generated_at", TimestampType()),
    ("lookback_days", LongType()),
    ("cost_by_service", ArrayType(SERVICE_ENTRY)),
    ("daily_trend", ArrayType(TREND_ENTRY)),
    ("anomalies", ArrayType(ANOMALY_ENTRY)),
)

IDLE_VM_ENTRY = _st(
    ("name", StringType()),
    ("zone", StringType()),
    ("status", StringType()),
    ("machine_type", StringType()),
    ("avg_cpu_percent", DoubleType()),
    ("recommendation", StringType()),
)
DISK_ENTRY = _st(
    ("name", StringType()),
    ("zone", StringType()),
    ("size_gb", LongType()),
    ("type", StringType()),
    ("recommendation", StringType()),
)
IP_ENTRY = _st(("name", StringType()), ("address", StringType()), ("region", StringType()),
               ("recommendation", StringType()))
IDLE_REPORT = _st(
    ("project_id", StringType()),
    ("generated_at", TimestampType()),
    ("idle_vm_count", LongType()),
    ("unattached_disk_count", LongType()),
    ("unused_static_ip_count", LongType()),
    ("idle_vms", ArrayType(IDLE_VM_ENTRY)),
    ("unattached_disks", ArrayType(DISK_ENTRY)),
    ("unused_static_ips", ArrayType(IP_ENTRY)),
)


def _entry(schema: StructType, cols: list[Column]) -> Column:
    return F.struct(*[c.cast(f.dataType).alias(f.name) for c, f in zip(cols, schema.fields)])


def _item(key: list[Column], entry: Column) -> Column:
    return F.struct(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key)]).alias("k"), entry.alias("e"))


def assemble_sections(parts: dict[str, DataFrame], keys: list[str] | None = None,
                      anchors: DataFrame | None = None) -> DataFrame:
    """Collect each part's ``item`` column (struct of sort key ``k`` and entry ``e``) into a list.

    ``parts`` maps a section name to a DataFrame with the grouping ``keys``
    and ``item``.  The result has one row per key (one row in total without
    keys) and one array column per section, sorted by the items' keys.
    ``anchors`` lists key values that must get a row even without items.
    """
    keys = keys or []
    types = {name: df.schema["item"].dataType for name, df in parts.items()}
    union = None
    for name, df in parts.items():
        cols = [F.col(k) for k in keys] + [
            (F.col("item") if other == name else F.lit(None).cast(types[other])).alias(other) for other in parts
        ]
        s = df.select(*cols)
        union = s if union is None else union.unionByName(s)
    if anchors is not None:
        union = union.unionByName(
            anchors.select(*[F.col(k) for k in keys], *[F.lit(None).cast(t).alias(n) for n, t in types.items()])
        )
    grouped = union.groupBy(*keys) if keys else union.groupBy()
    return grouped.agg(
        *[F.transform(F.array_sort(F.collect_list(name)), lambda x: x["e"]).alias(name) for name in parts]
    )


def cost_report(daily: DataFrame, as_of: dt.datetime | str, days: int = 30,
                top_services: int = 10, anomaly_limit: int = 10, z: float = 2.0) -> DataFrame:
    """The cost report document as one row.

    Sections: the top services with shares, the full daily trend (no cut to
    seven rows, dates as ISO text) and the top anomalies.  There is no SKU
    section.  ``daily`` is ``daily_service_totals`` of the lookback rows: all
    three sections derive from it, so persisting it lets the report read the
    billing data once.
    """
    svc = services_from_daily(daily, top_services).select(
        _item(
            [F.negative("total_cost_usd"), F.col("service").isNull(), F.col("service")],
            _entry(SERVICE_ENTRY, [F.col("service"), F.col("total_cost_usd"), F.col("cost_percentage")]),
        ).alias("item")
    )
    trend = trend_from_daily(daily).select(
        _item(
            [F.col("date")],
            _entry(TREND_ENTRY, [F.date_format("date", "yyyy-MM-dd"), F.col("daily_cost_usd")]),
        ).alias("item")
    )
    anomalies = anomalies_from_daily(daily, z, anomaly_limit).select(
        _item(
            [F.negative("z_score"), F.col("date"), F.col("service")],
            _entry(
                ANOMALY_ENTRY,
                [F.date_format("date", "yyyy-MM-dd"), F.col("service"), F.col("daily_cost"),
                 F.col("avg_cost"), F.col("z_score")],
            ),
        ).alias("item")
    )
    doc = assemble_sections({"cost_by_service": svc, "daily_trend": trend, "anomalies": anomalies})
    return doc.select(
        F.lit(utc_instant(as_of)).alias("generated_at"),
        F.lit(days).cast("bigint").alias("lookback_days"),
        "cost_by_service",
        "daily_trend",
        "anomalies",
    )


def idle_report(projects: DataFrame, vms: DataFrame, disks: DataFrame, ips: DataFrame,
                as_of: dt.datetime | str) -> DataFrame:
    """One idle-resource document per listed project.

    ``vms``, ``disks`` and ``ips`` are the outputs of ``idle_vms``,
    ``unattached_disks`` and ``unused_static_ips``; ``projects`` lists every
    project that must get a document (``listed_projects``).  Lists are sorted
    by name, then location; counts are the list lengths.
    """
    v = vms.select(
        "project_id",
        _item([F.col("name"), F.col("zone")],
              _entry(IDLE_VM_ENTRY, [F.col(c) for c in ("name", "zone", "status", "machine_type",
                                                         "avg_cpu_percent", "recommendation")])).alias("item"),
    )
    d = disks.select(
        "project_id",
        _item([F.col("name"), F.col("zone")],
              _entry(DISK_ENTRY, [F.col(c) for c in ("name", "zone", "size_gb", "type", "recommendation")])).alias("item"),
    )
    i = ips.select(
        "project_id",
        _item([F.col("name"), F.col("scope_name")],
              _entry(IP_ENTRY, [F.col(c) for c in ("name", "address", "region", "recommendation")])).alias("item"),
    )
    doc = assemble_sections(
        {"idle_vms": v, "unattached_disks": d, "unused_static_ips": i}, keys=["project_id"], anchors=projects
    )
    return doc.select(
        "project_id",
        F.lit(utc_instant(as_of)).alias("generated_at"),
        F.size("idle_vms").cast("bigint").alias("idle_vm_count"),
        F.size("unattached_disks").cast("bigint").alias("unattached_disk_count"),
        F.size("unused_static_ips").cast("bigint").alias("unused_static_ip_count"),
        "idle_vms",
        "unattached_disks",
        "unused_static_ips",
    )


def write_cost_report(report: DataFrame, path: str) -> None:
    """Write the one-row report as a JSON document, replacing the previous one.

    NULL fields are kept as JSON nulls and empty sections as empty lists.
    """
    (report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path))


def read_cost_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COST_REPORT).json(path)


def write_idle_reports(reports: DataFrame, path: str) -> None:
    """Write one JSON document per project under ``project_id=<id>``.

    Dynamic partition overwrite replaces the documents of the projects in
    this run and leaves other projects' documents in place.  The documents
    are already grouped by project, so each project's row is in one task and
    becomes one file.
    """
    (
        reports.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("project_id")
        .json(path)
    )


def read_idle_reports(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(IDLE_REPORT).json(path).select(*IDLE_REPORT.fieldNames())
