"""Small input tables built row by row, with the declared schemas.

All names, accounts, projects and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from costscope import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An aware UTC datetime from 'YYYY-MM-DD[ HH:MM[:SS]]'."""
    value = dt.datetime.fromisoformat(text)
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value


def billing(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Billing export rows; unspecified fields get plain defaults."""
    out = []
    for r in rows:
        start = ts(r["start"]) if isinstance(r.get("start"), str) else r.get("start")
        end = r.get("end")
        end = ts(end) if isinstance(end, str) else (end or (start + dt.timedelta(hours=1) if start else None))
        export = r.get("export")
        export = ts(export) if isinstance(export, str) else (export or (end + dt.timedelta(hours=3) if end else None))
        project = r.get("project", ("p1", "100", "Project one"))
        out.append(
            (
                r.get("account", "AAAAAA-BBBBBB-CCCCCC"),
                (r.get("service_id", "svc-id-" + str(r.get("service"))), r.get("service")),
                (r.get("sku_id", "sku-id-" + str(r.get("sku"))), r.get("sku", "sku-a")),
                start,
                end,
                None if project is None else tuple(project),
                [tuple(x) for x in r.get("labels", [])],
                tuple(r.get("location", ("us", "US", "us-east1", None))),
                None if r.get("resource") is None else (r["resource"], "//compute/" + r["resource"]),
                export,
                None if r.get("cost", 0.0) is None else float(r.get("cost", 0.0)),
                r.get("currency", "USD"),
                r.get("rate", 1.0),
                r.get("usage", (1.0, "hour")),
                [tuple(x) for x in r.get("credits", [])],
                (r.get("invoice", start.strftime("%Y%m") if start else None),),
                r.get("cost_type", "regular"),
            )
        )
    return spark.createDataFrame(out, schemas.BILLING_EXPORT)


def instances(spark: SparkSession, pages: list[tuple]) -> DataFrame:
    """Listing pages (project_id, scope, [vm dicts] or None)."""
    out = []
    for project, scope, vms in pages:
        items = None
        if vms is not None:
            items = [
                (
                    v.get("id"),
                    v.get("name"),
                    v.get("zone", "projects/x/zones/" + scope.split("/")[-1]),
                    v.get("status", "RUNNING"),
                    v.get("machine_type", "zones/z/machineTypes/e2-small"),
                    v.get("labels"),
                    v.get("created", "2026-01-01T00:00:00+00:00"),
                )
                for v in vms
            ]
        out.append((project, scope, items))
    return spark.createDataFrame(out, schemas.SCOPED_INSTANCES)


def disks(spark: SparkSession, pages: list[tuple]) -> DataFrame:
    out = []
    for project, scope, items in pages:
        rows = None
        if items is not None:
            rows = [
                (
                    d.get("id"),
                    d.get("name"),
                    d.get("size_gb", 10),
                    d.get("type_", "zones/z/diskTypes/pd-standard"),
                    d.get("users"),
                    d.get("status", "READY"),
                    None,
                )
                for d in items
            ]
        out.append((project, scope, rows))
    return spark.createDataFrame(out, schemas.SCOPED_DISKS)


def addresses(spark: SparkSession, pages: list[tuple]) -> DataFrame:
    out = []
    for project, scope, items in pages:
        rows = None
        if items is not None:
            rows = [
                (
                    a.get("id"),
                    a.get("name"),
                    a.get("address", "10.0.0.1"),
                    a.get("region"),
                    a.get("status", "RESERVED"),
                    a.get("address_type", "EXTERNAL"),
                    a.get("users"),
                )
                for a in items
            ]
        out.append((project, scope, rows))
    return spark.createDataFrame(out, schemas.SCOPED_ADDRESSES)


CPU = "compute.googleapis.com/instance/cpu/utilization"


def series(spark: SparkSession, pages: list[dict]) -> DataFrame:
    """Metric pages: dicts with project, instance_id, zone, points [(end_time, fraction)], optional type."""
    out = []
    for p in pages:
        points = [
            (((ts(t) - dt.timedelta(minutes=1)), ts(t)), (v,)) for t, v in p["points"]
        ]
        out.append(
            (
                p.get("project", "p1"),
                (p.get("type", CPU), {"instance_name": p.get("instance_name", p["instance_id"])}),
                ("gce_instance", {"project_id": p.get("project", "p1"), "instance_id": p["instance_id"],
                                  "zone": p.get("zone", "z1")}),
                points,
            )
        )
    return spark.createDataFrame(out, schemas.METRIC_SERIES)


def budgets(spark: SparkSession, rows: list[dict]) -> DataFrame:
    out = []
    for r in rows:
        out.append(
            (
                r["budget"],
                r.get("display_name", r["budget"]),
                r.get("account", "AAAAAA-BBBBBB-CCCCCC"),
                r.get("projects", []),
                Decimal(str(r["amount"])),
                "USD",
                "MONTH",
                [(Decimal(str(t)), basis) for t, basis in r.get(
                    "thresholds", [(0.5, "CURRENT_SPEND"), (0.9, "CURRENT_SPEND"), (1.0, "CURRENT_SPEND")])],
            )
        )
    return spark.createDataFrame(out, schemas.BUDGETS)
