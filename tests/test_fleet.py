"""Inventory, CPU and waste questions on small hand-built listings and series."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from costscope.operators import cpu, waste
from costscope.plans import cpu_history, reports
from costscope.sources import address_inventory, cpu_points, disk_inventory, instance_inventory
from costscope.sources.inventory import listed_projects
from costscope.sources.metrics import cpu_metric_points
from tests.builders import addresses, disks, instances, series

AS_OF = "2024-01-29T14:00:00"


def test_cpu_window_is_open_at_the_start_and_closed_at_the_end(spark):
    s = series(spark, [{"instance_id": "vm", "points": [
        ("2024-01-22 14:00:00", 0.1), ("2024-01-29 14:00:00", 0.2), ("2024-01-29 14:00:01", 0.3)]}])
    rows = cpu_points(s, AS_OF).collect()
    assert [r["cpu_percent"] for r in rows] == [20.0]


def test_cpu_points_drop_nulls_other_metrics_and_repeated_copies(spark):
    s = series(spark, [
        {"instance_id": "vm", "points": [("2024-01-28 10:00", 0.1), ("2024-01-28 12:00", None)]},
        {"instance_id": "vm", "points": [("2024-01-28 10:00", 0.4)]},
        {"instance_id": "vm", "type": "compute.googleapis.com/instance/disk/read_bytes_count",
         "points": [("2024-01-28 11:00", 0.9)]},
    ])
    rows = cpu_points(s, AS_OF).collect()
    assert [(r["ts"].hour, r["cpu_percent"]) for r in rows] == [(10, 40.0)]


def test_mean_is_pooled_over_points_not_series(spark):
    s = series(spark, [
        {"instance_id": "vm", "points": [("2024-01-28 01:00", 0.01), ("2024-01-28 02:00", 0.01),
                                         ("2024-01-28 03:00", 0.01)]},
        {"instance_id": "vm", "zone": "z2", "points": [("2024-01-28 04:00", 0.13)]},
    ])
    r = cpu.avg_cpu_utilization(cpu_points(s, AS_OF)).collect()[0]
    assert math.isclose(r["avg_cpu_percent"], 4.0) and r["points"] == 4


def idle_inputs(spark):
    inv = instance_inventory(instances(spark, [("p1", "zones/z1", [
        {"name": "busy", "id": 1},
        {"name": "edge", "id": 2},
        {"name": "silent", "id": 3},
        {"name": "off", "id": 4, "status": "TERMINATED"},
    ])]))
    pts = cpu_points(series(spark, [
        {"instance_id": "busy", "points": [("2024-01-28 01:00", 0.05)]},
        {"instance_id": "edge", "points": [("2024-01-28 01:00", 0.04999)]},
        {"instance_id": "off", "points": [("2024-01-28 01:00", 0.01)]},
    ]), AS_OF)
    return inv, pts


def test_idle_vms_threshold_missing_samples_and_status(spark):
    inv, pts = idle_inputs(spark)
    rows = {r["name"]: r["avg_cpu_percent"] for r in waste.idle_vms(inv, pts).collect()}
    assert rows == {"edge": 5.0, "silent": 0.0}
    strict = {r["name"] for r in waste.idle_vms(inv, pts, missing_as_idle=False).collect()}
    assert strict == {"edge"}


def test_matching_by_id_instead_of_name(spark):
    inv = instance_inventory(instances(spark, [("p1", "zones/z1", [{"name": "web", "id": 42}])]))
    pts = cpu_points(series(spark, [{"instance_id": "42", "points": [("2024-01-28 01:00", 0.9)]}]), AS_OF)
    by_name = waste.idle_vms(inv, pts).collect()
    assert [(r["name"], r["avg_cpu_percent"]) for r in by_name] == [("web", 0.0)]
    assert waste.idle_vms(inv, pts, key="id").count() == 0
    assert waste.idle_vms_by_instance_id(inv, pts).count() == 0


def test_same_name_in_two_projects_is_two_vms(spark):
    inv = instance_inventory(instances(spark, [
        ("p1", "zones/z1", [{"name": "web", "id": 1}]),
        ("p2", "zones/z1", [{"name": "web", "id": 2}]),
    ]))
    pts = cpu_points(series(spark, [
        {"project": "p1", "instance_id": "web", "points": [("2024-01-28 01:00", 0.01)]},
        {"project": "p2", "instance_id": "web", "points": [("2024-01-28 01:00", 0.9)]},
    ]), AS_OF)
    assert [r["project_id"] for r in waste.idle_vms(inv, pts).collect()] == ["p1"]


def test_matching_by_name_or_id_requires_the_zone(spark):
    inv = instance_inventory(instances(spark, [("p1", "zones/z1", [{"name": "db", "id": 7}])]))
    pts = cpu_points(series(spark, [
        {"instance_id": "7", "zone": "z1", "points": [("2024-01-28 01:00", 0.5)]},
        {"instance_id": "db", "zone": "z1", "points": [("2024-01-28 02:00", 0.3)]},
        {"instance_id": "db", "zone": "z9", "points": [("2024-01-28 03:00", 0.01)]},
    ]), AS_OF)
    stats = cpu.vm_cpu_stats(inv, pts).collect()[0]
    assert stats["points"] == 2 and math.isclose(stats["avg_cpu_percent"], 40.0)
    orphans = [(r["instance_id"], r["zone"]) for r in cpu.orphan_cpu_series(pts, inv).collect()]
    assert orphans == [("db", "z9")]
    assert cpu.vms_without_cpu_samples(inv, pts).count() == 0


def test_empty_pages_and_path_shortening(spark):
    inv = instance_inventory(instances(spark, [
        ("p1", "zones/z1", None),
        ("p1", "zones/z2", []),
        ("p2", "a/b/c", [{"name": "x", "machine_type": "c"}]),
        ("p2", "c", [{"name": "y", "machine_type": "a/"}]),
        ("p2", "c", [{"name": "y", "machine_type": "a/"}]),
    ]))
    rows = sorted((r["zone"], r["name"], r["machine_type"]) for r in inv.collect())
    assert rows == [("c", "x", "c"), ("c", "y", "")]
    projects = {r["project_id"] for r in listed_projects(instances(spark, [("p1", "zones/z1", None)]),
                                                         disks(spark, [("p3", "zones/z1", [])]),
                                                         addresses(spark, [("p4", "global", None)])).collect()}
    assert projects == {"p1", "p3", "p4"}


def test_unattached_disks_and_unused_addresses(spark):
    d = disk_inventory(disks(spark, [("p1", "zones/z1", [
        {"name": "a", "users": None}, {"name": "b", "users": []}, {"name": "c", "users": ["vm-1"]},
    ])]))
    assert sorted(r["name"] for r in waste.unattached_disks(d).collect()) == ["a", "b"]
    a = address_inventory(addresses(spark, [("p1", "regions/r1", [
        {"name": "free", "status": "RESERVED", "region": "projects/p1/regions/r1"},
        {"name": "fwd", "status": "RESERVED", "users": ["forwardingRules/x"]},
        {"name": "used", "status": "IN_USE"},
    ]), ("p1", "global", [{"name": "g", "status": "RESERVED"}])]))
    rows = sorted((r["scope_name"], r["name"], r["region"]) for r in waste.unused_static_ips(a).collect())
    assert rows == [("global", "g", ""), ("r1", "free", "r1")]


def test_sample_idle_report(spark, scratch_dir):
    inv_pages = instances(spark, [("demo", "zones/us-central1-a", [{"name": "web-1", "id": 1}, {"name": "web-2", "id": 2}])])
    inv = instance_inventory(inv_pages)
    pts = cpu_points(series(spark, [
        {"project": "demo", "instance_id": "web-1", "points": [("2024-01-28 01:00", 0.008)]},
        {"project": "demo", "instance_id": "web-2", "points": [("2024-01-28 01:00", 0.021)]},
    ]), AS_OF)
    disk_pages = disks(spark, [("demo", "zones/us-central1-a", [{"name": "old-data", "size_gb": 200, "users": None}])])
    addr_pages = addresses(spark, [("demo", "regions/us-central1", [{"name": "spare-ip", "status": "RESERVED"}])])
    vms = waste.idle_vms(inv, pts)
    ud = waste.unattached_disks(disk_inventory(disk_pages))
    ips = waste.unused_static_ips(address_inventory(addr_pages))
    projects = listed_projects(inv_pages, disk_pages, addr_pages)
    summary = waste.idle_summary(projects, vms, ud, ips).collect()[0]
    assert (summary["idle_vms"], summary["unattached_disks"], summary["unused_static_ips"]) == (2, 1, 1)
    doc = reports.idle_report(projects, vms, ud, ips, AS_OF)
    reports.write_idle_reports(doc, scratch_dir)
    back = reports.read_idle_reports(spark, scratch_dir).collect()[0]
    assert [v["avg_cpu_percent"] for v in back["idle_vms"]] == [0.8, 2.1]
    assert back["unattached_disks"][0]["size_gb"] == 200
    assert (back["idle_vm_count"], back["unattached_disk_count"], back["unused_static_ip_count"]) == (2, 1, 1)
    findings = sorted((r["kind"], r["detail"]) for r in waste.idle_findings(vms, ud, ips).collect())
    assert findings == [("disk", "200"), ("ip", "10.0.0.1"), ("vm", "0.80"), ("vm", "2.10")]


def test_project_without_findings_gets_empty_lists(spark, scratch_dir):
    inv_pages = instances(spark, [("quiet", "zones/z1", [])])
    empty_d = disks(spark, [("quiet", "zones/z1", None)])
    empty_a = addresses(spark, [("quiet", "global", [])])
    inv = instance_inventory(inv_pages)
    pts = cpu_points(series(spark, [{"project": "other", "instance_id": "x", "points": []}]), AS_OF)
    doc = reports.idle_report(listed_projects(inv_pages, empty_d, empty_a), waste.idle_vms(inv, pts),
                              waste.unattached_disks(disk_inventory(empty_d)),
                              waste.unused_static_ips(address_inventory(empty_a)), AS_OF)
    reports.write_idle_reports(doc, scratch_dir)
    back = reports.read_idle_reports(spark, scratch_dir).collect()
    assert len(back) == 1
    r = back[0]
    assert r["project_id"] == "quiet" and r["idle_vms"] == [] and r["unattached_disks"] == []
    assert r["unused_static_ips"] == [] and r["idle_vm_count"] == 0


def nearest_rank(values, q=0.95):
    s = sorted(values)
    return s[math.ceil(q * len(s)) - 1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=1000), min_size=1, max_size=60))
def test_rightsizing_percentile_is_the_nearest_rank(spark, values):
    inv = instance_inventory(instances(spark, [("p1", "zones/z1", [{"name": "vm", "id": 1}])]))
    pts = spark.createDataFrame(
        [("p1", "vm", "z1", i, v / 10.0) for i, v in enumerate(values)],
        "project_id string, instance_id string, zone string, ts bigint, cpu_percent double",
    )
    out = cpu.rightsizing_candidates(inv, pts, min_points=1, min_mean=-1.0, max_p95=1e9).collect()
    assert out[0]["p95_cpu_percent"] == round(nearest_rank([v / 10.0 for v in values]), 2)


def test_approximate_p95_rank_error_is_within_one_percent(spark):
    rnd = random.Random(7)
    values = [rnd.random() * 100 for _ in range(5000)]
    pts = spark.createDataFrame([("p1", "vm", v) for v in values], "project_id string, instance_id string, cpu_percent double")
    got = cpu.cpu_p95_approx(pts).collect()[0]["p95_cpu_percent"]
    s = sorted(values)
    assert got in set(values)
    rank = s.index(got) + 1
    assert abs(rank - math.ceil(0.95 * len(s))) <= 0.01 * len(s)


def test_vms_without_points_have_no_band(spark):
    vms = [{"id": i, "name": name} for i, name in enumerate(["busy", "over", "silent"], 1)]
    inv = instance_inventory(instances(spark, [("p1", "zones/z1", vms)]))
    points = cpu_points(series(spark, [
        {"instance_id": "busy", "points": [("2026-12-14", 0.57)]},
        {"instance_id": "over", "points": [("2026-12-14", 1.13)]},
    ]), "2026-12-15")
    got = {(r["band"], r["vms"]) for r in cpu.cpu_utilization_histogram(inv, points).collect()}
    assert got == {(50, 1), (100, 1), (None, 1)}


def test_raising_the_threshold_only_adds_idle_vms(spark):
    inv, pts = idle_inputs(spark)
    low = {r["name"] for r in waste.idle_vms(inv, pts, threshold=4.0).collect()}
    high = {r["name"] for r in waste.idle_vms(inv, pts, threshold=6.0).collect()}
    assert low <= high and high == {"busy", "edge", "silent"}


def test_disk_gb_by_type_counts_unknown_sizes(spark):
    d = disk_inventory(disks(spark, [("p1", "zones/z1", [
        {"name": "a", "size_gb": 10}, {"name": "b", "size_gb": None}, {"name": "c", "size_gb": None, "type_": "t/ssd"},
    ])]))
    rows = sorted((r["type"], r["disks"], r["total_gb"], r["unknown_size"])
                  for r in waste.unattached_disk_gb_by_type(waste.unattached_disks(d)).collect())
    assert rows == [("pd-standard", 2, 10, 1), ("ssd", 1, None, 1)]


def test_a_running_vm_without_name_or_id_still_counts_as_without_samples(spark):
    inv = instance_inventory(instances(spark, [("p1", "zones/z1", [{"name": None, "id": None}, {"name": "a", "id": 5}])]))
    pts = cpu_points(series(spark, [{"instance_id": "5", "points": [("2024-01-28 01:00", 0.5)]}]), AS_OF)
    rows = [(r["name"], r["id"]) for r in cpu.vms_without_cpu_samples(inv, pts).collect()]
    assert rows == [(None, None)]


def test_idle_savings_estimate_adds_vm_cost_and_address_charges(spark):
    projects = spark.createDataFrame([("p1",), ("p2",), ("p3",)], "project_id string")
    idle_costs = spark.createDataFrame(
        [("p1", "z", "a", "e2", 0.0, True, 12.5), ("p1", "z", "b", "e2", 1.0, False, 0.25)],
        "project_id string, zone string, name string, machine_type string, avg_cpu_percent double, "
        "has_samples boolean, cost_usd double",
    )
    ips = spark.createDataFrame(
        [("p1", "r", "ip1", "1.1.1.1", "r", "x"), ("p2", "r", "ip2", "1.1.1.2", "r", "x"), ("p2", "g", "ip3", "1.1.1.3", "", "x")],
        "project_id string, scope_name string, name string, address string, region string, recommendation string",
    )
    rows = {r["project_id"]: tuple(r)[1:] for r in waste.idle_savings_estimate(projects, idle_costs, ips).collect()}
    assert rows == {
        "p1": (2, 12.75, 1, 7.2, 19.95),
        "p2": (0, 0.0, 2, 14.4, 14.4),
        "p3": (0, 0.0, 0, 0.0, 0.0),
    }


def test_cleanup_plan_lists_what_only_idle_vms_use(spark):
    vm = lambda project, zone, name: f"https://api/projects/{project}/zones/{zone}/instances/{name}"
    inv = instance_inventory(instances(spark, [("p1", "zones/z1", [{"id": i, "name": n} for i, n in enumerate(["idle", "idle2", "busy"])])]))
    points = cpu_points(series(spark, [{"instance_id": "busy", "points": [("2024-01-29", 0.9)]}]), AS_OF)
    idle = waste.idle_vms_by_instance_id(inv, points)
    listed = [
        {"id": 1, "name": "free", "size_gb": None, "users": [vm("p1", "z1", "idle2"), vm("p1", "z1", "idle"), vm("p1", "z1", "idle")]},
        {"id": 2, "name": "shared", "users": [vm("p1", "z1", "idle"), vm("p1", "z1", "busy")]},
        {"id": 3, "name": "elsewhere", "users": [vm("p2", "z1", "idle")]}, {"id": 4, "name": "unused", "users": []}, {"id": 5, "name": "unknown", "users": None},
        {"id": 6, "name": "partly", "users": [vm("p1", "z1", "idle"), None]},
    ]
    d = disks(spark, [("p1", "zones/z1", listed), ("p1", "zones/z1", listed), ("p1", "zones/z2", None)])
    a = addresses(spark, [("p1", "regions/r1", [{"id": 1, "name": "ip", "users": [vm("p1", "z1", "idle")]}, {"id": 2, "name": "rule", "users": ["https://api/forwardingRules/f"]}])])
    rows = sorted(tuple(r) for r in waste.cleanup_plan(d, a, idle).collect())
    assert rows == [("address", "p1", 1, "ip", "r1", None, ["idle"]), ("disk", "p1", 1, "free", "z1", None, ["idle", "idle2"])]


def test_percentiles_over_several_days_come_from_their_sketches(spark, scratch_dir):
    rng = random.Random(8)
    loads = {f"2024-01-{day:02}": [rng.random() ** 3 for _ in range(800)] for day in range(1, 6)}
    pages = [
        {"instance_id": "vm", "points": [(f"{day} {i // 60:02}:{i % 60:02}", x) for i, x in enumerate(some)]} for day, some in loads.items()
    ]
    cpu_history.write_day_sketches(cpu_metric_points(series(spark, pages[:3])), scratch_dir)
    cpu_history.write_day_sketches(cpu_metric_points(series(spark, pages[2:])), scratch_dir)
    row = cpu_history.cpu_quantiles(spark, scratch_dir, dt.date(2024, 1, 2), dt.date(2024, 1, 4)).first()
    values = sorted(100 * x for day in ("02", "03", "04") for x in loads[f"2024-01-{day}"])
    assert row["points"] == len(values) == 2400
    for share, found in zip((0.5, 0.95, 0.99), row[2:]):
        assert abs(bisect.bisect(values, found) / 2400 - share) < 0.01
