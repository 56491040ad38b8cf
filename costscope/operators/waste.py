"""Wasted resources: idle VMs, unattached disks and unused static addresses.

The findings are recommendations only; nothing here changes a resource.
Each finding carries a fixed recommendation text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costscope.functions import cents, last_segment, money
from costscope.operators.cpu import avg_cpu_utilization, running, vm_cpu_stats
from costscope.sources.inventory import listed_projects

# Recommendation texts attached to each kind of finding.
VM_RECOMMENDATION = "STOP or DELETE — low CPU utilization"
DISK_RECOMMENDATION = "DELETE unattached disk to save cost"
IP_RECOMMENDATION = "RELEASE unused static IP ($0.01/hr charge)"


def idle_vms(
    inventory: DataFrame,
    points: DataFrame,
    threshold: float = 5.0,
    missing_as_idle: bool = True,
    key: str = "name",
) -> DataFrame:
    """Running VMs whose mean CPU is strictly below ``threshold`` percent.

    A VM's mean is ``avg_cpu_utilization`` of its project for the
    ``instance_id`` label equal to the VM's ``key`` column (the name by
    default); zones are ignored.  A VM without samples counts as 0% and is
    idle unless ``missing_as_idle`` is False.

    Caution: where a collector labels series with numeric ids, matching by
    name finds nothing and every running VM is reported idle, busy ones
    included.  ``idle_vms_by_instance_id`` matches by name or id and zone.
    The reported mean is rounded half to even; the test uses the raw mean.
    """
    vms = running(inventory).withColumn("_k", F.col(key).cast("string"))
    cpu = avg_cpu_utilization(points).select(
        "project_id", F.col("instance_id").alias("_k"), F.col("avg_cpu_percent").alias("_m")
    )
    j = vms.join(cpu, ["project_id", "_k"], "left")
    if not missing_as_idle:
        j = j.where(F.col("_m").isNotNull())
    mean = F.coalesce(F.col("_m"), F.lit(0.0))
    return j.where(mean < threshold).select(
        "project_id",
        "name",
        "zone",
        "status",
        "machine_type",
        (F.bround(mean, 2) + F.lit(0.0)).alias("avg_cpu_percent"),
        F.lit(VM_RECOMMENDATION).alias("recommendation"),
    )


def idle_vms_by_instance_id(inventory: DataFrame, points: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Running VMs with low mean CPU, matching series by name or numeric id and zone.

    A VM without any matching point has mean 0.0 and ``has_samples`` false.
    """
    s = vm_cpu_stats(running(inventory), points)
    mean = F.coalesce(F.col("avg_cpu_percent"), F.lit(0.0))
    return s.where(mean < threshold).select(
        "project_id",
        "name",
        "zone",
        "id",
        "status",
        "machine_type",
        (F.bround(mean, 2) + F.lit(0.0)).alias("avg_cpu_percent"),
        (F.col("points") > 0).alias("has_samples"),
        F.lit(VM_RECOMMENDATION).alias("recommendation"),
    )


def unattached_disks(disks: DataFrame) -> DataFrame:
    """Disks no VM uses (users NULL or empty), of any size, age or status."""
    return disks.where(F.col("user_count") == 0).select(
        "project_id", "zone", "name", "size_gb", "type", F.lit(DISK_RECOMMENDATION).alias("recommendation")
    )


def unused_static_ips(addresses: DataFrame) -> DataFrame:
    """Static addresses that are RESERVED and used by nothing."""
    return addresses.where((F.col("status") == "RESERVED") & (F.col("user_count") == 0)).select(
        "project_id",
        "scope_name",
        "name",
        "address",
        "region",
        F.lit(IP_RECOMMENDATION).alias("recommendation"),
    )


def idle_findings(vms: DataFrame, disks: DataFrame, ips: DataFrame) -> DataFrame:
    """All findings as one table: kind, location, name, detail and recommendation.

    ``vms``, ``disks`` and ``ips`` are the outputs of ``idle_vms``,
    ``unattached_disks`` and ``unused_static_ips``.
    """
    v = vms.select(
        "project_id",
        F.lit("vm").alias("kind"),
        F.col("zone").alias("location"),
        "name",
        F.format_string("%.2f", "avg_cpu_percent").alias("detail"),
        "recommendation",
    )
    d = disks.select(
        "project_id",
        F.lit("disk").alias("kind"),
        F.col("zone").alias("location"),
        "name",
        F.col("size_gb").cast("string").alias("detail"),
        "recommendation",
    )
    i = ips.select(
        "project_id",
        F.lit("ip").alias("kind"),
        F.col("scope_name").alias("location"),
        "name",
        F.col("address").alias("detail"),
        "recommendation",
    )
    return v.unionByName(d).unionByName(i)


def idle_summary(projects: DataFrame, vms: DataFrame, disks: DataFrame, ips: DataFrame) -> DataFrame:
    """Per listed project, the number of idle VMs, unattached disks and unused addresses.

    ``projects`` is one row per project (``listed_projects``); counts are 0,
    never NULL, for a project without findings.  The findings are tagged and
    counted in one aggregation.
    """
    tagged = (
        vms.select("project_id", F.lit(1).alias("v"), F.lit(0).alias("d"), F.lit(0).alias("i"))
        .unionByName(disks.select("project_id", F.lit(0).alias("v"), F.lit(1).alias("d"), F.lit(0).alias("i")))
        .unionByName(ips.select("project_id", F.lit(0).alias("v"), F.lit(0).alias("d"), F.lit(1).alias("i")))
    )
    counts = tagged.groupBy("project_id").agg(
        F.sum("v").alias("idle_vms"), F.sum("d").alias("unattached_disks"), F.sum("i").alias("unused_static_ips")
    )
    return projects.join(counts, ["project_id"], "left").select(
        "project_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("idle_vms", "unattached_disks", "unused_static_ips")],
    )


def unattached_disk_gb_by_type(unattached: DataFrame) -> DataFrame:
    """Per project and disk type, unattached disks, their total size and how many lack a size."""
    return unattached.groupBy("project_id", "type").agg(
        F.count(F.lit(1)).alias("disks"),
        F.sum("size_gb").cast("bigint").alias("total_gb"),
        F.count_if(F.col("size_gb").isNull()).alias("unknown_size"),
    )


def vm_cost_attribution(recent: DataFrame, inventory: DataFrame, usd: bool = False) -> DataFrame:
    """Lookback cost of each listed VM from billing rows naming it as their resource.

    Billing rows are first reduced to one row per (project, zone, resource
    name), so the join to the inventory moves aggregates, not billing rows.
    Costs are in each row's currency, or converted to US dollars (cost over
    currency_conversion_rate) when ``usd`` is set.
    """
    amount = money(F.try_divide(F.col("cost"), F.col("currency_conversion_rate"))) if usd else money("cost")
    per_resource = (
        recent.where(F.col("resource.name").isNotNull())
        .groupBy(
            F.col("project.id").alias("project_id"),
            F.col("location.zone").alias("zone"),
            F.col("resource.name").alias("name"),
        )
        .agg(F.sum(amount).alias("c"), F.count(F.lit(1)).alias("n"))
    )
    return inventory.join(per_resource, ["project_id", "zone", "name"], "left").select(
        "project_id",
        "zone",
        "name",
        "status",
        cents(F.coalesce(F.col("c"), F.lit(0).cast("decimal(30,6)"))).alias("cost_usd"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows"),
    )


def idle_vm_cost(idle: DataFrame, attribution: DataFrame) -> DataFrame:
    """Idle VMs (``idle_vms_by_instance_id``) with their attributed lookback cost."""
    a = attribution.select("project_id", "zone", "name", F.col("cost_usd").alias("_c"))
    return idle.join(a, ["project_id", "zone", "name"], "left").select(
        "project_id",
        "zone",
        "name",
        "machine_type",
        "avg_cpu_percent",
        "has_samples",
        F.coalesce(F.col("_c"), F.lit(0.0)).alias("cost_usd"),
    )


# Hourly charge of a reserved static address that nothing uses, as the
# release recommendation states it.
IP_HOURLY_CHARGE_USD = 0.01


def idle_savings_estimate(projects: DataFrame, idle_costs: DataFrame, ips: DataFrame,
                          days: int = 30, ip_hourly_usd: float = IP_HOURLY_CHARGE_USD) -> DataFrame:
    """Per project, what removing its waste would save over ``days`` days.

    ``idle_costs`` is ``idle_vm_cost`` (idle VMs with their attributed
    lookback cost, in US dollars) and ``ips`` is ``unused_static_ips``.  The
    VM part is the cost those VMs incurred over the lookback; the address part
    is the hourly charge of each unused address over ``days`` days.  Unattached disks are
    not priced: billing rows do not name disks.  Every listed project gets a
    row, zero when it has no findings.
    """
    tagged = idle_costs.select(
        "project_id", F.lit(1).alias("v"), F.col("cost_usd").cast("decimal(30,6)").alias("c"), F.lit(0).alias("i")
    ).unionByName(
        ips.select("project_id", F.lit(0).alias("v"), F.lit(0).cast("decimal(30,6)").alias("c"), F.lit(1).alias("i"))
    )
    g = tagged.groupBy("project_id").agg(F.sum("v").alias("v"), F.sum("c").alias("c"), F.sum("i").alias("i"))
    ip_charge = F.col("i").cast("decimal(30,6)") * F.lit(ip_hourly_usd * 24 * days).cast("decimal(18,6)")
    out = projects.join(g, ["project_id"], "left").select(
        "project_id",
        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("idle_vms"),
        F.coalesce(F.col("c"), F.lit(0).cast("decimal(30,6)")).alias("c"),
        F.coalesce(F.col("i"), F.lit(0)).cast("bigint").alias("unused_static_ips"),
        F.coalesce(ip_charge, F.lit(0).cast("decimal(30,6)")).alias("ipc"),
    )
    return out.select(
        "project_id",
        "idle_vms",
        cents("c").alias("idle_vm_cost_usd"),
        "unused_static_ips",
        cents("ipc").alias("ip_charge_usd"),
        cents(F.col("c") + F.col("ipc")).alias("savings_usd"),
    )


__all__ = [
    "idle_savings_estimate",
    "DISK_RECOMMENDATION",
    "IP_RECOMMENDATION",
    "VM_RECOMMENDATION",
    "idle_findings",
    "idle_summary",
    "idle_vm_cost",
    "idle_vms",
    "idle_vms_by_instance_id",
    "listed_projects",
    "unattached_disk_gb_by_type",
    "unattached_disks",
    "unused_static_ips",
    "vm_cost_attribution",
]


def cleanup_plan(scoped_disks: DataFrame, scoped_addresses: DataFrame, idle: DataFrame) -> DataFrame:
    """Disks and static addresses that only idle VMs use, so that they fall free with those VMs.

    ``idle`` is ``idle_vms_by_instance_id``.  Each entry of a resource's ``users`` must
    name an idle VM by project, zone and name; a resource that anything else uses
    too, or nothing at all, isn't listed.  ``vms`` names the VMs.
    """
    def resources(pages: DataFrame, kind: str, listed: str, size: Column) -> DataFrame:
        each = pages.select("project_id", last_segment("scope").alias("location"), F.explode(listed).alias("r"))
        return each.select(F.lit(kind).alias("kind"), "project_id", "r.id", "r.name", "location", size.cast("bigint").alias("size_gb"), "r.users")

    columns = ["kind", "project_id", "id", "name", "location", "size_gb"]
    used = (
        resources(scoped_disks, "disk", "disks", F.col("r.size_gb"))
        .union(resources(scoped_addresses, "address", "addresses", F.lit(None)))
        .distinct().withColumn("user", F.explode("users"))
    )
    place = r"projects/([^/]*)/zones/([^/]*)/instances/([^/]*)$"
    user = [F.regexp_extract("user", place, i).alias(x) for i, x in enumerate(("vm_project", "vm_zone", "vm_name"), 1)]
    vms = idle.select(F.col("project_id").alias("vm_project"), F.col("zone").alias("vm_zone"), F.col("name").alias("vm_name"), F.lit(True).alias("idle"))
    return (
        used.select(*columns, *user).join(vms.distinct(), ["vm_project", "vm_zone", "vm_name"], "left")
        .groupBy(*columns)
        .agg(F.bool_and(F.coalesce("idle", F.lit(False))).alias("free"), F.array_sort(F.collect_set("vm_name")).alias("vms"))
        .where("free").drop("free")
    )
