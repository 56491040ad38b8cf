"""Resource listings: VMs, disks and static addresses.

Listings arrive as pages, one row per (project, scope) page holding an array
of resources.  A scope may span several pages, pages can repeat, and a page
may carry a NULL or empty list.  Flattening uses ``explode`` (not
``explode_outer``), so empty pages contribute nothing, and a grouping on the
resource key turns repeated entries into one row.  The grouping keeps the
largest remaining record, so the choice among differing copies is
deterministic and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions import last_segment

# The label key whose value opts a VM into business-hours scheduling.
SCHEDULE_LABEL = "finops-schedule"


def instance_entries(scoped_instances: DataFrame) -> DataFrame:
    """One row per listed VM entry, repeated entries kept.

    Columns: project_id, scope_zone (scope after its last '/'), and the
    instance fields as ``vm``.
    """
    return scoped_instances.select(
        "project_id",
        last_segment("scope").alias("scope_zone"),
        F.explode("instances").alias("vm"),
    )


def _dedupe(df: DataFrame, keys: list[str], rest: list[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*rest)).alias("r"))
        .select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest])
    )


def instance_inventory(scoped_instances: DataFrame, label_key: str = SCHEDULE_LABEL) -> DataFrame:
    """One row per distinct (project_id, zone, name) VM.

    zone comes from the listing scope; machine_type is shortened to the text
    after its last '/'; schedule_label is the value under the exact,
    case-sensitive label key, NULL when absent.
    """
    e = instance_entries(scoped_instances).select(
        "project_id",
        F.col("scope_zone").alias("zone"),
        F.col("vm.name").alias("name"),
        F.col("vm.id").alias("id"),
        F.col("vm.status").alias("status"),
        last_segment("vm.machine_type").alias("machine_type"),
        F.try_element_at("vm.labels", F.lit(label_key)).alias("schedule_label"),
    )
    return _dedupe(
        e, ["project_id", "zone", "name"], ["id", "status", "machine_type", "schedule_label"]
    )


def instance_match_keys(inventory: DataFrame, keep_unmatchable: bool = False) -> DataFrame:
    """Each VM of ``instance_inventory`` once per text a collector may label it by.

    Metric collectors write either the VM name or its numeric id (as decimal
    text) into the ``instance_id`` label.  The result has the inventory
    columns plus ``match_key``; joining on (project_id, zone, match_key) is a
    plain equi-join, so the "name or id" match never becomes a nested loop.
    A VM with neither name nor id gets no row, or one row with a NULL key
    when ``keep_unmatchable`` is set.
    """
    texts = F.array_distinct(
        F.filter(F.array(F.col("name"), F.col("id").cast("string")), lambda x: x.isNotNull())
    )
    explode = F.explode_outer if keep_unmatchable else F.explode
    return inventory.withColumn("match_key", explode(texts))


def disk_inventory(scoped_disks: DataFrame) -> DataFrame:
    """One row per distinct (project_id, zone, name) disk with its attachment count."""
    e = scoped_disks.select(
        "project_id", last_segment("scope").alias("zone"), F.explode("disks").alias("d")
    ).select(
        "project_id",
        "zone",
        F.col("d.name").alias("name"),
        F.col("d.id").alias("id"),
        F.col("d.size_gb").alias("size_gb"),
        last_segment("d.type_").alias("type"),
        F.col("d.status").alias("status"),
        F.coalesce(F.array_size("d.users"), F.lit(0)).cast("bigint").alias("user_count"),
    )
    return _dedupe(e, ["project_id", "zone", "name"], ["id", "size_gb", "type", "status", "user_count"])


def address_inventory(scoped_addresses: DataFrame) -> DataFrame:
    """One row per distinct (project_id, scope_name, name) static address.

    region is the text after the last '/' of the element's region, and the
    empty string for global addresses, whose region is NULL.
    """
    e = scoped_addresses.select(
        "project_id", last_segment("scope").alias("scope_name"), F.explode("addresses").alias("a")
    ).select(
        "project_id",
        "scope_name",
        F.col("a.name").alias("name"),
        F.col("a.id").alias("id"),
        F.col("a.address").alias("address"),
        F.coalesce(last_segment("a.region"), F.lit("")).alias("region"),
        F.col("a.status").alias("status"),
        F.col("a.address_type").alias("address_type"),
        F.coalesce(F.array_size("a.users"), F.lit(0)).cast("bigint").alias("user_count"),
    )
    return _dedupe(
        e,
        ["project_id", "scope_name", "name"],
        ["id", "address", "region", "status", "address_type", "user_count"],
    )


def listed_projects(*listings: DataFrame) -> DataFrame:
    """Distinct project ids appearing in any of the listing tables, empty pages included."""
    out = None
    for df in listings:
        p = df.select("project_id")
        out = p if out is None else out.unionByName(p)
    return out.distinct()
