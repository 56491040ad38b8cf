"""What past listings show: how long resources sat unused, and whether schedules were kept.

A listing is all pages of one project with the same ``listed_at``; pages
without resources count, since they show that nothing was there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions import last_segment, utc_date
from costscope.operators.schedule import DEFAULT_POLICY, SchedulePolicy, opted_in


def _no_users(resource: str) -> Column:
    return F.coalesce(F.size(F.col(f"{resource}.users")) <= 0, F.lit(True))


def waste_history(disk_listings: DataFrame, address_listings: DataFrame) -> DataFrame:
    """One row per spell in which a disk or static address was unused.

    A spell is a longest run of successive listings of the project that all show
    the resource as unused; a resource shown more than once in a listing is
    unused only if every copy is.  The spell lasts until the next listing, which
    shows the resource in use (``used``) or not at all (``gone``); without a next
    listing it is ``open`` and its hours run to its last listing.
    """
    disks = disk_listings.select(
        F.lit("disk").alias("kind"), "project_id", "listed_at", F.explode("disks").alias("r")
    ).select("kind", "project_id", "listed_at", "r.id", _no_users("r").alias("unused"))
    addresses = address_listings.select(
        F.lit("address").alias("kind"), "project_id", "listed_at", F.explode("addresses").alias("r")
    ).select(
        "kind", "project_id", "listed_at", "r.id",
        (_no_users("r") & F.col("r.status").eqNullSafe("RESERVED")).alias("unused"),
    )
    shown = (
        disks.unionByName(addresses)
        .where(F.col("id").isNotNull())
        .groupBy("kind", "project_id", "listed_at", "id")
        .agg(F.bool_and("unused").alias("unused"))
    )

    in_project = Window.partitionBy("kind", "project_id").orderBy("listed_at")
    listings = (
        disk_listings.select(F.lit("disk").alias("kind"), "project_id", "listed_at")
        .unionByName(address_listings.select(F.lit("address").alias("kind"), "project_id", "listed_at"))
        .distinct()
        .withColumn("n", F.row_number().over(in_project))
        .withColumn("next_listed_at", F.lead("listed_at").over(in_project))
    )

    # Within a spell, the listing's number and the count of unused listings grow together.
    of_resource = Window.partitionBy("kind", "project_id", "id").orderBy("n")
    spells = (
        shown.join(listings, ["kind", "project_id", "listed_at"])
        .withColumn("shown_next", F.coalesce(F.lead("n").over(of_resource) == F.col("n") + 1, F.lit(False)))
        .where("unused")
        .withColumn("spell", F.col("n") - F.row_number().over(of_resource))
        .groupBy("kind", "project_id", "id", "spell")
        .agg(
            F.min("listed_at").alias("unused_from"),
            F.max(F.struct("listed_at", "next_listed_at", "shown_next")).alias("last"),
        )
    )
    until = F.col("last.next_listed_at")
    end = F.coalesce(until, F.col("last.listed_at"))
    return spells.select(
        "kind",
        "project_id",
        "id",
        "unused_from",
        until.alias("unused_until"),
        F.when(until.isNull(), "open").when(F.col("last.shown_next"), "used").otherwise("gone").alias("outcome"),
        ((F.unix_micros(end) - F.unix_micros("unused_from")) / F.lit(3.6e9)).alias("hours"),
    )


def schedule_compliance(instance_listings: DataFrame, policy: SchedulePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per opted-in VM, how often listings found it on outside business hours or off within them.

    A check is one ``listed_at`` at which the VM carries the opt-in label.  A VM
    listed more than once in a check, with different statuses, is wrong if any
    of them is.
    """
    vm = ["project_id", "zone", "name"]
    entries = (
        instance_listings.select("project_id", "listed_at", F.explode("instances").alias("vm"))
        .where(opted_in(policy))
        .select("project_id", last_segment("vm.zone").alias("zone"), "vm.name", "listed_at", "vm.status")
    )
    checks = (
        entries.groupBy(*vm, "listed_at")
        .agg(
            F.max(F.col("status").eqNullSafe("RUNNING")).alias("on"),
            F.max(F.col("status").eqNullSafe("TERMINATED")).alias("off"),
        )
        .withColumn("in_hours", policy.flag("listed_at"))
    )
    on_outside, off_within = F.col("on") & ~F.col("in_hours"), F.col("off") & F.col("in_hours")
    return checks.groupBy(*vm).agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(on_outside).alias("on_outside_hours"),
        F.count_if(off_within).alias("off_in_hours"),
        F.max(F.when(on_outside | off_within, F.col("listed_at"))).alias("last_wrong_at"),
    )


VM_SPELL = ["project_id", "zone", "name", "id", "status", "spell_start", "spell_end"]


def vm_status_spells(instance_listings: DataFrame) -> DataFrame:
    """One row per spell in which successive listings of a project show a VM with one status.

    A listing that shows a VM with several statuses counts with the smallest, NULL
    last.  A spell ends with the project's next listing, or with its own last one
    where there is none.
    """
    in_project = Window.partitionBy("project_id").orderBy("listed_at")
    listings = (
        instance_listings.select("project_id", "listed_at").distinct()
        .withColumn("n", F.row_number().over(in_project))
        .withColumn("next_listed_at", F.lead("listed_at").over(in_project))
    )
    # A VM is seldom repeated in a listing, so one shuffle by VM serves all groupings below.
    vm = ["project_id", "zone", "name", "id"]
    shown = (
        instance_listings.select("project_id", last_segment("scope").alias("zone"), "listed_at", F.explode("instances").alias("vm"))
        .where("vm.name is not null and vm.id is not null")
        .select("project_id", "zone", "vm.name", "vm.id", "listed_at", "vm.status")
        .join(listings, ["project_id", "listed_at"])
        .repartition(*vm)
        .groupBy(*vm, "n", "listed_at", "next_listed_at")
        .agg(F.min("status").alias("status"))
    )
    # Within a spell, the listing's number and the count of listings with that status grow together.
    alike = Window.partitionBy(*vm, "status").orderBy("n")
    return (
        shown.withColumn("spell", F.col("n") - F.row_number().over(alike))
        .groupBy(*vm, "status", "spell")
        .agg(F.min("listed_at").alias("spell_start"), F.max(F.struct("listed_at", "next_listed_at")).alias("last"))
        .withColumn("spell_end", F.coalesce("last.next_listed_at", "last.listed_at"))
        .select(*VM_SPELL)
    )


def cpu_by_vm_state(instance_listings: DataFrame, points: DataFrame) -> DataFrame:
    """Mean CPU of each VM in every spell that it spent in one status.

    ``points`` is ``cpu_metric_points``; a point belongs to a VM if it carries the
    VM's name or id, and to the spell that its time lies in, without the end.  Spells
    and points meet by date, so the join compares times only within a day.
    """
    labels = F.array_distinct(F.array("name", F.col("id").cast("string")))
    dates = F.sequence(utc_date("spell_start"), utc_date("spell_end"))
    spells = vm_status_spells(instance_listings).withColumn("instance_id", F.explode(labels)).withColumn("date", F.explode(dates))
    # No spell reaches beyond the listings, so points outside them can go before any is shuffled.
    first_listing, last_listing = (instance_listings.agg(f("listed_at")).scalar() for f in (F.min, F.max))
    points = points.where((F.col("ts") >= first_listing) & (F.col("ts") < last_listing)).select(
        "project_id", "zone", "instance_id", utc_date("ts").alias("date"), "ts", "cpu_percent"
    )
    # The first date under the VM's name stays even without points, so every spell keeps a row.
    first_date = (F.col("instance_id") == F.col("name")) & (F.col("date") == utc_date("spell_start"))
    inside = F.when((F.col("ts") >= F.col("spell_start")) & (F.col("ts") < F.col("spell_end")), F.col("cpu_percent"))
    return (
        spells.join(points, ["project_id", "zone", "instance_id", "date"], "left")
        .where(inside.isNotNull() | first_date)
        .groupBy(*VM_SPELL)
        .agg(F.count(inside).alias("points"), F.avg(inside).alias("avg_cpu_percent"))
    )
