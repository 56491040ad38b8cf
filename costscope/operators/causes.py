"""What lies behind a jump in a service's daily cost.

A jump's excess is the service's cost of the day less its mean cost per baseline
day.  It is spread over cells, the finest mixes of project, SKU, location and
labels, and the search looks for the narrowest mix that still holds half of it.
There are as many mixes as subsets of attribute values, but few can matter: no
mix has more excess than the cells with a positive one among those it shares a
value with, so a value whose cells don't reach half of the jump together can be
in no cause.  Only what is left is combined.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions import money, utc_date
from costscope.operators.anomalies import rolling_cost_anomalies
from costscope.operators.budgets import broadcast_if_small
from costscope.operators.spend import service_col

JUMP = ["date", "service"]
ATTRIBUTES = ["project_id", "sku_id", "location", "label"]


def _excess_by_cell(export: DataFrame, jumps: DataFrame, window_days: int) -> DataFrame:
    """Excess of every cell of every jump, times the jump's number of baseline days, which keeps it exact."""
    days = F.explode(F.sequence(F.date_sub("date", window_days), F.col("date")))
    days = broadcast_if_small(jumps.select(*JUMP, "base_days", days.alias("day")))
    known = F.filter("labels", lambda x: x["key"].isNotNull() & x["value"].isNotNull())
    costs = export.where(F.col("usage_start_time").isNotNull()).select(
        utc_date("usage_start_time").alias("day"), service_col().alias("service"), F.col("project.id").alias("project_id"),
        F.col("sku.id").alias("sku_id"), F.col("location.location").alias("location"),
        F.array_sort(F.array_distinct(known)).alias("labels"), money("cost").alias("cost"),
    )
    share = F.when(F.col("day") == F.col("date"), F.col("cost") * F.col("base_days")).otherwise(-F.col("cost"))
    return (
        costs.join(days, ["day", "service"])
        .groupBy(*JUMP, "base_days", "project_id", "sku_id", "location", "labels")
        .agg(F.sum(share).alias("excess"))
    )


def _value(attribute: str, first: Column, second: Column | None = None) -> Column:
    second = F.lit(None).cast("string") if second is None else second
    return F.struct(F.lit(attribute).alias("attribute"), first.alias("first"), second.alias("second"))


def spend_jump_causes(export: DataFrame, window_days: int = 28, least_share: float = 0.5) -> DataFrame:
    """For each jump in a service's daily cost, the narrowest mix of attributes behind it.

    Jumps are the days that ``rolling_cost_anomalies`` finds too expensive.  A cause is
    all rows of the service with one given project, SKU, location and label, or
    with some or none of them, and has at least ``least_share`` of the jump's excess.
    The cause with most attributes is returned, then the one with the largest excess
    (to 6 places), then the one with the smallest values, NULL last.  Attributes that it
    leaves open are NULL; a row without a value matches only mixes that leave it open.
    """
    # Compared in whole numbers, so that a part of exactly that share counts.
    parts, of = Fraction(least_share).limit_denominator(1000).as_integer_ratio()
    jumps = rolling_cost_anomalies(export, window_days).where("z_score > 0").select(*JUMP, "base_days")
    cells = _excess_by_cell(export, jumps, window_days)
    whole = cells.groupBy(*JUMP).agg(F.sum("excess").alias("whole"))

    values = F.concat(
        F.array(_value("project_id", F.col("project_id")), _value("sku_id", F.col("sku_id")), _value("location", F.col("location"))),
        F.transform("labels", lambda x: _value("label", x["key"], x["value"])),
    )
    possible = (
        cells.where("excess > 0").select(*JUMP, "excess", F.explode(values).alias("value")).where("value.first is not null")
        .groupBy(*JUMP, "value").agg(F.sum("excess").alias("most"))
        .join(whole, JUMP).where(F.col("most") * of >= F.col("whole") * parts)
        .groupBy(*JUMP, "whole").agg(F.collect_list("value").alias("possible"))
    )
    # A jump without a possible value has itself as its only cause.
    cells = cells.join(whole, JUMP).join(possible.drop("whole"), JUMP, "left")

    def open_or(attribute: str) -> Column:
        """The value, if it may be part of a cause, and NULL for leaving the attribute open."""
        usable = F.array_contains("possible", _value(attribute, F.col(attribute)))
        none = F.lit(None).cast("string")
        return F.explode(F.when(usable & F.col(attribute).isNotNull(), F.array(F.col(attribute), none)).otherwise(F.array(none)))

    labels = F.filter("labels", lambda x: F.array_contains("possible", _value("label", x["key"], x["value"])))
    labels = F.coalesce(labels, F.slice("labels", 1, 0))
    mixes = cells.withColumn("label", F.explode(F.concat(labels, F.array(F.lit(None).cast(cells.schema["labels"].dataType.elementType)))))
    for attribute in ATTRIBUTES[:3]:
        mixes = mixes.withColumn(attribute, open_or(attribute))
    mixes = (
        mixes.groupBy(*JUMP, "base_days", "whole", *ATTRIBUTES).agg(F.sum("excess").alias("excess"))
        .where(F.col("excess") * of >= F.col("whole") * parts)
        .withColumn("used", sum(F.col(c).isNotNull().cast("int") for c in ATTRIBUTES))
        .withColumn("part", F.col("excess").cast("double") / F.col("base_days"))
    )
    order = [F.desc("used"), F.desc(F.round("part", 6)), *[F.asc_nulls_last(c) for c in (*ATTRIBUTES[:3], "label.key", "label.value")]]
    best = mixes.withColumn("rank", F.row_number().over(Window.partitionBy(*JUMP).orderBy(*order))).where("rank = 1")
    return best.select(
        *JUMP, "project_id", "sku_id", "location", F.col("label.key").alias("label_key"), F.col("label.value").alias("label_value"),
        F.col("part").alias("excess"), (F.col("excess").cast("double") / F.col("whole").cast("double")).alias("share"),
    )
