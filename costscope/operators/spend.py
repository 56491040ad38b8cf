"""Where the money went: spend rankings, trends and breakdowns.

The operators take the billing export as read by
``costscope.sources.read_billing_export`` (nested columns intact), usually
already narrowed with ``costscope.sources.lookback``; Catalyst prunes the
nested fields each one needs down to the Parquet scan.

Money is summed as an exact decimal and rounded half away from zero to cents
after summing; shares are taken from unrounded sums.  Every aggregation is a
hash aggregate with a map-side partial step, so a hot project or service is
reduced to one row per task before the shuffle.  Ranking windows run only on
aggregated rows, whose number is bounded by the number of groups, never by
the number of billing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions import (
    cents,
    credits_total,
    in_business_hours,
    money,
    month_start,
    percent,
    round2,
    trim_blanks,
    utc_date,
    week_start,
)


def service_col():
    """The service as billed: its description, so ids sharing a description are one service."""
    return F.col("service.description")


def sku_col():
    return F.col("sku.description")


def daily_service_totals(recent: DataFrame) -> DataFrame:
    """Exact, unrounded spend per (UTC date, service): the shared base of the lookback answers.

    Per-service totals, the daily trend and the daily service costs are all
    derived from this aggregate.  Decimal sums are exact, so summing it again
    gives the same totals as summing billing rows directly, and because the
    answers share this one subplan, a report that combines them scans the
    billing data once (Spark reuses the identical shuffle).
    """
    return (
        recent.where(F.col("usage_start_time").isNotNull())
        .groupBy(utc_date("usage_start_time").alias("date"), service_col().alias("service"))
        .agg(F.sum(money("cost")).alias("total"))
    )


def cost_by_service(recent: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` services with the highest spend and their share of all spend.

    Services are grouped by description (two ids sharing one description are
    one service; NULL is its own group).  Shares come from unrounded sums
    over all groups before the limit, so the shares returned can total under
    100; the share is NULL when total spend is 0.  Ties on the rounded total
    are broken by service ascending, NULL last.
    """
    return services_from_daily(daily_service_totals(recent), limit)


def services_from_daily(daily: DataFrame, limit: int = 10) -> DataFrame:
    """``cost_by_service`` computed from ``daily_service_totals``."""
    g = daily.groupBy("service").agg(F.sum("total").alias("total"))
    # The global window runs over one row per service, not over billing rows.
    g = g.withColumn("grand", F.sum("total").over(Window.partitionBy()))
    return (
        g.select(
            "service",
            cents("total").alias("total_cost_usd"),
            percent("total", "grand").alias("cost_percentage"),
        )
        .orderBy(F.desc("total_cost_usd"), F.asc_nulls_last("service"))
        .limit(limit)
    )


def _service_sku_totals(recent: DataFrame) -> DataFrame:
    return recent.groupBy(service_col().alias("service"), sku_col().alias("sku")).agg(
        cents(F.sum(money("cost"))).alias("total_cost_usd")
    )


def cost_by_sku(recent: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` (service, SKU) pairs with the highest spend, ranked overall."""
    return (
        _service_sku_totals(recent)
        .orderBy(F.desc("total_cost_usd"), F.asc_nulls_last("service"), F.asc_nulls_last("sku"))
        .limit(limit)
    )


def top_skus_per_service(recent: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most expensive SKUs within each service, ranked 1..k without ties."""
    w = Window.partitionBy("service").orderBy(F.desc("total_cost_usd"), F.asc_nulls_last("sku"))
    return (
        _service_sku_totals(recent)
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("service", "rank", "sku", "total_cost_usd")
    )


def daily_spend_trend(recent: DataFrame) -> DataFrame:
    """Spend per UTC day rounded to cents, oldest first; days without rows are absent."""
    return trend_from_daily(daily_service_totals(recent))


def trend_from_daily(daily: DataFrame) -> DataFrame:
    """``daily_spend_trend`` computed from ``daily_service_totals``."""
    return (
        daily.groupBy("date")
        .agg(cents(F.sum("total")).alias("daily_cost_usd"))
        .orderBy("date")
    )


def recent_daily_spend(trend: DataFrame, n: int = 7) -> DataFrame:
    """The last ``n`` rows of a daily trend (rows, not calendar days), oldest first."""
    return trend.orderBy(F.desc("date")).limit(n).orderBy("date")


def daily_service_cost_exact(recent: DataFrame) -> DataFrame:
    """Per UTC day and service, the spend rounded to cents as DECIMAL.

    Kept as a decimal so that means over days stay exact; the public
    ``daily_service_cost`` returns it as a double.
    """
    return rounded_daily(daily_service_totals(recent))


def rounded_daily(daily: DataFrame) -> DataFrame:
    """Day-service totals of ``daily_service_totals`` rounded to cents (DECIMAL)."""
    return daily.select("date", "service", round2("total").alias("daily_cost"))


def daily_service_cost(recent: DataFrame) -> DataFrame:
    """Spend per UTC day and service, rounded to cents."""
    return daily_service_cost_exact(recent).select(
        "date", "service", (F.col("daily_cost").cast("double") + F.lit(0.0)).alias("daily_cost")
    )


def weekly_spend_trend(export: DataFrame) -> DataFrame:
    """Spend and row count per UTC week (Monday start) over the whole export."""
    return (
        export.where(F.col("usage_start_time").isNotNull())
        .groupBy(week_start("usage_start_time").alias("week_start"))
        .agg(cents(F.sum(money("cost"))).alias("weekly_cost_usd"), F.count(F.lit(1)).alias("rows"))
        .orderBy("week_start")
    )


def project_monthly_spend(export: DataFrame) -> DataFrame:
    """Spend per project and UTC month with the project's share of the month."""
    g = (
        export.where(F.col("usage_start_time").isNotNull())
        .groupBy(month_start("usage_start_time").alias("month"), F.col("project.id").alias("project_id"))
        .agg(F.sum(money("cost")).alias("spend"))
    )
    # One row per (month, project) enters this window, so its partitions stay small.
    g = g.withColumn("month_total", F.sum("spend").over(Window.partitionBy("month")))
    return g.select(
        "month",
        "project_id",
        cents("spend").alias("spend_usd"),
        percent("spend", "month_total").alias("share_pct"),
    )


def monthly_service_spend(export: DataFrame) -> DataFrame:
    """Spend per service and UTC month, with the previous calendar month's spend and the change."""
    g = (
        export.where(F.col("usage_start_time").isNotNull())
        .groupBy(month_start("usage_start_time").alias("month"), service_col().alias("service"))
        .agg(round2(F.sum(money("cost"))).alias("spend"))
    )
    w = Window.partitionBy("service").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_spend = F.lag("spend").over(w)
    g = g.withColumn(
        "prev", F.when(prev_month == F.add_months(F.col("month"), -1), prev_spend)
    )
    return g.select(
        "month",
        "service",
        (F.col("spend").cast("double") + F.lit(0.0)).alias("spend_usd"),
        (F.col("prev").cast("double") + F.lit(0.0)).alias("prev_spend_usd"),
        percent(F.col("spend") - F.col("prev"), "prev").alias("change_pct"),
    )


def _team_labelled(labels: str = "labels"):
    return F.exists(
        labels,
        lambda l: (F.lower(trim_blanks(l["key"])) == F.lit("team"))
        & (F.length(trim_blanks(l["value"])) > 0),
    )


def label_coverage(export: DataFrame) -> DataFrame:
    """Per project and UTC month, the share of spend carrying a non-empty team label."""
    c = money("cost")
    g = (
        export.where(F.col("usage_start_time").isNotNull())
        .groupBy(month_start("usage_start_time").alias("month"), F.col("project.id").alias("project_id"))
        .agg(
            F.sum(c).alias("total"),
            F.coalesce(
                F.sum(F.when(F.coalesce(_team_labelled(), F.lit(False)), c)), F.lit(0).cast("decimal(30,6)")
            ).alias("labelled"),
        )
    )
    return g.select(
        "month",
        "project_id",
        cents("total").alias("total_cost"),
        cents("labelled").alias("labelled_cost"),
        percent("labelled", "total").alias("labelled_pct"),
    )


def cost_by_label(recent: DataFrame) -> DataFrame:
    """Spend per label key and normalised value (blanks trimmed, lower-cased).

    A row carrying the same normalised pair twice counts once for it.
    """
    pairs = F.array_distinct(
        F.transform(
            "labels",
            lambda l: F.struct(l["key"].alias("label_key"), F.lower(trim_blanks(l["value"])).alias("label_value")),
        )
    )
    return (
        recent.select(money("cost").alias("c"), F.explode(pairs).alias("l"))
        .groupBy(F.col("l.label_key").alias("label_key"), F.col("l.label_value").alias("label_value"))
        .agg(cents(F.sum("c")).alias("cost"), F.count(F.lit(1)).alias("rows"))
    )


def cost_by_location(recent: DataFrame) -> DataFrame:
    """Spend per (location, country), with the number of zonal rows and of all rows."""
    return recent.groupBy(
        F.col("location.location").alias("location"), F.col("location.country").alias("country")
    ).agg(
        cents(F.sum(money("cost"))).alias("cost"),
        F.count("location.zone").alias("zonal_rows"),
        F.count(F.lit(1)).alias("rows"),
    )


def net_cost_by_service_usd(recent: DataFrame) -> DataFrame:
    """Per service, gross cost, credits and net cost converted to US dollars.

    A row's amounts are divided by its currency_conversion_rate (units of
    currency per USD).  Sums are unrounded; all services, highest net first.
    """
    rate = F.col("currency_conversion_rate")
    credit_sum = F.aggregate(
        F.coalesce(F.col("credits.amount"), F.array().cast("array<double>")),
        F.lit(0.0),
        lambda acc, a: acc + F.coalesce(a, F.lit(0.0)),
    )
    g = recent.groupBy(service_col().alias("service")).agg(
        F.sum(F.try_divide(F.col("cost"), rate)).alias("gross_usd"),
        F.sum(F.try_divide(credit_sum, rate)).alias("credits_usd"),
    )
    return g.select(
        "service", "gross_usd", "credits_usd", (F.col("gross_usd") + F.col("credits_usd")).alias("net_usd")
    ).orderBy(F.desc("net_usd"), F.asc_nulls_last("service"))


def business_hours_spend_share(recent: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """Per service, spend inside and outside local business hours and the in-hours share."""
    c = money("cost")
    inside = F.coalesce(in_business_hours("usage_start_time", tz), F.lit(False))
    zero = F.lit(0).cast("decimal(30,6)")
    g = recent.groupBy(service_col().alias("service")).agg(
        F.coalesce(F.sum(F.when(inside, c)), zero).alias("inh"),
        F.coalesce(F.sum(F.when(~inside, c)), zero).alias("offh"),
    )
    return g.select(
        "service",
        cents("inh").alias("in_hours_cost"),
        cents("offh").alias("off_hours_cost"),
        percent("inh", F.col("inh") + F.col("offh")).alias("in_hours_pct"),
    )


def sku_unit_cost_daily(export: DataFrame) -> DataFrame:
    """Daily cost per unit of usage for each SKU and usage unit (regular rows only).

    currency is the single currency of the group, NULL when currencies mix.
    """
    rows = export.where(
        (F.col("cost_type") == "regular")
        & F.col("usage").isNotNull()
        & F.col("usage_start_time").isNotNull()
    )
    g = rows.groupBy(
        utc_date("usage_start_time").alias("date"),
        F.col("sku.id").alias("sku_id"),
        F.col("usage.unit").alias("usage_unit"),
    ).agg(
        F.sum(money("cost")).alias("c"),
        F.sum("usage.amount").alias("usage_amount"),
        F.min("currency").alias("cmin"),
        F.max("currency").alias("cmax"),
    )
    return g.select(
        "date",
        "sku_id",
        "usage_unit",
        F.when(F.col("cmin") == F.col("cmax"), F.col("cmin")).alias("currency"),
        F.col("c").cast("double").alias("cost"),
        "usage_amount",
        F.when(F.col("usage_amount") != 0, F.col("c").cast("double") / F.col("usage_amount")).alias("unit_cost"),
    )


def distinct_skus_approx(export: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct SKU ids per project and UTC month.

    Uses a mergeable HLL sketch (about 0.8% relative error at lgConfigK=14),
    so each task keeps a fixed-size sketch per group instead of the set of
    ids; for small counts the sketch holds the ids themselves and is exact.
    """
    return (
        export.where(F.col("usage_start_time").isNotNull())
        .groupBy(month_start("usage_start_time").alias("month"), F.col("project.id").alias("project_id"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("sku.id"), lg_config_k)).alias("skus_estimate"),
        )
    )


def credits_by_type(export: DataFrame) -> DataFrame:
    """Credit amounts and counts per UTC month, credit type and credit name."""
    return (
        export.where(F.col("usage_start_time").isNotNull())
        .select(month_start("usage_start_time").alias("month"), F.explode("credits").alias("cr"))
        .groupBy("month", F.col("cr.type").alias("type"), F.col("cr.name").alias("name"))
        .agg(cents(F.sum(money("cr.amount"))).alias("amount"), F.count(F.lit(1)).alias("credits"))
    )


ROLLUP_GROUPS = ["billing_account_id", "project_id", "service", "sku"]


def spend_rollup(recent: DataFrame) -> DataFrame:
    """Spend by account, project, service and SKU with the subtotals of every level.

    ``level`` is 0 for the total, 1 for an account, and so on to 4 for a SKU
    within its service, project and account; the groups below a row's level are
    NULL, so only ``level`` tells a subtotal from a group that is itself NULL.
    Billing rows are summed once, per finest group; subtotals are made from
    those sums.  A group's parent costs as much as all its children, so the share
    needs no join.
    """
    finest = recent.groupBy(
        "billing_account_id", F.col("project.id").alias("project_id"), service_col().alias("service"), sku_col().alias("sku")
    ).agg(F.sum(money("cost")).alias("cost"), F.count(F.lit(1)).alias("rows"))
    missing = F.grouping_id()
    level = F.when(missing == 15, 0).when(missing == 7, 1).when(missing == 3, 2).when(missing == 1, 3).otherwise(4)
    levels = finest.rollup(*ROLLUP_GROUPS).agg(
        level.alias("level"), F.coalesce(F.sum("cost"), F.lit(0)).alias("cost"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")
    )
    parent = [F.when(F.col("level") > i + 1, F.col(c)) for i, c in enumerate(ROLLUP_GROUPS[:3])]
    whole = F.sum("cost").over(Window.partitionBy("level", *parent))
    share = F.when(F.col("level") > 0, percent("cost", "whole"))
    return levels.withColumn("whole", whole).select(
        "level", *ROLLUP_GROUPS, cents("cost").alias("cost"), share.alias("percent_of_parent"), "rows"
    )
