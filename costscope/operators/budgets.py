"""Monthly budgets: spend against amount, threshold alerts, burn and forecast.

A billing row is in a budget's scope when it belongs to the budget's billing
account and, if the budget lists projects, its ``projects/<number>`` is
listed; an empty list covers the whole account.

Plan: billing rows are first reduced to one row per (account, project
number, UTC day) with a partial aggregation, and only that compact table is
joined to the budgets.  The budget side is small (it grows with the number
of budgets, not with billing), and it is broadcast only after its row count
has been checked against ``BROADCAST_MAX_ROWS``; beyond that the join falls
back to a shuffle join planned by Catalyst and AQE.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from costscope.functions import cents, money, percent, utc_date, utc_instant

# Largest number of budget scope rows that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000

SUM = DecimalType(30, 6)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count runs on the small side only (a dimension table), never on the
    billing data.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def budget_scopes(budgets: DataFrame) -> DataFrame:
    """One row per (budget, listed project) with ``account_wide`` for empty lists.

    Repeated list entries count once.  Columns: budget, billing_account_id,
    amount_usd, account_wide, project_entry (NULL when account-wide).
    """
    listed = F.array_distinct(F.filter("projects", lambda p: p.isNotNull()))
    wide = F.coalesce(F.array_size("projects") == 0, F.lit(False))
    entries = F.when(wide, F.array(F.lit(None).cast("string"))).otherwise(listed)
    return budgets.select(
        "budget",
        "billing_account_id",
        "amount_usd",
        wide.alias("account_wide"),
        F.explode(entries).alias("project_entry"),
    )


def _project_key():
    return F.concat(F.lit("projects/"), F.col("project.number"))


def daily_account_spend(export: DataFrame) -> DataFrame:
    """Exact spend per (billing account, project entry, UTC date): the compact input to budgets."""
    return (
        export.where(F.col("usage_start_time").isNotNull())
        .groupBy(
            "billing_account_id",
            _project_key().alias("project_entry"),
            utc_date("usage_start_time").alias("date"),
        )
        .agg(F.sum(money("cost")).alias("spend"))
    )


def spend_in_scope(daily: DataFrame, budgets: DataFrame) -> DataFrame:
    """Sum ``daily_account_spend`` rows per (budget, UTC date).

    Budgets that list projects are joined on account and project; budgets of a
    whole account on the account, after its projects are summed per day.
    """
    scopes = budget_scopes(budgets)
    listed = broadcast_if_small(scopes.where(~F.col("account_wide")).drop("account_wide"))
    wide = broadcast_if_small(scopes.where("account_wide").drop("account_wide", "project_entry"))
    by_account = daily.groupBy("billing_account_id", "date").agg(F.sum("spend").alias("spend"))
    columns = ["budget", "amount_usd", "date", "spend"]
    in_scope = daily.join(listed, ["billing_account_id", "project_entry"]).select(columns).union(
        by_account.join(wide, "billing_account_id").select(columns)
    )
    return in_scope.groupBy("budget", "amount_usd", "date").agg(F.sum("spend").cast(SUM).alias("spend"))


def budget_daily_spend(export: DataFrame, budgets: DataFrame) -> DataFrame:
    """Exact in-scope spend per (budget, UTC date) with the budget's amount."""
    return spend_in_scope(daily_account_spend(export), budgets)


def _with_month_to_date(daily: DataFrame) -> DataFrame:
    """Add ``month`` and the running month-to-date spend per budget.

    Each window partition is one budget-month: at most 31 rows.
    """
    daily = daily.withColumn("month", F.trunc("date", "month"))
    w = (
        Window.partitionBy("budget", "month")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("mtd", F.sum("spend").over(w).cast(SUM))


def budget_spend(export: DataFrame, budgets: DataFrame) -> DataFrame:
    """Actual spend per budget and UTC calendar month against the budget's amount."""
    d = budget_daily_spend(export, budgets).withColumn("month", F.trunc("date", "month"))
    g = d.groupBy("budget", "month", F.col("amount_usd").alias("amount")).agg(F.sum("spend").alias("spend"))
    return g.select(
        "budget",
        "month",
        cents("spend").alias("spend_usd"),
        F.col("amount").cast("double").alias("amount_usd"),
        percent("spend", "amount").alias("percent_used"),
    )


def budget_daily_burn(export: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per budget and day: the day's spend, month-to-date spend and percent of the amount."""
    d = _with_month_to_date(budget_daily_spend(export, budgets))
    return d.select(
        "budget",
        "date",
        cents("spend").alias("day_spend"),
        cents("mtd").alias("mtd_spend"),
        percent("mtd", "amount_usd").alias("pct_of_amount"),
    )


def budget_thresholds(budgets: DataFrame, basis: str = "CURRENT_SPEND") -> DataFrame:
    """Distinct (budget, threshold) pairs of one spend basis."""
    return (
        budgets.select("budget", F.explode("thresholds").alias("t"))
        .where(F.col("t.spend_basis") == basis)
        .select("budget", F.col("t.threshold_percent").alias("threshold"))
        .where(F.col("threshold").isNotNull())
        .distinct()
    )


def threshold_crossings(month_to_date: DataFrame, budgets: DataFrame) -> DataFrame:
    """First day each actual-spend threshold is reached, per budget and month.

    ``month_to_date`` has budget, date, month, mtd and amount_usd.  The
    comparison ``mtd >= threshold * amount`` is exact in decimals.
    """
    t = broadcast_if_small(budget_thresholds(budgets))
    hit = month_to_date.join(t, "budget").where(F.col("mtd") >= F.col("threshold") * F.col("amount_usd"))
    first = hit.groupBy("budget", "month", "threshold").agg(
        F.min(F.struct("date", "mtd", "amount_usd")).alias("f")
    )
    return first.select(
        "budget",
        "month",
        "threshold",
        F.col("f.date").alias("crossed_on"),
        cents("f.mtd").alias("spend_usd"),
        F.col("f.amount_usd").cast("double").alias("amount_usd"),
    )


def budget_threshold_alerts(export: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each budget, month and actual-spend threshold, the first day it was reached.

    Month-to-date spend never carries across months; each alert fires once.
    """
    return threshold_crossings(_with_month_to_date(budget_daily_spend(export, budgets)), budgets)


def budget_forecast_alerts(export: DataFrame, budgets: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Forecast-basis thresholds each budget's month-end forecast would reach.

    The month is as_of's UTC month; month-to-date spend covers its dates
    before as_of's date, and the forecast scales it linearly to the whole
    month: mtd / elapsed_days * days_in_month.  A budget without in-scope
    spend forecasts 0.  The threshold test is done exactly, as
    mtd * days_in_month >= threshold * amount * elapsed_days.
    """
    a = utc_instant(as_of).date()
    first = a.replace(day=1)
    elapsed = (a - first).days
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    month_days = (nxt - first).days
    midnight = dt.time(tzinfo=dt.timezone.utc)
    month = export.where(
        (F.col("usage_start_time") >= F.lit(dt.datetime.combine(first, midnight)))
        & (F.col("usage_start_time") < F.lit(dt.datetime.combine(a, midnight)))
    )
    d = budget_daily_spend(month, budgets)
    mtd = d.groupBy("budget").agg(F.sum("spend").cast(SUM).alias("mtd"))
    t = budget_thresholds(budgets, "FORECASTED_SPEND")
    b = budgets.select("budget", "amount_usd").join(t, "budget").join(mtd, "budget", "left")
    b = b.withColumn("mtd", F.coalesce(F.col("mtd"), F.lit(0).cast(SUM)))
    forecast = F.try_divide(F.col("mtd") * F.lit(month_days), F.lit(elapsed))
    reached = F.col("mtd") * F.lit(month_days) >= F.col("threshold") * F.col("amount_usd") * F.lit(elapsed)
    return b.where(reached if elapsed > 0 else F.lit(0) >= F.col("threshold") * F.col("amount_usd")).select(
        "budget",
        "threshold",
        cents("mtd").alias("mtd_spend"),
        cents(F.coalesce(forecast, F.lit(0).cast(SUM))).alias("forecast_usd"),
        F.col("amount_usd").cast("double").alias("amount_usd"),
    )


def unbudgeted_project_spend(export: DataFrame, budgets: DataFrame) -> DataFrame:
    """Monthly spend of projects no budget covers, per account and project.

    Billing rows are reduced per (month, account, project) before the
    anti-join with the budget scopes.
    """
    spend = (
        export.where(F.col("usage_start_time").isNotNull())
        .groupBy(
            F.trunc(utc_date("usage_start_time"), "month").alias("month"),
            "billing_account_id",
            F.col("project.id").alias("project_id"),
            F.col("project.number").alias("project_number"),
        )
        .agg(F.sum(money("cost")).alias("spend"))
        .withColumn("project_entry", F.concat(F.lit("projects/"), F.col("project_number")))
    )
    scopes = budget_scopes(budgets)
    wide = broadcast_if_small(scopes.where("account_wide").select("billing_account_id").distinct())
    listed = broadcast_if_small(scopes.where(~F.col("account_wide")).select("billing_account_id", "project_entry").distinct())
    uncovered = spend.join(wide, "billing_account_id", "left_anti").join(listed, ["billing_account_id", "project_entry"], "left_anti")
    return uncovered.select(
        "month", "billing_account_id", "project_id", "project_number", cents("spend").alias("spend_usd")
    )
