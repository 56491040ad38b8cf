"""Spend forecasts from a straight-line fit.

The fit runs on daily totals: billing rows are reduced to one row per day
with a partial aggregation, and the least-squares slope and intercept come
from Spark's ``regr_slope`` / ``regr_intercept`` aggregates over those days.
No data reaches the driver; the forecast dates are generated with
``sequence`` from the one-row model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions import money, utc_date, utc_instant
from costscope.operators.spend import service_col
from costscope.sources.billing import lookback_start


def daily_spend_forecast(export: DataFrame, as_of: dt.datetime | str, train_days: int = 30,
                         horizon: int = 7) -> DataFrame:
    """Forecast total spend for the ``horizon`` days from as_of's date.

    Training points are the exact daily totals of the ``train_days`` dates
    before as_of's date that have rows (x = days since the first of them).
    Rows dated on or after as_of's date are not training data.  Each
    forecast row carries the fitted slope per day.
    """
    start = lookback_start(as_of, train_days)
    end_date = utc_instant(as_of).date()
    start_date = start.date()
    train = (
        export.where((F.col("usage_start_time") >= F.lit(start)) & (F.col("usage_start_time") < F.lit(
            dt.datetime(end_date.year, end_date.month, end_date.day, tzinfo=dt.timezone.utc))))
        .groupBy(utc_date("usage_start_time").alias("date"))
        .agg(F.sum(money("cost")).cast("double").alias("y"))
        .withColumn("x", F.datediff("date", F.lit(start_date)).cast("double"))
    )
    model = train.agg(F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"))
    days = F.sequence(F.lit(end_date), F.lit(end_date + dt.timedelta(days=horizon - 1)))
    return model.select("a", "b", F.explode(days).alias("date")).select(
        "date",
        (F.col("a") + F.col("b") * F.datediff("date", F.lit(start_date)).cast("double")).alias("forecast_usd"),
        F.col("b").alias("slope_per_day"),
    )


def service_spend_forecast(export: DataFrame, as_of: dt.datetime | str, train_days: int = 30,
                           horizon: int = 7) -> DataFrame:
    """Per service, forecast daily spend for the ``horizon`` days from as_of's date.

    Each service gets its own least-squares line over its exact daily totals
    of the ``train_days`` dates before as_of's date (dates without rows are
    skipped; x counts days from the window's first date).  A service with a
    single training day has no slope; it is forecast flat at that day's
    spend with slope 0.  The fit is one grouped aggregation (one row of
    coefficients per service), so it scales with the number of services, not
    with billing rows.
    """
    start = lookback_start(as_of, train_days)
    end_date = utc_instant(as_of).date()
    start_date = start.date()
    end = dt.datetime(end_date.year, end_date.month, end_date.day, tzinfo=dt.timezone.utc)
    train = (
        export.where((F.col("usage_start_time") >= F.lit(start)) & (F.col("usage_start_time") < F.lit(end)))
        .groupBy(service_col().alias("service"), utc_date("usage_start_time").alias("date"))
        .agg(F.sum(money("cost")).cast("double").alias("y"))
        .withColumn("x", F.datediff("date", F.lit(start_date)).cast("double"))
    )
    model = train.groupBy("service").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("b"),
        F.coalesce(F.regr_intercept("y", "x"), F.avg("y")).alias("a"),
    )
    days = F.sequence(F.lit(end_date), F.lit(end_date + dt.timedelta(days=horizon - 1)))
    return model.select("service", "a", "b", "days", F.explode(days).alias("date")).select(
        "service",
        "date",
        (F.col("a") + F.col("b") * F.datediff("date", F.lit(start_date)).cast("double")).alias("forecast_usd"),
        F.col("b").alias("slope_per_day"),
        F.col("days").cast("bigint").alias("training_days"),
    )
