"""What a committed hourly spend would save on virtual machines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions import local_time, money, utc_instant

ACCOUNT = ["billing_account_id", "currency"]


def committed_use_savings(
    export: DataFrame,
    as_of: dt.datetime | str,
    days: int = 30,
    price: Decimal = Decimal("0.72"),
    service: str = "Virtual Machines",
) -> DataFrame:
    """Per account and currency, the hourly commitment that would have saved most.

    Looks at the regular cost of ``service`` in each of the ``24 * days`` hours
    before ``as_of``, leaving out usage that a commitment already covers.  A
    commitment costs ``price`` times the hourly spend it covers, used or not.

    Raising the commitment pays as long as more than ``price`` of all hours
    spend more than it, so the best one is the spend of the hour at that rank,
    counted from the most expensive hour.  Ranks are taken over one row per
    account and hour.
    """
    end = utc_instant(as_of)
    hours = 24 * days
    rank = int(price * hours) + 1
    paid_hours = float(price * hours)

    committed = F.exists("credits", lambda c: c["type"].eqNullSafe("COMMITTED_USAGE_DISCOUNT"))
    hourly = (
        export.where(
            (F.col("usage_start_time") >= F.lit(end - dt.timedelta(hours=hours)))
            & (F.col("usage_start_time") < F.lit(end))
            & (F.col("service.description") == service)
            & (F.col("cost_type") == "regular")
            & ~committed
        )
        .groupBy(*ACCOUNT, F.date_trunc("hour", local_time("usage_start_time", "UTC")).alias("hour"))
        .agg(F.greatest(F.sum(money("cost")), F.lit(0)).alias("spend"))
    )
    ranked = hourly.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*ACCOUNT).orderBy(F.desc("spend"), "hour"))
    )
    commit = F.coalesce(F.max(F.when(F.col("rank") == rank, F.col("spend"))).cast("double"), F.lit(0.0))
    below = F.coalesce(F.sum(F.when(F.col("rank") > rank, F.col("spend"))).cast("double"), F.lit(0.0))
    return (
        ranked.groupBy(*ACCOUNT)
        .agg(F.sum("spend").cast("double").alias("on_demand_cost"), commit.alias("commit_per_hour"), below.alias("below"))
        .select(
            *ACCOUNT,
            "on_demand_cost",
            "commit_per_hour",
            (F.col("below") + F.col("commit_per_hour") * F.lit(rank - paid_hours)).alias("saving"),
        )
    )
