"""Prices that accounts paid for a SKU, followed over time."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["billing_account_id", "currency", "sku_id", "usage_unit"]


def price_variance_asof(export: DataFrame) -> DataFrame:
    """Each usage line beside the price its account last paid for the same SKU.

    A price belongs to an account, currency, SKU and unit, and to an instant: the
    cost over the quantity of all lines that begin then.  Usage lines are regular
    rows with a cost and a quantity above 0.  ``expected_cost`` is what a line would
    have cost at the price of the latest earlier instant; it is NULL, with that
    price and instant, where nothing is earlier.

    Every line's own instant has a price, so the latest earlier one is its
    predecessor in the list of prices.  The list has a row per instant, however
    many lines a busy account has, and lines then need an equality join only.
    """
    lines = export.where("cost_type = 'regular' and cost > 0 and usage.amount > 0").select(
        "billing_account_id", "currency", F.col("project.id").alias("project_id"), F.col("sku.id").alias("sku_id"),
        F.col("usage.unit").alias("usage_unit"), "usage_start_time", F.col("usage.amount").alias("usage_amount"), "cost",
    )
    in_series = Window.partitionBy(*SERIES).orderBy("usage_start_time")
    prices = (
        lines.groupBy(*SERIES, "usage_start_time")
        .agg((F.sum("cost") / F.sum("usage_amount")).alias("price"))
        .withColumn("previous_at", F.lag("usage_start_time").over(in_series))
        .withColumn("previous_price", F.lag("price").over(in_series))
        .drop("price")
    )
    keys = [*SERIES, "usage_start_time"]
    prices = prices.select(*[F.col(c).alias(f"_{c}") for c in keys], "previous_at", "previous_price")
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys))
    return lines.join(prices, same, "left").select(
        "billing_account_id", "currency", "project_id", "sku_id", "usage_unit", "usage_start_time", "usage_amount", "cost",
        "previous_at", "previous_price", (F.col("usage_amount") * F.col("previous_price")).alias("expected_cost"),
    )
