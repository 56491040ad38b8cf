"""The billing export in the open FOCUS format, which other clouds' bills share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.functions import credits_total, money


def _tags(labels: str = "labels") -> Column:
    """Labels sorted by key, each key once with its smallest value."""
    known = F.filter(labels, lambda x: x["key"].isNotNull())
    keys = F.array_sort(F.array_distinct(F.transform(known, lambda x: x["key"])))
    value = lambda key: F.array_min(F.transform(F.filter(labels, lambda x: x["key"] == key), lambda x: x["value"]))
    return F.transform(keys, lambda key: F.struct(key.alias("key"), value(key).alias("value")))


def focus_costs(export: DataFrame) -> DataFrame:
    """A charge for every billing row and one more for each of its credits, so that they add up to the net cost.

    Credits take all but their amount and category from their row; quantities belong to
    usage only.
    """
    own = F.array(F.struct(F.lit(False).alias("credit"), F.col("cost").alias("amount")))
    credits = F.transform("credits", lambda x: F.struct(F.lit(True).alias("credit"), x["amount"].alias("amount")))
    charges = export.withColumn("charge", F.explode(F.concat(own, F.coalesce(credits, F.slice(own, 1, 0)))))
    category = (
        F.when(F.col("charge.credit"), "Credit").when(F.col("cost_type") == "regular", "Usage").when(F.col("cost_type") == "tax", "Tax")
        .otherwise("Adjustment")
    )
    used = category == "Usage"
    return charges.select(
        F.col("billing_account_id").alias("BillingAccountId"), F.col("currency").alias("BillingCurrency"),
        F.to_date(F.concat("invoice.month", F.lit("01")), "yyyyMMdd").alias("BillingPeriodStart"),
        F.col("usage_start_time").alias("ChargePeriodStart"), F.col("usage_end_time").alias("ChargePeriodEnd"), category.alias("ChargeCategory"),
        F.coalesce("charge.amount", F.lit(0.0)).alias("BilledCost"), F.col("project.id").alias("SubAccountId"),
        F.col("service.description").alias("ServiceName"), F.col("sku.id").alias("SkuId"), F.col("location.region").alias("RegionId"),
        F.col("resource.global_name").alias("ResourceId"), F.when(used, F.col("usage.amount")).alias("ConsumedQuantity"),
        F.when(used, F.col("usage.unit")).alias("ConsumedUnit"), _tags().alias("Tags"),
    )


def write_focus_costs(spark: SparkSession, export: DataFrame, target: str) -> DataFrame:
    """Write the converted table, replacing the previous one, and return it; fails if its costs don't add up to the export's."""
    focus_costs(export).write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    billed = written.agg(F.coalesce(F.sum(money("BilledCost")), F.lit(0))).first()[0]
    net = export.agg(F.coalesce(F.sum(F.coalesce(money("cost"), F.lit(0)) + credits_total()), F.lit(0))).first()[0]
    if billed != net:
        raise ValueError(f"the charges add up to {billed}, the export to {net}")
    return written
