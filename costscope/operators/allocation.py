"""Who pays for an invoice, and why a month cost more or less than the one before.

Both operators aggregate the export once, map side first, and do the rest on
the aggregates, whose size follows the number of teams or SKUs and not the
number of billing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions import credits_total, money, month_start, trim_blanks

INVOICE = ["billing_account_id", "invoice_month", "currency"]

# What is known of one SKU in one month.
_FIGURES = "struct<cost: double, regular_cost: double, quantity: double>"


def _normalised(text: Column) -> Column:
    return F.lower(trim_blanks(text))


def label_values(key: str) -> Column:
    """The distinct non-empty values of a billing row's labels under ``key``, sorted.

    Keys and values are compared in lower case and without surrounding white space.
    """
    labels = F.filter("labels", lambda x: _normalised(x["key"]) == key)
    values = F.transform(labels, lambda x: _normalised(x["value"]))
    return F.array_sort(F.array_distinct(F.filter(values, lambda v: v != "")))


def team_chargeback(export: DataFrame, label_key: str = "team") -> DataFrame:
    """Each invoice (account, invoice month, currency) split among teams, net of credits.

    A row's net cost is shared evenly by the teams in its labels
    (``direct_cost``).  The cost of rows without a team is spread over the
    invoice's teams in proportion to their direct cost, as far as that is
    positive (``shared_cost``); if no team has any, it stays in a row whose
    team is NULL.  The job fails if the shares of an invoice do not add up to
    the net cost of its rows.
    """
    by_teams = (
        export.groupBy(
            "billing_account_id",
            F.col("invoice.month").alias("invoice_month"),
            "currency",
            label_values(label_key).alias("teams"),
        )
        .agg(F.sum(money("cost") + credits_total("credits")).cast("decimal(28,6)").alias("net"))
    )
    invoice = Window.partitionBy(*INVOICE)
    direct = (
        by_teams.withColumn("invoice_net", F.sum("net").over(invoice))
        .select(*INVOICE, "invoice_net", F.explode_outer("teams").alias("team"),
                (F.col("net") / F.greatest(F.size("teams"), F.lit(1))).alias("part"))
        .groupBy(*INVOICE, "team")
        .agg(F.sum("part").cast("double").alias("direct"), F.max("invoice_net").cast("double").alias("invoice_net"))
    )
    has_team = F.col("team").isNotNull()
    pays = has_team & (F.col("direct") > 0)
    split = (
        direct.withColumn("unlabelled", F.coalesce(F.sum(F.when(~has_team, F.col("direct"))).over(invoice), F.lit(0.0)))
        .withColumn("base", F.sum(F.when(pays, F.col("direct"))).over(invoice))
        .where(has_team | F.col("base").isNull())
        .select(
            *INVOICE,
            "team",
            F.when(has_team, F.col("direct")).otherwise(0.0).alias("direct_cost"),
            F.when(pays, F.col("unlabelled") * F.col("direct") / F.col("base"))
            .when(has_team, 0.0)
            .otherwise(F.col("unlabelled"))
            .alias("shared_cost"),
            "invoice_net",
        )
        .withColumn("total_cost", F.col("direct_cost") + F.col("shared_cost"))
    )
    return _check_shares(split).drop("invoice_net")


def _check_shares(split: DataFrame) -> DataFrame:
    """``split`` unchanged; reading it fails if an invoice's ``total_cost`` does not sum to ``invoice_net``."""
    invoice = Window.partitionBy(*INVOICE)
    gap = F.abs(F.sum("total_cost").over(invoice) - F.col("invoice_net"))
    size = F.sum(F.abs("total_cost")).over(invoice)
    message = F.concat_ws(" ", F.lit("team shares do not add up to the invoice:"), *INVOICE)
    return (
        split.withColumn("adds_up", gap <= 1e-6 + 1e-9 * size)
        .where(F.when(F.col("adds_up"), True).otherwise(F.raise_error(message).cast("boolean")))
        .drop("adds_up")
    )


def spend_change_drivers(export: DataFrame) -> DataFrame:
    """Change in monthly spend per (currency, SKU, usage unit), split by cause.

    For regular rows with usage in both months, ``quantity_effect`` is what the
    change in quantity costs at the old unit price and ``price_effect`` what the
    change in unit price costs at the new quantity.  ``other_effect`` is the
    rest of the change: new and dropped SKUs, adjustments, taxes.  Months
    without a preceding month in the export give no rows.
    """
    group = ["currency", "sku_id", "usage_unit"]
    regular = F.col("cost_type") == "regular"
    monthly = export.groupBy(
        month_start("usage_start_time").alias("month"),
        "currency",
        F.col("sku.id").alias("sku_id"),
        F.col("usage.unit").alias("usage_unit"),
    ).agg(
        F.sum(money("cost")).cast("double").alias("cost"),
        F.sum(F.when(regular, money("cost"))).cast("double").alias("regular_cost"),
        F.sum(F.when(regular, F.col("usage.amount"))).alias("quantity"),
    )

    # Each month's figures count for that month and, as "before", for the next one.
    figures = F.struct("cost", "regular_cost", "quantity")
    both = (
        monthly.select(*group, F.explode(F.array(
            F.struct("month", figures.alias("now"), F.lit(None).cast(_FIGURES).alias("before")),
            F.struct(F.add_months("month", 1).alias("month"), F.lit(None).cast(_FIGURES).alias("now"),
                     figures.alias("before")),
        )).alias("m"))
        .groupBy("m.month", *group)
        .agg(F.max("m.now").alias("now"), F.max("m.before").alias("before"))
    )
    months = export.select(month_start("usage_start_time").alias("month")).distinct()
    both = both.join(months, "month", "left_semi").join(
        months.select(F.add_months("month", 1).alias("month")), "month", "left_semi"
    )

    cost, prev_cost = F.coalesce("now.cost", F.lit(0.0)), F.coalesce("before.cost", F.lit(0.0))
    q, q0 = F.col("now.quantity"), F.col("before.quantity")
    p, p0 = F.try_divide("now.regular_cost", q), F.try_divide("before.regular_cost", q0)
    comparable = (q > 0) & (q0 > 0)
    effects = both.select(
        "month",
        *group,
        prev_cost.alias("prev_cost"),
        cost.alias("cost"),
        F.when(comparable, (q - q0) * p0).otherwise(0.0).alias("quantity_effect"),
        F.when(comparable, (p - p0) * q).otherwise(0.0).alias("price_effect"),
    ).withColumn(
        "other_effect",
        F.col("cost") - F.col("prev_cost") - F.col("quantity_effect") - F.col("price_effect"),
    )
    amounts = ["prev_cost", "cost", "quantity_effect", "price_effect", "other_effect"]
    return effects.select("month", *group, *[(F.round(c, 6) + F.lit(0.0)).alias(c) for c in amounts])
