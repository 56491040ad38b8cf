"""The billing export: reading, flattening and the lookback window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.functions import utc_instant
from costscope.schemas import BILLING_EXPORT


def read_billing_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a billing export with its declared schema."""
    return spark.read.schema(BILLING_EXPORT).format(fmt).load(path)


def billing_scan(export: DataFrame) -> DataFrame:
    """Lift the nested service, SKU and project fields into flat columns.

    One row per export row: repeated lines are kept, since identical lines
    can be genuine charges.  Text is copied unchanged.
    """
    return export.select(
        "usage_start_time",
        F.col("service.description").alias("service"),
        F.col("sku.description").alias("sku"),
        F.col("project.id").alias("project_id"),
        F.col("project.number").alias("project_number"),
        "cost",
    )


def lookback_start(as_of: dt.datetime | str, days: int = 30) -> dt.datetime:
    """UTC midnight of as_of's UTC date minus ``days``.

    "30 days" therefore spans 31 calendar dates counting as_of's own date.
    """
    a = utc_instant(as_of)
    d = a.date() - dt.timedelta(days=days)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def in_lookback(ts: Column | str, as_of: dt.datetime | str, days: int = 30) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return col >= F.lit(lookback_start(as_of, days))


def lookback(export: DataFrame, as_of: dt.datetime | str, days: int = 30) -> DataFrame:
    """Billing rows whose UTC usage date is on or after as_of's date minus ``days``.

    The window is open towards the future: rows dated after as_of stay.  The
    bound is a literal instant on ``usage_start_time``, so it reaches the
    Parquet scan as a pushed filter and prunes row groups.  When the input
    carries a ``usage_date`` column (the UTC date of usage_start_time, as in
    the table written by ``costscope.plans.ingest``, partitioned by it), the
    same bound is also put on that column, so whole date partitions are
    skipped without being listed or opened.
    """
    out = export.where(in_lookback("usage_start_time", as_of, days))
    if "usage_date" in export.columns:
        out = out.where(F.col("usage_date") >= F.lit(lookback_start(as_of, days).date()))
    return out


def billing_lookback(export: DataFrame, as_of: dt.datetime | str, days: int = 30) -> DataFrame:
    """The flat rows of ``billing_scan`` inside the lookback window."""
    return billing_scan(lookback(export, as_of, days))
