"""Budget threshold alerts raised continuously as billing rows arrive.

The stream keeps no state between micro-batches, so it can run for years: what a
batch adds to the spend of a (billing account, project, UTC day) goes to a log of
increments, which compaction folds together.  Usage times may lie in the future, so
they don't bound lateness; instead, a row exported more than ``lateness`` after
its usage began is kept out of the totals and written to ``late`` for review.  Each
micro-batch:

1. writes what it adds to each day to the log ``days`` under its batch id;
2. sums the days of the (account, month) pairs it touched over the log;
3. recomputes month-to-date spend per budget and the first crossing day of
   each actual-spend threshold, as the batch job does;
4. keeps the crossings not raised by an earlier batch and writes them to
   ``alerts`` under its batch id.

Alerts are append-only: a late row may raise a new alert but never revises
one already raised.  A batch replayed after a failure overwrites its own
partitions and compares against earlier batches only, so it raises the same
alerts again and nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.operators.budgets import (
    _with_month_to_date,
    broadcast_if_small,
    daily_account_spend,
    spend_in_scope,
    threshold_crossings,
)
from costscope.schemas import BILLING_EXPORT
from costscope.streaming.common import (
    FILES_PER_BATCH,
    batches_since_base,
    compact,
    read_batches,
    read_latest,
    run_to_completion,
    stream_files,
    sum_per_key,
    write_batch,
)

LATENESS = "90 days"

DAYS = "billing_account_id string, project_entry string, date date, spend decimal(30,6), month date"
ALERTS = ("budget string, month date, threshold decimal(5,4), crossed_on date, spend_usd double, "
          "amount_usd double")
DAY_KEY = ["billing_account_id", "project_entry", "date"]


def is_late(lateness: str = LATENESS) -> Column:
    """Whether a billing row was exported more than ``lateness`` after its usage began."""
    return F.coalesce(F.col("export_time") > F.col("usage_start_time") + F.expr(f"interval {lateness}"), F.lit(False))


def _process_batch(spark: SparkSession, billing: DataFrame, batch_id: int, budgets: DataFrame, target: str) -> None:
    batch = daily_account_spend(billing).persist()
    try:
        _alerts_for_batch(spark, batch, batch_id, budgets, target)
    finally:
        batch.unpersist()


def _alerts_for_batch(spark: SparkSession, batch: DataFrame, batch_id: int, budgets: DataFrame,
                      target: str) -> None:
    batch = batch.withColumn("month", F.trunc("date", "month"))
    write_batch(batch, batch_id, f"{target}/days", partition_by=("month",))
    # The (account, month) pairs this batch touched stay on the cluster; only
    # their months reach the driver.
    pairs = batch.select("billing_account_id", "month").distinct()
    months = sorted(r[0] for r in pairs.select("month").distinct().collect())
    if not months:
        write_batch(spark.createDataFrame([], ALERTS), batch_id, f"{target}/alerts")
        return
    # The day log and its compacted base are partitioned by month, so only
    # the touched months are read.
    days = read_latest(
        spark, f"{target}/days", DAYS, DAY_KEY, where=F.col("month").isin(months), upto_batch=batch_id, merge=sum_per_key
    ).drop("month")
    pairs = broadcast_if_small(pairs)
    days = days.join(pairs, (days.billing_account_id == pairs.billing_account_id)
                     & (F.trunc(days.date, "month") == pairs.month), "left_semi")
    crossings = threshold_crossings(_with_month_to_date(spend_in_scope(days, budgets)), budgets)
    earlier = read_batches(spark, f"{target}/alerts", ALERTS)
    if earlier is not None:
        earlier = earlier.where((F.col("batch_id") < batch_id) & F.col("month").isin(months)).select(
            "budget", "month", "threshold"
        )
        crossings = crossings.join(earlier, ["budget", "month", "threshold"], "left_anti")
    write_batch(crossings, batch_id, f"{target}/alerts")


def start(spark: SparkSession, source: str, budgets: DataFrame, target: str, checkpoint: str,
          lateness: str = LATENESS, available_now: bool = True, max_files_per_trigger: int = FILES_PER_BATCH):
    billing = stream_files(spark, source, BILLING_EXPORT, max_files_per_trigger)
    writer = (
        billing.where(~is_late(lateness)).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: _process_batch(spark, df, bid, budgets, target))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def start_late_rows(spark: SparkSession, source: str, target: str, checkpoint: str,
                    lateness: str = LATENESS, available_now: bool = True):
    """Append the rows that are too late for the totals to ``late``."""
    late = stream_files(spark, source, BILLING_EXPORT).where(is_late(lateness))
    writer = late.writeStream.format("parquet").option("path", f"{target}/late").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Every alert raised so far, with the batch that raised it."""
    log = read_batches(spark, f"{target}/alerts", ALERTS)
    if log is None:
        return spark.createDataFrame([], ALERTS + ", batch_id bigint")
    return log


def compact_days(spark: SparkSession, target: str) -> int | None:
    """Fold the day log's batches so far into a month-partitioned base of totals."""
    return compact(spark, f"{target}/days", DAYS, DAY_KEY, partition_by=("month",), merge=sum_per_key)


def run_available(spark: SparkSession, source: str, budgets: DataFrame, target: str,
                  checkpoint: str | None = None, lateness: str = LATENESS, compact_every: int = 100) -> DataFrame:
    """Process every file available now, compact the day log when ``compact_every`` batches piled up."""
    # The checkpoint lives beside the table it feeds, so state and output always travel together.
    checkpoint = checkpoint or f"{target}/_checkpoint"
    run_to_completion(start(spark, source, budgets, target, checkpoint, lateness))
    run_to_completion(start_late_rows(spark, source, target, f"{checkpoint}_late", lateness))
    if batches_since_base(spark, f"{target}/days", DAYS) >= compact_every:
        compact_days(spark, target)
    return read_alerts(spark, target)
