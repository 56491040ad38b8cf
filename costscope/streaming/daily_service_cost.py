"""Daily cost per service maintained from the billing export read as a stream.

The stream aggregates exact decimal sums per (UTC date, service) in its
state store and emits, each micro-batch, the new totals of the keys that
changed (update mode).  No watermark is set, so no row is dropped for
lateness; the state holds one row per date and service, which grows with
the calendar and the service list, not with billing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.functions import cents, money, utc_date
from costscope.schemas import BILLING_EXPORT
from costscope.streaming.common import (
    FILES_PER_BATCH,
    batches_since_base,
    compact,
    read_latest,
    run_to_completion,
    stream_files,
    write_batch,
)

TOTALS = "date date, service string, total decimal(30,6)"


def daily_totals(billing: DataFrame) -> DataFrame:
    """Streaming aggregate of exact spend per UTC date and service."""
    return (
        billing.where(F.col("usage_start_time").isNotNull())
        .groupBy(utc_date("usage_start_time").alias("date"), F.col("service.description").alias("service"))
        .agg(F.sum(money("cost")).alias("total"))
    )


def start(spark: SparkSession, source: str, target: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int = FILES_PER_BATCH):
    """Start the stream; totals go to the upsert log ``target/updates``."""
    totals = daily_totals(stream_files(spark, source, BILLING_EXPORT, max_files_per_trigger))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: write_batch(df, bid, f"{target}/updates"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


KEY = ["date", "service"]


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """The current daily cost table: latest total per (date, service), rounded to cents."""
    latest = read_latest(spark, f"{target}/updates", TOTALS, KEY)
    if latest is None:
        return spark.createDataFrame([], "date date, service string, daily_cost double")
    return latest.select("date", "service", cents("total").alias("daily_cost"))


def compact_table(spark: SparkSession, target: str) -> int | None:
    """Fold the upsert log into a new base so readers skip the batches before it."""
    return compact(spark, f"{target}/updates", TOTALS, KEY)


def run_available(spark: SparkSession, source: str, target: str, checkpoint: str | None = None,
                  compact_every: int = 100) -> DataFrame:
    """Process every file available now, compact when ``compact_every`` batches piled up, return the table."""
    # The checkpoint lives beside the table it feeds, so state and output always travel together.
    checkpoint = checkpoint or f"{target}/_checkpoint"
    run_to_completion(start(spark, source, target, checkpoint))
    if batches_since_base(spark, f"{target}/updates", TOTALS) >= compact_every:
        compact_table(spark, target)
    return read_table(spark, target)
