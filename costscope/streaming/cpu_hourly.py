"""Hourly CPU means per instance maintained from metric pages read as a stream.

Pages overlap and repeat, and a point's copies may arrive in different
micro-batches, so an hour's mean must be computed over *distinct* points
with the largest value winning.  The stream itself keeps no state: each
micro-batch

1. reduces its points to one row per distinct point (largest copy) and
   appends them to a point log partitioned by UTC day and batch id;
2. reads, for the days it touched only, the point log up to its own batch,
   takes the largest copy of each point across all batches, and recomputes
   the mean and count of every (instance, hour) it touched;
3. writes those hourly rows to the hourly upsert log under its batch id.

Everything runs as DataFrame operations in the JVM.  A micro-batch that is
replayed after a failure overwrites its own partitions and reads only
batches up to itself, so it produces the same rows again; no point is ever
counted twice, however late or often its copies arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.schemas import METRIC_SERIES
from costscope.sources.metrics import CPU_METRIC
from costscope.streaming.common import (
    FILES_PER_BATCH,
    batches_since_base,
    compact,
    read_batches,
    read_latest,
    run_to_completion,
    stream_files,
    write_batch,
)

SERIES = ["project_id", "instance_id", "zone"]
KEY = SERIES + ["hour"]
HOURLY = "project_id string, instance_id string, zone string, hour timestamp, avg_cpu_percent double, points bigint"
POINTS = "project_id string, instance_id string, zone string, ts timestamp, cpu_percent double, day_key string"


def stream_points(series: DataFrame, metric_type: str = CPU_METRIC) -> DataFrame:
    """Flatten streamed metric pages to CPU points in percent."""
    return (
        series.where(F.col("metric.type") == metric_type)
        .select(
            "project_id",
            F.try_element_at("resource.labels", F.lit("instance_id")).alias("instance_id"),
            F.try_element_at("resource.labels", F.lit("zone")).alias("zone"),
            F.explode("points").alias("p"),
        )
        .select(
            *SERIES,
            F.col("p.interval.end_time").alias("ts"),
            (F.col("p.value.double_value") * F.lit(100.0)).alias("cpu_percent"),
        )
        .where(F.col("cpu_percent").isNotNull() & F.col("ts").isNotNull())
    )


def _utc_hour(ts: str = "ts"):
    # Computed on epoch microseconds so the session time zone plays no part.
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3_600_000_000)


def _day_key(ts: str = "ts"):
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col(ts)), "yyyyMMdd")


def _process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> None:
    # Left hash-partitioned on (series, ts) by the aggregate, not on day_key:
    # most of a micro-batch falls on the current day, and each task writes its
    # own share of every day it holds.
    points = (
        batch.groupBy(*SERIES, "ts")
        .agg(F.max("cpu_percent").alias("cpu_percent"))
        .withColumn("day_key", _day_key())
    ).persist()
    try:
        write_batch(points, batch_id, f"{target}/points", partition_by=("day_key",))
        # The days this batch touched: bounded by the span of one batch's data.
        days = sorted(r[0] for r in points.select("day_key").distinct().collect())
        if not days:
            write_batch(spark.createDataFrame([], HOURLY), batch_id, f"{target}/updates")
            return
        touched = points.select(*SERIES, _utc_hour().alias("hour")).distinct()
        # The hours this batch touched lie within [first hour, last hour + 1h);
        # bounding ts by them lets Parquet statistics skip earlier batches'
        # files of the same day.  Only two numbers reach the driver.
        lo, hi = points.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
        if lo is None:
            write_batch(spark.createDataFrame([], HOURLY), batch_id, f"{target}/updates")
            return
        hour = 3_600_000_000
        lo, hi = lo // hour * hour, (hi // hour + 1) * hour
        log = read_batches(spark, f"{target}/points", POINTS).where(
            F.col("day_key").isin(days)
            & (F.col("batch_id") <= batch_id)
            & (F.col("ts") >= F.timestamp_micros(F.lit(lo)))
            & (F.col("ts") < F.timestamp_micros(F.lit(hi)))
        )
        distinct_points = log.groupBy(*SERIES, "ts").agg(F.max("cpu_percent").alias("cpu_percent"))
        hourly = (
            distinct_points.withColumn("hour", _utc_hour())
            .join(touched, KEY, "left_semi")
            .groupBy(*KEY)
            .agg(F.avg("cpu_percent").alias("avg_cpu_percent"), F.count(F.lit(1)).alias("points"))
        )
        write_batch(hourly, batch_id, f"{target}/updates")
    finally:
        points.unpersist()


def start(spark: SparkSession, source: str, target: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int = FILES_PER_BATCH):
    points = stream_points(stream_files(spark, source, METRIC_SERIES, max_files_per_trigger))
    writer = (
        points.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: _process_batch(spark, df, bid, target))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """The current hourly table: the latest row per (project, instance, zone, hour)."""
    latest = read_latest(spark, f"{target}/updates", HOURLY, KEY)
    return spark.createDataFrame([], HOURLY) if latest is None else latest


def compact_table(spark: SparkSession, target: str) -> int | None:
    """Fold the hourly upsert log into a new base so readers skip the batches before it."""
    return compact(spark, f"{target}/updates", HOURLY, KEY)


def run_available(spark: SparkSession, source: str, target: str, checkpoint: str | None = None,
                  compact_every: int = 100) -> DataFrame:
    """Process every file available now, compact when ``compact_every`` batches piled up, return the table."""
    # The checkpoint lives beside the table it feeds, so state and output always travel together.
    checkpoint = checkpoint or f"{target}/_checkpoint"
    run_to_completion(start(spark, source, target, checkpoint))
    if batches_since_base(spark, f"{target}/updates", HOURLY) >= compact_every:
        compact_table(spark, target)
    return read_table(spark, target)
