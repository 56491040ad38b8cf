"""How many billing rows arrive in each hour, and how late, so that a stalled export is noticed.

Rows are counted per billing account and hour of export.  A watermark on the
export time closes an hour as soon as a later row has been seen: the hour is then
written once and leaves the state, which so holds open hours only.

A stored export has to be replayed in the order of its export times.  It is
delivered in slices, one after the other, and the stream takes up each slice
before the next one comes.  A last record without an account marks the end of the
input, which closes the hours that are still open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costscope.schemas import BILLING_EXPORT
from costscope.streaming.common import read_batches, run_to_completion, stream_files, write_batch

ARRIVAL = StructType([BILLING_EXPORT[x] for x in ("billing_account_id", "export_time", "usage_end_time")])
HOURS = "billing_account_id string, hour timestamp, rows bigint, avg_delay_hours double, max_delay_hours double, silent_hours bigint"

#: A micro-batch takes up all files there are: within a slice, files are in no order.
ALL_FILES = 2**31 - 1


def arrivals_by_hour(arrivals: DataFrame) -> DataFrame:
    """Streaming count and delays of the rows of each account and hour, in rows that are final.

    A delay runs from the end of usage to the export, in hours; it is negative for
    usage stamped in the future.
    """
    delay = (F.unix_micros("export_time") - F.unix_micros("usage_end_time")) / F.lit(3.6e9)
    return (
        arrivals.withWatermark("export_time", "0 seconds")
        .groupBy("billing_account_id", F.window("export_time", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(delay).alias("avg_delay_hours"), F.max(delay).alias("max_delay_hours"))
        .withColumn("hour", F.col("hour.start"))
    )


def _write_hours(spark: SparkSession, hours: DataFrame, batch_id: int, target: str) -> None:
    """Add the closed hours, each with the number of silent hours since the account's hour before it."""
    written = read_batches(spark, f"{target}/hours", HOURS)
    written = spark.createDataFrame([], HOURS + ", batch_id bigint") if written is None else written
    last = written.where(F.col("batch_id") < batch_id).groupBy("billing_account_id").agg(F.max("hour").alias("last"))
    before = F.lag("hour").over(Window.partitionBy("billing_account_id").orderBy("hour"))
    gap = F.unix_seconds("hour") - F.unix_seconds(F.coalesce(before, "last"))
    closed = hours.where("billing_account_id is not null").join(last, "billing_account_id", "left")
    closed = closed.withColumn("silent_hours", (gap / 3600).cast("bigint") - 1).drop("last")
    write_batch(closed, batch_id, f"{target}/hours")


def start(spark: SparkSession, source: str, target: str, checkpoint: str, available_now: bool = True):
    """Follow the folder ``source``, to which rows come in the order of their export times."""
    hours = arrivals_by_hour(stream_files(spark, source, ARRIVAL, ALL_FILES))
    writer = (
        hours.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_hours(spark, df, batch_id, target))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def read_hours(spark: SparkSession, target: str) -> DataFrame:
    """Every closed hour so far."""
    hours = read_batches(spark, f"{target}/hours", HOURS)
    return spark.createDataFrame([], HOURS) if hours is None else hours.drop("batch_id")


def _delivered(spark: SparkSession, folder: str) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Latest export time among the delivered rows, and the latest end of input."""
    try:
        rows = spark.read.schema(ARRIVAL).parquet(folder)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None, None
        raise
    account = F.col("billing_account_id")
    return tuple(rows.agg(F.max(F.when(account.isNotNull(), F.col("export_time"))), F.max(F.when(account.isNull(), F.col("export_time")))).first())


def replay(spark: SparkSession, export: DataFrame, target: str, slices: int = 4) -> DataFrame:
    """Run the stream over a stored export in the order of its export times; returns all closed hours.

    A later call delivers only rows exported after those of earlier calls.
    """
    arrivals, checkpoint = f"{target}/arrivals", f"{target}/_checkpoint"
    seen, ended = _delivered(spark, arrivals)
    rows = export.select(ARRIVAL.names).where("billing_account_id is not null and export_time is not null")
    if seen is not None:
        run_to_completion(start(spark, arrivals, target, checkpoint))
        rows = rows.where(F.col("export_time") > F.lit(seen))
    shares = [i / slices for i in range(1, slices)] + [1.0]
    found = rows.agg(F.percentile_approx("export_time", shares, 1000).alias("edges"), F.max("export_time").alias("last")).first()
    edges = sorted({*(found["edges"] or [])[:-1], found["last"]} - {None})
    for low, high in zip([None, *edges], edges):
        part = rows.where(F.col("export_time") <= F.lit(high))
        part = part if low is None else part.where(F.col("export_time") > F.lit(low))
        part.write.mode("append").parquet(arrivals)
        run_to_completion(start(spark, arrivals, target, checkpoint))
    last = found["last"] or seen
    if last is not None and (ended is None or ended <= last):
        next_hour = F.timestamp_seconds((F.floor(F.unix_seconds(F.lit(last)) / 3600) + 1) * 3600)
        end = {"billing_account_id": F.lit(None), "export_time": next_hour, "usage_end_time": F.lit(None)}
        spark.range(1).select([end[x.name].cast(x.dataType).alias(x.name) for x in ARRIVAL]).write.mode("append").parquet(arrivals)
        run_to_completion(start(spark, arrivals, target, checkpoint))
    return read_hours(spark, target)
