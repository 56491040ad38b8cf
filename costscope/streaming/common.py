"""Shared pieces of the streaming jobs: sources, the upsert log and its reader."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Makes one row per key from the rows of a log.
Merge = Callable[[DataFrame, list[str]], DataFrame]

#: Files that one micro-batch reads at most, so that a first catch-up is cut into batches.
FILES_PER_BATCH = 1000


def stream_files(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = FILES_PER_BATCH,
                 fmt: str = "parquet") -> DataFrame:
    """Read a dataset, a directory of files or a single file, as a stream of files.

    Spark streams a single file only through a pattern; this one matches the
    dataset's own name and no other.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.load(f"{folder}/{{{name}}}" if folder else f"{{{name}}}")


def write_batch(df: DataFrame, batch_id: int, target: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing a previous attempt.

    ``partition_by`` names columns to partition by ahead of the batch id, so
    readers can prune by them.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(target)
    )


def read_batches(spark: SparkSession, target: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema + ", batch_id bigint").parquet(target)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch_id for each key of an upsert log.

    ``max_by`` is an ordinary aggregate with a map-side partial step, so a
    key updated by every micro-batch is reduced within each task before the
    shuffle instead of gathering its whole history in one window partition.
    """
    rest = [c for c in log.columns if c not in keys and c != "batch_id"]
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), "batch_id").alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in rest])
    )


def sum_per_key(log: DataFrame, keys: list[str], amount: str = "spend") -> DataFrame:
    """The total of ``amount`` for each key of a log of increments."""
    rest = [c for c in log.columns if c not in (*keys, amount, "batch_id")]
    total = F.sum(amount).cast(log.schema[amount].dataType).alias(amount)
    return log.groupBy(*keys, *rest).agg(total).select(*[c for c in log.columns if c != "batch_id"])


def _base_root(log_path: str) -> str:
    return log_path.rstrip("/") + "_base"


def read_latest(spark: SparkSession, log_path: str, schema: str, keys: list[str], where: Column | None = None,
                upto_batch: int | None = None, merge: Merge = latest_per_key) -> DataFrame | None:
    """The current value of every key: the newest compacted base plus the batches after it.

    ``merge`` makes that value from a key's rows: the latest one, or ``sum_per_key``
    for logs of increments.

    ``where`` filters base and batches before the latest row per key is
    taken, so a filter on a partition column prunes files; it must test only
    values that are the same in every version of a key (such as a month
    derived from a date in the key).  With
    ``upto_batch`` the value is the one after that batch: later batches and
    bases are ignored, which keeps a replayed batch from seeing its future.
    """
    log = read_batches(spark, log_path, schema)
    upto, bases = None, None
    try:
        bases = spark.read.schema(schema + ", upto bigint").parquet(_base_root(log_path))
        if upto_batch is not None:
            bases = bases.where(F.col("upto") <= upto_batch)
        upto = bases.agg(F.max("upto")).first()[0]
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
    if log is not None and upto_batch is not None:
        log = log.where(F.col("batch_id") <= upto_batch)
    if upto is None:
        if log is None:
            return None
        return merge(log if where is None else log.where(where), keys)
    base = bases.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
    newer = log.where(F.col("batch_id") > upto) if log is not None else None
    rows = base if newer is None else base.unionByName(newer)
    return merge(rows if where is None else rows.where(where), keys)


def compact(spark: SparkSession, log_path: str, schema: str, keys: list[str],
            partition_by: tuple[str, ...] = (), merge: Merge = latest_per_key) -> int | None:
    """Write the current value of every key as a new base covering all batches so far.

    Readers then read that base and only the batches after it.  The base of
    batches up to B is written under ``upto=B`` (then ``partition_by``, so
    readers filtering those columns prune the base too) with dynamic
    partition overwrite, so a repeated or interrupted compaction writes the
    same partition again.  Old batch partitions are left in place (their
    removal is a retention decision for the storage), but readers no longer
    scan them.  Returns B, or None when there is nothing to compact.
    """
    log = read_batches(spark, log_path, schema)
    if log is None:
        return None
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    current = read_latest(spark, log_path, schema, keys, upto_batch=upto, merge=merge)
    (
        current.withColumn("upto", F.lit(upto).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upto", *partition_by)
        .parquet(_base_root(log_path))
    )
    return upto


def batches_since_base(spark: SparkSession, log_path: str, schema: str) -> int:
    """How many micro-batches were written after the newest compacted base."""
    log = read_batches(spark, log_path, schema)
    if log is None:
        return 0
    try:
        upto = spark.read.parquet(_base_root(log_path)).agg(F.max("upto")).first()[0]
    except AnalysisException:
        upto = None
    newer = log if upto is None else log.where(F.col("batch_id") > upto)
    return newer.select("batch_id").distinct().count()


def run_to_completion(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
