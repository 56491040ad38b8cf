"""Session settings for running the jobs on a cluster.

The jobs rely on adaptive execution: shuffles are planned with a generous
partition count, and Spark coalesces them after the map-side partial
aggregates have shrunk the data, splits skewed join partitions, and turns a
join into a broadcast at run time when one side proves small.  Scan splits
and shuffle partitions are sized so that one task's input fits comfortably
in executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def cluster_settings(total_cores: int, advisory_partition_mb: int = 256,
                     max_partition_mb: int = 512) -> dict[str, str]:
    """Spark settings for a cluster with ``total_cores`` executor cores in all.

    ``spark.sql.shuffle.partitions`` is three times the core count: the
    upper bound that adaptive execution coalesces down from, so every core
    has work in the largest shuffle.
    """
    if total_cores < 1:
        raise ValueError("total_cores must be at least 1")
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.files.maxPartitionBytes": f"{max_partition_mb}m",
        "spark.sql.shuffle.partitions": str(max(3 * total_cores, 8)),
    }


def configure(builder: SparkSession.Builder, total_cores: int, **kwargs) -> SparkSession.Builder:
    """Apply ``cluster_settings`` to a session builder and return it."""
    for key, value in cluster_settings(total_cores, **kwargs).items():
        builder = builder.config(key, value)
    return builder
