"""Cluster session settings."""

from __future__ import annotations

import pytest

from costscope.session import cluster_settings


def test_settings_scale_with_the_cluster():
    small, large = cluster_settings(8), cluster_settings(4000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert large["spark.sql.shuffle.partitions"] == "12000"
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_settings_apply_to_a_running_session(spark):
    saved = {k: spark.conf.get(k) for k in cluster_settings(8)}
    try:
        for key, value in cluster_settings(8, advisory_partition_mb=64).items():
            spark.conf.set(key, value)
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "64m"
        df = spark.range(100)
        assert df.groupBy((df.id % 3).alias("k")).count().count() == 3
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)


def test_rejects_an_empty_cluster():
    with pytest.raises(ValueError):
        cluster_settings(0)
