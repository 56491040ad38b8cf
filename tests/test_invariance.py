"""Results do not depend on row order, file layout or shuffle settings.

The input tables are rewritten with their rows shuffled into several files,
and the queries are run again with a different number of shuffle
partitions, adaptive execution off and small scan splits.  Every query must
return the same rows as on the original tables.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from costscope import jobs
from costscope.schemas import TABLES
from costscope.sources.tables import read_table, table_path
from tests.compare import diff_rows

QUERIES = [
    "cost_by_service", "cost_by_sku", "daily_spend_trend", "daily_service_cost", "service_cost_stats",
    "cost_zscores", "cost_anomalies", "recent_daily_spend", "rolling_cost_anomalies",
    "project_service_anomalies", "budget_spend", "budget_threshold_alerts", "budget_daily_burn",
    "idle_vms", "idle_vms_by_instance_id", "avg_cpu_utilization", "rightsizing_candidates", "cpu_daily_avg",
    "unattached_disks", "unused_static_ips", "schedule_actions", "billing_quality_checks",
    "billing_repeated_rows", "invoice_month_totals", "vm_cost_attribution", "cost_by_label",
    "label_coverage", "credits_by_type", "team_chargeback", "spend_change_drivers", "committed_use_savings",
    "waste_history", "schedule_compliance",
]

OTHER_LAYOUT = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024),
}


@pytest.fixture(scope="module")
def shuffled_dir(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp(prefix="costscope-shuffled-")
    for name in TABLES:
        df = read_table(spark, sf001, name)
        df.withColumn("_r", F.rand(17)).repartitionByRange(5, "_r").drop("_r").write.parquet(table_path(out, name))
    return out


@pytest.fixture(scope="module")
def baseline(spark, sf001):
    return {name: [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()] for name in QUERIES}


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_on_shuffled_input_and_other_partitioning(spark, shuffled_dir, baseline, name):
    saved = {k: spark.conf.get(k) for k in OTHER_LAYOUT}
    try:
        for k, v in OTHER_LAYOUT.items():
            spark.conf.set(k, v)
        got = [tuple(r) for r in getattr(jobs, name)(spark, shuffled_dir).collect()]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(os.listdir(table_path(shuffled_dir, "billing_export"))) > 2
    assert not diff_rows(got, baseline[name]), diff_rows(got, baseline[name])
