"""Readers with declared schemas and the flattening of nested inputs."""

from costscope.sources.billing import billing_lookback, billing_scan, lookback, read_billing_export
from costscope.sources.inventory import (
    address_inventory,
    disk_inventory,
    instance_entries,
    instance_inventory,
    instance_match_keys,
)
from costscope.sources.metrics import CPU_METRIC, cpu_metric_points, cpu_points
from costscope.sources.tables import read_table, table_path

__all__ = [
    "CPU_METRIC",
    "address_inventory",
    "billing_lookback",
    "billing_scan",
    "cpu_metric_points",
    "cpu_points",
    "disk_inventory",
    "instance_entries",
    "instance_inventory",
    "instance_match_keys",
    "lookback",
    "read_billing_export",
    "read_table",
    "table_path",
]
