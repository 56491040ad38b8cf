"""Runnable jobs: one function per question, over a data directory.

Each job takes a SparkSession and a data directory holding the input
datasets (``billing_export``, ``scoped_instances``, ``scoped_disks``,
``scoped_addresses``, ``metric_series``, ``budgets``, and the earlier listings
``instance_listings``, ``disk_listings``, ``address_listings``), reads what it needs
with the declared schemas, and returns a DataFrame.  Jobs that keep or
write tables (ingestion, merges, reports, streams) put them under the
session's output root (see ``costscope.plans.locations``), in a folder named
after the job and its input.

Evaluation instants are explicit: ``Clock`` holds the as-of times of a run.
The defaults describe the data a run is evaluated against: billing read
through the end of December 2026 (lookback ending 2027-01-01), listings and
CPU series taken on 2026-12-15 at 14:00 UTC, the start/stop run of
2026-12-19 15:00 UTC and the budget forecast of 2026-12-20.  Pass another
``Clock`` to evaluate at other times, for example ``Clock.now()``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from costscope.operators import (
    allocation,
    anomalies,
    budgets,
    causes,
    commitments,
    cpu,
    forecast,
    history,
    invoices,
    levels,
    prices,
    schedule,
    spend,
    waste,
)
from costscope.plans import cpu_history, focus, ingest, reports, state
from costscope.plans.locations import job_dir
from costscope.sources import billing, inventory, metrics
from costscope.sources.tables import read_table, table_path
from costscope.streaming import budget_alerts as budget_alert_stream
from costscope.streaming import cpu_hourly as cpu_hourly_job
from costscope.streaming import daily_service_cost as daily_cost_stream
from costscope.streaming import export_freshness

UTC = dt.timezone.utc


@dataclass(frozen=True)
class Clock:
    """The instants a run is evaluated at."""

    cost_as_of: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=UTC)
    fleet_as_of: dt.datetime = dt.datetime(2026, 12, 15, 14, 0, tzinfo=UTC)
    scheduler_run_at: dt.datetime = dt.datetime(2026, 12, 19, 15, 0, tzinfo=UTC)
    budget_forecast_as_of: dt.datetime = dt.datetime(2026, 12, 20, tzinfo=UTC)
    lookback_days: int = 30
    cpu_days: int = 7

    @classmethod
    def now(cls) -> "Clock":
        t = dt.datetime.now(UTC).replace(microsecond=0)
        return cls(t, t, t, t)


DEFAULT_CLOCK = Clock()


# ---------------------------------------------------------------- inputs


def _export(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "billing_export")


def _recent(spark: SparkSession, d: str, clock: Clock) -> DataFrame:
    return billing.lookback(_export(spark, d), clock.cost_as_of, clock.lookback_days)


def _instances(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "scoped_instances")


def _inventory(spark: SparkSession, d: str) -> DataFrame:
    return inventory.instance_inventory(_instances(spark, d))


def _disks(spark: SparkSession, d: str) -> DataFrame:
    return inventory.disk_inventory(read_table(spark, d, "scoped_disks"))


def _addresses(spark: SparkSession, d: str) -> DataFrame:
    return inventory.address_inventory(read_table(spark, d, "scoped_addresses"))


def _series(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "metric_series")


def _cpu_points(spark: SparkSession, d: str, clock: Clock) -> DataFrame:
    return metrics.cpu_points(_series(spark, d), clock.fleet_as_of, clock.cpu_days)


def _budgets(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "budgets")


def _projects(spark: SparkSession, d: str) -> DataFrame:
    return inventory.listed_projects(
        _instances(spark, d), read_table(spark, d, "scoped_disks"), read_table(spark, d, "scoped_addresses")
    )


# ------------------------------------------------------------ billing reads


def billing_scan(spark, d, clock=DEFAULT_CLOCK):
    """The export with service, SKU and project lifted to flat columns."""
    return billing.billing_scan(_export(spark, d))


def billing_lookback(spark, d, clock=DEFAULT_CLOCK):
    """Flat billing rows inside the lookback window."""
    return billing.billing_lookback(_export(spark, d), clock.cost_as_of, clock.lookback_days)


# ------------------------------------------------------------ cost questions


def cost_by_service(spark, d, clock=DEFAULT_CLOCK):
    """Top ten services over the lookback with their share of all spend."""
    return spend.cost_by_service(_recent(spark, d, clock))


def cost_by_sku(spark, d, clock=DEFAULT_CLOCK):
    """Top twenty (service, SKU) pairs over the lookback."""
    return spend.cost_by_sku(_recent(spark, d, clock))


def top_skus_per_service(spark, d, clock=DEFAULT_CLOCK):
    """The three most expensive SKUs of each service over the lookback."""
    return spend.top_skus_per_service(_recent(spark, d, clock))


def daily_spend_trend(spark, d, clock=DEFAULT_CLOCK):
    """Spend per UTC day over the lookback."""
    return spend.daily_spend_trend(_recent(spark, d, clock))


def recent_daily_spend(spark, d, clock=DEFAULT_CLOCK):
    """The last seven rows of the daily trend."""
    return spend.recent_daily_spend(spend.daily_spend_trend(_recent(spark, d, clock)))


def daily_service_cost(spark, d, clock=DEFAULT_CLOCK):
    """Spend per UTC day and service over the lookback."""
    return spend.daily_service_cost(_recent(spark, d, clock))


def service_cost_stats(spark, d, clock=DEFAULT_CLOCK):
    """Mean and deviation of each service's daily cost over the lookback."""
    return anomalies.service_cost_stats(_recent(spark, d, clock))


def cost_zscores(spark, d, clock=DEFAULT_CLOCK):
    """Each service-day scored against its service baseline."""
    return anomalies.cost_zscores(_recent(spark, d, clock))


def cost_anomalies(spark, d, clock=DEFAULT_CLOCK):
    """The ten most deviating service-days, spikes first."""
    return anomalies.cost_anomalies(_recent(spark, d, clock))


def project_service_anomalies(spark, d, clock=DEFAULT_CLOCK):
    """All project-service days deviating more than two deviations."""
    return anomalies.project_service_anomalies(_recent(spark, d, clock))


def rolling_cost_anomalies(spark, d, clock=DEFAULT_CLOCK):
    """Service-days over the whole export against a trailing 28-day baseline."""
    return anomalies.rolling_cost_anomalies(_export(spark, d))


def cost_anomaly_model(spark, d, clock=DEFAULT_CLOCK):
    """Days a learned per-(project, service) model of cost and volume finds unusual."""
    return anomalies.cost_anomaly_model(_export(spark, d))


def spend_jump_causes(spark, d, clock=DEFAULT_CLOCK):
    """The narrowest mix of project, SKU, location and label behind each jump in a service's daily cost."""
    return causes.spend_jump_causes(_export(spark, d))


def spend_change_points(spark, d, clock=DEFAULT_CLOCK):
    """Dates on which a service's daily spend moved to another level."""
    return levels.spend_change_points(_export(spark, d), clock.cost_as_of)


def spend_rollup(spark, d, clock=DEFAULT_CLOCK):
    """Lookback spend by account, project, service and SKU with all subtotals."""
    return spend.spend_rollup(_recent(spark, d, clock))


def price_variance_asof(spark, d, clock=DEFAULT_CLOCK):
    """Each usage line beside the price its account last paid for the same SKU."""
    return prices.price_variance_asof(_export(spark, d))


def weekly_spend_trend(spark, d, clock=DEFAULT_CLOCK):
    """Spend per UTC week over the whole export."""
    return spend.weekly_spend_trend(_export(spark, d))


def project_monthly_spend(spark, d, clock=DEFAULT_CLOCK):
    """Spend per project and month with the project's share of the month."""
    return spend.project_monthly_spend(_export(spark, d))


def monthly_service_spend(spark, d, clock=DEFAULT_CLOCK):
    """Spend per service and month with the change from the month before."""
    return spend.monthly_service_spend(_export(spark, d))


def label_coverage(spark, d, clock=DEFAULT_CLOCK):
    """Share of spend carrying a team label, per project and month."""
    return spend.label_coverage(_export(spark, d))


def cost_by_label(spark, d, clock=DEFAULT_CLOCK):
    """Lookback spend per label key and normalised value."""
    return spend.cost_by_label(_recent(spark, d, clock))


def cost_by_location(spark, d, clock=DEFAULT_CLOCK):
    """Lookback spend per location and country."""
    return spend.cost_by_location(_recent(spark, d, clock))


def net_cost_by_service_usd(spark, d, clock=DEFAULT_CLOCK):
    """Lookback spend per service net of credits, in US dollars."""
    return spend.net_cost_by_service_usd(_recent(spark, d, clock))


def business_hours_spend_share(spark, d, clock=DEFAULT_CLOCK):
    """Lookback spend per service inside and outside New York business hours."""
    return spend.business_hours_spend_share(_recent(spark, d, clock))


def sku_unit_cost_daily(spark, d, clock=DEFAULT_CLOCK):
    """Daily cost per usage unit for each SKU."""
    return spend.sku_unit_cost_daily(_export(spark, d))


def distinct_skus_approx(spark, d, clock=DEFAULT_CLOCK):
    """Approximate distinct SKUs per project and month."""
    return spend.distinct_skus_approx(_export(spark, d))


def credits_by_type(spark, d, clock=DEFAULT_CLOCK):
    """Credit amounts per month, type and name."""
    return spend.credits_by_type(_export(spark, d))


def daily_spend_forecast(spark, d, clock=DEFAULT_CLOCK):
    """Seven-day straight-line forecast of total spend."""
    return forecast.daily_spend_forecast(_export(spark, d), clock.cost_as_of, clock.lookback_days)


def service_spend_forecast(spark, d, clock=DEFAULT_CLOCK):
    """Seven-day straight-line spend forecast per service."""
    return forecast.service_spend_forecast(_export(spark, d), clock.cost_as_of, clock.lookback_days)


def invoice_month_totals(spark, d, clock=DEFAULT_CLOCK):
    """Gross, credits and net per account, invoice month, currency and cost type."""
    return invoices.invoice_month_totals(_export(spark, d))


def invoice_restatements(spark, d, clock=DEFAULT_CLOCK):
    """Cost that reached an invoice month from usage of another month."""
    return invoices.invoice_restatements(_export(spark, d))


def billing_late_rows(spark, d, clock=DEFAULT_CLOCK):
    """Rows and cost exported more than a day after usage, per usage date."""
    return invoices.billing_late_rows(_export(spark, d))


def billing_quality_checks(spark, d, clock=DEFAULT_CLOCK, limits=None):
    """Failures of each billing data quality rule; with ``limits``, fail when one is exceeded."""
    checks = invoices.billing_quality_checks(_export(spark, d))
    return invoices.enforce_quality_limits(checks, limits) if limits else checks


def billing_repeated_rows(spark, d, clock=DEFAULT_CLOCK):
    """Billing lines occurring more than once, with their copy count."""
    return invoices.billing_repeated_rows(_export(spark, d))


def team_chargeback(spark, d, clock=DEFAULT_CLOCK):
    """Every invoice split among teams, cost without a team included."""
    return allocation.team_chargeback(_export(spark, d))


def spend_change_drivers(spark, d, clock=DEFAULT_CLOCK):
    """Monthly change in spend per SKU, split into quantity, price and the rest."""
    return allocation.spend_change_drivers(_export(spark, d))


def committed_use_savings(spark, d, clock=DEFAULT_CLOCK):
    """The hourly VM spend commitment that would have saved each account most."""
    return commitments.committed_use_savings(_export(spark, d), clock.cost_as_of, clock.lookback_days)


def business_hours(spark, d, clock=DEFAULT_CLOCK):
    """Each distinct usage start instant flagged for New York business hours."""
    return schedule.usage_start_business_hours(_export(spark, d))


# ------------------------------------------------------------ fleet questions


def instance_inventory(spark, d, clock=DEFAULT_CLOCK):
    """One row per listed VM."""
    return _inventory(spark, d)


def disk_inventory(spark, d, clock=DEFAULT_CLOCK):
    """One row per listed disk with its attachment count."""
    return _disks(spark, d)


def address_inventory(spark, d, clock=DEFAULT_CLOCK):
    """One row per listed static address with its user count."""
    return _addresses(spark, d)


def waste_history(spark, d, clock=DEFAULT_CLOCK):
    """Spells in which past listings show a disk or static address as unused."""
    return history.waste_history(read_table(spark, d, "disk_listings"), read_table(spark, d, "address_listings"))


def schedule_compliance(spark, d, clock=DEFAULT_CLOCK):
    """How often past listings found opted-in VMs on or off against their schedule."""
    return history.schedule_compliance(read_table(spark, d, "instance_listings"))


def cpu_points(spark, d, clock=DEFAULT_CLOCK):
    """CPU points of the trailing seven days, in percent."""
    return _cpu_points(spark, d, clock)


def avg_cpu_utilization(spark, d, clock=DEFAULT_CLOCK):
    """Mean CPU per project and instance label over the trailing seven days."""
    return cpu.avg_cpu_utilization(_cpu_points(spark, d, clock))


def cpu_daily_avg(spark, d, clock=DEFAULT_CLOCK):
    """Daily CPU statistics per instance label and zone over all points."""
    return cpu.cpu_daily_avg(metrics.cpu_metric_points(_series(spark, d)))


def cpu_hour_of_week_profile(spark, d, clock=DEFAULT_CLOCK):
    """Mean CPU per instance by New York weekday and hour."""
    return cpu.cpu_hour_of_week_profile(metrics.cpu_metric_points(_series(spark, d), parts=cpu.hour_of_week()))


def cpu_by_vm_state(spark, d, clock=DEFAULT_CLOCK):
    """Mean CPU of each VM in every spell that it spent in one status."""
    return history.cpu_by_vm_state(read_table(spark, d, "instance_listings"), metrics.cpu_metric_points(_series(spark, d)))


def vm_busy_sessions(spark, d, clock=DEFAULT_CLOCK):
    """Stretches of high CPU load per instance label and zone."""
    return cpu.vm_busy_sessions(metrics.cpu_metric_points(_series(spark, d)))


def cpu_quantile_history(spark, d, clock=DEFAULT_CLOCK):
    """Store a sketch of each day's CPU load; returns the percentiles per project over the last seven days."""
    target = job_dir(spark, "cpu_quantile_history", d)
    cpu_history.write_day_sketches(metrics.cpu_metric_points(_series(spark, d)), target)
    today = clock.fleet_as_of.date()
    return cpu_history.cpu_quantiles(spark, target, today - dt.timedelta(days=clock.cpu_days - 1), today)


def cpu_p95_approx(spark, d, clock=DEFAULT_CLOCK):
    """Approximate 95th percentile CPU per instance label over seven days."""
    return cpu.cpu_p95_approx(_cpu_points(spark, d, clock))


def rightsizing_candidates(spark, d, clock=DEFAULT_CLOCK):
    """Running VMs with moderate mean but low peak CPU."""
    return cpu.rightsizing_candidates(_inventory(spark, d), _cpu_points(spark, d, clock))


def cpu_utilization_histogram(spark, d, clock=DEFAULT_CLOCK):
    """Running VMs per project and ten-percent CPU band."""
    return cpu.cpu_utilization_histogram(_inventory(spark, d), _cpu_points(spark, d, clock))


def vms_without_cpu_samples(spark, d, clock=DEFAULT_CLOCK):
    """Running VMs with no CPU point under their name or id."""
    return cpu.vms_without_cpu_samples(_inventory(spark, d), _cpu_points(spark, d, clock))


def orphan_cpu_series(spark, d, clock=DEFAULT_CLOCK):
    """CPU series matching no listed VM."""
    return cpu.orphan_cpu_series(_cpu_points(spark, d, clock), _inventory(spark, d))


def idle_vms(spark, d, clock=DEFAULT_CLOCK):
    """Running VMs under 5% mean CPU, matched by name."""
    return waste.idle_vms(_inventory(spark, d), _cpu_points(spark, d, clock))


def idle_vms_by_instance_id(spark, d, clock=DEFAULT_CLOCK):
    """Running VMs under 5% mean CPU, matched by name or id and zone."""
    return waste.idle_vms_by_instance_id(_inventory(spark, d), _cpu_points(spark, d, clock))


def unattached_disks(spark, d, clock=DEFAULT_CLOCK):
    """Disks no VM uses."""
    return waste.unattached_disks(_disks(spark, d))


def unused_static_ips(spark, d, clock=DEFAULT_CLOCK):
    """Reserved static addresses used by nothing."""
    return waste.unused_static_ips(_addresses(spark, d))


def _findings(spark, d, clock):
    return (
        waste.idle_vms(_inventory(spark, d), _cpu_points(spark, d, clock)),
        waste.unattached_disks(_disks(spark, d)),
        waste.unused_static_ips(_addresses(spark, d)),
    )


def idle_summary(spark, d, clock=DEFAULT_CLOCK):
    """Per project, counts of idle VMs, unattached disks and unused addresses."""
    return waste.idle_summary(_projects(spark, d), *_findings(spark, d, clock))


def idle_findings(spark, d, clock=DEFAULT_CLOCK):
    """All waste findings as one table."""
    return waste.idle_findings(*_findings(spark, d, clock))


def unattached_disk_gb_by_type(spark, d, clock=DEFAULT_CLOCK):
    """Unattached disks and their gigabytes per project and type."""
    return waste.unattached_disk_gb_by_type(waste.unattached_disks(_disks(spark, d)))


def vm_cost_attribution(spark, d, clock=DEFAULT_CLOCK):
    """Lookback cost of each listed VM."""
    return waste.vm_cost_attribution(_recent(spark, d, clock), _inventory(spark, d))


def idle_vm_cost(spark, d, clock=DEFAULT_CLOCK):
    """Idle VMs with the cost they incurred over the lookback."""
    inv = _inventory(spark, d)
    idle = waste.idle_vms_by_instance_id(inv, _cpu_points(spark, d, clock))
    return waste.idle_vm_cost(idle, waste.vm_cost_attribution(_recent(spark, d, clock), inv))


def cleanup_plan(spark, d, clock=DEFAULT_CLOCK):
    """Disks and static addresses that fall free once the idle VMs are deleted."""
    idle = waste.idle_vms_by_instance_id(_inventory(spark, d), _cpu_points(spark, d, clock))
    return waste.cleanup_plan(read_table(spark, d, "scoped_disks"), read_table(spark, d, "scoped_addresses"), idle)


def idle_savings_estimate(spark, d, clock=DEFAULT_CLOCK):
    """Per project, the lookback cost of idle VMs plus the charge of unused addresses."""
    inv = _inventory(spark, d)
    idle = waste.idle_vms_by_instance_id(inv, _cpu_points(spark, d, clock))
    costs = waste.idle_vm_cost(idle, waste.vm_cost_attribution(_recent(spark, d, clock), inv, usd=True))
    return waste.idle_savings_estimate(
        _projects(spark, d), costs, waste.unused_static_ips(_addresses(spark, d)), clock.lookback_days
    )


def fleet_status_summary(spark, d, clock=DEFAULT_CLOCK):
    """VM counts per project, zone, machine type and status."""
    return schedule.fleet_status_summary(_inventory(spark, d))


# ------------------------------------------------------------ scheduling


def scheduled_vms(spark, d, clock=DEFAULT_CLOCK):
    """VMs opted into business-hours scheduling."""
    return schedule.scheduled_vms(_instances(spark, d))


def schedule_actions(spark, d, clock=DEFAULT_CLOCK):
    """Start/stop decisions at the fleet clock."""
    return schedule.schedule_actions(schedule.scheduled_vms(_instances(spark, d)), clock.fleet_as_of)


def schedule_summary(spark, d, clock=DEFAULT_CLOCK):
    """Per project totals of a start/stop run at the fleet clock."""
    return schedule.schedule_summary(_instances(spark, d), clock.fleet_as_of)


def schedule_label_audit(spark, d, clock=DEFAULT_CLOCK):
    """VMs whose schedule label nearly matches the opt-in."""
    return schedule.schedule_label_audit(_instances(spark, d))


def vm_scheduler_run(spark, d, clock=DEFAULT_CLOCK):
    """Record the start/stop decisions of one run in the actions log."""
    return state.vm_scheduler_run(
        spark, _instances(spark, d), clock.scheduler_run_at, job_dir(spark, "vm_scheduler", d)
    )


# ------------------------------------------------------------ budgets


def budget_spend(spark, d, clock=DEFAULT_CLOCK):
    """Actual spend per budget and month against its amount."""
    return budgets.budget_spend(_export(spark, d), _budgets(spark, d))


def budget_threshold_alerts(spark, d, clock=DEFAULT_CLOCK):
    """First day each actual-spend threshold was reached."""
    return budgets.budget_threshold_alerts(_export(spark, d), _budgets(spark, d))


def budget_daily_burn(spark, d, clock=DEFAULT_CLOCK):
    """Per budget and day, day spend, month-to-date spend and percent used."""
    return budgets.budget_daily_burn(_export(spark, d), _budgets(spark, d))


def budget_forecast_alerts(spark, d, clock=DEFAULT_CLOCK):
    """Forecast-basis thresholds the month-end forecast would reach."""
    return budgets.budget_forecast_alerts(_export(spark, d), _budgets(spark, d), clock.budget_forecast_as_of)


def unbudgeted_project_spend(spark, d, clock=DEFAULT_CLOCK):
    """Monthly spend of projects no budget covers."""
    return budgets.unbudgeted_project_spend(_export(spark, d), _budgets(spark, d))


def budget_alert_sync(spark, d, clock=DEFAULT_CLOCK):
    """Merge newly reached budget alerts into the persistent alerts table."""
    return state.budget_alert_sync(
        spark, _export(spark, d), _budgets(spark, d), job_dir(spark, "budget_alerts", d)
    )


# ------------------------------------------------------------ reports


def cost_report(spark, d, clock=DEFAULT_CLOCK):
    """Build and write the cost report; returns the document read back."""
    path = job_dir(spark, "cost_report", d)
    # The three sections share one small day-by-service aggregate; keeping it
    # for the duration of the write makes the report read the billing data once.
    daily = spend.daily_service_totals(_recent(spark, d, clock)).persist()
    try:
        reports.write_cost_report(reports.cost_report(daily, clock.cost_as_of, clock.lookback_days), path)
    finally:
        daily.unpersist()
    return reports.read_cost_report(spark, path)


def idle_report(spark, d, clock=DEFAULT_CLOCK):
    """Build and write one idle-resource report per project; returns them read back."""
    path = job_dir(spark, "idle_report", d)
    docs = reports.idle_report(_projects(spark, d), *_findings(spark, d, clock), clock.fleet_as_of)
    reports.write_idle_reports(docs, path)
    listed = _projects(spark, d).select("project_id").distinct()
    return reports.read_idle_reports(spark, path).join(listed, "project_id", "left_semi")


# ------------------------------------------------------------ ingestion


def billing_ingest(spark, d, clock=DEFAULT_CLOCK):
    """Incrementally load the export into the flat cost table; returns the table."""
    target = job_dir(spark, "billing_ingest", d)
    ingest.ingest_billing(spark, _export(spark, d), target)
    return ingest.read_billing_table(spark, target)


def focus_cost_table(spark, d, clock=DEFAULT_CLOCK):
    """Write the export in the open FOCUS cost format; returns the table."""
    return focus.write_focus_costs(spark, _export(spark, d), job_dir(spark, "focus_cost_table", d))


def inventory_ingest(spark, d, clock=DEFAULT_CLOCK):
    """Write the flat resource inventory table; returns the table."""
    target = job_dir(spark, "inventory_ingest", d)
    ingest.ingest_inventory(
        _instances(spark, d), read_table(spark, d, "scoped_disks"), read_table(spark, d, "scoped_addresses"), target
    )
    return spark.read.parquet(target)


def cpu_metric_ingest(spark, d, clock=DEFAULT_CLOCK):
    """Write the distinct CPU point table partitioned by usage date; returns it."""
    target = job_dir(spark, "cpu_metric_ingest", d)
    ingest.ingest_cpu_points(_series(spark, d), target)
    return ingest.read_cpu_point_table(spark, target)


def inventory_state_merge(spark, d, clock=DEFAULT_CLOCK):
    """Merge the listings into the current-state resource table; returns the state."""
    return state.inventory_state_merge(
        spark,
        _instances(spark, d),
        read_table(spark, d, "scoped_disks"),
        read_table(spark, d, "scoped_addresses"),
        clock.fleet_as_of,
        job_dir(spark, "inventory_state", d),
    )


# ------------------------------------------------------------ streams


def daily_service_cost_stream(spark, d, clock=DEFAULT_CLOCK):
    """Run the daily-service-cost stream over the export until caught up; returns the table."""
    target = job_dir(spark, "daily_service_cost_stream", d)
    return daily_cost_stream.run_available(spark, table_path(d, "billing_export"), target)


def cpu_hourly_stream(spark, d, clock=DEFAULT_CLOCK):
    """Run the hourly CPU stream over the metric pages until caught up; returns the table."""
    target = job_dir(spark, "cpu_hourly_stream", d)
    return cpu_hourly_job.run_available(spark, table_path(d, "metric_series"), target)


def budget_alerts_stream(spark, d, clock=DEFAULT_CLOCK):
    """Run the budget alert stream over the export until caught up; returns the alerts."""
    target = job_dir(spark, "budget_alerts_stream", d)
    return budget_alert_stream.run_available(spark, table_path(d, "billing_export"), _budgets(spark, d), target)


def billing_freshness_stream(spark, d, clock=DEFAULT_CLOCK):
    """Replay the export in the order it was written; returns rows and delays per account and hour."""
    return export_freshness.replay(spark, _export(spark, d), job_dir(spark, "billing_freshness_stream", d))
