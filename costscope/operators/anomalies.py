"""Unusual days: z-scores against a service's own baseline, and a learned model.

Baselines are computed with window aggregates over *daily* rows, one row per
(day, group), so each window partition holds at most one row per calendar
day of one group however many billing rows feed it.  The window form also
reads the billing data once, where a self-join of the daily table to its
statistics would plan two scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions import money, round2, utc_date
from costscope.operators.spend import daily_service_cost_exact, daily_service_totals, rounded_daily, service_col


def _z(value, mean, deviation):
    """(value - mean) / deviation, NULL when the deviation is NULL or 0."""
    return F.try_divide(value - mean, F.nullif(deviation, F.lit(0.0)))


def _r2(c):
    return F.round(c, 2) + F.lit(0.0)


def service_cost_stats(recent: DataFrame) -> DataFrame:
    """Mean and sample deviation of each service's rounded daily cost.

    Days without rows are skipped, not counted as zero.  The deviation is
    NULL for a single day and 0 for a constant series.  NULL is a service.
    """
    d = daily_service_cost_exact(recent)
    return d.groupBy("service").agg(
        F.count(F.lit(1)).alias("days"),
        (F.sum("daily_cost").cast("double") / F.count("daily_cost")).alias("avg_cost"),
        F.stddev_samp(F.col("daily_cost").cast("double")).alias("stddev_cost"),
    )


def cost_zscores(recent: DataFrame) -> DataFrame:
    """Each service-day's daily cost scored against its service's mean and deviation.

    The baseline includes the scored day.  The NULL service is left out, as
    an inner join on the service would drop it.
    """
    return zscores_from_daily(daily_service_totals(recent))


def zscores_from_daily(daily: DataFrame) -> DataFrame:
    """``cost_zscores`` computed from ``daily_service_totals``."""
    d = rounded_daily(daily).where(F.col("service").isNotNull())
    w = Window.partitionBy("service")
    cost = F.col("daily_cost").cast("double")
    mean = F.sum("daily_cost").over(w).cast("double") / F.count("daily_cost").over(w)
    d = d.withColumn("avg_cost", mean).withColumn(
        "sd", F.stddev_samp(cost).over(w)
    )
    return d.select(
        "date",
        "service",
        (cost + F.lit(0.0)).alias("daily_cost"),
        "avg_cost",
        _z(cost, F.col("avg_cost"), F.col("sd")).alias("z_score"),
    )


def cost_anomalies(recent: DataFrame, threshold: float = 2.0, limit: int = 10) -> DataFrame:
    """The ``limit`` service-days whose |z| exceeds ``threshold``, spikes first.

    The test uses the unrounded z; the order uses the rounded, signed z, so
    drops come after every spike.  Ties go by date, then service.
    """
    return anomalies_from_daily(daily_service_totals(recent), threshold, limit)


def anomalies_from_daily(daily: DataFrame, threshold: float = 2.0, limit: int = 10) -> DataFrame:
    """``cost_anomalies`` computed from ``daily_service_totals``."""
    z = zscores_from_daily(daily).where(F.abs("z_score") > threshold)
    return (
        z.select("date", "service", "daily_cost", _r2("avg_cost").alias("avg_cost"), _r2("z_score").alias("z_score"))
        .orderBy(F.desc("z_score"), "date", "service")
        .limit(limit)
    )


def project_service_anomalies(recent: DataFrame, threshold: float = 2.0) -> DataFrame:
    """All (project, service) days with |z| above ``threshold`` against the pair's own baseline."""
    d = (
        recent.groupBy(
            utc_date("usage_start_time").alias("date"),
            F.col("project.id").alias("project_id"),
            service_col().alias("service"),
        )
        .agg(round2(F.sum(money("cost"))).alias("dc"))
        .where(F.col("date").isNotNull() & F.col("project_id").isNotNull() & F.col("service").isNotNull())
    )
    w = Window.partitionBy("project_id", "service")
    cost = F.col("dc").cast("double")
    d = d.withColumn("mean", F.avg("dc").over(w).cast("double")).withColumn("sd", F.stddev_samp(cost).over(w))
    d = d.withColumn("z", _z(cost, F.col("mean"), F.col("sd")))
    return d.where(F.abs("z") > threshold).select(
        "date",
        "project_id",
        "service",
        (cost + F.lit(0.0)).alias("daily_cost"),
        _r2("mean").alias("avg_cost"),
        _r2("z").alias("z_score"),
    )


def rolling_cost_anomalies(
    export: DataFrame, window_days: int = 28, min_days: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Service-days over the whole export scored against a trailing baseline.

    The baseline is the service's daily costs on the ``window_days`` dates
    before the day (the day itself excluded), dates without rows skipped,
    and it needs ``min_days`` such dates.  A range frame over the day number
    keeps each window partition to one row per day of one service.
    """
    d = daily_service_cost_exact(export).where(F.col("service").isNotNull())
    d = d.withColumn("dn", F.unix_date("date"))
    w = Window.partitionBy("service").orderBy("dn").rangeBetween(-window_days, -1)
    cost = F.col("daily_cost").cast("double")
    d = (
        d.withColumn("base_days", F.count(F.lit(1)).over(w))
        .withColumn("base_mean", F.avg("daily_cost").over(w).cast("double"))
        .withColumn("base_sd", F.stddev_samp(cost).over(w))
        .withColumn("z", _z(cost, F.col("base_mean"), F.col("base_sd")))
    )
    return d.where((F.col("base_days") >= min_days) & (F.abs("z") > threshold)).select(
        "date",
        "service",
        (cost + F.lit(0.0)).alias("daily_cost"),
        _r2("base_mean").alias("base_mean"),
        F.col("base_days").cast("bigint").alias("base_days"),
        _r2("z").alias("z_score"),
    )


# Squared Mahalanobis distance above which a day is unusual: the 0.999
# quantile of the chi-square distribution with two degrees of freedom,
# -2 * ln(0.001).
CHI2_2DOF_999 = 13.815510557964274


def cost_anomaly_model(
    export: DataFrame, min_days: int = 16, cutoff: float = CHI2_2DOF_999, ridge: float = 1e-6
) -> DataFrame:
    """Learn a bivariate Gaussian of normal daily activity per (project, service).

    Features per day are the day's cost and its number of billing rows, so a
    day is unusual when cost and volume move together in a way the pair has
    not shown before (a price change at unchanged volume, or a burst of
    usage).  A day among n can be at most (n - 1)**2 / n away from a model that
    includes it, so fewer than 16 days could never reach the default cut-off.  For every pair with at least ``min_days`` days the model is the
    mean vector and sample covariance of those days, with a small ridge on
    the diagonal so that a constant feature does not make it singular.  Each
    day is scored by its squared Mahalanobis distance and flagged above
    ``cutoff`` (by default the 0.999 chi-square quantile with two degrees of
    freedom).

    Everything is computed with aggregate and window expressions: the model
    of a pair is five numbers, and scoring is a closed-form 2x2 inverse.
    Returns every scored day with its distance and flag.
    """
    daily = (
        export.where(F.col("usage_start_time").isNotNull())
        .groupBy(
            utc_date("usage_start_time").alias("date"),
            F.col("project.id").alias("project_id"),
            service_col().alias("service"),
        )
        .agg(F.sum(money("cost")).cast("double").alias("x"), F.count(F.lit(1)).cast("double").alias("y"))
    )
    w = Window.partitionBy("project_id", "service")
    m = (
        daily.withColumn("days", F.count(F.lit(1)).over(w))
        .withColumn("mx", F.avg("x").over(w))
        .withColumn("my", F.avg("y").over(w))
        .withColumn("vx", F.var_samp("x").over(w))
        .withColumn("vy", F.var_samp("y").over(w))
        .withColumn("cxy", F.covar_samp("x", "y").over(w))
        .where(F.col("days") >= min_days)
    )
    dx = F.col("x") - F.col("mx")
    dy = F.col("y") - F.col("my")
    # Ridge scaled to each feature's own magnitude keeps the inverse stable.
    a = F.col("vx") + F.lit(ridge) * (F.col("mx") * F.col("mx") + F.lit(1.0))
    c = F.col("vy") + F.lit(ridge) * (F.col("my") * F.col("my") + F.lit(1.0))
    b = F.col("cxy")
    det = a * c - b * b
    d2 = F.try_divide(c * dx * dx - F.lit(2.0) * b * dx * dy + a * dy * dy, det)
    return m.select(
        "date",
        "project_id",
        "service",
        F.round(F.col("x"), 2).alias("daily_cost"),
        F.col("y").cast("bigint").alias("daily_rows"),
        F.round(F.col("mx"), 2).alias("mean_cost"),
        F.round(F.col("my"), 2).alias("mean_rows"),
        F.col("days").cast("bigint").alias("model_days"),
        d2.alias("distance2"),
        (F.coalesce(d2, F.lit(0.0)) > cutoff).alias("is_anomaly"),
    )
