"""Percentiles of CPU load over any range of days, from one stored sketch per project and day.

A sketch of a day takes some kilobytes however many points the day has, and the
sketches of several days merge into that of all their points.  So a year's
percentiles are read from a few hundred small rows instead of all its points.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCHES = "project_id string, sketch binary, usage_date date"

#: Size of a sketch; ranks are then right to about a third of a percent of all points.
SKETCH_SIZE = 1000


def write_day_sketches(points: DataFrame, target: str) -> None:
    """Store the sketches of the days in ``points``, which has all points of each of them (``cpu_metric_points``).

    Sketches of the same days are replaced, others stay.
    """
    sketches = points.groupBy("project_id", "usage_date").agg(F.kll_sketch_agg_double("cpu_percent", SKETCH_SIZE).alias("sketch"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("usage_date").parquet(target)


def cpu_quantiles(spark: SparkSession, target: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Number of points and their median, 95th and 99th percentile per project, over the days from first to last."""
    days = spark.read.schema(SKETCHES).parquet(target).where(F.col("usage_date").between(F.lit(first_day), F.lit(last_day)))
    merged = days.groupBy("project_id").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantile = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(f"p{round(100 * share)}_cpu_percent")
    return merged.select("project_id", F.kll_sketch_get_n_double("sketch").alias("points"), *map(quantile, (0.5, 0.95, 0.99)))
