"""Lasting shifts in the level of a service's daily spend."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions import utc_instant
from costscope.operators.spend import daily_service_cost_exact

#: Totals that differ by less than this share count as equal.
_TOLERANCE = 1e-9


def best_boundaries(values: np.ndarray, least: int = 7, weight: float = 3.0) -> list[int]:
    """Where to divide a series into segments of ``least`` values or more.

    Minimises the squared differences from the segments' means plus, for each
    boundary, ``weight * ln(n) * v``, v being half the mean squared difference of
    neighbours.  Of equal totals the fewest boundaries win, then the earliest.  The
    best division up to each value follows from the best ones before it.
    """
    n = len(values)
    if n < 2 * least:
        return []
    fee = weight * np.log(n) * (np.diff(values) ** 2).mean() / 2
    centred = values - values.mean()
    sums, squares = np.append(0, centred.cumsum()), np.append(0, (centred**2).cumsum())
    slack = _TOLERANCE * max(squares[-1], 1e-300)
    totals, divisions = np.full(n + 1, np.inf), [()] * (n + 1)
    for end in range(least, n + 1):
        starts = np.append(0, np.arange(least, end - least + 1))
        within = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = within + np.where(starts > 0, totals[starts] + fee, 0)
        options = [(*divisions[i], int(i)) if i else () for i in starts[costs <= costs.min() + slack]]
        divisions[end] = min(options, key=lambda x: (len(x), x))
        totals[end] = costs.min()
    return list(divisions[n])


def spend_change_points(export: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The dates on which a service's daily spend moved to another level, with the mean before and after.

    ``shifted_on`` is the first day at the new level.  Days without rows are skipped;
    rows from ``as_of`` on and rows without a service don't count.  Each service is one
    group of a row per day, however many billing rows it has.
    """
    daily = daily_service_cost_exact(export.where(F.col("usage_start_time") < F.lit(utc_instant(as_of))))
    daily = daily.where("service is not null").select("service", "date", F.col("daily_cost").cast("double").alias("cost"))

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        costs = days["cost"].to_numpy()
        edges = [0, *best_boundaries(costs), len(costs)]
        levels = [costs[a:b].mean() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({
            "service": days["service"].iloc[0], "shifted_on": days["date"].iloc[edges[1:-1]].to_numpy(),
            "level_before": levels[:-1], "level_after": levels[1:],
        })

    return daily.groupBy("service").applyInPandas(shifts, "service string, shifted_on date, level_before double, level_after double")
