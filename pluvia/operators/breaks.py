"""Breaks in temperature records: abrupt shifts, as after a move or with a new instrument."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_MONTHS = 12


def cut_series(x: np.ndarray, least: int = LEAST_MONTHS) -> list[int]:
    """Where the runs of a series start, so that runs of one level each describe it best.

    Sought is the least sum of squared deviations from the runs' means plus a price for each run:
    ``2 v ln(n)``, where v is half the mean squared difference of neighbouring values.  Runs have
    ``least`` values or more.  Ties go to fewer runs, then to earlier cuts.

    Found exactly, from the end: the best cutting of a rest follows from those of shorter rests.
    """
    n = len(x)
    if n < 2 * least:
        return [0]
    price = np.mean(np.diff(x) ** 2) * np.log(n)
    sums, squares = np.concatenate(([0], np.cumsum(x))), np.concatenate(([0], np.cumsum(x * x)))
    equal = 1e-9 * max(1.0, squares[-1])  # differences this small are rounding
    cost, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for i in range(n - least, -1, -1):
        ends = np.arange(i + least, n + 1)
        total = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i) + price + cost[ends]
        best = np.flatnonzero(total <= total.min() + equal)
        end = ends[best[np.argmin(runs[ends[best]])]]
        cost[i], runs[i], following[i] = total.min(), runs[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def monthly_anomalies(daily: DataFrame) -> DataFrame:
    """``station, month, anomaly``: monthly means less the station's mean of that calendar month."""
    months = daily.groupBy("station", F.trunc("obs_date", "month").alias("month")).agg(F.avg("avg_temp").alias("value"))
    usual = F.avg("value").over(Window.partitionBy("station", F.month("month")))
    return months.select("station", "month", (F.col("value") - usual).alias("anomaly"))


def station_breaks(daily: DataFrame) -> DataFrame:
    """Each station's runs of months between abrupt shifts of its temperature.

    Returns ``station, first_month, last_month, months`` and ``shift``: the run's mean anomaly less
    that of the run before, null for the first.  A station without a break has one row.

    Days are reduced to months before stations are grouped, so a group has twelve rows a year.
    """

    def runs(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month", ignore_index=True)
        starts = cut_series(months["anomaly"].to_numpy())
        number = np.searchsorted(starts, months.index, "right")
        found = months.groupby(number).agg(
            station=("station", "first"), first_month=("month", "first"), last_month=("month", "last"), months=("month", "size"), level=("anomaly", "mean")
        )
        found["shift"] = found.pop("level").diff()
        return found

    return monthly_anomalies(daily).groupBy("station").applyInPandas(runs, "station string, first_month date, last_month date, months long, shift double")
