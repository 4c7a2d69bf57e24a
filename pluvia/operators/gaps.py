"""Missing days of temperature records, estimated from the stations that resemble each one most."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia.operators.joins import skew_safe_join
from pluvia.session import checkpoint_reliably

BLOCK_STATIONS = 64


def daily_anomalies(daily: DataFrame) -> DataFrame:
    """``station, obs_date, value, usual, anomaly``: each day's mean, the calendar month's, and their difference."""
    values = daily.groupBy("station", "obs_date").agg(F.avg("avg_temp").alias("value"))
    usual = F.avg("value").over(Window.partitionBy("station", F.month("obs_date")))
    return values.withColumn("usual", usual).withColumn("anomaly", F.col("value") - F.col("usual"))


def _best_of(names: np.ndarray, r: np.ndarray, top: int) -> list[tuple[str, str, float]]:
    """For each row of ``r`` its ``top`` columns with the largest value above 0; ties go by name."""
    found = []
    for i, row in enumerate(r):
        usable = np.flatnonzero(row > 0)
        found += [(i, j, row[j]) for j in usable[np.lexsort((names[usable], -row[usable]))][:top]]
    return found


def nearest_stations(anomalies: DataFrame, top: int = 10, least_days: int = 100) -> DataFrame:
    """``station, neighbour, r``: the ``top`` stations whose anomalies correlate best with each one's.

    Correlations are Pearson's, above 0, over at least ``least_days`` dates that both stations
    have.  Ties go to the first station by name.

    Stations are dealt into blocks, and each pair of blocks is one task's matrix product.  It
    returns only the best partners of each station, so pairs of stations are never listed.
    """
    # One series for each station, as long as the calendar; blocks of 64 of them fit any task.
    series = anomalies.groupBy("station").agg(F.collect_list(F.unix_date("obs_date")).alias("days"), F.collect_list("anomaly").alias("x"))
    series = checkpoint_reliably(series)
    blocks = series.count() // BLOCK_STATIONS + 1
    block = F.pmod(F.xxhash64("station"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.withColumn("block", block).withColumn("other", other)
    pairs = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def correlate(rows: pa.Table) -> pa.Table:
        names = np.array(rows["station"].to_pylist(), dtype=object)
        lengths = rows["days"].combine_chunks().value_lengths().to_numpy()
        dates, at = np.unique(rows["days"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        x, here = np.zeros((len(names), len(dates))), np.zeros((len(names), len(dates)))
        cell = np.repeat(np.arange(len(names)), lengths), at
        x[cell], here[cell] = rows["x"].combine_chunks().flatten().to_numpy(), 1
        n, s, q = here @ here.T, x @ here.T, (x * x) @ here.T
        spread = n * q - s * s  # of the row's station over the dates shared with the column's
        with np.errstate(invalid="ignore", divide="ignore"):
            r = np.round((n * (x @ x.T) - s * s.T) / np.sqrt(spread * spread.T), 12)
        r[(n < least_days) | ~np.isfinite(r)] = 0
        np.fill_diagonal(r, 0)
        own = rows["block"].to_numpy()
        if own.min() != own.max():  # partners within a block are found where it is paired with itself
            r[own[:, None] == own] = 0
        found = _best_of(names, r, top)
        return pa.table(
            {
                "station": pa.array([names[i] for i, _, _ in found], pa.string()),
                "neighbour": pa.array([names[j] for _, j, _ in found], pa.string()),
                "r": pa.array([float(v) for *_, v in found], pa.float64()),
            }
        )

    best = pairs.drop("other").groupBy("low", "high").applyInArrow(correlate, "station string, neighbour string, r double")
    rank = F.row_number().over(Window.partitionBy("station").orderBy(F.desc("r"), "neighbour"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).drop("rank")


def fill_missing_days(daily: DataFrame, neighbours: int = 10) -> DataFrame:
    """Every station's daily mean temperature from its first to its last date, without gaps.

    A missing day is the station's mean of that calendar month, plus the mean of r times the
    anomaly over those of its ``neighbours`` that have the day.  It is null if the station has no
    day of that calendar month at all.  Returns ``station, obs_date, avg_temp, filled``.
    """
    known = checkpoint_reliably(daily_anomalies(daily))
    near = nearest_stations(known, neighbours)
    theirs = known.select(F.col("station").alias("neighbour"), "obs_date", "anomaly")
    guesses = skew_safe_join(theirs, near, ["neighbour"], spread_by="obs_date")
    guessed = guesses.groupBy("station", "obs_date").agg(F.avg(F.col("r") * F.col("anomaly")).alias("guess"))

    spans = known.groupBy("station").agg(F.sequence(F.min("obs_date"), F.max("obs_date")).alias("dates"))
    months = known.groupBy("station", F.month("obs_date").alias("month")).agg(F.first("usual").alias("usual"))
    days = spans.select("station", F.explode("dates").alias("obs_date")).withColumn("month", F.month("obs_date"))
    every = days.join(months, ["station", "month"], "left").join(known.select("station", "obs_date", "value"), ["station", "obs_date"], "left")
    estimate = F.col("usual") + F.coalesce("guess", F.lit(0.0))
    return every.join(guessed, ["station", "obs_date"], "left").select(
        "station", "obs_date", F.coalesce("value", estimate).alias("avg_temp"), F.col("value").isNull().alias("filled")
    )
