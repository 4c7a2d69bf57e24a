"""Forecasts from what followed the most similar weeks on record."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia.schema import REPORT_MEASURES, TEMPERATURES

WEEK = 7
BLOCK_STATIONS = 512


def station_weeks(daily: DataFrame, days: int) -> DataFrame:
    """``station, start`` and each measure's values for every run of so many consecutive dates with rows.

    A date with several rows counts with their mean.
    """
    dates = daily.groupBy("station", "obs_date").agg(*[F.avg(m).alias(m) for m in REPORT_MEASURES])
    onward = Window.partitionBy("station").orderBy("obs_date")
    ahead = onward.rowsBetween(0, days - 1)
    runs = dates.select(
        "station",
        F.col("obs_date").alias("start"),
        (F.lead("obs_date", days - 1).over(onward) == F.date_add("obs_date", days - 1)).alias("_whole"),
        *[F.collect_list(m).over(ahead).alias(m) for m in REPORT_MEASURES],
    )
    return runs.where("_whole").drop("_whole")


def _values(rows: pa.Table, measures: tuple[str, ...], days: int) -> np.ndarray:
    """The values of some measures in three dimensions: row of the table, measure, day."""
    return np.stack([rows[m].combine_chunks().flatten().to_numpy().reshape(-1, days) for m in measures], axis=1)


def similar_weeks(daily: DataFrame, top: int = 10) -> DataFrame:
    """For each station's current week, the ``top`` most similar weeks of any station before it.

    The current week is the station's latest seven consecutive dates with rows.  Past weeks start
    in the same calendar month, and they and the seven days after them precede the current week.
    Similar means a small sum of squared differences of the temperatures, rounded to six places;
    ties go by station, then to the earlier week.

    Returns ``station, start, place`` (from 1), ``distance``, ``of_station``, ``of_start``, and what
    followed: seven values of each measure.

    The search is exact.  Past weeks of a month and year, and of a block of stations, meet a block
    of current weeks in one task, which returns only the best for each.
    """
    weeks = station_weeks(daily, WEEK)
    current = weeks.groupBy("station").agg(F.max_by(F.struct("start", *TEMPERATURES), "start").alias("week")).select("station", "week.*")
    current = current.withColumn("month", F.month("start"))
    past = station_weeks(daily, 2 * WEEK).withColumn("month", F.month("start")).withColumn("year", F.year("start"))
    blocks = current.count() // BLOCK_STATIONS + 1
    own = F.pmod(F.xxhash64("station"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    years = past.select("month", "year").distinct()  # calendar months on record

    def nearest(now: pa.Table, before: pa.Table) -> pa.Table:
        found = {name: [] for name in ("station", "start", "distance", "row")}
        if before.num_rows:
            history = _values(before, TEMPERATURES, 2 * WEEK)[:, :, :WEEK]
            names = np.array(before["station"].to_pylist(), dtype=object)
            starts = before["start"].combine_chunks().cast(pa.int32()).to_numpy()
            for station, start, week in zip(now["station"].to_pylist(), now["start"].combine_chunks().cast(pa.int32()).to_pylist(), _values(now, TEMPERATURES, WEEK)):
                usable = np.flatnonzero(starts + 2 * WEEK <= start)
                distance = np.round(((history[usable] - week) ** 2).sum(axis=(1, 2)), 6)
                if len(usable) > top:
                    close = distance <= np.partition(distance, top - 1)[top - 1]
                    usable, distance = usable[close], distance[close]
                for k in np.lexsort((starts[usable], names[usable], distance))[:top]:
                    for name, value in zip(found, (station, start, distance[k], usable[k])):
                        found[name].append(value)
        rows = before.take(pa.array(found["row"], pa.int64()))
        later = [pa.array(list(_values(rows, (m,), 2 * WEEK)[:, 0, WEEK:]), pa.list_(pa.float64())) for m in REPORT_MEASURES]
        start = pa.array(found["start"], pa.int32()).cast(pa.date32())
        columns = [pa.array(found["station"], pa.string()), start, pa.array(found["distance"], pa.float64()), rows["station"], rows["start"], *later]
        return pa.table(columns, names=["station", "start", "distance", "of_station", "of_start", *REPORT_MEASURES])

    keys = ["month", "year", "now_block", "past_block"]
    asked = current.join(years, "month").withColumn("now_block", own).withColumn("past_block", every)
    offered = past.withColumn("past_block", own).withColumn("now_block", every)
    schema = "station string, start date, distance double, of_station string, of_start date, " + ", ".join(f"{m} array<double>" for m in REPORT_MEASURES)
    asked = asked.toDF(*asked.columns)  # own column references, though both sides stem from one table
    best = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(nearest, schema)
    place = F.row_number().over(Window.partitionBy("station").orderBy("distance", "of_station", "of_start"))
    return best.withColumn("place", place).where(F.col("place") <= top)


def similar_week_forecast(daily: DataFrame, top: int = 10) -> DataFrame:
    """Each station's seven days after its current week: the means of what followed similar weeks.

    Returns ``station, forecast_date`` and the measures, unrounded.  Stations without a current
    week, or without an earlier week to compare it with, have no rows.
    """
    days = similar_weeks(daily, top).select("station", "start", F.posexplode(F.arrays_zip(*REPORT_MEASURES)).alias("day", "m"))
    means = days.groupBy("station", "start", "day").agg(*[F.avg(F.col("m")[m]).alias(m) for m in REPORT_MEASURES])
    return means.select("station", F.date_add("start", F.col("day") + WEEK).alias("forecast_date"), *REPORT_MEASURES)
