"""Lookups and summaries over the daily table.

The statistics of a group are the highest maximum, the lowest minimum, the
mean of the daily means over the rows present (not calendar days) and the
number of rainy rows (precipitation above 0).  Repeated rows count each time.
All four come from one aggregation: a partial aggregate per partition, one
exchange on the group key, a final aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.functions.dates import DEFAULT_YEAR_RANGE, date_argument, year_argument
from pluvia.functions.numbers import mean_of_total, mean_total, running_total, total_value
from pluvia.schema import REPORT_MEASURES


def _stat_aggregates() -> list[Column]:
    return [
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        mean_total(F.col("avg_temp")).alias("_avg_sum"),
        F.count("avg_temp").alias("_n"),
        F.count_if(F.col("precipitation") > 0).alias("rainy_days"),
    ]


def _stat_columns() -> list[Column]:
    return [
        "max_temp",
        "min_temp",
        mean_of_total(F.col("_avg_sum"), F.col("_n"), 1).alias("avg_temp"),
        "rainy_days",
    ]


def weather_on_date(daily: DataFrame, date: dt.date | str) -> DataFrame:
    """Every daily row of one date, unrounded; repeated rows stay repeated.

    The argument is checked before any data is read (``ValueError`` for an
    impossible date).  On a table with a ``year`` partition column the year
    is filtered too, so only one partition is scanned.
    """
    day = date_argument(date)
    cond = F.col("obs_date") == F.lit(day)
    if "year" in daily.columns:
        cond = cond & (F.col("year") == F.lit(day.year))
    return daily.where(cond).select("station", "obs_date", *REPORT_MEASURES)


def yearly_summary(daily: DataFrame) -> DataFrame:
    """Statistics per station and calendar year.

    Returns ``station, year, max_temp, min_temp, avg_temp, rainy_days`` with
    the mean rounded half away from zero to one place.
    """
    return (
        daily.groupBy("station", F.year("obs_date").alias("year"))
        .agg(*_stat_aggregates())
        .select("station", "year", *_stat_columns())
    )


def monthly_summary_all_years(daily: DataFrame) -> DataFrame:
    """Statistics per station, year and month, for every year in one pass.

    Returns ``station, year, max_temp, min_temp, avg_temp, rainy_days, month``.
    """
    return (
        daily.groupBy(
            "station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")
        )
        .agg(*_stat_aggregates())
        .select("station", "year", *_stat_columns(), "month")
    )


# Levels of summary_levels: the columns that tell their groups apart.
LEVELS = {
    "station month": ("station", "year", "month"),
    "station year": ("station", "year"),
    "station": ("station",),
    "network month": ("year", "month"),
    "network year": ("year",),
    "network": (),
}


def summary_levels(daily: DataFrame) -> DataFrame:
    """The same statistics at every level, from one station's month up to the whole network.

    Returns ``level, station, year, month, days, max_temp, min_temp, avg_temp, rainy_days``;
    columns that a level pools are null.  Means weigh every row equally, so a level's mean is that
    of its rows and not of the means below it.

    Rows are read once and reduced to months; only those are grouped at all levels together.
    """
    keys = ["station", "year", "month"]
    months = daily.groupBy("station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(*_stat_aggregates())
    total = F.col("_avg_sum")
    exact = F.when(F.count(total["exact"]) == F.count(F.lit(1)), F.sum(total["exact"]))
    level = F.grouping_id()
    pooled = lambda columns: sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in columns)
    name = F.create_map(*[F.lit(x) for n, columns in LEVELS.items() for x in (pooled(columns), n)])
    sums = months.groupingSets([[F.col(c) for c in columns] for columns in LEVELS.values()], *keys).agg(
        level.cast("int").alias("_level"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        F.struct(exact.alias("exact"), F.sum(total["approx"]).alias("approx")).alias("_avg_sum"),
        F.sum("_n").alias("_n"),
        F.sum("rainy_days").alias("rainy_days"),
    )
    return sums.where("_n > 0").select(name[F.col("_level")].alias("level"), *keys, F.col("_n").alias("days"), *_stat_columns())


def year_filter(daily: DataFrame, year: int) -> DataFrame:
    """Rows of one calendar year, as a date range so it can reach the scan."""
    cond = F.col("obs_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    if "year" in daily.columns:
        cond = cond & (F.col("year") == F.lit(year))
    return daily.where(cond)


def monthly_summary(
    daily: DataFrame,
    year: int | str,
    year_range: tuple[int, int] | None = DEFAULT_YEAR_RANGE,
) -> DataFrame:
    """Statistics per station and month of one year; months without rows are absent.

    The year is checked first: ``ValueError`` when it is not an integer or is
    outside ``year_range`` (1962-2019 by default; ``None`` lifts the bound).
    Returns ``station, year, month, max_temp, min_temp, avg_temp, rainy_days``.
    """
    y = year_argument(year, year_range)
    return (
        year_filter(daily, y)
        .groupBy("station", F.month("obs_date").alias("month"))
        .agg(*_stat_aggregates())
        .select("station", F.lit(y).alias("year"), "month", *_stat_columns())
    )


def station_year_coverage(daily: DataFrame) -> DataFrame:
    """How complete each station's record is, per calendar year.

    ``daily`` must hold one row per station and day (a cleaned table).
    Returns ``station, year, days, calendar_days, coverage, first_day,
    last_day``: the days with a valid row, the days in that year (365 or
    366), their ratio, and the first and last day present.
    """
    year = F.year("obs_date")
    return (
        daily.groupBy("station", year.alias("year"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
        )
        .withColumn("calendar_days", F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31))))
        .select(
            "station",
            "year",
            "days",
            "calendar_days",
            (F.col("days") / F.col("calendar_days")).alias("coverage"),
            "first_day",
            "last_day",
        )
    )


def monthly_rain_totals(daily: DataFrame) -> DataFrame:
    """Rainfall per station and month: total, wettest day, rainy and recorded days.

    Returns ``station, year, month, total_precipitation, wettest_day,
    rainy_days, days``.  The total is an exact decimal sum (repeated rows
    count each time), returned as a double.
    """
    return daily.groupBy(
        "station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")
    ).agg(
        total_value(running_total(F.col("precipitation"))).alias("total_precipitation"),
        F.max("precipitation").alias("wettest_day"),
        F.count_if(F.col("precipitation") > 0).alias("rainy_days"),
        F.count(F.lit(1)).alias("days"),
    )
