"""Calendar-day climatology and what can be built on it.

The climatology of a station and calendar day (month, day) is what a one-day
forecast for that day would give.  Every group holds one station's rows of
one calendar day, so at most one row per year (plus repeats): groups stay
small however large the table grows, and a busy station spreads over its
366 calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia.functions.numbers import exact_mean, mean_of_total, mean_total, sum_over
from pluvia.schema import REPORT_MEASURES

DECADE_DAYS = 3652.5


def calendar_day_climatology(daily: DataFrame) -> DataFrame:
    """Per station, month and day: row count and the four rounded means.

    Returns ``station, month, day, years, max_temp, min_temp, avg_temp,
    precipitation``; temperatures to one place, precipitation to two.
    ``years`` counts rows, repeats included.
    """
    places = {"precipitation": 2}
    return (
        daily.groupBy(
            "station",
            F.month("obs_date").alias("month"),
            F.dayofmonth("obs_date").alias("day"),
        )
        .agg(
            F.count(F.lit(1)).alias("years"),
            *[mean_total(F.col(m)).alias("_s_" + m) for m in REPORT_MEASURES],
        )
        .select(
            "station",
            "month",
            "day",
            "years",
            *[
                mean_of_total(F.col("_s_" + m), F.col("years"), places.get(m, 1)).alias(m)
                for m in REPORT_MEASURES
            ],
        )
    )


def daily_temperature_anomaly(daily: DataFrame) -> DataFrame:
    """Each daily mean against its station's all-years mean for that calendar day.

    Returns ``station, obs_date, avg_temp, clim_avg, anomaly`` with one row
    per daily row.  ``clim_avg`` is the unrounded mean.  A window over
    ``(station, month, day)`` computes it with one exchange and no join.
    """
    w = Window.partitionBy("station", F.month("obs_date"), F.dayofmonth("obs_date"))
    clim = exact_mean(sum_over(F.col("avg_temp"), w), F.count(F.lit(1)).over(w))
    return (
        daily.select("station", "obs_date", "avg_temp")
        .withColumn("clim_avg", clim)
        .withColumn("anomaly", F.col("avg_temp") - F.col("clim_avg"))
    )


def forecast_backtest(daily: DataFrame) -> DataFrame:
    """Score the calendar-day forecast on history, per station.

    A row of station s on date d is forecast, for each measure, by the exact
    mean of s's rows with d's month and day in years before d's year; rows
    without an earlier year are not scored.  Returns ``station, scored,
    mae_max, mae_min, mae_avg, mae_precipitation`` (mean absolute errors).

    The earlier-years mean is a window over ``(station, month, day)``
    ordered by year with a frame that ends one year before the row's year.
    """
    w = (
        Window.partitionBy("station", F.month("obs_date"), F.dayofmonth("obs_date"))
        .orderBy(F.year("obs_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    earlier_n = F.count(F.lit(1)).over(w)
    forecasts = [
        exact_mean(sum_over(F.col(m), w), earlier_n).alias("_f_" + m)
        for m in REPORT_MEASURES
    ]
    scored = daily.select("station", *REPORT_MEASURES, *forecasts).where(
        F.col("_f_max_temp").isNotNull()
    )
    names = {"max_temp": "mae_max", "min_temp": "mae_min", "avg_temp": "mae_avg",
             "precipitation": "mae_precipitation"}
    return scored.groupBy("station").agg(
        F.count(F.lit(1)).alias("scored"),
        *[F.avg(F.abs(F.col("_f_" + m) - F.col(m))).alias(names[m]) for m in REPORT_MEASURES],
    )


def dry_spells(daily: DataFrame) -> DataFrame:
    """Longest run of consecutive dry days per station and calendar year.

    ``daily`` holds one row per station and day (a cleaned table).  A day is
    dry when its precipitation is 0; a missing day ends a run, and runs are
    counted within a calendar year.  Returns ``station, year, dry_days,
    longest_spell, spell_start, spell_end`` for station-years with a dry
    day; on a tie the earliest run is reported.

    Consecutive dates minus their rank within (station, year) are equal, so
    each run is one group of an aggregation.  Window groups hold at most 366
    rows, however many lines a station sent.
    """
    dry = daily.where(F.col("precipitation") == 0).select(
        "station", F.year("obs_date").alias("year"), "obs_date"
    )
    rank = F.row_number().over(Window.partitionBy("station", "year").orderBy("obs_date"))
    runs = (
        dry.withColumn("run", F.date_sub(F.col("obs_date"), rank))
        .groupBy("station", "year", "run")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min("obs_date").alias("start"),
            F.max("obs_date").alias("end"),
        )
    )
    best = F.col("length") * 1000 - F.dayofyear("start")
    return runs.groupBy("station", "year").agg(
        F.sum("length").alias("dry_days"),
        F.max("length").alias("longest_spell"),
        F.max_by(F.struct("start", "end"), best).alias("_best"),
    ).select(
        "station",
        "year",
        "dry_days",
        "longest_spell",
        F.col("_best.start").alias("spell_start"),
        F.col("_best.end").alias("spell_end"),
    )


def temperature_trend(daily: DataFrame) -> DataFrame:
    """How fast each station warms, in degrees per decade, with the trend's standard error.

    The trend is the least-squares slope of the anomalies against the date; an anomaly is a
    daily mean less the station's mean of that calendar month over all years.  Returns
    ``station, days, trend, std_error``.  The trend is null if all rows have one date, and the
    error also with fewer than three rows.

    Anomalies sum to 0 within a month, so the moments of each calendar month give the slope:
    rows are read once, and only twelve rows per station go on from the first aggregation.
    """
    x, y, n = F.unix_date("obs_date").cast("double"), F.col("avg_temp"), F.count(F.lit(1))
    months = daily.groupBy("station", F.month("obs_date").alias("month")).agg(
        n.alias("n"),
        F.avg(x).alias("x"),
        (n * F.var_pop(x)).alias("xx"),
        (n * F.covar_pop(x, y)).alias("xy"),
        (n * F.var_pop(y)).alias("yy"),
    )
    stations = months.groupBy("station").agg(
        F.sum("n").alias("days"),
        (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("centre"),
        F.collect_list(F.struct("n", "x")).alias("months"),
        *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")],
    )
    between = F.aggregate("months", F.lit(0.0), lambda s, m: s + m["n"] * (m["x"] - F.col("centre")) * (m["x"] - F.col("centre")))
    fitted = stations.select("station", "days", "xy", "yy", F.nullif(F.col("xx") + between, F.lit(0.0)).alias("xx"))
    slope = F.col("xy") / F.col("xx")
    variance = F.greatest(F.lit(0.0), F.col("yy") - slope * F.col("xy")) / F.nullif(F.col("days") - 2, F.lit(0)) / F.col("xx")
    return fitted.select(
        "station",
        "days",
        (slope * DECADE_DAYS).alias("trend"),
        F.when(F.col("days") > 2, F.sqrt(variance) * DECADE_DAYS).alias("std_error"),
    )
