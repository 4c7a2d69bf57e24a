"""A temperature model of the seasons: what each station expects on each day of the year.

The expectation is the median of the station's past readings within some days of the calendar
day, over all years.  It has many more readings than the calendar day alone, so it is less
noisy, and single wrong readings do not move it.  The model is a table: 366 rows for each
station, and 366 pooled ones (null station) for stations without a past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.schema import TEMPERATURES

DAYS = 366


def day_of_leap_year(date: Column) -> Column:
    """1 to 366; a calendar day has the same number in every year."""
    return F.dayofyear(F.make_date(F.lit(2000), F.month(date), F.dayofmonth(date)))


def train_seasonal_model(daily: DataFrame, reach: int = 7) -> DataFrame:
    """``station, day, max_temp, min_temp, avg_temp`` from past daily rows.

    Medians are over the readings up to ``reach`` days from the day, or over all of the station
    where there are none.  Without any past rows the model is empty.

    Readings are first counted by station, day and value, to a tenth of a degree.  All that
    follows works on these counts, whose number doesn't grow with repeated readings.
    """
    values = F.explode(F.array(*[F.struct(F.lit(t).alias("measure"), F.round(t, 1).alias("value")) for t in TEMPERATURES]))
    counts = (
        daily.select("station", day_of_leap_year(F.col("obs_date")).alias("day"), values.alias("v"))
        .groupBy("station", "day", "v.measure", "v.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    medians = [F.percentile(F.when(F.col("measure") == t, F.col("value")), F.lit(0.5), F.col("n")).alias(t) for t in TEMPERATURES]
    near = F.explode(F.sequence(F.col("day") - reach, F.col("day") + reach))
    spread = counts.withColumn("day", near).withColumn("day", F.pmod(F.col("day") - 1, F.lit(DAYS)) + 1)

    def complete(by_day: DataFrame, overall: DataFrame, keys: list[str]) -> DataFrame:
        every_day = overall.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(DAYS))).alias("day"), F.struct(*TEMPERATURES).alias("any"))
        filled = every_day.join(by_day, [*keys, "day"], "left")
        station = F.col("station") if keys else F.lit(None).cast("string").alias("station")
        return filled.select(station, "day", *[F.coalesce(t, F.col("any")[t]).alias(t) for t in TEMPERATURES])

    own = complete(spread.groupBy("station", "day").agg(*medians), counts.groupBy("station").agg(*medians), ["station"])
    everywhere = counts.groupBy("day", "measure", "value").agg(F.sum("n").alias("n"))
    near_everywhere = everywhere.withColumn("day", near).withColumn("day", F.pmod(F.col("day") - 1, F.lit(DAYS)) + 1)
    overall = everywhere.agg(*medians).where(F.col(TEMPERATURES[0]).isNotNull())
    return own.unionByName(complete(near_everywhere.groupBy("day").agg(*medians), overall, []))


def forecast_temperatures(rows: DataFrame, model: DataFrame) -> DataFrame:
    """The rows with ``forecast_max, forecast_min, forecast_avg`` of their station and date.

    A station without a past gets the pooled forecast; only its 366 rows are broadcast.  With an
    empty model the forecasts are null.
    """
    names = {t: "forecast_" + t.split("_")[0] for t in TEMPERATURES}
    own = model.where(F.col("station").isNotNull()).select("station", F.col("day").alias("_day"), F.struct(*TEMPERATURES).alias("_own"))
    pooled = model.where(F.col("station").isNull()).select(F.col("day").alias("_day"), F.struct(*TEMPERATURES).alias("_pooled"))
    joined = (
        rows.withColumn("_day", day_of_leap_year(F.col("obs_date")))
        .join(own, ["station", "_day"], "left")
        .join(F.broadcast(pooled), "_day", "left")
    )
    forecasts = [F.coalesce(F.col("_own")[t], F.col("_pooled")[t]).alias(names[t]) for t in TEMPERATURES]
    return joined.select(*rows.columns, *forecasts)
