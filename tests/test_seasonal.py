"""The seasonal temperature model: accuracy on later days, and days without a past."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from pluvia.operators.seasonal import forecast_temperatures, train_seasonal_model
from tests.helpers import SCHEMA

D = dt.date


def _made_up_days(first: int, last: int, station: str, seed: int):
    """Made-up daily rows whose temperature follows the seasons, with noise."""
    rng = random.Random(seed)
    day = D(first, 1, 1)
    while day.year <= last:
        warm = 20 + 8 * math.cos(2 * math.pi * day.timetuple().tm_yday / 365) + rng.gauss(0, 3)
        yield (station, day, 0.0, round(warm + 5, 1), round(warm - 5, 1), round(warm, 1))
        day += dt.timedelta(days=1)


def test_beats_calendar_day_means_on_later_days(spark):
    past = list(_made_up_days(1996, 2000, "83377", 1))
    later = list(_made_up_days(2001, 2001, "83377", 2))
    model = train_seasonal_model(spark.createDataFrame(past, SCHEMA))
    rows = forecast_temperatures(spark.createDataFrame(later, SCHEMA), model).collect()
    means: dict = {}
    for r in past:
        means.setdefault((r[1].month, r[1].day), []).append(r[5])
    error = sum(abs(r.forecast_avg - r.avg_temp) for r in rows)
    plain = sum(abs(sum(m) / len(m) - r[5]) for r in later for m in [means[r[1].month, r[1].day]])
    assert len(rows) == 365 and error < plain


def test_days_and_stations_without_a_past(spark):
    past = [("a", D(2000, 7, 1), 0.0, 10.0, 0.0, 5.0), ("b", D(1999, 12, 30), 0.0, 30.0, 20.0, 25.0)]
    model = train_seasonal_model(spark.createDataFrame(past, SCHEMA))
    later = [("a", D(2001, 1, 2), 0.0, 1.0, 1.0, 1.0), ("c", D(2001, 1, 2), 0.0, 1.0, 1.0, 1.0), ("c", D(2004, 2, 29), 0.0, 1.0, 1.0, 1.0)]
    rows = forecast_temperatures(spark.createDataFrame(later * 2, SCHEMA), model)
    got = sorted((r.station, r.obs_date, r.forecast_max) for r in rows.collect())
    # The second station's year end is near 2 January; 29 February has no day nearby.
    assert got[::2] == [("a", D(2001, 1, 2), 10.0), ("c", D(2001, 1, 2), 30.0), ("c", D(2004, 2, 29), 20.0)]
    assert len(got) == 6


def test_model_without_a_past_is_empty(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    model = train_seasonal_model(nothing)
    assert model.count() == 0
    row = spark.createDataFrame([("a", D(2001, 1, 2), 0.0, 1.0, 1.0, 1.0)], SCHEMA)
    assert forecast_temperatures(row, model).where(F.col("forecast_max").isNull()).count() == 1
