"""Lookups, summaries and forecasts on a small hand-made daily table."""

from __future__ import annotations

import datetime as dt

import pytest

from pluvia.operators import summaries
from pluvia.operators.climate import (
    calendar_day_climatology,
    daily_temperature_anomaly,
    forecast_backtest,
)
from pluvia.operators.summaries import (
    monthly_summary,
    monthly_summary_all_years,
    weather_on_date,
    yearly_summary,
)
from tests.helpers import DAILY, SCHEMA

D = dt.date


@pytest.fixture()
def daily(spark):
    return spark.createDataFrame(DAILY, SCHEMA)


def _tuples(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_weather_on_date(daily):
    rows = weather_on_date(daily, "2000/01/01").collect()
    assert [tuple(r) for r in rows] == [("83377", D(2000, 1, 1), 28.4, 17.3, 22.1, 5.2)]
    assert weather_on_date(daily, D(2000, 1, 3)).count() == 0


def test_weather_on_date_keeps_repeats(daily):
    assert weather_on_date(daily.unionByName(daily), "2000/1/1").count() == 2


@pytest.mark.parametrize("bad", ["2001/02/29", "2019/13/01", "1996-02-29", "29/02/1996", "x"])
def test_impossible_dates_are_rejected(daily, bad):
    with pytest.raises(ValueError):
        weather_on_date(daily, bad)


def test_yearly_summary(daily):
    cols = ["year", "max_temp", "min_temp", "avg_temp", "rainy_days"]
    assert _tuples(yearly_summary(daily), cols) == [
        (1999, 27.0, 18.0, 22.0, 0),
        (2000, 30.0, 15.0, 21.4, 2),
        (2001, 40.0, 17.4, 26.5, 2),
    ]


def test_monthly_summary(daily):
    cols = ["year", "month", "max_temp", "min_temp", "avg_temp", "rainy_days"]
    assert _tuples(monthly_summary(daily, 2000), cols) == [
        (2000, 1, 30.0, 16.0, 22.2, 1),
        (2000, 2, 26.0, 15.0, 20.0, 1),
    ]
    assert monthly_summary(daily, "1962").count() == 0


@pytest.mark.parametrize("bad", [1961, 2020, "19x6", "1996.0", ""])
def test_monthly_summary_rejects_years(daily, bad):
    with pytest.raises(ValueError):
        monthly_summary(daily, bad)


def test_monthly_rolls_up_to_yearly(daily):
    months = monthly_summary_all_years(daily).groupBy("station", "year").agg(
        {"rainy_days": "sum", "max_temp": "max", "min_temp": "min"}
    )
    got = _tuples(months, ["year", "sum(rainy_days)", "max(max_temp)", "min(min_temp)"])
    assert got == _tuples(yearly_summary(daily), ["year", "rainy_days", "max_temp", "min_temp"])


def test_anomaly(daily):
    rows = {r["obs_date"]: r for r in daily_temperature_anomaly(daily).collect()}
    assert rows[D(2000, 1, 1)]["clim_avg"] == pytest.approx(22.55)
    assert rows[D(2000, 1, 1)]["anomaly"] == pytest.approx(-0.45)
    assert rows[D(2000, 2, 29)]["anomaly"] == pytest.approx(0.0)


def test_backtest_uses_earlier_years_only(daily):
    row = forecast_backtest(daily).collect()[0]
    # Only 1 January 2001 has an earlier year (2000).
    assert row["scored"] == 1
    assert row["mae_max"] == pytest.approx(0.1)
    assert row["mae_avg"] == pytest.approx(0.9)
    assert row["mae_precipitation"] == pytest.approx(5.1)


def test_station_year_coverage(daily):
    from pluvia.operators.summaries import station_year_coverage

    got = {r["year"]: r for r in station_year_coverage(daily).collect()}
    assert (got[2000]["days"], got[2000]["calendar_days"]) == (3, 366)
    assert got[2001]["calendar_days"] == 365 and got[2001]["coverage"] == pytest.approx(2 / 365)
    assert (got[2001]["first_day"], got[2001]["last_day"]) == (D(2001, 1, 1), D(2001, 3, 1))


def test_monthly_rain_totals(daily):
    from pluvia.operators.summaries import monthly_rain_totals

    doubled = daily.unionByName(daily)
    got = {(r["year"], r["month"]): r for r in monthly_rain_totals(doubled).collect()}
    jan = got[(2000, 1)]
    assert (jan["total_precipitation"], jan["wettest_day"], jan["rainy_days"], jan["days"]) == (10.4, 5.2, 2, 4)


def _brute_force_spells(rows):
    """Longest run of consecutive dry days per (station, year), by walking the days."""
    out = {}
    dry = sorted((s, d) for s, d, p, *_ in rows if p == 0)
    for (s, d) in dry:
        key = (s, d.year)
        runs = out.setdefault(key, [])
        if runs and runs[-1][1] == d - dt.timedelta(days=1):
            runs[-1][1] = d
            runs[-1][2] += 1
        else:
            runs.append([d, d, 1])
    result = {}
    for key, runs in out.items():
        best = max(runs, key=lambda r: (r[2], -r[0].toordinal()))
        result[key] = (sum(r[2] for r in runs), best[2], best[0], best[1])
    return result


def test_dry_spells_against_brute_force(spark):
    import random

    from pluvia.operators.climate import dry_spells

    rng = random.Random(3)
    rows = []
    for station in ("s1", "s2"):
        day = D(1999, 12, 20)
        for _ in range(120):
            day += dt.timedelta(days=rng.choice([1, 1, 1, 2]))  # some days missing
            rows.append((station, day, rng.choice([0.0, 0.0, 0.0, 1.5]), 20.0, 10.0, 15.0))
    got = {
        (r["station"], r["year"]): (r["dry_days"], r["longest_spell"], r["spell_start"], r["spell_end"])
        for r in dry_spells(spark.createDataFrame(rows, SCHEMA)).collect()
    }
    assert got == _brute_force_spells(rows)


@pytest.mark.parametrize(
    "job, arg",
    [("weather_on_date", "2001/02/29"), ("forecast_day", "x"), ("forecast_week", "2019/13/01"),
     ("monthly_summary", 2020), ("raw_weather_on_date", "1996-02-29"), ("raw_monthly_summary", "19x6")],
)
def test_jobs_reject_arguments_before_reading(job, arg):
    from pluvia.plans import jobs

    # No session and no folder: the argument must fail before anything is read.
    with pytest.raises(ValueError):
        getattr(jobs, job)(None, "/nowhere", arg)


def test_levels_agree_with_the_summaries_of_one_level(spark):
    daily = spark.createDataFrame(DAILY * 2 + [("90417", D(2000, 1, 1), 1.0, 9.0, 5.0, 7.0)], SCHEMA)
    levels = summaries.summary_levels(daily)
    columns = ["station", "year", "max_temp", "min_temp", "avg_temp", "rainy_days"]
    yearly = levels.where("level = 'station year'").select(*columns)
    assert sorted(yearly.collect()) == sorted(summaries.yearly_summary(daily).collect())
    monthly = levels.where("level = 'station month'").select(*columns, "month")
    assert sorted(monthly.collect()) == sorted(summaries.monthly_summary_all_years(daily).collect())
    (network,) = levels.where("level = 'network'").collect()
    assert (network.station, network.year, network.days, network.max_temp, network.min_temp) == (None, None, 13, 40.0, 5.0)
    assert summaries.summary_levels(daily.limit(0)).count() == 0
