"""Breaks, filled gaps, similar weeks and percentiles against plain versions, on made-up records."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from pluvia.operators import analogues, breaks, gaps
from pluvia.plans import jobs, percentiles
from tests.helpers import SCHEMA

D = dt.date
MEASURES = ("max_temp", "min_temp", "avg_temp", "precipitation")


def _daily(spark, temps: dict[tuple[str, dt.date], float]):
    rows = [(s, d, round(t % 3, 1), t + 5, t - 4, t) for (s, d), t in temps.items()]
    return spark.createDataFrame(rows, SCHEMA)


def every_cutting(n: int, least: int):
    """All ways to cut n values into runs of at least so many."""
    yield [0]
    for first in range(least, n - least + 1):
        for rest in every_cutting(n - first, least):
            yield [0] + [first + r for r in rest]


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_those_of_an_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal(17) + np.repeat(rng.choice([-2, 0, 3], 3), [6, 6, 5])
    if seed == 0:
        x = np.zeros(17)
    price = np.mean(np.diff(x) ** 2) * math.log(len(x))

    def cost(starts):
        runs = [x[a:b] for a, b in zip(starts, [*starts[1:], len(x)])]
        return round(sum(((r - r.mean()) ** 2).sum() + price for r in runs), 9), len(runs), starts

    assert breaks.cut_series(x, least=3) == min(map(cost, every_cutting(len(x), 3)))[2]


def test_a_planted_shift_is_found_and_a_steady_station_has_none(spark):
    draw, temps = random.Random(1), {}
    for i, month in enumerate(D(1990 + m // 12, m % 12 + 1, 15) for m in range(240)):
        season = 10 * math.cos(month.month)
        temps["moved", month] = 20 + season + draw.gauss(0, 0.3) + (2 if i >= 100 else 0)
        temps["steady", month] = 20 + season + draw.gauss(0, 0.3)
    rows = breaks.station_breaks(_daily(spark, temps)).orderBy("station", "first_month").collect()
    assert [(r.station, r.first_month, r.months) for r in rows] == [("moved", D(1990, 1, 1), 100), ("moved", D(1998, 5, 1), 140), ("steady", D(1990, 1, 1), 240)]
    assert rows[0].shift is None and abs(rows[1].shift - 2) < 0.2


def plain_fill(temps, top=10, least=100):
    """Gaps filled as described, with dictionaries and loops."""
    by_month = defaultdict(list)
    for (s, d), t in temps.items():
        by_month[s, d.month].append(t)
    odd = defaultdict(dict)
    for (s, d), t in temps.items():
        odd[s][d] = t - fmean(by_month[s, d.month])
    near = {}
    for s in odd:
        found = []
        for o in odd:
            shared = [d for d in odd[s] if d in odd[o]]
            if o != s and len(shared) >= least:
                r = np.corrcoef([odd[s][d] for d in shared], [odd[o][d] for d in shared])[0, 1]
                if r > 0:
                    found.append((-round(r, 12), o))
        near[s] = sorted(found)[:top]
    out = {}
    for s in odd:
        day = min(odd[s])
        while day <= max(odd[s]):
            known = temps.get((s, day))
            guesses = [-r * odd[o][day] for r, o in near[s] if day in odd[o]]
            usual = fmean(by_month[s, day.month]) if by_month[s, day.month] else None
            out[s, day] = (known, False) if known is not None else (usual if usual is None else usual + (fmean(guesses) if guesses else 0), True)
            day += dt.timedelta(1)
    return out


def test_filled_gaps_equal_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(gaps, "BLOCK_STATIONS", 3)  # several blocks
    draw, temps = random.Random(2), {}
    for i in range(230):
        day, weather = D(2001, 3, 1) + dt.timedelta(i), draw.gauss(0, 3)
        for s in range(9):
            if draw.random() < (0.3 if s == 8 else 0.85) and not (s == 7 and day.month == 5):
                temps[f"s{s}", day] = round(15 + weather * (s % 4 - 1) + draw.gauss(0, 1), 1)
    temps |= {("copy", d): t for (s, d), t in temps.items() if s == "s3"}
    got = {(r.station, r.obs_date): (r.avg_temp, r.filled) for r in gaps.fill_missing_days(_daily(spark, temps), 4).collect()}
    want = plain_fill(temps, 4)
    assert got.keys() == want.keys()
    for key, (value, filled) in want.items():
        assert got[key][1] == filled
        assert got[key][0] == value if value is None else math.isclose(got[key][0], value, abs_tol=1e-9)


def test_stations_with_the_same_weather_fill_each_others_gaps(spark):
    draw, temps = random.Random(4), {}
    for i in range(400):
        day, weather = D(2001, 1, 1) + dt.timedelta(i), draw.gauss(0, 4)
        temps |= {(f"s{s}", day): 15 + weather + draw.gauss(0, 0.5) for s in range(5)}
    hidden = dict(draw.sample(sorted(temps.items()), 150))
    rest = {k: t for k, t in temps.items() if k not in hidden}
    months = defaultdict(list)
    for (s, d), t in rest.items():
        months[s, d.month].append(t)
    filled = {(r.station, r.obs_date): r.avg_temp for r in gaps.fill_missing_days(_daily(spark, rest)).where("filled").collect()}
    ours, usual = zip(*[(abs(filled[k] - t), abs(fmean(months[k[0], k[1].month]) - t)) for k, t in hidden.items() if k in filled])
    assert len(ours) > 140 and fmean(ours) < fmean(usual) / 3


def plain_week_forecast(rows, top=10):
    """Similar weeks by trying every week of every station."""
    day = dt.timedelta(1)
    values = defaultdict(lambda: defaultdict(list))
    for s, d, p, mx, mn, av in rows:
        values[s][d].append((mx, mn, av, p))
    mean = {s: {d: np.mean(v, axis=0) for d, v in days.items()} for s, days in values.items()}
    runs = lambda s, n: [d for d in mean[s] if all(d + i * day in mean[s] for i in range(n))]
    out = {}
    for s in mean:
        if not (current := runs(s, 7)):
            continue
        start = max(current)
        now = np.array([mean[s][start + i * day][:3] for i in range(7)])
        past = [
            (round(float(((np.array([mean[o][d + i * day][:3] for i in range(7)]) - now) ** 2).sum()), 6), o, d)
            for o in mean
            for d in runs(o, 14)
            if d.month == start.month and d + 14 * day <= start
        ]
        best = sorted(past)[:top]
        for i in range(7) if best else ():
            out[s, start + (7 + i) * day] = np.mean([mean[o][d + (7 + i) * day] for _, o, d in best], axis=0)
    return out


def _same_forecast(got, want):
    assert {(r.station, r.forecast_date) for r in got} == want.keys()
    for r in got:
        np.testing.assert_allclose([r[m] for m in MEASURES], want[r.station, r.forecast_date], atol=1e-9)


def test_week_forecasts_equal_an_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(analogues, "BLOCK_STATIONS", 2)
    draw, rows = random.Random(5), []
    for s, i in itertools.product(range(5), range(500)):
        if draw.random() < 0.97:
            t = float(draw.randint(10, 14))  # few values, so that distances tie
            rows += [(f"s{s}", D(1999, 1, 1) + dt.timedelta(i), float(i % 4), t + 5, t - 5, t)] * draw.choice([1, 1, 1, 2])
    rows += [("short", D(2000, 1, i), 0.0, 1.0, 1.0, 1.0) for i in range(1, 6)]
    daily = spark.createDataFrame(rows, SCHEMA)
    _same_forecast(analogues.similar_week_forecast(daily).collect(), plain_week_forecast(rows))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_equal_the_plain_versions(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = [tuple(r) for r in jobs.archived_daily(spark, root).collect()]
    _same_forecast(jobs.similar_week_forecast(spark, root).collect(), plain_week_forecast(rows))
    temps = defaultdict(list)
    for s, d, *_, t in rows:
        temps[s, d].append(t)
    got = {(r.station, r.obs_date): (r.avg_temp, r.filled) for r in jobs.fill_missing_days(spark, root).collect()}
    want = plain_fill({k: fmean(v) for k, v in temps.items()})
    assert got.keys() == want.keys()
    assert all(got[k][1] == f and (got[k][0] == v or math.isclose(got[k][0], v, abs_tol=1e-9)) for k, (v, f) in want.items())


def _right(p, value, temps):
    below, upto = sum(t < value for t in temps), sum(t <= value for t in temps)
    return below <= (p + 0.01) * len(temps) and upto >= (p - 0.01) * len(temps)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_percentiles_meet_the_allowed_error(spark, data_dir, scale):
    temps = defaultdict(list)
    for r in jobs.archived_daily(spark, f"{data_dir}/{scale}").select("station", "obs_date", "avg_temp").collect():
        temps[r.station, r.obs_date.month].append(r.avg_temp)
    rows = jobs.temperature_percentiles(spark, f"{data_dir}/{scale}").collect()
    assert {(r.station, r.month): r.days for r in rows} == {k: len(v) for k, v in temps.items()}
    right = [_right(p, r[f"p{round(100 * p)}"], temps[r.station, r.month]) for r in rows for p in (0.1, 0.5, 0.9)]
    assert sum(right) >= 0.99 * len(right)


def test_a_year_added_again_replaces_itself(spark, tmp_path):
    draw = random.Random(6)
    temps = {("a", D(y, 1, 1) + dt.timedelta(i)): draw.gauss(15, 5) for y in range(1900, 2000) for i in range(31)}
    daily, store = _daily(spark, temps), str(tmp_path / "store")
    percentiles.add_years(daily, store)
    percentiles.add_years(daily.where("year(obs_date) = 1950"), store)
    (row,) = percentiles.temperature_percentiles(spark, store).collect()
    assert row.days == 3100 and all(_right(p, row[f"p{round(100 * p)}"], list(temps.values())) for p in (0.1, 0.5, 0.9))


def test_empty_records_give_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    for job in (breaks.station_breaks, gaps.fill_missing_days, analogues.similar_week_forecast):
        assert job(nothing).count() == 0
