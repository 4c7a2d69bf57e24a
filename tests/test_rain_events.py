"""Rain events and return levels against plain Python, on made-up readings."""

from __future__ import annotations

import datetime as dt
import math
import random

from pluvia.operators.rainfall import rain_events, rain_return_levels
from tests.helpers import SCHEMA


def _line(station, at, rain):
    """A made-up rain-gauge reading."""
    return ";".join([station, f"{at:%d/%m/%Y}", f"{at:%H%M}", str(rain), *[""] * 15])


def plain_events(readings, hours=6):
    events = []
    for station in sorted({s for s, _, _ in readings}):
        last = None
        for _, at, rain in sorted(r for r in set(readings) if r[0] == station and r[2] > 0):
            if last is None or at - last >= dt.timedelta(hours=hours):
                events.append([station, at, at, 0, 0, 0])
            e, last = events[-1], at
            e[2:] = [at, e[3] + 1, round(e[4] + rain, 6), max(e[5], rain)]
    return [tuple(e) for e in events]


def test_events_equal_a_plain_walk_through_time(spark):
    draw, readings = random.Random(3), []
    for station in ("1", "2"):
        at = dt.datetime(1999, 12, 31, 20, 0)
        for _ in range(1500):
            at += dt.timedelta(minutes=draw.choice([0, 1, 30, 200, 359, 360, 361, 3000]))
            readings.append((station, at, draw.choice([0, 0.1, 0.2, 1.3])))
    rows = [(_line(*r),) for r in readings + readings[:100]]
    draw.shuffle(rows)
    got = rain_events(spark.createDataFrame(rows, "value string").repartition(6)).orderBy("station", "started_at").collect()
    assert [(r.station, r.started_at, r.ended_at, r.readings, round(r.rain, 6), r.strongest) for r in got] == plain_events(readings)


def test_an_event_longer_than_a_part_stays_whole(spark):
    start = dt.datetime(2000, 1, 1)
    rows = [(_line("1", start + dt.timedelta(hours=5 * i), 0.1),) for i in range(400)]  # 83 days of rain
    (event,) = rain_events(spark.createDataFrame(rows, "value string")).collect()
    assert (event.started_at, event.readings, event.rain) == (start, 400, 40.0)


def test_return_levels_equal_the_formula(spark):
    amounts = [0.0] * 180 + [float(i) for i in range(1, 21)] + [-3.0, 2500.0]
    rows = [("1", dt.date(2000, 1, 1) + dt.timedelta(i), a, 1.0, 1.0, 1.0) for i, a in enumerate(amounts)] + [("dry", dt.date(2000, 1, 1), 0.0, 1.0, 1.0, 1.0)]
    got = {r.station: r for r in rain_return_levels(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got["1"].days, got["1"].threshold) == (200, 16.0)
    assert math.isclose(got["1"].rain_50y, 16 + 2.5 * math.log(50 * 365.25 * 4 / 200))
    assert tuple(got["dry"])[1:] == (1, 0.0, None, None, None)
    twice = spark.createDataFrame(rows * 2, SCHEMA)
    assert {r.station: tuple(r)[2:] for r in rain_return_levels(twice).collect()} == {s: tuple(r)[2:] for s, r in got.items()}
