"""Heaviest 24-hour rain, temperature trends, refreshed archives and keywords on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pluvia.operators.cleaning import refresh_daily
from pluvia.operators.climate import temperature_trend
from pluvia.operators.rainfall import heaviest_rain_24h
from pluvia.operators.words import book_keywords
from pluvia.sinks import daily_tsv_lines
from pluvia.sources.daily import parse_written_daily
from tests.helpers import DAILY, SCHEMA, lines_frame

D = dt.date


def _reading(date: str, time: str, rain: str, rest: str = "") -> str:
    return ";".join(["90417", date, time, rain, *[""] * 14, rest])


def test_rain_crosses_midnight_and_the_year_end(spark):
    lines = [
        _reading("31/12/1999", "1200", "5.0"),
        _reading("31/12/1999", "1300", "0.1"),
        _reading("31/12/1999", "1300", "0.1"),  # a copy adds nothing
        _reading("31/12/1999", "1300", "0.2", "x"),  # another line of the same minute counts
        _reading("01/01/2000", "1159", "7.0"),
        _reading("01/01/2000", "1200", "0.0"),
        _reading("01/01/2000", "2400", "99"),
        _reading("01/01/2000", "1201", "NaN"),
    ]
    rows = heaviest_rain_24h(lines_frame(spark, lines)).orderBy("year").collect()
    assert [tuple(r) for r in rows] == [
        ("90417", 1999, 5.3, dt.datetime(1999, 12, 31, 13)),
        ("90417", 2000, 12.3, dt.datetime(2000, 1, 1, 11, 59)),
    ]


def test_trend_ignores_seasons_and_constants(spark):
    days = [("a", D(y, m, 1), 0.0, 0.0, 0.0, 10.0 * m + 0.1 * (y - 1990)) for y in range(1990, 2010) for m in (1, 7)]
    daily = spark.createDataFrame([*days, ("b", D(2000, 1, 1), 0.0, 0.0, 0.0, 1.0)], SCHEMA)
    a, b = temperature_trend(daily).orderBy("station").collect()
    assert a.days == 40 and a.trend == pytest.approx(1.0, rel=0.01) and 0 < a.std_error < 0.01
    assert (b.days, b.trend, b.std_error) == (1, None, None)
    warmer = temperature_trend(daily.withColumn("avg_temp", F.col("avg_temp") + 100)).orderBy("station").first()
    assert warmer.trend == pytest.approx(a.trend) and warmer.std_error == pytest.approx(a.std_error, rel=1e-6)


def test_refresh_marks_what_changed(spark):
    fresh = spark.createDataFrame([("a", D(2000, 1, 1), 0.0, 3.0, 1.0, 2.0), ("a", D(2000, 1, 2), 0.0, 3.0, 1.0, 2.0)], SCHEMA)
    old = [("a", D(2000, 1, 1), 9.0, 9.0, 9.0, 9.0, "f", 1), ("b", D(2000, 1, 1), 1.0, 1.0, 1.0, 1.0, "f", 2), ("b", D(2000, 1, 1), 2.0, 2.0, 2.0, 2.0, "f", 10)]
    archived = spark.createDataFrame(old, SCHEMA + ", src_file string, line_no bigint")
    rows = refresh_daily(fresh, archived).orderBy("station", "obs_date").collect()
    assert [(r.station, r.obs_date.day, r.avg_temp, r.change) for r in rows] == [("a", 1, 2.0, "replaced"), ("a", 2, 2.0, "added"), ("b", 1, 2.0, "kept")]


def test_written_text_reads_back_whatever_the_station_code(spark):
    daily = spark.createDataFrame([*DAILY, ("x_1\t2_", D(2000, 1, 1), 1e-4, 1e7, 0.1, 2.0), ("", D(2000, 1, 1), 1.0, 1.0, 1.0, 1.0)], SCHEMA)
    assert sorted(parse_written_daily(daily_tsv_lines(daily)).collect()) == sorted(daily.collect())


def test_keywords_are_rare_elsewhere_and_copies_do_not_count(spark):
    first = lines_frame(spark, ["rain rain sun", "the the the the"], "a.txt")
    second = lines_frame(spark, ["the moon"], "b.txt")
    rows = book_keywords(first.unionByName(second).unionByName(first), top=2).orderBy("src_file", "rank").collect()
    assert [(r.src_file, r["rank"], r.word, r.occurrences, r.score) for r in rows] == [
        ("a.txt", 1, "rain", 2, 1.386294), ("a.txt", 2, "sun", 1, 0.693147), ("b.txt", 1, "moon", 1, 0.693147), ("b.txt", 2, "the", 1, 0.0),
    ]
