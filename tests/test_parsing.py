"""Classification of raw observation lines and archived daily lines."""

from __future__ import annotations

import datetime as dt

from pluvia.sources.daily import classify_daily_lines, daily_line_quarantine, parse_daily
from pluvia.sources.observations import (
    classify_observation_lines,
    observation_quarantine,
    parse_observations,
)
from tests.helpers import lines_frame, obs_line


CASES = [
    ("\ufeffEstacao;Data;Hora", "skip"),
    ("Estacao;Data;Hora;Chuva", "skip"),
    ("", "skip"),
    (" \t ", "skip"),
    ("\r", "skip"),
    (obs_line(mx="28.4", avg="22.1"), "ok"),
    (obs_line(mx="28.4", avg="22.1", tail=";x;y"), "ok"),  # 21 fields: the rest stays in the last
    (obs_line(fields=18), "short"),
    (obs_line(date="31/02/1987"), "bad_date"),
    (obs_line(date="1/2/1987"), "bad_date"),
    (obs_line(date="1987-02-01"), "bad_date"),
    (obs_line(date="01/02/87"), "bad_date"),
    (obs_line(mx="18,5"), "bad_number"),
    (obs_line(mn="NaN"), "bad_number"),
    (obs_line(avg="-"), "bad_number"),
    (obs_line(precip="//"), "bad_number"),
    (obs_line(mx="1.5.2"), "bad_number"),
    (obs_line(mx="Infinity"), "bad_number"),
    (obs_line(mx=" 21.4 "), "ok"),
    (obs_line(station=" 90417", mx="20.0"), "ok"),
    (obs_line(mx="20.0", tail="\r"), "ok"),
]


def test_observation_line_status(spark):
    df = classify_observation_lines(lines_frame(spark, [c[0] for c in CASES]))
    got = {r["line_no"]: r["status"] for r in df.collect()}
    assert [got[i + 1] for i in range(len(CASES))] == [c[1] for c in CASES]


def test_parsed_values_and_nulls(spark):
    rows = parse_observations(
        lines_frame(spark, [obs_line(mx=" 21.4 ", precip="0", avg="-0.3"), obs_line(station=" 90417", mn="1e1")])
    ).orderBy("line_no").collect()
    assert (rows[0]["station"], rows[0]["obs_date"]) == ("90417", dt.date(2000, 1, 1))
    assert (rows[0]["precipitation"], rows[0]["max_temp"], rows[0]["min_temp"], rows[0]["avg_temp"]) == (
        0.0, 21.4, None, -0.3,
    )
    assert rows[1]["station"] == " 90417" and rows[1]["min_temp"] == 10.0


def test_prefix_keeps_lines_starting_with_it(spark):
    lines = lines_frame(spark, [obs_line("90417"), obs_line("904170"), obs_line(" 90417"), obs_line("10001")])
    stations = sorted(r["station"] for r in parse_observations(lines, "90417").collect())
    assert stations == ["90417", "904170"]


def test_quarantine_reasons_once_per_line(spark):
    values = [obs_line(fields=18), obs_line(date="31/02/1987"), obs_line(mx="NaN"), obs_line(mx="1.0")]
    once = lines_frame(spark, values)
    twice = once.unionByName(once)  # the same file delivered twice
    got = sorted((r["line_no"], r["reason"]) for r in observation_quarantine(twice).collect())
    assert got == [(1, "short"), (2, "bad_date"), (3, "bad_number")]


DAILY_CASES = [
    ("90417_01/01/2000\t5.2\t28.4\t17.3\t22.1", "ok"),
    ("90417_01/01/2000\t0.0\t1.0E-4\t5.300000000000001\t1.0E7\r", "ok"),
    ("", "skip"),
    (" \t\r", "skip"),
    ("90417_01/01/2000\t5.2\t28.4\t17.3", "short"),
    ("90417_01/01/2000\t5.2\t28.4\t17.3\t22.1\textra", "bad_number"),
    ("90417_01/01/2000\t5.2\t28.4\t17.3\t22.1\t", "ok"),  # the trailing tab is trimmed away
    ("90417-01/01/2000\t5.2\t28.4\t17.3\t22.1", "bad_key"),
    ("90417_31/02/1990\t5.2\t28.4\t17.3\t22.1", "bad_key"),
    ("90417_1990/02/01\t5.2\t28.4\t17.3\t22.1", "bad_key"),
    ("90417_01/01/2000\tNaN\t28.4\t17.3\t22.1", "bad_number"),
    ("90417_01/01/2000\t5.2\tInfinity\t17.3\t22.1", "bad_number"),
    ("90417_01/01/2000\t5.2\t28.4\tn/a\t22.1", "bad_number"),
    ("90417_01/01/2000\t1,5\t28.4\t17.3\t22.1", "bad_number"),
    ("90417_01/01/2000\t\t28.4\t17.3\t22.1", "bad_number"),
    ("90417_01/01/2000\tnp.float64(1.2)\t28.4\t17.3\t22.1", "bad_number"),
    ("a_b_02/01/2000\t1\t2\t3\t4", "bad_key"),
]


def test_daily_line_status(spark):
    df = classify_daily_lines(lines_frame(spark, [c[0] for c in DAILY_CASES], "daily/part-r-00000"))
    got = {r["line_no"]: r["status"] for r in df.collect()}
    assert [got[i + 1] for i in range(len(DAILY_CASES))] == [c[1] for c in DAILY_CASES]


def test_daily_numbers_as_written_and_repeats_kept(spark):
    values = [DAILY_CASES[1][0], DAILY_CASES[0][0], DAILY_CASES[0][0]]
    rows = parse_daily(lines_frame(spark, values, "daily/x")).collect()
    assert len(rows) == 3
    odd = [r for r in rows if r["max_temp"] != 28.4][0]
    assert (odd["max_temp"], odd["min_temp"], odd["avg_temp"]) == (0.0001, 5.300000000000001, 1e7)


def test_daily_quarantine_excludes_blank_lines(spark):
    df = daily_line_quarantine(lines_frame(spark, [c[0] for c in DAILY_CASES], "daily/x"))
    reasons = sorted(r["reason"] for r in df.collect())
    expected = sorted(c[1] for c in DAILY_CASES if c[1] not in ("ok", "skip"))
    assert reasons == expected


def test_null_lines_are_skipped(spark):
    df = spark.createDataFrame([("f", 1, None)], "src_file string, line_no bigint, value string")
    assert [r["status"] for r in classify_observation_lines(df).collect()] == ["skip"]
    assert [r["status"] for r in classify_daily_lines(df).collect()] == ["skip"]


def test_on_error_fail_stops_on_malformed_lines(spark):
    import pytest

    good = lines_frame(spark, [obs_line(mx="20.0"), obs_line(fields=18), "Estacao;x"])
    assert parse_observations(good, on_error="fail").count() == 1  # short lines are only skipped
    bad = lines_frame(spark, [obs_line(mx="20.0"), obs_line(mx="18,5")])
    with pytest.raises(Exception, match="malformed observation line: bad_number in raw/t/obs_test_1.txt line 2"):
        parse_observations(bad, on_error="fail").collect()
    daily = lines_frame(spark, ["90417_01/01/2000\t1\t2\t3\t4", "90417_01/01/2000\t1\t2\t3"], "daily/x")
    with pytest.raises(Exception, match="malformed daily line: short in daily/x line 2"):
        parse_daily(daily, on_error="fail").collect()
    assert parse_daily(daily.limit(1), on_error="fail").count() == 1
    with pytest.raises(ValueError):
        parse_daily(daily, on_error="ignore")
