"""Cleaning raw lines into the daily table, and the audits around it."""

from __future__ import annotations

import datetime as dt

import pytest

from pluvia.operators.cleaning import (
    clean_observations,
    rejected_station_days,
    repeated_lines,
    station_day_sums,
)
from pluvia.plans import runs
from pluvia.plans.runs import MalformedLineError, clean_strict
from pluvia.sources.observations import parse_observations
from tests.helpers import lines_frame, obs_line

LINES = [
    "Estacao;Data;Hora",
    # 1 January 2000, spread over three lines
    obs_line(date="01/01/2000", mx="28.4", avg="22.1"),
    obs_line(date="01/01/2000", precip="5.2", mn="17.3"),
    obs_line(date="01/01/2000"),
    # a negative minimum: dropped
    obs_line(date="02/01/2000", precip="4.0", mx="12.0", mn="-1.0", avg="5.0"),
    # no minimum at all: the summed minimum is 0, dropped
    obs_line(date="03/01/2000", mx="29.0", avg="21.0"),
    # the same line twice: counted twice
    obs_line(date="01/03/2001", precip="1.0", mx="20.0", mn="10.0", avg="15.0"),
    obs_line(date="01/03/2001", precip="1.0", mx="20.0", mn="10.0", avg="15.0"),
    # sums of tenths stay exact
    obs_line(date="04/01/2000", precip="0.1", mx="30.0", mn="10.0", avg="20.0"),
    obs_line(date="04/01/2000", precip="0.2"),
    # another station sharing the prefix, one with a leading space, one unrelated
    obs_line(station="904170", date="01/01/2000", mx="33.0", mn="24.0", avg="28.0"),
    obs_line(station=" 90417", date="01/01/2000", mx="33.0", mn="24.0", avg="28.0"),
    obs_line(station="10001", date="01/01/2000", mx="33.0", mn="24.0", avg="28.0"),
    # a malformed line and a short one of the station: skipped
    obs_line(date="05/01/2000", mx="NaN", mn="1.0", avg="2.0"),
    obs_line(date="06/01/2000", fields=18),
]


@pytest.fixture()
def lines(spark):
    return lines_frame(spark, LINES)


def _by_key(rows):
    return {(r["station"], r["obs_date"]): r for r in rows}


def test_prefix_cleaning(lines):
    got = _by_key(clean_observations(lines, "90417").collect())
    d = dt.date
    assert set(got) == {
        ("90417", d(2000, 1, 1)),
        ("90417", d(2001, 3, 1)),
        ("90417", d(2000, 1, 4)),
        ("904170", d(2000, 1, 1)),
    }
    first = got[("90417", d(2000, 1, 1))]
    assert (first["precipitation"], first["max_temp"], first["min_temp"], first["avg_temp"]) == (5.2, 28.4, 17.3, 22.1)
    twice = got[("90417", d(2001, 3, 1))]
    assert (twice["precipitation"], twice["max_temp"], twice["min_temp"], twice["avg_temp"]) == (2.0, 40.0, 20.0, 30.0)
    assert got[("90417", d(2000, 1, 4))]["precipitation"] == 0.3


def test_all_stations_keep_station_text(lines):
    stations = {r["station"] for r in clean_observations(lines, None).collect()}
    assert stations == {"90417", "904170", " 90417", "10001"}


def test_line_order_does_not_matter(lines):
    shuffled = lines.orderBy("value").repartition(3)
    assert sorted(clean_observations(shuffled, "90417").collect()) == sorted(
        clean_observations(lines, "90417").collect()
    )


def test_rejected_days_with_missing_flags(lines):
    got = _by_key(rejected_station_days(lines, "90417").collect())
    assert set(got) == {("90417", dt.date(2000, 1, 2)), ("90417", dt.date(2000, 1, 3))}
    no_min = got[("90417", dt.date(2000, 1, 3))]
    assert (no_min["min_temp"], no_min["missing_min"], no_min["missing_max"]) == (0.0, True, False)
    assert got[("90417", dt.date(2000, 1, 2))]["min_temp"] == -1.0


def test_station_day_sums_count_lines(lines):
    sums = _by_key(station_day_sums(parse_observations(lines, "90417")).collect())
    assert sums[("90417", dt.date(2000, 1, 1))]["lines"] == 3
    assert sums[("90417", dt.date(2001, 3, 1))]["lines"] == 2


def test_repeated_lines(spark, lines):
    twice = lines.unionByName(lines_frame(spark, LINES[6:7], "raw/t/other.txt"))
    got = {r["value"]: (r["occurrences"], r["files"]) for r in repeated_lines(twice).collect()}
    assert got == {LINES[6]: (3, 2)}


def test_strict_cleaning_refuses_malformed_lines(spark, lines, scratch):
    with pytest.raises(Exception, match="bad_number in raw/t/obs_test_1.txt line 14"):
        clean_strict(lines, "90417").collect()
    clean = lines.where(~lines.value.contains("NaN"))
    assert sorted(clean_strict(clean, "90417").collect()) == sorted(clean_observations(lines, "90417").collect())
    # A strict run that fails writes nothing.
    source, out = f"{scratch}/lines", f"{scratch}/daily"
    lines.write.parquet(source)
    with pytest.raises(MalformedLineError, match="line 14"):
        runs.clean_to_table(spark, source, out, prefix="90417", strict=True)
    import os

    assert not os.path.exists(os.path.join(out, "_SUCCESS"))


def test_higher_floor_drops_more_days(lines):
    assert clean_observations(lines, "90417", temp_floor=18.0).count() == 2


def test_late_line_audit(spark):
    from pluvia.operators.cleaning import late_line_audit

    t1, t2 = dt.datetime(2000, 1, 10), dt.datetime(2003, 5, 1)
    rows = [
        (obs_line(date="01/01/2000", mx="28.0", avg="20.0"), t1),
        (obs_line(date="01/01/2000", mn="15.0"), t2),              # completes the day later
        (obs_line(date="02/01/2000", mx="28.0", mn="15.0", avg="20.0"), t1),
        (obs_line(date="02/01/2000", mx="-30.0"), t2),             # spoils the day later
        (obs_line(date="03/01/2000", mx="28.0", mn="15.0", avg="20.0"), t1),  # one delivery only
    ]
    lines = spark.createDataFrame(rows, "value string, arrived_at timestamp_ntz")
    got = {r["obs_date"]: r for r in late_line_audit(lines).collect()}
    assert set(got) == {dt.date(2000, 1, 1), dt.date(2000, 1, 2)}
    first = got[dt.date(2000, 1, 1)]
    assert (first["deliveries"], first["first_min"], first["min_temp"]) == (2, 0.0, 15.0)
    assert (first["valid_first"], first["valid_final"]) == (False, True)
    second = got[dt.date(2000, 1, 2)]
    assert (second["valid_first"], second["valid_final"], second["max_temp"]) == (True, False, -2.0)
