"""Builders of small made-up line tables and daily tables for the tests."""

from __future__ import annotations

import datetime as dt


def obs_line(station="90417", date="01/01/2000", precip="", mx="", mn="", avg="", fields=19, tail=""):
    """A made-up raw observation line with the given fields filled in."""
    f = [""] * fields
    f[0], f[1], f[2] = station, date, "0000"
    values = {3: precip, 6: mx, 7: mn, 16: avg}
    for i, v in values.items():
        if i < fields:
            f[i] = v
    return ";".join(f) + tail


def lines_frame(spark, values, src_file="raw/t/obs_test_1.txt"):
    """A line table (src_file, line_no, value) from a list of line texts."""
    rows = [(src_file, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "src_file string, line_no bigint, value string")


D = dt.date
# A made-up daily table: one station, rows on year ends, a leap day and two
# years of 1 January, so that means land on rounding ties.
DAILY = [
    ("83377", D(2000, 1, 1), 5.2, 28.4, 17.3, 22.1),
    ("83377", D(2001, 1, 1), 0.1, 28.5, 17.4, 23.0),
    ("83377", D(2001, 3, 1), 2.0, 40.0, 20.0, 30.0),
    ("83377", D(2000, 1, 2), 0.0, 30.0, 16.0, 22.2),
    ("83377", D(2000, 2, 29), 1.0, 26.0, 15.0, 20.0),
    ("83377", D(1999, 12, 31), 0.0, 27.0, 18.0, 22.0),
]
SCHEMA = "station string, obs_date date, precipitation double, max_temp double, min_temp double, avg_temp double"
