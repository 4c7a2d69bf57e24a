"""Argument checks and column helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pluvia.functions import (
    date_argument,
    double_text,
    fixed_text,
    parse_decimal,
    parse_dmy,
    parse_ymd,
    year_argument,
)


@pytest.mark.parametrize(
    "value, expected",
    [
        ("2000/01/01", dt.date(2000, 1, 1)),
        (" 1996/2/9 ", dt.date(1996, 2, 9)),
        (dt.date(2024, 2, 29), dt.date(2024, 2, 29)),
        (dt.datetime(2024, 2, 29, 13, 0), dt.date(2024, 2, 29)),
    ],
)
def test_date_argument_accepts(value, expected):
    assert date_argument(value) == expected


@pytest.mark.parametrize("value", ["2001/02/29", "2019/13/01", "1996-02-29", "29/02/1996", "0000/01/01", "", None, 20000101])
def test_date_argument_rejects(value):
    with pytest.raises(ValueError):
        date_argument(value)


def test_year_argument():
    assert year_argument("+1996") == 1996 and year_argument(" 2019 ") == 2019 and year_argument(1962) == 1962
    assert year_argument(2030, year_range=None) == 2030
    for bad in ("1996.0", "19x6", True, 1961, "2020", ""):
        with pytest.raises(ValueError):
            year_argument(bad)


def test_column_parsers(spark):
    rows = [("01/02/1987", "1987/2/1", " 1.5e1 "), ("1/2/1987", "1987/02/30", "1e400"), ("31/02/1987", " 1987/12/31", "-.5")]
    df = spark.createDataFrame(rows, "dmy string, ymd string, num string")
    got = df.select(parse_dmy(F.col("dmy")), parse_ymd(F.col("ymd")), parse_decimal(F.col("num"))).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(1987, 2, 1), dt.date(1987, 2, 1), 15.0),
        (None, None, float("inf")),  # too large for a double: the parsers then treat it as malformed
        (None, dt.date(1987, 12, 31), -0.5),
    ]


def test_dates_are_exact(spark):
    good = {"29/02/2024": dt.date(2024, 2, 29), "01/01/0001": dt.date(1, 1, 1)}
    bad = ["29/02/1900", "01/01/0000", "01/01/2000\n", "01/01/20000", " 01/01/2000", "01-01-2000", "", None]
    df = spark.createDataFrame([(x,) for x in [*good, *bad]], "dmy string")
    assert [r[0] for r in df.select(parse_dmy(F.col("dmy"))).collect()] == [*good.values(), *[None] * len(bad)]


def test_number_text(spark):
    df = spark.createDataFrame([(0.1 + 0.2,), (1e-4,), (1e7,), (28.0,), (2.65,), (-0.0,)], "x double")
    got = [tuple(r) for r in df.select(double_text(F.col("x")), fixed_text(F.col("x"), 1)).collect()]
    assert got == [
        ("0.30000000000000004", "0.3"),
        ("1.0E-4", "0.0"),
        ("1.0E7", "10000000.0"),
        ("28.0", "28.0"),
        ("2.65", "2.7"),
        ("-0.0", "-0.0"),
    ]
