"""Answers as they could be given when they were asked, on made-up deliveries."""

from __future__ import annotations

import datetime as dt

from pluvia.operators.as_known import answers_as_known, day_versions
from tests.helpers import obs_line

AT = dt.datetime


def _lines(spark, rows):
    return spark.createDataFrame([(v, t) for v, t in rows], "value string, arrived_at timestamp_ntz")


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, choice int, arg string, submitted_at timestamp_ntz")


def reading(date, mx, mn, avg, precip="", station="7"):
    return obs_line(station, date, precip, mx, mn, avg)


def test_later_lines_change_only_the_revised_flag(spark):
    early = [
        (reading("05/03/2000", "30", "20", "25", "1"), AT(2000, 4, 1)),
        (reading("05/03/2001", "20", "10", "15"), AT(2001, 4, 1)),
        (reading("05/03/2001", "", "", "", "4"), AT(2005, 1, 1)),  # rain that was reported years later
    ]
    late = [(reading("05/03/1999", "10", "5", "8"), AT(2030, 1, 1)), (reading("06/03/2000", "9", "8", "7"), AT(2030, 1, 1))]
    asked = _requests(
        spark,
        [
            (1, 4, "2010/3/5", AT(2000, 4, 1)),  # at the very moment of arrival
            (2, 4, "2010/3/5", AT(2003, 1, 1)),
            (3, 4, "2010/3/5", AT(2010, 1, 1)),
            (4, 1, "2001/03/05", AT(2003, 1, 1)),
            (5, 1, "2001/3/5 ", AT(2010, 1, 1)),
            (6, 1, "2001/03/05", AT(2001, 3, 31)),  # nothing was known
            (7, 2, None, AT(2010, 1, 1)),
            (8, 1, "2000/03/06", AT(2010, 1, 1)),
        ],
    )
    answer = lambda lines: {r.request_id: tuple(r)[4:] for r in answers_as_known(asked, _lines(spark, lines)).collect()}
    first = answer(early)
    assert first == {
        1: (30.0, 20.0, 25.0, 1.0, True),
        2: (25.0, 15.0, 20.0, 0.5, True),
        3: (25.0, 15.0, 20.0, 2.5, False),
        4: (20.0, 10.0, 15.0, 0.0, True),
        5: (20.0, 10.0, 15.0, 4.0, False),
    }
    assert answer(early + late) == {**first, 3: (*first[3][:4], True)}


def test_a_day_can_stop_to_qualify(spark):
    lines = [(reading("05/03/2000", "3", "2", "2"), AT(2000, 4, 1)), (reading("05/03/2000", "", "-9", ""), AT(2001, 1, 1))]
    asked = _requests(spark, [(1, 1, "2000/03/05", AT(2000, 5, 1)), (2, 1, "2000/03/05", AT(2001, 5, 1)), (3, 4, "2000/03/05", AT(2000, 5, 1))])
    assert [(r.request_id, r.revised) for r in answers_as_known(asked, _lines(spark, lines)).orderBy("request_id").collect()] == [(1, True), (3, True)]
    versions = day_versions(_lines(spark, lines)).orderBy("known_from").collect()
    assert [(v.known_until, v.answer is None, v.final) for v in versions] == [(AT(2001, 1, 1), False, None), (None, True, None)]


def test_empty_tables_give_no_answers(spark):
    assert answers_as_known(_requests(spark, []), _lines(spark, [])).count() == 0
