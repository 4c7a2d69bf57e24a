"""Stores that take batches: upserts by key, at most once per batch."""

from __future__ import annotations

import datetime as dt

from pluvia.operators.cleaning import clean_observations
from pluvia.plans import incremental
from tests.helpers import lines_frame, obs_line


def test_daily_upsert_adds_and_removes_days(spark, scratch):
    first = lines_frame(spark, [
        obs_line(date="01/01/2000", mx="10.0", mn="-5.0", avg="3.0"),   # not yet valid
        obs_line(date="02/01/2000", mx="30.0", mn="20.0", avg="25.0"),  # valid
    ])
    late = lines_frame(spark, [
        obs_line(date="01/01/2000", mn="8.0"),                          # now valid
        obs_line(date="02/01/2000", mx="-40.0"),                        # no longer valid
    ], "raw/t/late_1.txt")
    assert incremental.upsert_daily_batch(spark, scratch, first, "b1")
    days = {r["obs_date"] for r in incremental.read_daily_store(spark, scratch).collect()}
    assert days == {dt.date(2000, 1, 2)}
    assert incremental.upsert_daily_batch(spark, scratch, late, "b2")
    assert not incremental.upsert_daily_batch(spark, scratch, late, "b2")
    got = incremental.read_daily_store(spark, scratch).collect()
    assert sorted(got) == sorted(clean_observations(first.unionByName(late), "90417").collect())
    assert [(r["obs_date"], r["min_temp"]) for r in got] == [(dt.date(2000, 1, 1), 3.0)]


def test_word_count_merge(spark, scratch):
    a = lines_frame(spark, ["a b a"], "books/a.txt")
    b = lines_frame(spark, ["b c"], "books/n.txt")
    incremental.merge_word_count_batch(spark, scratch, a, "first")
    incremental.merge_word_count_batch(spark, scratch, b, "second")
    incremental.merge_word_count_batch(spark, scratch, b, "second")
    got = {r["word"]: r["count"] for r in incremental.read_word_count_store(spark, scratch).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_daily_upsert_rewrites_only_touched_years(spark, scratch):
    import os

    first = lines_frame(spark, [
        obs_line(date="01/01/2000", mx="10.0", mn="5.0", avg="7.0"),
        obs_line(date="01/01/2003", mx="11.0", mn="6.0", avg="8.0"),
    ])
    late = lines_frame(spark, [obs_line(date="01/01/2003", mx="1.0")], "raw/t/late_2.txt")
    incremental.upsert_daily_batch(spark, scratch, first, "a")
    incremental.upsert_daily_batch(spark, scratch, late, "b")
    assert sorted(d for d in os.listdir(f"{scratch}/data/version=2") if d.startswith("year=")) == ["year=2003"]
    got = {r["obs_date"]: r["max_temp"] for r in incremental.read_daily_store(spark, scratch).collect()}
    assert got == {dt.date(2000, 1, 1): 10.0, dt.date(2003, 1, 1): 12.0}
