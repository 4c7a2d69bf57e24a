"""Sums, means and stores over the whole range of finite numbers, and interrupted or late input."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from pluvia.operators.cleaning import clean_observations, rejected_station_days
from pluvia.operators.summaries import yearly_summary
from pluvia.plans import incremental, runs
from pluvia.streaming import observations as obs_stream
from tests.helpers import lines_frame, obs_line


@pytest.mark.parametrize("text", ["1.0E-7", "1e15", "1e19", "1e300", "21.4"])
def test_any_finite_reading_can_be_cleaned_and_averaged(spark, scratch, text):
    lines = lines_frame(spark, [obs_line(date="01/01/2000", mx=text, mn=text, avg=text)] * 2)
    (row,) = clean_observations(lines).collect()
    assert row["max_temp"] == pytest.approx(2 * float(text), rel=1e-12)
    (year,) = yearly_summary(clean_observations(lines)).collect()
    assert year["avg_temp"] == pytest.approx(round(2 * float(text), 1), rel=1e-12)
    incremental.upsert_daily_batch(spark, scratch, lines, "a")
    incremental.upsert_daily_batch(spark, scratch, lines, "b")
    (stored,) = incremental.read_daily_store(spark, scratch).collect()
    assert stored["max_temp"] == pytest.approx(4 * float(text), rel=1e-12)


def test_a_lower_floor_still_needs_every_reading(spark):
    lines = lines_frame(spark, [obs_line(date="01/01/2000", mx="5.0", avg="1.0"), obs_line(date="02/01/2000", mx="5.0", mn="-3.0", avg="1.0")])
    assert [r["min_temp"] for r in clean_observations(lines, temp_floor=-10).collect()] == [-3.0]
    assert [r["missing_min"] for r in rejected_station_days(lines, temp_floor=-10).collect()] == [True]


def test_a_damaged_log_is_ignored_and_the_batch_merged_again(spark, scratch):
    first = lines_frame(spark, [obs_line(date=f"01/01/{y}", mx="10.0", mn="5.0", avg="7.0") for y in range(2000, 2005)])
    second = lines_frame(spark, [obs_line(date="01/01/2010", mx="10.0", mn="5.0", avg="7.0")])
    incremental.upsert_daily_batch(spark, scratch, first, "a")
    incremental.upsert_daily_batch(spark, scratch, second, "b")
    assert len(glob.glob(f"{scratch}/log/version=2/part-*")) == 1
    log = spark.read.parquet(f"{scratch}/log/version=2").limit(3).toPandas()
    spark.createDataFrame(log, "batch_id string, year int, data_version int, entries long").write.mode("overwrite").parquet(f"{scratch}/log/version=2")
    assert incremental.read_daily_store(spark, scratch).count() == 5
    assert incremental.upsert_daily_batch(spark, scratch, second, "b")
    assert incremental.read_daily_store(spark, scratch).count() == 6


def test_bad_lines_are_set_aside_once_whenever_they_arrive(spark, scratch):
    schema = "src_file string, line_no bigint, value string, arrived_at timestamp_ntz"
    bad = obs_line(date="31/02/2000")
    deliveries = [("a.txt", dt.datetime(2001, 5, 1)), ("old.txt", dt.datetime(1999, 1, 1)), ("a.txt", dt.datetime(2001, 12, 1))]
    for i, (name, arrived) in enumerate(deliveries):
        spark.createDataFrame([(name, 1, bad, arrived)], schema).write.parquet(f"{scratch}/in/{i}")
        query = obs_stream.start_quarantine_stream(spark, f"{scratch}/in/*", f"{scratch}/bad", f"{scratch}/ckpt", prefix="90417")
        query.awaitTermination(300)
        assert query.exception() is None
    rows = obs_stream.read_quarantine_stream(spark, f"{scratch}/bad").collect()
    assert sorted(r["src_file"] for r in rows) == ["a.txt", "old.txt"]


def test_a_refused_strict_run_writes_nothing_and_reports_read_text(spark, scratch):
    good, bad = [obs_line(date="01/01/2000", mx="10.0", mn="5.0", avg="7.0")], [obs_line(date="31/02/2000", mx="1.0")]
    lines_frame(spark, good + bad).write.parquet(f"{scratch}/lines")
    with pytest.raises(runs.MalformedLineError):
        runs.clean_to_table(spark, f"{scratch}/lines", f"{scratch}/strict", quarantine_path=f"{scratch}/aside", strict=True)
    assert not os.path.exists(f"{scratch}/aside")
    runs.clean_to_table(spark, f"{scratch}/lines", f"{scratch}/text", layout="tsv")
    runs.report_yearly_summary(spark, f"{scratch}/text", f"{scratch}/report")
    assert "2000" in "".join(r["value"] for r in spark.read.text(f"{scratch}/report").collect())
