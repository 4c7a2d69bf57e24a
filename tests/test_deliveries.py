"""Jobs that write: the rows read back are the stated ones, and text files are in order."""

from __future__ import annotations

import pathlib

import pytest
from pluvia.plans import deliveries, jobs

NAMES = [
    "clean_observations", "clean_all_stations", "daily_tsv_lines", "observation_quarantine", "daily_line_quarantine",
    "word_count", "word_count_lines", "weather_on_date", "yearly_summary", "monthly_summary", "forecast_day", "forecast_week",
    "report_date", "report_yearly", "report_monthly", "report_forecast_day", "report_forecast_week",
]


def _text(folder: str) -> str:
    return "".join(p.read_text(encoding="utf-8") for p in sorted(pathlib.Path(folder).glob("part-*")))


@pytest.mark.parametrize("name", NAMES)
def test_written_rows_are_the_stated_ones(spark, data_dir, scratch, name):
    root = f"{data_dir}/odd"
    want = getattr(jobs, name)(spark, root)
    for _ in range(2):  # the second run replaces the first one's output
        got = getattr(deliveries, name)(spark, root, out=scratch)
    assert got.dtypes == want.dtypes
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_text_tables_are_sorted(spark, data_dir, scratch):
    for name in ("daily_tsv_lines", "word_count_lines"):
        getattr(deliveries, name)(spark, f"{data_dir}/odd", out=f"{scratch}/{name}")
        lines = _text(f"{scratch}/{name}").split("\n")[:-1]
        keys = [line.encode() if name == "daily_tsv_lines" else line.rsplit("\t", 1)[0].encode() for line in lines]
        assert len(lines) > 50 and keys == sorted(keys)


def test_an_empty_table_reads_back(spark, data_dir, scratch):
    from pluvia import sinks

    sinks.write_daily_parquet(jobs.clean_all_stations(spark, f"{data_dir}/sf0.001").where("false"), scratch)
    assert sinks.read_daily_parquet(spark, scratch).count() == 0
