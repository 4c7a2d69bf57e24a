"""Physical plans: filters reach the scan, no Python in batch plans, no join in the week."""

from __future__ import annotations

import pytest
from pluvia.operators.summaries import monthly_summary, weather_on_date
from pluvia.plans import jobs
from pluvia.sinks import read_daily_parquet, write_daily_parquet


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prefix_filter_reaches_the_scan(spark, data_dir):
    text = plan(jobs.clean_observations(spark, f"{data_dir}/sf0.001"))
    assert "StringStartsWith(value,90417)" in text
    assert "ReadSchema: struct<value:string>" in text


@pytest.mark.parametrize(
    "name",
    ["clean_all_stations", "yearly_summary", "forecast_week", "word_count", "requested_week_forecasts",
     "calendar_day_climatology", "forecast_backtest", "report_monthly", "approx_vocabulary_size",
     "approx_word_counts", "approx_frequent_words", "menu_requests"],
)
def test_no_python_in_batch_plans(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in text and "ArrowEval" not in text


def test_year_partitions_are_pruned(spark, data_dir, scratch):
    write_daily_parquet(jobs.clean_all_stations(spark, f"{data_dir}/sf0.001"), scratch)
    daily = read_daily_parquet(spark, scratch)
    for df in (weather_on_date(daily, "1996/02/29"), monthly_summary(daily, 1996)):
        text = plan(df)
        assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text


@pytest.mark.parametrize(
    "name, exchanges",
    [("clean_observations", 1), ("clean_all_stations", 1), ("yearly_summary", 1), ("forecast_week", 1),
     ("word_count", 1), ("calendar_day_climatology", 1), ("raw_yearly_summary", 2)],
)
def test_one_hash_exchange_per_aggregation(spark, data_dir, name, exchanges):
    text = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert text.count("Exchange hashpartitioning") == exchanges
