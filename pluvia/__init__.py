"""pluvia: weather-station and text analytics as Spark DataFrame jobs.

Raw sub-daily observation lines are cleaned into a daily table (one row per
station and day), which feeds lookups, yearly and monthly summaries and
calendar-day forecasts; book lines feed word counts.  Every operator takes
and returns DataFrames built from Spark's own expressions.
"""

from pluvia.operators.cleaning import (
    clean_observations,
    late_line_audit,
    rejected_station_days,
    repeated_lines,
    station_day_sums,
)
from pluvia.operators.climate import (
    calendar_day_climatology,
    daily_temperature_anomaly,
    dry_spells,
    forecast_backtest,
)
from pluvia.operators.requests import menu_requests, request_validation
from pluvia.operators.sketches import (
    approx_frequent_words,
    approx_station_day_count,
    approx_vocabulary_size,
    approx_word_counts,
)
from pluvia.operators.summaries import (
    monthly_rain_totals,
    monthly_summary,
    monthly_summary_all_years,
    station_year_coverage,
    weather_on_date,
    yearly_summary,
)
from pluvia.operators.words import lines_by_file, word_count, word_count_by_file
from pluvia.sinks import write_daily, write_report, write_word_counts
from pluvia.sources.daily import daily_line_quarantine, parse_daily
from pluvia.sources.observations import observation_quarantine, parse_observations
from pluvia.sources.tables import read_lines, read_lines_by_file, read_table

__all__ = [
    "approx_frequent_words",
    "approx_station_day_count",
    "approx_vocabulary_size",
    "approx_word_counts",
    "calendar_day_climatology",
    "clean_observations",
    "daily_line_quarantine",
    "daily_temperature_anomaly",
    "dry_spells",
    "forecast_backtest",
    "late_line_audit",
    "lines_by_file",
    "menu_requests",
    "monthly_rain_totals",
    "monthly_summary",
    "monthly_summary_all_years",
    "observation_quarantine",
    "parse_daily",
    "parse_observations",
    "read_lines",
    "read_lines_by_file",
    "read_table",
    "rejected_station_days",
    "repeated_lines",
    "request_validation",
    "station_day_sums",
    "station_year_coverage",
    "weather_on_date",
    "word_count",
    "word_count_by_file",
    "write_daily",
    "write_report",
    "write_word_counts",
    "yearly_summary",
]
