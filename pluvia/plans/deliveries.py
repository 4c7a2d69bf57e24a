"""Jobs that write their result: daily tables, quarantines, word counts and text reports.

Each takes ``(spark, root)``, like the jobs of the same name in ``jobs``, which only state
the result.  It writes below ``out``, replacing what an earlier run left there, and returns
the rows read back.  Without ``out`` it takes a new folder below the cluster's shared one.

A report has two folders: ``rows``, the typed result, and ``text``, its lines in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvia import sinks
from pluvia.operators.reports import REPORT_ORDER, render_report
from pluvia.plans import jobs, runs
from pluvia.session import new_work_dir


def _cleaned(spark: SparkSession, root: str, prefix: str | None, out: str | None) -> DataFrame:
    out = out or new_work_dir(spark, "daily")
    lines = jobs.table_path(root, "obs_lines")
    runs.clean_to_table(spark, lines, f"{out}/daily", prefix=prefix, quarantine_path=f"{out}/quarantine")
    return sinks.read_daily_parquet(spark, f"{out}/daily").drop("year")


def clean_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily table of the standard station prefix; its unreadable lines go to ``quarantine``."""
    return _cleaned(spark, root, jobs.STATION_PREFIX, out)


def clean_all_stations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily table of every station; unreadable lines go to ``quarantine``."""
    return _cleaned(spark, root, None, out)


def daily_tsv_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The prefix cleaning as text files in the archive's layout, sorted by line."""
    out = out or new_work_dir(spark, "daily-text")
    runs.clean_to_table(spark, jobs.table_path(root, "obs_lines"), out, prefix=jobs.STATION_PREFIX, layout="tsv")
    return spark.read.option("lineSep", "\n").text(out)


def observation_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unreadable observation lines in a table of their own."""
    out = out or new_work_dir(spark, "observation-quarantine")
    runs.quarantine_lines(spark, jobs.table_path(root, "obs_lines"), out, "observations")
    return spark.read.parquet(out)


def daily_line_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unreadable archived daily lines in a table of their own."""
    out = out or new_work_dir(spark, "daily-quarantine")
    runs.quarantine_lines(spark, jobs.table_path(root, "daily_lines"), out, "daily")
    return spark.read.parquet(out)


def word_count_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Word counts as text files, in the order of the words' bytes."""
    out = out or new_work_dir(spark, "word-counts")
    runs.word_count_to_folder(spark, [jobs.table_path(root, "corpus_lines"), out])
    return spark.read.text(out)


def word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """As ``word_count_lines``, read back as ``word, count``."""
    out = out or new_work_dir(spark, "word-counts")
    runs.word_count_to_folder(spark, [jobs.table_path(root, "corpus_lines"), out])
    return runs.read_word_counts(spark, out)


def _reported(spark: SparkSession, result: DataFrame, kind: str, out: str | None) -> DataFrame:
    """Write a result once, and its report from the written rows."""
    out = out or new_work_dir(spark, f"{kind}-report")
    sinks.write_table(result, f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    sinks.write_report(render_report(rows, kind), f"{out}/text", REPORT_ORDER[kind])
    return rows


def weather_on_date(spark: SparkSession, root: str, date=jobs.LOOKUP_DATE, out: str | None = None) -> DataFrame:
    """Every archived daily row of one date."""
    return _reported(spark, jobs.weather_on_date(spark, root, date), "date", out)


def yearly_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Statistics per station and year."""
    return _reported(spark, jobs.yearly_summary(spark, root), "yearly", out)


def monthly_summary(spark: SparkSession, root: str, year=jobs.SUMMARY_YEAR, out: str | None = None) -> DataFrame:
    """Statistics per station and month of one year."""
    return _reported(spark, jobs.monthly_summary(spark, root, year), "monthly", out)


def forecast_day(spark: SparkSession, root: str, date=jobs.FORECAST_DATE, out: str | None = None) -> DataFrame:
    """The forecast of one date for each station."""
    return _reported(spark, jobs.forecast_day(spark, root, date), "forecast_day", out)


def forecast_week(spark: SparkSession, root: str, start=jobs.WEEK_START, out: str | None = None) -> DataFrame:
    """Forecasts of seven dates, pooled over stations."""
    return _reported(spark, jobs.forecast_week(spark, root, start), "forecast_week", out)


# The same reports, returned as their text blocks.


def report_date(spark: SparkSession, root: str, date=jobs.LOOKUP_DATE, out: str | None = None) -> DataFrame:
    """The text of ``weather_on_date``."""
    return render_report(weather_on_date(spark, root, date, out), "date")


def report_yearly(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The text of ``yearly_summary``."""
    return render_report(yearly_summary(spark, root, out), "yearly")


def report_monthly(spark: SparkSession, root: str, year=jobs.SUMMARY_YEAR, out: str | None = None) -> DataFrame:
    """The text of ``monthly_summary``."""
    return render_report(monthly_summary(spark, root, year, out), "monthly")


def report_forecast_day(spark: SparkSession, root: str, date=jobs.FORECAST_DATE, out: str | None = None) -> DataFrame:
    """The text of ``forecast_day``."""
    return render_report(forecast_day(spark, root, date, out), "forecast_day")


def report_forecast_week(spark: SparkSession, root: str, start=jobs.WEEK_START, out: str | None = None) -> DataFrame:
    """The text of ``forecast_week``."""
    return render_report(forecast_week(spark, root, start, out), "forecast_week")
