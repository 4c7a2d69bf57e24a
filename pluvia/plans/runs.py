"""Runs that read input paths and write output folders, replacing them.

Every write goes through Spark's commit protocol: a run that stops part way
leaves no output marked complete (``_SUCCESS``), and the next run's
overwrite replaces the whole folder, so a rerun gives exactly one complete
result.  Arguments are checked before any data is read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.functions.dates import date_argument, year_argument
from pluvia.operators import cleaning, forecast, reports, seasonal, summaries, words
from pluvia.sinks import (
    write_daily,
    write_quarantine,
    write_report,
    write_table,
    write_word_counts,
)
from pluvia.session import new_work_dir
from pluvia.sources import daily as daily_source
from pluvia.sources.observations import observation_quarantine, parse_observations
from pluvia.sources.tables import read_lines, read_table


class MalformedLineError(ValueError):
    """A strict cleaning run met a line it cannot read."""


MALFORMED_PREFIX = "malformed observation line: "


def clean_strict(lines: DataFrame, prefix: str | None) -> DataFrame:
    """Prefix cleaning that refuses malformed input, in a single pass.

    Evaluation fails, naming the file and line, as soon as a task meets a
    line of the kept stations with a bad date or number; short lines are
    only skipped.  A job that writes this result fails before it commits,
    so it leaves no new output.
    """
    return cleaning.merge_days(parse_observations(lines, prefix, keep=(), on_error="fail"))


def _raise_malformed(exc: Exception) -> None:
    text = str(exc)
    if MALFORMED_PREFIX in text:
        detail = text[text.index(MALFORMED_PREFIX):].splitlines()[0]
        raise MalformedLineError(detail) from exc
    raise exc


def clean_to_table(
    spark: SparkSession,
    lines_path: str,
    out_path: str,
    prefix: str | None = None,
    quarantine_path: str | None = None,
    layout: str = "parquet",
    strict: bool = False,
    text_input: bool = False,
) -> None:
    """Clean a raw line table into a daily table, replacing ``out_path``.

    ``layout`` is ``parquet`` (split by year) or ``tsv`` (the archive's text
    layout, sorted).  With ``quarantine_path`` the short and malformed lines
    of the kept stations are written there too.  ``text_input`` reads a
    folder of raw text files as delivered instead of a line table.
    ``strict`` stops before writing anything when a kept line is malformed.
    """
    if layout not in ("parquet", "tsv"):
        raise ValueError(f"unknown layout {layout!r}")
    if text_input:
        lines = read_lines(spark, lines_path)
    else:
        lines = read_table(spark, lines_path, ["src_file", "line_no", "value"])
    daily = clean_strict(lines, prefix) if strict else cleaning.clean_observations(lines, prefix)
    try:
        write_daily(daily, out_path, layout)
    except Exception as exc:
        _raise_malformed(exc)
    if quarantine_path:  # after the table, so that a refused strict run writes nothing
        write_quarantine(observation_quarantine(lines, prefix), quarantine_path)


def word_count_to_folder(spark: SparkSession, args: list[str], text_input: bool = False) -> DataFrame | None:
    """Count tokens of ``args[0]`` into ``args[1]`` as ``word<TAB>count`` lines.

    Exactly two arguments are required; otherwise nothing is read or written
    and ``None`` is returned.  The input is a line table (Parquet with a
    ``value`` column), or a folder of text files with ``text_input``.
    """
    if len(args) != 2:
        return None
    source, target = args
    lines = read_lines(spark, source) if text_input else read_table(spark, source, ["value"])
    counts = words.word_count(lines)
    write_word_counts(counts, target)
    return counts


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` lines back as ``word, count``."""
    text = spark.read.text(path)
    cut = F.instr("value", "\t")
    return text.select(
        F.substr("value", F.lit(1), cut - 1).alias("word"),
        F.substr("value", cut + 1).try_cast("long").alias("count"),
    )


def read_archived_daily(spark: SparkSession, path: str) -> DataFrame:
    """Daily rows from a line table, a table split by year, or a folder of text lines."""
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if not re.search("is not a Parquet file|CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER_SCHEMA", str(exc)):
            raise
        df = spark.read.text(path)
    if "value" in df.columns:
        return daily_source.parse_daily(df.select("value"))
    return df


def quarantine_lines(spark: SparkSession, lines_path: str, out_path: str, kind: str = "observations") -> None:
    """Write the unreadable lines of a raw observation or archived daily table, with reasons."""
    if kind not in ("observations", "daily"):
        raise ValueError(f"kind must be 'observations' or 'daily', not {kind!r}")
    lines = read_table(spark, lines_path, ["src_file", "line_no", "value"])
    bad = observation_quarantine(lines) if kind == "observations" else daily_source.daily_line_quarantine(lines)
    write_quarantine(bad, out_path)


# Report runs: one per menu choice, each replacing its output folder.  The
# argument is checked before any data is read.


def report_weather_on_date(spark: SparkSession, daily_path: str, date, out_path: str) -> None:
    day = date_argument(date)
    rows = summaries.weather_on_date(read_archived_daily(spark, daily_path), day)
    write_report(reports.render_report(rows, "date"), out_path, reports.REPORT_ORDER["date"])


def report_yearly_summary(spark: SparkSession, daily_path: str, out_path: str) -> None:
    summary = summaries.yearly_summary(read_archived_daily(spark, daily_path))
    write_report(reports.render_report(summary, "yearly"), out_path, reports.REPORT_ORDER["yearly"])


def report_monthly_summary(spark: SparkSession, daily_path: str, year, out_path: str) -> None:
    checked = year_argument(year)
    summary = summaries.monthly_summary(read_archived_daily(spark, daily_path), checked)
    write_report(reports.render_report(summary, "monthly"), out_path, reports.REPORT_ORDER["monthly"])


def report_forecast_day(spark: SparkSession, daily_path: str, date, out_path: str) -> None:
    day = date_argument(date)
    result = forecast.forecast_day(read_archived_daily(spark, daily_path), day)
    write_report(reports.render_report(result, "forecast_day"), out_path, reports.REPORT_ORDER["forecast_day"])


def report_forecast_week(spark: SparkSession, daily_path: str, start, out_path: str) -> None:
    first = date_argument(start)
    result = forecast.forecast_week(read_archived_daily(spark, daily_path), first)
    write_report(
        reports.render_report(result, "forecast_week"), out_path, reports.REPORT_ORDER["forecast_week"]
    )


def text_reports(spark: SparkSession, lines_path: str, out_path: str, start) -> None:
    """Clean all raw lines into a text daily table, and report on that text.

    Writes the folders ``daily`` (the table), ``yearly`` and ``week`` (the reports, ordered by
    station and day) below ``out_path``, replacing earlier ones.
    """
    first = date_argument(start)
    clean_to_table(spark, lines_path, f"{out_path}/daily", layout="tsv")
    text = spark.read.option("lineSep", "\n").text(f"{out_path}/daily")
    for kind, report in reports.standing_reports(daily_source.parse_written_daily(text), first).items():
        write_table(report.orderBy("station", "day"), f"{out_path}/{kind}")


def refresh_daily_archive(spark: SparkSession, lines_path: str, archive_path: str, out_path: str) -> None:
    """Bring an archived daily table up to date with a cleaning of all raw lines.

    ``archive_path`` is a table of text lines.  The refreshed table, with a ``change`` column,
    replaces ``out_path``, which may be the archive itself.  It is complete in the shared folder before the old table is touched,
    so a run that stops while replacing loses nothing.
    """
    lines = read_table(spark, lines_path, ["value"])
    archived = daily_source.classify_daily_lines(read_table(spark, archive_path, ["src_file", "line_no", "value"]), keep_value=False)
    refreshed = cleaning.refresh_daily(cleaning.clean_observations(lines), archived.where("status = 'ok'"))
    staged = new_work_dir(spark, "refreshed-daily")
    write_table(refreshed, staged)
    write_table(spark.read.parquet(staged), out_path)


def train_temperature_model(spark: SparkSession, daily_path: str, before, model_path: str) -> None:
    """Train the seasonal temperature model on the daily rows before a date, and save it."""
    past = read_archived_daily(spark, daily_path).where(F.col("obs_date") < F.lit(date_argument(before)))
    write_table(seasonal.train_seasonal_model(past), model_path)
