"""Jobs over a dataset folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the line tables as Parquet datasets named
``obs_lines.parquet``, ``daily_lines.parquet``, ``corpus_lines.parquet`` and
``weather_requests.parquet``.  Arguments a job needs (a date, a year, a
station prefix) are keyword arguments whose defaults are the standard run's.

Jobs that must write (a table split by year, a folder of word counts) write
below the cluster's shared folder (``spark.checkpoint.dir``) and return what
they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia import sinks
from pluvia.functions.dates import date_argument, year_argument
from pluvia.operators import (
    analogues,
    as_known,
    breaks,
    cleaning,
    climate,
    forecast,
    gaps,
    rainfall,
    reports,
    requests,
    seasonal,
    sketches,
    summaries,
    words,
)
from pluvia.plans import incremental, percentiles, runs
from pluvia.session import new_work_dir
from pluvia.sources import daily as daily_source
from pluvia.sources import observations
from pluvia.sources.tables import read_table

STATION_PREFIX = "90417"
LOOKUP_DATE = dt.date(2020, 12, 17)
SUMMARY_YEAR = 2004
FORECAST_DATE = dt.date(2027, 1, 1)
WEEK_START = dt.date(2026, 12, 29)
PERCENTILE_YEAR = 2018
MODEL_CUTOFF = dt.date(2001, 1, 1)


def table_path(root: str, name: str) -> str:
    """Path of a named table inside a dataset folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def obs_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw observation line table (provenance and text)."""
    return read_table(spark, table_path(root, "obs_lines"), ["src_file", "line_no", "value"])


def daily_lines(spark: SparkSession, root: str) -> DataFrame:
    """The archived daily table's text lines."""
    return read_table(spark, table_path(root, "daily_lines"), ["src_file", "line_no", "value"])


def corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """The book line table."""
    return read_table(spark, table_path(root, "corpus_lines"), ["src_file", "line_no", "value"])


def weather_requests(spark: SparkSession, root: str) -> DataFrame:
    """The menu request table (id, choice, argument)."""
    return read_table(spark, table_path(root, "weather_requests"), ["request_id", "choice", "arg"])


def archived_daily(spark: SparkSession, root: str) -> DataFrame:
    """The archived daily table, parsed from its text lines."""
    return daily_source.parse_daily(daily_lines(spark, root))


def cleaned_daily(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """The daily table cleaned from raw observation lines (all stations by default)."""
    return cleaning.clean_observations(obs_lines(spark, root), prefix)


# Cleaning and parsing of raw observation lines ---------------------------


def clean_observations(spark: SparkSession, root: str, prefix: str = STATION_PREFIX) -> DataFrame:
    """Daily table of the standard station prefix, cleaned from the raw lines."""
    return cleaned_daily(spark, root, prefix)


def clean_all_stations(spark: SparkSession, root: str) -> DataFrame:
    """Daily table of every station, with station codes kept exactly."""
    return cleaned_daily(spark, root, None)


def clean_observations_strict(
    spark: SparkSession, root: str, prefix: str = STATION_PREFIX
) -> DataFrame:
    """Prefix cleaning that fails on the first malformed line of the station."""
    return runs.clean_strict(obs_lines(spark, root), prefix)


def parse_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every readable raw line, with its file and line number."""
    return observations.parse_observations(obs_lines(spark, root))


def observation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Short and malformed raw lines, once each, with the reason."""
    return observations.observation_quarantine(obs_lines(spark, root))


def station_day_sums(spark: SparkSession, root: str) -> DataFrame:
    """Summed measures and line count of every station-day, before the validity test."""
    sums = cleaning.station_day_sums(observations.parse_observations(obs_lines(spark, root), keep=()))
    return sums.select(
        "station", "obs_date", "precipitation", "max_temp", "min_temp", "avg_temp", "lines"
    )


def rejected_station_days(spark: SparkSession, root: str, prefix: str = STATION_PREFIX) -> DataFrame:
    """Station-days of the prefix that the cleaning drops, with the failing sums."""
    return cleaning.rejected_station_days(obs_lines(spark, root), prefix)


def repeated_observation_lines(spark: SparkSession, root: str) -> DataFrame:
    """Readable raw lines whose exact text occurs more than once."""
    return cleaning.repeated_lines(obs_lines(spark, root))


def station_year_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of every station's cleaned record, per year."""
    return summaries.station_year_coverage(cleaned_daily(spark, root))


def dry_spells(spark: SparkSession, root: str) -> DataFrame:
    """Longest dry spell of every station and year, from the cleaned raw lines."""
    return climate.dry_spells(cleaned_daily(spark, root))


def heaviest_rain_24h(spark: SparkSession, root: str) -> DataFrame:
    """Heaviest rainfall of 24 hours per station and year, from the sub-daily readings."""
    return rainfall.heaviest_rain_24h(read_table(spark, table_path(root, "obs_lines"), ["value"]))


def rain_events(spark: SparkSession, root: str) -> DataFrame:
    """The separate rain events of every station, from the rain-gauge readings."""
    return rainfall.rain_events(read_table(spark, table_path(root, "obs_lines"), ["value"]))


def late_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Station-days whose lines came in more than one delivery, before and after."""
    lines = read_table(spark, table_path(root, "obs_lines"), ["value", "arrived_at"])
    return cleaning.late_line_audit(lines)


def approx_station_day_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct days and exact readable lines per station."""
    return sketches.approx_station_day_count(obs_lines(spark, root))


# The archived daily table -------------------------------------------------


def parse_daily_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the archived daily table."""
    return archived_daily(spark, root)


def daily_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Archived daily lines that cannot be read, with the reason."""
    return daily_source.daily_line_quarantine(daily_lines(spark, root))


def weather_on_date(spark: SparkSession, root: str, date=LOOKUP_DATE) -> DataFrame:
    """Every archived daily row of one date."""
    day = date_argument(date)
    return summaries.weather_on_date(archived_daily(spark, root), day)


def yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Statistics per station and year of the archived daily table."""
    return summaries.yearly_summary(archived_daily(spark, root))


def monthly_summary(spark: SparkSession, root: str, year=SUMMARY_YEAR) -> DataFrame:
    """Statistics per station and month of one year of the archived table."""
    checked = year_argument(year)
    return summaries.monthly_summary(archived_daily(spark, root), checked)


def monthly_summary_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Statistics per station, year and month of the archived table."""
    return summaries.monthly_summary_all_years(archived_daily(spark, root))


def summary_levels(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of the archived table at every level, from station months to the whole network."""
    return summaries.summary_levels(archived_daily(spark, root))


def monthly_rain_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rainfall per station and month of the archived table."""
    return summaries.monthly_rain_totals(archived_daily(spark, root))


def forecast_day(spark: SparkSession, root: str, date=FORECAST_DATE) -> DataFrame:
    """Per station, the calendar-day mean forecast of one date."""
    day = date_argument(date)
    return forecast.forecast_day(archived_daily(spark, root), day)


def forecast_week(spark: SparkSession, root: str, start=WEEK_START) -> DataFrame:
    """Seven calendar-day mean forecasts, pooled over stations."""
    first = date_argument(start)
    return forecast.forecast_week(archived_daily(spark, root), first)


def forecast_week_by_station(spark: SparkSession, root: str, start=WEEK_START) -> DataFrame:
    """Seven calendar-day mean forecasts for each station."""
    first = date_argument(start)
    return forecast.forecast_week(archived_daily(spark, root), first, by_station=True)


def calendar_day_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Row count and rounded means per station and calendar day."""
    return climate.calendar_day_climatology(archived_daily(spark, root))


def daily_temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Each daily mean against its station's mean for that calendar day."""
    return climate.daily_temperature_anomaly(archived_daily(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error of the calendar-day forecast from earlier years."""
    return climate.forecast_backtest(archived_daily(spark, root))


def temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    """Warming or cooling of each station per decade, with its standard error."""
    return climate.temperature_trend(archived_daily(spark, root))


def station_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of months between abrupt shifts of each station's temperature."""
    return breaks.station_breaks(archived_daily(spark, root))


def fill_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Every station's temperature record without gaps, estimated from similar stations."""
    return gaps.fill_missing_days(archived_daily(spark, root))


def similar_week_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each station's next seven days, from what followed the ten most similar weeks."""
    return analogues.similar_week_forecast(archived_daily(spark, root))


def temperature_percentiles(spark: SparkSession, root: str, first_new: int = PERCENTILE_YEAR) -> DataFrame:
    """Monthly temperature percentiles: the years before ``first_new`` at once, then each later year by itself."""
    store = new_work_dir(spark, "percentiles")
    daily = archived_daily(spark, root)
    percentiles.add_years(daily.where(F.year("obs_date") < first_new), store)
    later = daily.where(F.year("obs_date") >= first_new).select(F.year("obs_date").alias("year")).distinct()
    for year in sorted(r.year for r in later.collect()):  # calendar years
        percentiles.add_years(daily.where(F.year("obs_date") == year), store)
    return percentiles.temperature_percentiles(spark, store)


def rain_return_levels(spark: SparkSession, root: str) -> DataFrame:
    """The daily rainfall each station exceeds once in 10, 50 and 100 years."""
    return rainfall.rain_return_levels(archived_daily(spark, root))


def seasonal_forecast_model(spark: SparkSession, root: str, cutoff=MODEL_CUTOFF) -> DataFrame:
    """Train and save the seasonal model on rows before ``cutoff``, and forecast the later ones with it."""
    path = new_work_dir(spark, "seasonal-model")
    runs.train_temperature_model(spark, table_path(root, "daily_lines"), cutoff, path)
    later = archived_daily(spark, root).where(F.col("obs_date") >= F.lit(cutoff))
    return seasonal.forecast_temperatures(later.drop("precipitation"), spark.read.parquet(path))


# Queries straight from raw observation lines (all stations) --------------


def raw_weather_on_date(spark: SparkSession, root: str, date=LOOKUP_DATE) -> DataFrame:
    """One date's rows of the daily table cleaned from the raw lines."""
    day = date_argument(date)
    return summaries.weather_on_date(cleaned_daily(spark, root), day)


def raw_yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statistics of every station, cleaned from the raw lines."""
    return summaries.yearly_summary(cleaned_daily(spark, root))


def raw_monthly_summary(spark: SparkSession, root: str, year=SUMMARY_YEAR) -> DataFrame:
    """Monthly statistics of one year, cleaned from the raw lines."""
    checked = year_argument(year)
    return summaries.monthly_summary(cleaned_daily(spark, root), checked).select(
        "station", "year", "max_temp", "min_temp", "avg_temp", "rainy_days", "month"
    )


def raw_forecast_day(spark: SparkSession, root: str, date=FORECAST_DATE) -> DataFrame:
    """Per-station forecast of one date, from the cleaned raw lines."""
    day = date_argument(date)
    return forecast.forecast_day(cleaned_daily(spark, root), day)


def raw_forecast_week(spark: SparkSession, root: str, start=WEEK_START) -> DataFrame:
    """Pooled seven-day forecast, from the cleaned raw lines."""
    first = date_argument(start)
    return forecast.forecast_week(cleaned_daily(spark, root), first)


# Reports ------------------------------------------------------------------


def report_date(spark: SparkSession, root: str, date=LOOKUP_DATE) -> DataFrame:
    """The one-date lookup as labelled text blocks."""
    return reports.report_date(weather_on_date(spark, root, date))


def report_yearly(spark: SparkSession, root: str) -> DataFrame:
    """The yearly summary as one text line per station and year."""
    return reports.report_yearly(yearly_summary(spark, root))


def report_monthly(spark: SparkSession, root: str, year=SUMMARY_YEAR) -> DataFrame:
    """One year's monthly summary as text, titled on January's line."""
    return reports.report_monthly(monthly_summary(spark, root, year))


def report_forecast_day(spark: SparkSession, root: str, date=FORECAST_DATE) -> DataFrame:
    """The one-day forecast as a labelled text block per station."""
    return reports.report_forecast_day(forecast_day(spark, root, date))


def report_forecast_week(spark: SparkSession, root: str, start=WEEK_START) -> DataFrame:
    """The pooled week forecast as one text line per date."""
    return reports.report_forecast_week(forecast_week(spark, root, start))


def raw_to_text_reports(spark: SparkSession, root: str, start=WEEK_START) -> DataFrame:
    """Clean all raw lines to text, write the yearly and week-ahead reports from it, and return them."""
    out = new_work_dir(spark, "text-reports")
    runs.text_reports(spark, table_path(root, "obs_lines"), out, start)
    parts = [spark.read.parquet(f"{out}/{kind}").select(F.lit(kind).alias("report"), "*") for kind in ("yearly", "week")]
    return parts[0].unionByName(parts[1])


# Requests typed at the menu ------------------------------------------------


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and reason for every menu request."""
    return requests.request_validation(weather_requests(spark, root))


def requested_date_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Archived daily rows answering every valid date lookup."""
    return requests.requested_date_lookups(weather_requests(spark, root), archived_daily(spark, root))


def requested_day_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Per-station forecasts answering every valid one-day request."""
    return requests.requested_day_forecasts(weather_requests(spark, root), archived_daily(spark, root))


def requested_week_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Pooled forecasts answering every valid week request."""
    return requests.requested_week_forecasts(weather_requests(spark, root), archived_daily(spark, root))


def requested_monthly_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statistics answering every valid monthly request."""
    return requests.requested_monthly_summaries(
        weather_requests(spark, root), archived_daily(spark, root)
    )


def menu_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request's verdict, the answer serving it and that answer's size."""
    return requests.menu_requests(weather_requests(spark, root), archived_daily(spark, root))


def answers_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Date look-ups and one-day forecasts from the raw lines received when they were asked."""
    asked = read_table(spark, table_path(root, "weather_requests"))
    return as_known.answers_as_known(asked, read_table(spark, table_path(root, "obs_lines"), ["value", "arrived_at"]))


# Text ----------------------------------------------------------------------


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token of the book lines."""
    return words.word_count(corpus_lines(spark, root))


def word_count_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token within each book file."""
    return words.word_count_by_file(corpus_lines(spark, root))


def word_count_lines(spark: SparkSession, root: str) -> DataFrame:
    """Token counts as word TAB count text."""
    return words.word_count_lines(word_count(spark, root))


def lines_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Lines, characters and blank lines of each book file."""
    return words.lines_by_file(corpus_lines(spark, root))


def book_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each book apart from the others."""
    return words.book_keywords(corpus_lines(spark, root))


def fixed_expressions(spark: SparkSession, root: str) -> DataFrame:
    """The hundred word pairs that stand together far more often than by chance."""
    return words.fixed_expressions(corpus_lines(spark, root))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tokens and exact token total of the book lines."""
    return sketches.approx_vocabulary_size(corpus_lines(spark, root))


def approx_frequent_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens holding at least 0.095 % of all occurrences, with counts."""
    return sketches.approx_frequent_words(corpus_lines(spark, root))


def approx_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count-Min estimate of every token's count (never below the truth)."""
    return sketches.approx_word_counts(corpus_lines(spark, root))


def word_count_to_folder(spark: SparkSession, root: str) -> DataFrame:
    """Count the book lines into a fresh folder and return what was written."""
    out = new_work_dir(spark, "word-counts")
    runs.word_count_to_folder(spark, [table_path(root, "corpus_lines"), out])
    return runs.read_word_counts(spark, out)


# Stored tables -------------------------------------------------------------


def daily_tsv_lines(spark: SparkSession, root: str, prefix: str = STATION_PREFIX) -> DataFrame:
    """The prefix cleaning as the archive's text lines."""
    return sinks.daily_tsv_lines(clean_observations(spark, root, prefix))


def daily_parquet_by_year(spark: SparkSession, root: str, prefix: str = STATION_PREFIX) -> DataFrame:
    """Store the cleaned table split by year twice into one folder, then read it."""
    out = new_work_dir(spark, "daily-by-year")
    for _ in range(2):
        runs.clean_to_table(spark, table_path(root, "obs_lines"), out, prefix=prefix)
    return sinks.read_daily_parquet(spark, out)


def refresh_daily_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived daily table brought up to date with all raw lines, and what changed.

    The refreshed table takes the place of the old one in a copy; the dataset folder stays as it is.
    """
    archive = new_work_dir(spark, "daily-archive")
    sinks.write_table(daily_lines(spark, root), archive)
    runs.refresh_daily_archive(spark, table_path(root, "obs_lines"), archive, archive)
    return spark.read.parquet(archive)


def incremental_word_count_merge(spark: SparkSession, root: str, split: str = "books/m") -> DataFrame:
    """Store counts of the books sorting before ``split``, merge the rest, read back."""
    lines = corpus_lines(spark, root)
    store = new_work_dir(spark, "word-count-store")
    first = lines.where(F.col("src_file") < split)
    rest = lines.where(F.col("src_file") >= split)
    incremental.merge_word_count_batch(spark, store, first, batch_id="first")
    incremental.merge_word_count_batch(spark, store, rest, batch_id="second")
    incremental.merge_word_count_batch(spark, store, rest, batch_id="second")
    return incremental.read_word_count_store(spark, store)


def incremental_daily_upsert(
    spark: SparkSession,
    root: str,
    prefix: str = STATION_PREFIX,
    cutoff: dt.datetime = dt.datetime(2000, 1, 1),
) -> DataFrame:
    """Clean lines that arrived before ``cutoff``, upsert the later ones, read back."""
    lines = read_table(spark, table_path(root, "obs_lines"))
    store = new_work_dir(spark, "daily-store")
    # Arrival times carry no time zone; so does the cut-off.
    cut = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    first = lines.where(F.col("arrived_at") < cut)
    later = lines.where(F.col("arrived_at") >= cut)
    incremental.upsert_daily_batch(spark, store, first, batch_id="first", prefix=prefix)
    incremental.upsert_daily_batch(spark, store, later, batch_id="later", prefix=prefix)
    incremental.upsert_daily_batch(spark, store, later, batch_id="later", prefix=prefix)
    return incremental.read_daily_store(spark, store)
