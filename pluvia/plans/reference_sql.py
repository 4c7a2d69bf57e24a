"""Reference SQL (DuckDB) stating what each dataset job returns.

Each constant is one query over views named after the line tables
(``obs_lines``, ``daily_lines``, ``corpus_lines``, ``weather_requests``),
with the same arguments as the job of the same name in ``jobs``.  The tests
run the SQL and the Spark job on the same tables and compare the rows.

Means follow the jobs' rule (inputs rounded to four places, exact mean,
half away from zero) in integer arithmetic, so the two engines agree on
ties.  Approximate jobs have no entry: their answers are checked against
bounds instead.
"""

from __future__ import annotations

import datetime as dt

from pluvia.operators.reports import (
    DATE_TITLE,
    DAY_HEADER,
    FORECAST_TITLE,
    MONTH_HEADER,
    MONTH_NAMES,
    YEAR_TITLE,
)
from pluvia.plans.jobs import FORECAST_DATE, LOOKUP_DATE, STATION_PREFIX, SUMMARY_YEAR, WEEK_START
from pluvia.schema import MEASURES
from pluvia.sources.daily import DAILY_PARSED_SQL
from pluvia.sources.observations import OBS_PARSED_SQL, SQL_WS, sql_dmy, sql_number, sql_trim


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _lit(text: str) -> str:
    """A string literal that may hold tabs and line breaks, built with chr()."""
    parts = []
    for piece in text.split("\n"):
        parts.append(" || chr(9) || ".join(_q(p) for p in piece.split("\t")))
    return "(" + " || chr(10) || ".join(parts) + ")"


def _date(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


def _mean(x: str, places: int) -> str:
    """Aggregate: mean of x, inputs to four places, rounded half away from zero."""
    su = f"CAST(sum(CAST({x} AS DECIMAL(18,4))) * 10000 AS HUGEINT)"
    n = "CAST(count(*) AS HUGEINT)"
    scale = 10**places
    q = f"((2 * {scale} * abs({su}) + {n} * 10000) // (2 * {n} * 10000))"
    return f"(CASE WHEN {su} < 0 THEN -1 ELSE 1 END) * CAST({q} AS DOUBLE) / {scale}.0"


def _sum(x: str) -> str:
    return f"CAST(sum(CAST(coalesce({x}, 0) AS DECIMAL(24,6))) AS DOUBLE)"


def _clean(prefix: str | None, valid_only: bool = True) -> str:
    """Common tables up to ``daily`` (cleaned from obs_lines)."""
    keep = f" AND starts_with(station, {_q(prefix)})" if prefix else ""
    where = "WHERE max_temp > 0 AND min_temp > 0 AND avg_temp > 0" if valid_only else ""
    return f"""{OBS_PARSED_SQL}, day_sums AS (
  SELECT station, obs_date,
    {_sum('precipitation')} AS precipitation, {_sum('max_temp')} AS max_temp,
    {_sum('min_temp')} AS min_temp, {_sum('avg_temp')} AS avg_temp,
    CAST(count(*) AS BIGINT) AS lines,
    count(max_temp) = 0 AS missing_max, count(min_temp) = 0 AS missing_min,
    count(avg_temp) = 0 AS missing_avg
  FROM obs_parsed WHERE status = 'ok'{keep}
  GROUP BY station, obs_date
), daily AS (
  SELECT station, obs_date, precipitation, max_temp, min_temp, avg_temp FROM day_sums {where}
)"""


ARCHIVED_DAILY = f"""{DAILY_PARSED_SQL}, daily AS (
  SELECT station, obs_date, precipitation, max_temp, min_temp, avg_temp
  FROM daily_parsed WHERE status = 'ok'
)"""

DAILY_COLUMNS = "station, obs_date, precipitation, max_temp, min_temp, avg_temp"


def _weather_on_date(d: dt.date) -> str:
    return (
        "SELECT station, obs_date, max_temp, min_temp, avg_temp, precipitation "
        f"FROM daily WHERE obs_date = {_date(d)}"
    )


YEARLY = f"""
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, max(max_temp) AS max_temp,
  min(min_temp) AS min_temp, {_mean('avg_temp', 1)} AS avg_temp,
  CAST(count(*) FILTER (WHERE precipitation > 0) AS BIGINT) AS rainy_days
FROM daily GROUP BY station, year(obs_date)"""

MONTHLY_ALL = f"""
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, max(max_temp) AS max_temp,
  min(min_temp) AS min_temp, {_mean('avg_temp', 1)} AS avg_temp,
  CAST(count(*) FILTER (WHERE precipitation > 0) AS BIGINT) AS rainy_days,
  CAST(month(obs_date) AS INTEGER) AS month
FROM daily GROUP BY station, year(obs_date), month(obs_date)"""


def _monthly(year: int) -> str:
    return f"""
SELECT station, CAST({year} AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
  max(max_temp) AS max_temp, min(min_temp) AS min_temp, {_mean('avg_temp', 1)} AS avg_temp,
  CAST(count(*) FILTER (WHERE precipitation > 0) AS BIGINT) AS rainy_days
FROM daily WHERE obs_date BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31'
GROUP BY station, month(obs_date)"""


def _forecast_day(d: dt.date) -> str:
    return f"""
SELECT station, {_date(d)} AS forecast_date, {_mean('max_temp', 1)} AS max_temp,
  {_mean('min_temp', 1)} AS min_temp, {_mean('avg_temp', 1)} AS avg_temp,
  {_mean('precipitation', 2)} AS precipitation
FROM daily WHERE month(obs_date) = {d.month} AND day(obs_date) = {d.day}
GROUP BY station"""


def _forecast_week(start: dt.date, by_station: bool) -> str:
    station = "station, " if by_station else ""
    return f"""
, targets AS (
  SELECT CAST({_date(start)} + CAST(i AS INTEGER) AS DATE) AS forecast_date FROM range(7) t(i)
)
SELECT {station}forecast_date, {_mean('max_temp', 1)} AS max_temp, {_mean('min_temp', 1)} AS min_temp,
  {_mean('avg_temp', 1)} AS avg_temp, {_mean('precipitation', 1)} AS precipitation
FROM daily JOIN targets
  ON month(obs_date) = month(forecast_date) AND day(obs_date) = day(forecast_date)
GROUP BY {station}forecast_date"""


def _fixed(x: str, places: int) -> str:
    return f"printf('%.{places}f', {x})"


def _deg(x: str) -> str:
    return f"({x} || '°C')"


def _text(x: str) -> str:
    return f"CAST({x} AS VARCHAR)"


def _slash(x: str) -> str:
    return f"strftime({x}, '%Y/%m/%d')"


TAB = " || chr(9) || "

# Cleaning from raw observation lines -----------------------------------------

CLEAN_OBSERVATIONS_SQL = _clean(STATION_PREFIX) + f"\nSELECT {DAILY_COLUMNS} FROM daily"

CLEAN_ALL_STATIONS_SQL = _clean(None) + f"\nSELECT {DAILY_COLUMNS} FROM daily"

PARSE_OBSERVATIONS_SQL = OBS_PARSED_SQL + """
SELECT src_file, line_no, station, obs_date, precipitation, max_temp, min_temp, avg_temp
FROM obs_parsed WHERE status = 'ok'"""

OBSERVATION_QUARANTINE_SQL = OBS_PARSED_SQL + """
SELECT DISTINCT src_file, line_no, status AS reason, value
FROM obs_parsed WHERE status IN ('short', 'bad_date', 'bad_number')"""

STATION_DAY_SUMS_SQL = _clean(None, valid_only=False) + f"""
SELECT {DAILY_COLUMNS}, lines FROM day_sums"""

REJECTED_STATION_DAYS_SQL = _clean(STATION_PREFIX, valid_only=False) + """
SELECT station, obs_date, max_temp, min_temp, avg_temp, missing_max, missing_min, missing_avg
FROM day_sums WHERE NOT (max_temp > 0 AND min_temp > 0 AND avg_temp > 0)"""

REPEATED_OBSERVATION_LINES_SQL = OBS_PARSED_SQL + """
SELECT value, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT src_file) AS BIGINT) AS files
FROM obs_parsed WHERE status = 'ok' GROUP BY value HAVING count(*) > 1"""

RAW_WEATHER_ON_DATE_SQL = _clean(None) + "\n" + _weather_on_date(LOOKUP_DATE)
RAW_YEARLY_SUMMARY_SQL = _clean(None) + YEARLY
RAW_MONTHLY_SUMMARY_SQL = _clean(None) + f"""
SELECT station, year, max_temp, min_temp, avg_temp, rainy_days, month FROM ({_monthly(SUMMARY_YEAR)})"""
RAW_FORECAST_DAY_SQL = _clean(None) + _forecast_day(FORECAST_DATE)
RAW_FORECAST_WEEK_SQL = _clean(None) + _forecast_week(WEEK_START, by_station=False)

DAILY_TSV_LINES_SQL = _clean(STATION_PREFIX) + f"""
SELECT station || '_' || strftime(obs_date, '%d/%m/%Y'){TAB}{_text('precipitation')}{TAB}{_text('max_temp')}
  {TAB}{_text('min_temp')}{TAB}{_text('avg_temp')} AS value
FROM daily"""

DAILY_PARQUET_BY_YEAR_SQL = _clean(STATION_PREFIX) + f"""
SELECT {DAILY_COLUMNS}, CAST(year(obs_date) AS INTEGER) AS year FROM daily"""

STATION_YEAR_COVERAGE_SQL = _clean(None) + """
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS days,
  CAST(dayofyear(make_date(year(obs_date), 12, 31)) AS INTEGER) AS calendar_days,
  count(*) / dayofyear(make_date(year(obs_date), 12, 31)) AS coverage,
  min(obs_date) AS first_day, max(obs_date) AS last_day
FROM daily GROUP BY station, year(obs_date)"""


def _dec(x: str) -> str:
    return f"sum(CAST(coalesce({x}, 0) AS DECIMAL(24,6)))"


LATE_LINE_AUDIT_SQL = OBS_PARSED_SQL + f"""
, per_delivery AS (
  SELECT station, obs_date, arrived_at, {_dec('max_temp')} AS mx, {_dec('min_temp')} AS mn,
    {_dec('avg_temp')} AS av
  FROM obs_parsed WHERE status = 'ok' GROUP BY station, obs_date, arrived_at
), per_day AS (
  SELECT station, obs_date, count(*) AS deliveries, min(arrived_at) AS first_arrival,
    max(arrived_at) AS last_arrival, arg_min(mx, arrived_at) AS first_max,
    arg_min(mn, arrived_at) AS first_min, arg_min(av, arrived_at) AS first_avg,
    sum(mx) AS max_temp, sum(mn) AS min_temp, sum(av) AS avg_temp
  FROM per_delivery GROUP BY station, obs_date HAVING count(*) > 1
)
SELECT station, obs_date, CAST(deliveries AS BIGINT) AS deliveries, first_arrival, last_arrival,
  CAST(first_max AS DOUBLE) AS first_max, CAST(first_min AS DOUBLE) AS first_min,
  CAST(first_avg AS DOUBLE) AS first_avg, CAST(max_temp AS DOUBLE) AS max_temp,
  CAST(min_temp AS DOUBLE) AS min_temp, CAST(avg_temp AS DOUBLE) AS avg_temp,
  first_max > 0 AND first_min > 0 AND first_avg > 0 AS valid_first,
  max_temp > 0 AND min_temp > 0 AND avg_temp > 0 AS valid_final
FROM per_day"""

DRY_SPELLS_SQL = _clean(None) + """
, dry AS (
  SELECT station, CAST(year(obs_date) AS INTEGER) AS year, obs_date,
    obs_date - CAST(row_number() OVER (PARTITION BY station, year(obs_date) ORDER BY obs_date) AS INTEGER) AS run
  FROM daily WHERE precipitation = 0
), runs AS (
  SELECT station, year, run, count(*) AS length, min(obs_date) AS s, max(obs_date) AS e
  FROM dry GROUP BY station, year, run
)
SELECT station, year, CAST(sum(length) AS BIGINT) AS dry_days, CAST(max(length) AS BIGINT) AS longest_spell,
  arg_max(s, length * 1000 - dayofyear(s)) AS spell_start, arg_max(e, length * 1000 - dayofyear(s)) AS spell_end
FROM runs GROUP BY station, year"""

# The archived daily table ------------------------------------------------------

PARSE_DAILY_LINES_SQL = ARCHIVED_DAILY + f"\nSELECT {DAILY_COLUMNS} FROM daily"

DAILY_LINE_QUARANTINE_SQL = DAILY_PARSED_SQL + """
SELECT src_file, line_no, status AS reason, value
FROM daily_parsed WHERE status IN ('short', 'bad_key', 'bad_number')"""

WEATHER_ON_DATE_SQL = ARCHIVED_DAILY + "\n" + _weather_on_date(LOOKUP_DATE)
YEARLY_SUMMARY_SQL = ARCHIVED_DAILY + YEARLY
MONTHLY_SUMMARY_SQL = ARCHIVED_DAILY + _monthly(SUMMARY_YEAR)
MONTHLY_SUMMARY_ALL_YEARS_SQL = ARCHIVED_DAILY + MONTHLY_ALL
FORECAST_DAY_SQL = ARCHIVED_DAILY + _forecast_day(FORECAST_DATE)
FORECAST_WEEK_SQL = ARCHIVED_DAILY + _forecast_week(WEEK_START, by_station=False)
FORECAST_WEEK_BY_STATION_SQL = ARCHIVED_DAILY + _forecast_week(WEEK_START, by_station=True)

MONTHLY_RAIN_TOTALS_SQL = ARCHIVED_DAILY + f"""
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
  {_sum('precipitation')} AS total_precipitation, max(precipitation) AS wettest_day,
  CAST(count(*) FILTER (WHERE precipitation > 0) AS BIGINT) AS rainy_days, CAST(count(*) AS BIGINT) AS days
FROM daily GROUP BY station, year(obs_date), month(obs_date)"""

CALENDAR_DAY_CLIMATOLOGY_SQL = ARCHIVED_DAILY + f"""
SELECT station, CAST(month(obs_date) AS INTEGER) AS month, CAST(day(obs_date) AS INTEGER) AS day,
  CAST(count(*) AS BIGINT) AS years, {_mean('max_temp', 1)} AS max_temp, {_mean('min_temp', 1)} AS min_temp,
  {_mean('avg_temp', 1)} AS avg_temp, {_mean('precipitation', 2)} AS precipitation
FROM daily GROUP BY station, month(obs_date), day(obs_date)"""

DAILY_TEMPERATURE_ANOMALY_SQL = ARCHIVED_DAILY + """
SELECT station, obs_date, avg_temp, clim_avg, avg_temp - clim_avg AS anomaly FROM (
  SELECT station, obs_date, avg_temp,
    avg(avg_temp) OVER (PARTITION BY station, month(obs_date), day(obs_date)) AS clim_avg
  FROM daily)"""

FORECAST_BACKTEST_SQL = ARCHIVED_DAILY + """
, forecasts AS (
  SELECT station, max_temp, min_temp, avg_temp, precipitation,
    avg(max_temp) OVER w AS f_max, avg(min_temp) OVER w AS f_min,
    avg(avg_temp) OVER w AS f_avg, avg(precipitation) OVER w AS f_rain
  FROM daily
  WINDOW w AS (PARTITION BY station, month(obs_date), day(obs_date) ORDER BY year(obs_date)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT station, CAST(count(*) AS BIGINT) AS scored, avg(abs(f_max - max_temp)) AS mae_max,
  avg(abs(f_min - min_temp)) AS mae_min, avg(abs(f_avg - avg_temp)) AS mae_avg,
  avg(abs(f_rain - precipitation)) AS mae_precipitation
FROM forecasts WHERE f_max IS NOT NULL GROUP BY station"""

# Reports -------------------------------------------------------------------

_DATE_BLOCK = _lit(DATE_TITLE + "\n" + DAY_HEADER + "\n\t")
_FORECAST_BLOCK = _lit(FORECAST_TITLE + "\n" + DAY_HEADER + "\n\t")
_MONTH_TITLE = _lit(YEAR_TITLE + "\n" + MONTH_HEADER + "\n")
_MONTH_NAMES = "[" + ", ".join(_q(n) for n in MONTH_NAMES) + "]"

REPORT_DATE_SQL = ARCHIVED_DAILY + f"""
SELECT station, obs_date, {_slash('obs_date')} || {_DATE_BLOCK}
  || {_deg(_text('max_temp'))}{TAB}{_deg(_text('min_temp'))}{TAB}{_deg(_text('avg_temp'))}
  {TAB}{_text('precipitation')} || 'mm' AS line
FROM ({_weather_on_date(LOOKUP_DATE)})"""

REPORT_YEARLY_SQL = ARCHIVED_DAILY + f"""
SELECT station, year, CAST(year AS VARCHAR){TAB}{_deg(_text('max_temp'))}{TAB}{_deg(_text('min_temp'))}
  {TAB}{_deg(_fixed('avg_temp', 1))}{TAB}CAST(rainy_days AS VARCHAR) || '天' AS line
FROM ({YEARLY})"""

REPORT_MONTHLY_SQL = ARCHIVED_DAILY + f"""
SELECT station, month,
  CASE WHEN month = 1 THEN CAST(year AS VARCHAR) || {_MONTH_TITLE} ELSE '' END
  || {_MONTH_NAMES}[month]{TAB}{_deg(_text('max_temp'))}{TAB}{_deg(_text('min_temp'))}
  {TAB}{_deg(_fixed('avg_temp', 1))}{TAB}CAST(rainy_days AS VARCHAR) || '天' AS line
FROM ({_monthly(SUMMARY_YEAR)})"""

REPORT_FORECAST_DAY_SQL = ARCHIVED_DAILY + f"""
SELECT station, {_slash('forecast_date')} || {_FORECAST_BLOCK}
  || {_deg(_fixed('max_temp', 1))}{TAB}{_deg(_fixed('min_temp', 1))}{TAB}{_deg(_fixed('avg_temp', 1))}
  {TAB}{_fixed('precipitation', 2)} || 'mm' AS line
FROM ({_forecast_day(FORECAST_DATE)})"""

REPORT_FORECAST_WEEK_SQL = (
    ARCHIVED_DAILY
    + f"""
, targets AS (
  SELECT CAST({_date(WEEK_START)} + CAST(i AS INTEGER) AS DATE) AS forecast_date FROM range(7) t(i)
), week AS (
  SELECT forecast_date, {_mean('max_temp', 1)} AS max_temp, {_mean('min_temp', 1)} AS min_temp,
    {_mean('avg_temp', 1)} AS avg_temp, {_mean('precipitation', 1)} AS precipitation
  FROM daily JOIN targets
    ON month(obs_date) = month(forecast_date) AND day(obs_date) = day(forecast_date)
  GROUP BY forecast_date
)
SELECT forecast_date, {_slash('forecast_date')}{TAB}{_deg(_fixed('max_temp', 1))}{TAB}{_deg(_fixed('min_temp', 1))}
  {TAB}{_deg(_fixed('avg_temp', 1))}{TAB}{_fixed('precipitation', 1)} || 'mm' AS line
FROM week"""
)

# Requests --------------------------------------------------------------------

REQUESTS_CLASSIFIED = f"""
, req_trim AS (
  SELECT request_id, choice, arg, {sql_trim('arg')} AS a FROM weather_requests
), req_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(a, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
           AND year(try_strptime(a, '%Y/%m/%d')) >= 1
         THEN CAST(try_strptime(a, '%Y/%m/%d') AS DATE) END AS d,
    regexp_full_match(a, '[+]?[0-9]+') AS is_year
  FROM req_trim
), requests AS (
  SELECT request_id, choice, d,
    CASE WHEN is_year THEN TRY_CAST(ltrim(a, '+') AS DECIMAL(38,0)) END AS y,
    CASE
      WHEN choice NOT IN (1, 2, 3, 4, 5) THEN 'bad_choice'
      WHEN choice = 2 THEN NULL
      WHEN arg IS NULL OR a = '' THEN 'missing_arg'
      WHEN choice IN (1, 4, 5) AND d IS NULL THEN 'bad_date'
      WHEN choice = 3 AND NOT is_year THEN 'bad_year'
      WHEN choice = 3 AND NOT coalesce(TRY_CAST(ltrim(a, '+') AS DECIMAL(38,0)) BETWEEN 1962 AND 2019, false)
        THEN 'year_out_of_range'
    END AS reason
  FROM req_parsed
)"""

REQUEST_VALIDATION_SQL = "WITH nothing AS (SELECT 1)" + REQUESTS_CLASSIFIED + """
SELECT request_id, choice, reason IS NULL AS valid, reason FROM requests"""

REQUESTED_DATE_LOOKUPS_SQL = ARCHIVED_DAILY + REQUESTS_CLASSIFIED + """
SELECT request_id, station, obs_date, max_temp, min_temp, avg_temp, precipitation
FROM requests JOIN daily ON obs_date = d
WHERE choice = 1 AND reason IS NULL"""

REQUESTED_DAY_FORECASTS_SQL = ARCHIVED_DAILY + REQUESTS_CLASSIFIED + f"""
SELECT request_id, station, d AS forecast_date, {_mean('max_temp', 1)} AS max_temp,
  {_mean('min_temp', 1)} AS min_temp, {_mean('avg_temp', 1)} AS avg_temp,
  {_mean('precipitation', 2)} AS precipitation
FROM requests JOIN daily ON month(obs_date) = month(d) AND day(obs_date) = day(d)
WHERE choice = 4 AND reason IS NULL
GROUP BY request_id, station, d"""

REQUESTED_WEEK_FORECASTS_SQL = ARCHIVED_DAILY + REQUESTS_CLASSIFIED + f"""
, targets AS (
  SELECT request_id, CAST(d + CAST(i AS INTEGER) AS DATE) AS forecast_date
  FROM requests, range(7) t(i) WHERE choice = 5 AND reason IS NULL
)
SELECT request_id, forecast_date, {_mean('max_temp', 1)} AS max_temp, {_mean('min_temp', 1)} AS min_temp,
  {_mean('avg_temp', 1)} AS avg_temp, {_mean('precipitation', 1)} AS precipitation
FROM targets JOIN daily ON month(obs_date) = month(forecast_date) AND day(obs_date) = day(forecast_date)
GROUP BY request_id, forecast_date"""

REQUESTED_MONTHLY_SUMMARIES_SQL = ARCHIVED_DAILY + REQUESTS_CLASSIFIED + f"""
SELECT request_id, station, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
  max(max_temp) AS max_temp, min(min_temp) AS min_temp, {_mean('avg_temp', 1)} AS avg_temp,
  CAST(count(*) FILTER (WHERE precipitation > 0) AS BIGINT) AS rainy_days
FROM requests JOIN daily ON year(obs_date) = y
WHERE choice = 3 AND reason IS NULL
GROUP BY request_id, station, year(obs_date), month(obs_date)"""

# Text ----------------------------------------------------------------------------

WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS word FROM corpus_lines)
GROUP BY word"""

WORD_COUNT_BY_FILE_SQL = """
SELECT src_file, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT src_file, unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS word FROM corpus_lines)
GROUP BY src_file, word"""

WORD_COUNT_LINES_SQL = f"SELECT word{TAB}CAST(count AS VARCHAR) AS value FROM ({WORD_COUNT_SQL})"

LINES_BY_FILE_SQL = f"""
SELECT src_file, CAST(count(*) AS BIGINT) AS lines, CAST(sum(length(value)) AS BIGINT) AS chars,
  CAST(count(*) FILTER (WHERE regexp_full_match(value, '{SQL_WS}*')) AS BIGINT) AS blank_lines
FROM (SELECT DISTINCT src_file, line_no, value FROM corpus_lines)
GROUP BY src_file"""

HEAVIEST_RAIN_24H_SQL = f"""
WITH fields AS (
  SELECT string_split(value, ';') AS f FROM (SELECT DISTINCT value FROM obs_lines)
), readings AS (
  SELECT f[1] AS station, {sql_dmy('f[2]')} + to_minutes(60 * TRY_CAST(f[3][1:2] AS BIGINT) + TRY_CAST(f[3][3:4] AS BIGINT)) AS ended_at,
    {sql_number('f[4]')} AS rain
  FROM fields WHERE len(f) >= 19 AND regexp_full_match(f[3], '([01][0-9]|2[0-3])[0-5][0-9]')
), sums AS (
  SELECT station, ended_at, CAST(sum(CAST(rain AS DECIMAL(24,6))) OVER (
    PARTITION BY station ORDER BY ended_at RANGE BETWEEN INTERVAL 1439 MINUTES PRECEDING AND CURRENT ROW) AS DOUBLE) AS rain
  FROM readings WHERE ended_at IS NOT NULL AND rain IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, year(ended_at) ORDER BY rain DESC, ended_at) AS rank FROM sums
)
SELECT station, CAST(year(ended_at) AS INTEGER) AS year, rain AS rain_24h, ended_at FROM ranked WHERE rank = 1"""

TEMPERATURE_TREND_SQL = ARCHIVED_DAILY + """
, anomalies AS (
  SELECT station, obs_date - DATE '2000-01-01' AS x, avg_temp - avg(avg_temp) OVER (PARTITION BY station, month(obs_date)) AS y
  FROM daily
), lines AS (
  SELECT *, regr_slope(y, x) OVER s AS slope, avg(x) OVER s AS mean_x, avg(y) OVER s AS mean_y
  FROM anomalies WINDOW s AS (PARTITION BY station)
)
SELECT station, CAST(count(*) AS BIGINT) AS days,
  CASE WHEN min(x) < max(x) THEN 3652.5 * any_value(slope) END AS trend,
  CASE WHEN min(x) < max(x) AND count(*) > 2
    THEN 3652.5 * sqrt(sum((y - mean_y - slope * (x - mean_x)) ** 2) / (count(*) - 2) / sum((x - mean_x) ** 2)) END AS std_error
FROM lines GROUP BY station"""

REFRESH_DAILY_ARCHIVE_SQL = (
    _clean(None)
    + ", "
    + DAILY_PARSED_SQL.strip().removeprefix("WITH ")
    + """, archived AS (
  SELECT * FROM daily_parsed WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY src_file DESC, line_no DESC) = 1
)
SELECT station, obs_date, precipitation, max_temp, min_temp, avg_temp,
  CASE WHEN EXISTS (SELECT 1 FROM archived a WHERE a.station = d.station AND a.obs_date = d.obs_date) THEN 'replaced' ELSE 'added' END AS change
FROM daily d
UNION ALL
SELECT station, obs_date, precipitation, max_temp, min_temp, avg_temp, 'kept'
FROM archived ANTI JOIN daily USING (station, obs_date)"""
)

RAW_TO_TEXT_REPORTS_SQL = _clean(None) + f"""
SELECT 'yearly' AS report, station, make_date(year, 1, 1) AS day,
  CAST(year AS VARCHAR){TAB}{_deg(_text('max_temp'))}{TAB}{_deg(_text('min_temp'))}
  {TAB}{_deg(_fixed('avg_temp', 1))}{TAB}CAST(rainy_days AS VARCHAR) || '天' AS line
FROM ({YEARLY})
UNION ALL
SELECT 'week', NULL, forecast_date, {_slash('forecast_date')}{TAB}{_deg(_fixed('max_temp', 1))}{TAB}{_deg(_fixed('min_temp', 1))}
  {TAB}{_deg(_fixed('avg_temp', 1))}{TAB}{_fixed('precipitation', 1)} || 'mm'
FROM (WITH week_daily AS (SELECT * FROM daily){_forecast_week(WEEK_START, by_station=False)})"""

BOOK_KEYWORDS_SQL = """
WITH lines AS (SELECT DISTINCT src_file, line_no, value FROM corpus_lines),
counts AS (
  SELECT src_file, word, count(*) AS n
  FROM (SELECT src_file, unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS word FROM lines) GROUP BY src_file, word
), scored AS (
  SELECT src_file, word, n,
    round(n * ln((SELECT count(DISTINCT src_file) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY score DESC, encode(word)) AS rank FROM scored
)
SELECT src_file, CAST(rank AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS occurrences, score FROM ranked WHERE rank <= 10"""

RAIN_EVENTS_SQL = f"""
WITH fields AS (
  SELECT string_split(value, ';') AS f FROM (SELECT DISTINCT value FROM obs_lines)
), readings AS (
  SELECT f[1] AS station, {sql_dmy('f[2]')} + to_minutes(60 * TRY_CAST(f[3][1:2] AS BIGINT) + TRY_CAST(f[3][3:4] AS BIGINT)) AS read_at,
    {sql_number('f[4]')} AS rain
  FROM fields WHERE len(f) >= 19 AND regexp_full_match(f[3], '([01][0-9]|2[0-3])[0-5][0-9]')
), starts AS (
  SELECT *, CASE WHEN read_at - lag(read_at) OVER (PARTITION BY station ORDER BY read_at) < INTERVAL 6 HOURS THEN 0 ELSE 1 END AS is_start
  FROM readings WHERE read_at IS NOT NULL AND rain > 0
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY station ORDER BY read_at, is_start DESC ROWS UNBOUNDED PRECEDING) AS event FROM starts
)
SELECT station, min(read_at) AS started_at, max(read_at) AS ended_at, CAST(count(*) AS BIGINT) AS readings, {_sum('rain')} AS rain, max(rain) AS strongest
FROM numbered GROUP BY station, event"""

RAIN_RETURN_LEVELS_SQL = ARCHIVED_DAILY + """
, ranked AS (
  SELECT station, precipitation AS p, count(*) OVER (PARTITION BY station) AS days,
    count(*) OVER (PARTITION BY station ORDER BY precipitation RANGE UNBOUNDED PRECEDING) AS upto
  FROM daily WHERE precipitation BETWEEN 0 AND 2000
), limits AS (
  SELECT station, any_value(days) AS days, min(p) FILTER (WHERE 100 * upto >= 98 * days) AS threshold FROM ranked GROUP BY station
), tails AS (
  SELECT station, any_value(l.days) AS days, any_value(threshold) AS threshold,
    nullif(count(*) FILTER (WHERE p > threshold), 0) AS k, avg(p) FILTER (WHERE p > threshold) - any_value(threshold) AS excess
  FROM ranked JOIN limits l USING (station) GROUP BY station
)
SELECT station, CAST(days AS BIGINT) AS days, threshold, threshold + excess * ln(10 * 365.25 * k / days) AS rain_10y,
  threshold + excess * ln(50 * 365.25 * k / days) AS rain_50y, threshold + excess * ln(100 * 365.25 * k / days) AS rain_100y
FROM tails"""

FIXED_EXPRESSIONS_SQL = """
WITH words AS (
  SELECT src_file, line_no, unnest(w) AS word, generate_subscripts(w, 1) AS i
  FROM (SELECT DISTINCT src_file, line_no, regexp_extract_all(value, '[^ \\t\\n\\r\\f]+') AS w FROM corpus_lines)
), pairs AS (
  SELECT lag(word) OVER (PARTITION BY src_file ORDER BY line_no, i) AS first_word, word AS second_word FROM words
), counts AS (
  SELECT first_word, second_word, count(*)::DOUBLE AS a FROM pairs WHERE first_word IS NOT NULL GROUP BY ALL
), cells AS (
  SELECT *, sum(a) OVER (PARTITION BY first_word) AS r, sum(a) OVER (PARTITION BY second_word) AS c, sum(a) OVER () AS n FROM counts
), scored AS (
  SELECT *, round(2 * (a * ln(a * n / (r * c))
    + CASE WHEN r > a THEN (r - a) * ln((r - a) * n / (r * (n - c))) ELSE 0 END
    + CASE WHEN c > a THEN (c - a) * ln((c - a) * n / (c * (n - r))) ELSE 0 END
    + CASE WHEN n - r - c + a > 0 THEN (n - r - c + a) * ln((n - r - c + a) * n / ((n - r) * (n - c))) ELSE 0 END), 3) AS score
  FROM cells WHERE a > 1 AND a > r * c / n
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, encode(first_word), encode(second_word)) AS INTEGER) AS rank,
  first_word, second_word, CAST(a AS BIGINT) AS occurrences, score
FROM scored ORDER BY rank LIMIT 100"""

# Requests asked before some lines arrived: each (day or calendar day, moment) is answered by cleaning the lines received by then.
ANSWERS_AS_KNOWN_SQL = OBS_PARSED_SQL + REQUESTS_CLASSIFIED + f""", asked AS (
  SELECT request_id, choice, d AS req_date, submitted_at FROM requests JOIN weather_requests USING (request_id, choice)
  WHERE reason IS NULL AND choice IN (1, 4)
), moments AS (
  SELECT DISTINCT req_date, choice, submitted_at AS known FROM asked UNION SELECT DISTINCT req_date, choice, TIMESTAMP '9999-01-01' FROM asked
), days AS (
  SELECT m.req_date, m.choice, m.known, station, obs_date, {", ".join(f"{_sum(m)} AS {m}" for m in MEASURES)}
  FROM moments m JOIN obs_parsed o ON month(obs_date) = month(req_date) AND day(obs_date) = day(req_date)
    AND (m.choice = 4 OR obs_date = req_date) AND arrived_at <= known
  WHERE status = 'ok' GROUP BY ALL
  HAVING {_sum('max_temp')} > 0 AND {_sum('min_temp')} > 0 AND {_sum('avg_temp')} > 0
), answers AS (
  SELECT req_date, choice, known, station, max(max_temp) AS max_temp, max(min_temp) AS min_temp, max(avg_temp) AS avg_temp, max(precipitation) AS precipitation
  FROM days WHERE choice = 1 GROUP BY ALL
  UNION ALL
  SELECT req_date, choice, known, station, {_mean('max_temp', 1)}, {_mean('min_temp', 1)}, {_mean('avg_temp', 1)}, {_mean('precipitation', 2)}
  FROM days WHERE choice = 4 GROUP BY ALL
)
SELECT a.request_id, a.choice, t.station, a.req_date AS day, t.max_temp, t.min_temp, t.avg_temp, t.precipitation,
  (t.max_temp, t.min_temp, t.avg_temp, t.precipitation) IS DISTINCT FROM (f.max_temp, f.min_temp, f.avg_temp, f.precipitation) AS revised
FROM asked a JOIN answers t ON t.req_date = a.req_date AND t.choice = a.choice AND t.known = a.submitted_at
LEFT JOIN answers f ON f.req_date = a.req_date AND f.choice = a.choice AND f.known = TIMESTAMP '9999-01-01' AND f.station = t.station"""

SUMMARY_LEVELS_SQL = ARCHIVED_DAILY + f"""
, dated AS (
  SELECT *, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month FROM daily
)
SELECT CASE WHEN GROUPING(station) = 0 THEN 'station' ELSE 'network' END
    || CASE WHEN GROUPING(month) = 0 THEN ' month' WHEN GROUPING(year) = 0 THEN ' year' ELSE '' END AS level,
  station, year, month, CAST(count(*) AS BIGINT) AS days, max(max_temp) AS max_temp, min(min_temp) AS min_temp,
  {_mean('avg_temp', 1)} AS avg_temp, CAST(count(*) FILTER (WHERE precipitation > 0) AS BIGINT) AS rainy_days
FROM dated GROUP BY GROUPING SETS ((station, year, month), (station, year), (station), (year, month), (year), ())"""

REFERENCE_SQL: dict[str, str] = {
    "summary_levels": SUMMARY_LEVELS_SQL,
    "rain_events": RAIN_EVENTS_SQL,
    "rain_return_levels": RAIN_RETURN_LEVELS_SQL,
    "fixed_expressions": FIXED_EXPRESSIONS_SQL,
    "answers_as_known": ANSWERS_AS_KNOWN_SQL,
    "heaviest_rain_24h": HEAVIEST_RAIN_24H_SQL,
    "temperature_trend": TEMPERATURE_TREND_SQL,
    "refresh_daily_archive": REFRESH_DAILY_ARCHIVE_SQL,
    "raw_to_text_reports": RAW_TO_TEXT_REPORTS_SQL,
    "book_keywords": BOOK_KEYWORDS_SQL,
    "clean_observations": CLEAN_OBSERVATIONS_SQL,
    "clean_all_stations": CLEAN_ALL_STATIONS_SQL,
    "clean_observations_strict": CLEAN_OBSERVATIONS_SQL,
    "parse_observations": PARSE_OBSERVATIONS_SQL,
    "observation_quarantine": OBSERVATION_QUARANTINE_SQL,
    "station_day_sums": STATION_DAY_SUMS_SQL,
    "rejected_station_days": REJECTED_STATION_DAYS_SQL,
    "repeated_observation_lines": REPEATED_OBSERVATION_LINES_SQL,
    "raw_weather_on_date": RAW_WEATHER_ON_DATE_SQL,
    "raw_yearly_summary": RAW_YEARLY_SUMMARY_SQL,
    "raw_monthly_summary": RAW_MONTHLY_SUMMARY_SQL,
    "raw_forecast_day": RAW_FORECAST_DAY_SQL,
    "raw_forecast_week": RAW_FORECAST_WEEK_SQL,
    "daily_tsv_lines": DAILY_TSV_LINES_SQL,
    "daily_parquet_by_year": DAILY_PARQUET_BY_YEAR_SQL,
    "incremental_daily_upsert": CLEAN_OBSERVATIONS_SQL,
    "rerun_clean_after_stop": CLEAN_OBSERVATIONS_SQL,
    "stream_clean_observations": CLEAN_OBSERVATIONS_SQL,
    "stream_observation_quarantine": OBSERVATION_QUARANTINE_SQL,
    "stream_yearly_summary": RAW_YEARLY_SUMMARY_SQL,
    "parse_daily_lines": PARSE_DAILY_LINES_SQL,
    "daily_line_quarantine": DAILY_LINE_QUARANTINE_SQL,
    "weather_on_date": WEATHER_ON_DATE_SQL,
    "yearly_summary": YEARLY_SUMMARY_SQL,
    "monthly_summary": MONTHLY_SUMMARY_SQL,
    "monthly_summary_all_years": MONTHLY_SUMMARY_ALL_YEARS_SQL,
    "forecast_day": FORECAST_DAY_SQL,
    "forecast_week": FORECAST_WEEK_SQL,
    "forecast_week_by_station": FORECAST_WEEK_BY_STATION_SQL,
    "calendar_day_climatology": CALENDAR_DAY_CLIMATOLOGY_SQL,
    "daily_temperature_anomaly": DAILY_TEMPERATURE_ANOMALY_SQL,
    "forecast_backtest": FORECAST_BACKTEST_SQL,
    "report_date": REPORT_DATE_SQL,
    "report_yearly": REPORT_YEARLY_SQL,
    "report_monthly": REPORT_MONTHLY_SQL,
    "report_forecast_day": REPORT_FORECAST_DAY_SQL,
    "report_forecast_week": REPORT_FORECAST_WEEK_SQL,
    "request_validation": REQUEST_VALIDATION_SQL,
    "requested_date_lookups": REQUESTED_DATE_LOOKUPS_SQL,
    "requested_day_forecasts": REQUESTED_DAY_FORECASTS_SQL,
    "requested_week_forecasts": REQUESTED_WEEK_FORECASTS_SQL,
    "requested_monthly_summaries": REQUESTED_MONTHLY_SUMMARIES_SQL,
    "word_count": WORD_COUNT_SQL,
    "word_count_by_file": WORD_COUNT_BY_FILE_SQL,
    "word_count_lines": WORD_COUNT_LINES_SQL,
    "word_count_to_folder": WORD_COUNT_SQL,
    "incremental_word_count_merge": WORD_COUNT_SQL,
    "stream_word_count": WORD_COUNT_SQL,
    "lines_by_file": LINES_BY_FILE_SQL,
    "station_year_coverage": STATION_YEAR_COVERAGE_SQL,
    "late_line_audit": LATE_LINE_AUDIT_SQL,
    "monthly_rain_totals": MONTHLY_RAIN_TOTALS_SQL,
    "dry_spells": DRY_SPELLS_SQL,
}
