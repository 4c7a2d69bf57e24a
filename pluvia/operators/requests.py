"""Menu requests: checking them and answering them in bulk.

Requests are typed at a menu: 1 weather on a date, 2 yearly summary,
3 monthly summary of a year, 4 forecast a day, 5 forecast a week.  Rather
than running one job per request, every valid request of a kind is answered
by one plan: the answers for each distinct argument are computed once, from
pre-aggregated tables whose size is bounded by stations x calendar days,
and then joined to the requests.  Popular arguments are spread over several
tasks by ``skew_safe_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.functions.dates import DEFAULT_YEAR_RANGE, YEAR_PATTERN, month_day_key, parse_ymd
from pluvia.functions.numbers import mean_of_total, mean_total, trim_ws
from pluvia.operators.forecast import WEEK_DAYS
from pluvia.operators.joins import skew_safe_join
from pluvia.operators.summaries import monthly_summary_all_years, yearly_summary
from pluvia.schema import REPORT_MEASURES
from pluvia.session import checkpoint_reliably

DATE_CHOICES = (1, 4, 5)
YEAR_CHOICE = 3
VALID_CHOICES = (1, 2, 3, 4, 5)


def classify_requests(
    requests: DataFrame, year_range: tuple[int, int] = DEFAULT_YEAR_RANGE
) -> DataFrame:
    """Add ``req_date``, ``req_year``, ``reason`` and ``valid`` to each request.

    The argument is trimmed.  Choices 1, 4 and 5 need a real ``yyyy/M/d``
    date, choice 3 a year (optional ``+`` and digits) within ``year_range``,
    choice 2 nothing.  ``reason`` is ``bad_choice``, ``missing_arg``,
    ``bad_date``, ``bad_year`` or ``year_out_of_range``, null when valid.
    """
    arg = trim_ws(F.col("arg"))
    missing = F.col("arg").isNull() | (arg == "")
    req_date = parse_ymd(F.col("arg"))
    is_year = arg.rlike(YEAR_PATTERN)
    year_num = F.when(is_year, F.regexp_replace(arg, r"^\+", "").try_cast("decimal(38,0)"))
    in_range = year_num.between(year_range[0], year_range[1])
    choice = F.col("choice")
    reason = (
        F.when(~choice.isin(*VALID_CHOICES), F.lit("bad_choice"))
        .when(choice == 2, F.lit(None))
        .when(missing, F.lit("missing_arg"))
        .when(choice.isin(*DATE_CHOICES) & req_date.isNull(), F.lit("bad_date"))
        .when((choice == YEAR_CHOICE) & ~is_year, F.lit("bad_year"))
        .when((choice == YEAR_CHOICE) & ~F.coalesce(in_range, F.lit(False)), F.lit("year_out_of_range"))
    )
    return requests.select(
        "*",
        F.when(choice.isin(*DATE_CHOICES), req_date).alias("req_date"),
        F.when((choice == YEAR_CHOICE) & F.coalesce(in_range, F.lit(False)), year_num.cast("int")).alias(
            "req_year"
        ),
        reason.cast("string").alias("reason"),
    ).withColumn("valid", F.col("reason").isNull())


def request_validation(requests: DataFrame) -> DataFrame:
    """``request_id, choice, valid, reason`` for every request."""
    return classify_requests(requests).select("request_id", "choice", "valid", "reason")


def _valid(requests: DataFrame, choice: int) -> DataFrame:
    return classify_requests(requests).where((F.col("choice") == choice) & F.col("valid"))


def requested_date_lookups(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily rows of each valid date lookup (choice 1), per request.

    Returns ``request_id, station, obs_date, max_temp, min_temp, avg_temp,
    precipitation``.  Only the daily rows of requested dates enter the join.
    """
    wanted = _valid(requests, 1).select("request_id", F.col("req_date").alias("obs_date"))
    dates = wanted.select("obs_date").distinct()
    rows = daily.join(dates, "obs_date", "left_semi")
    joined = skew_safe_join(wanted, rows, ["obs_date"], spread_by="request_id")
    return joined.select("request_id", "station", "obs_date", *REPORT_MEASURES)


def _calendar_sums(daily: DataFrame, keys: list) -> DataFrame:
    return daily.groupBy(*keys).agg(
        *[mean_total(F.col(m)).alias("_s_" + m) for m in REPORT_MEASURES],
        F.count(F.lit(1)).alias("_n"),
    )


def _rounded(precipitation_places: int) -> list:
    places = {"precipitation": precipitation_places}
    return [
        mean_of_total(F.col("_s_" + m), F.col("_n"), places.get(m, 1)).alias(m)
        for m in REPORT_MEASURES
    ]


def requested_day_forecasts(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Per valid one-day forecast request (choice 4) and station, the calendar-day means.

    Returns ``request_id, station, forecast_date`` and the four means
    (temperatures to one place, precipitation to two).  Means are computed
    once per station and requested calendar day (at most 366 keys).
    """
    wanted = _valid(requests, 4).select(
        "request_id", F.col("req_date").alias("forecast_date"),
        month_day_key(F.col("req_date")).alias("md"),
    )
    days = wanted.select("md").distinct()  # at most 366 calendar days: safe to broadcast
    clim = _calendar_sums(
        daily.withColumn("md", month_day_key(F.col("obs_date"))).join(
            F.broadcast(days), "md", "left_semi"
        ),
        ["station", "md"],
    ).select("station", "md", *_rounded(2))
    joined = skew_safe_join(wanted, clim, ["md"], spread_by="request_id")
    return joined.select("request_id", "station", "forecast_date", *REPORT_MEASURES)


def requested_week_forecasts(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Per valid week forecast request (choice 5), seven pooled calendar-day means.

    Returns ``request_id, forecast_date`` and the four means, one place each;
    targets without history are absent.  The pooled means form a table of at
    most 366 rows, broadcast to the requests.
    """
    wanted = _valid(requests, 5).select(
        "request_id",
        F.explode(
            F.sequence(F.col("req_date"), F.date_add(F.col("req_date"), WEEK_DAYS - 1))
        ).alias("forecast_date"),
    ).withColumn("md", month_day_key(F.col("forecast_date")))
    pooled = _calendar_sums(
        daily.withColumn("md", month_day_key(F.col("obs_date"))), ["md"]
    ).select("md", *_rounded(1))  # one row per calendar day: at most 366 rows
    joined = wanted.join(F.broadcast(pooled), "md", "inner")
    return joined.select("request_id", "forecast_date", *REPORT_MEASURES)


def requested_monthly_summaries(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Per valid monthly-summary request (choice 3), each station's months of that year.

    Returns ``request_id, station, year, month, max_temp, min_temp,
    avg_temp, rainy_days``.  Only requested years are summarised (at most
    the 58 accepted years).
    """
    wanted = _valid(requests, 3).select("request_id", F.col("req_year").alias("year"))
    years = wanted.select("year").distinct()  # valid years only: at most 58 rows
    summary = monthly_summary_all_years(
        daily.withColumn("year", F.year("obs_date"))
        .join(F.broadcast(years), "year", "left_semi")
        .drop("year")
    )
    joined = skew_safe_join(wanted, summary, ["year"], spread_by="request_id")
    return joined.select(
        "request_id", "station", "year", "month",
        "max_temp", "min_temp", "avg_temp", "rainy_days",
    )


def _key_text(c):
    return F.date_format(c, "yyyy/MM/dd")


def request_answers(requests: DataFrame) -> DataFrame:
    """``request_id, choice, valid, reason, answer``: the answer that serves each request.

    ``answer`` is a key of ``menu_requests`` (``date 2000/01/01``, ``yearly``,
    ``year 1996``, ``forecast 2027/01/01``, ``week 2026/12/29``), null for an
    invalid request.
    """
    key = (
        F.when(~F.col("valid"), F.lit(None))
        .when(F.col("choice") == 1, F.concat(F.lit("date "), _key_text(F.col("req_date"))))
        .when(F.col("choice") == 2, F.lit("yearly"))
        .when(F.col("choice") == 3, F.concat(F.lit("year "), F.col("req_year").cast("string")))
        .when(F.col("choice") == 4, F.concat(F.lit("forecast "), _key_text(F.col("req_date"))))
        .when(F.col("choice") == 5, F.concat(F.lit("week "), _key_text(F.col("req_date"))))
    )
    return classify_requests(requests).select("request_id", "choice", "valid", "reason", key.alias("answer"))


def menu_requests(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """The rows of every answer that the menu requests ask for, each answer once.

    Returns ``answer, station, day, year, month, max_temp, min_temp, avg_temp,
    precipitation, rainy_days``; columns that a kind of answer does not have are
    null.  ``request_answers`` gives the answer of each request, so an answer
    that is asked for a million times is neither computed nor stored again.
    """
    valid = request_answers(requests).where("valid").select("answer", "choice").distinct()
    # The distinct answers, written as requests, are served by the same jobs.
    # They and the daily rows are read by every kind of answer, so both are materialised once.
    arg = F.element_at(F.split("answer", " "), -1).alias("arg")
    asked = checkpoint_reliably(valid.select(F.col("answer").alias("request_id"), "choice", arg))
    daily = checkpoint_reliably(daily.select("station", "obs_date", *REPORT_MEASURES))
    wanted = asked.where("choice = 2").select("request_id")  # one row at most
    yearly = yearly_summary(daily).withColumn("request_id", F.lit("yearly")).join(wanted, "request_id", "left_semi")
    parts = [
        requested_date_lookups(asked, daily).withColumnRenamed("obs_date", "day"),
        yearly,
        requested_monthly_summaries(asked, daily),
        requested_day_forecasts(asked, daily).withColumnRenamed("forecast_date", "day"),
        requested_week_forecasts(asked, daily).withColumnRenamed("forecast_date", "day"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(
        F.col("request_id").alias("answer"),
        "station", "day", "year", "month", "max_temp", "min_temp", "avg_temp", "precipitation", "rainy_days",
    )
