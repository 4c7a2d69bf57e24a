"""Answers from what had arrived by the time of the question.

Raw lines come in deliveries, some of them years after the day they report.  A station-day thus
has versions, each known from the arrival that made it until the next one.  Two time axes meet:
the day that a request asks about, and the moment at which it was asked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvia.functions.dates import month_day_key
from pluvia.functions.numbers import MEAN_INPUT_TYPE, mean_of_total, running_total
from pluvia.operators.cleaning import valid_day
from pluvia.operators.joins import skew_safe_join
from pluvia.operators.requests import classify_requests
from pluvia.schema import REPORT_MEASURES
from pluvia.session import checkpoint_reliably
from pluvia.sources.observations import classify_observation_lines

FORECAST_PLACES = {"max_temp": 1, "min_temp": 1, "avg_temp": 1, "precipitation": 2}


def _with_final(states: DataFrame, keys: list[str], answer: Column) -> DataFrame:
    """Give each state its ``answer`` (null for none), when it held, and the answer of the last one."""
    in_order = Window.partitionBy(*keys).orderBy("known_from")
    rows = states.select(*keys, "known_from", answer.alias("answer"))
    return rows.select(
        *keys,
        "known_from",
        F.lead("known_from").over(in_order).alias("known_until"),
        "answer",
        F.last("answer").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("final"),
    )


def day_versions(lines: DataFrame) -> DataFrame:
    """Every version of every station-day, as cleaning the lines received by then would give it.

    ``lines`` has ``value`` and ``arrived_at``.  Returns ``station, obs_date, known_from,
    known_until`` (null for the newest), ``answer`` (the four summed measures, or null while the
    day doesn't qualify) and ``final`` (the newest version's answer).
    """
    read = classify_observation_lines(lines.select("value", "arrived_at"), keep_value=False).where(F.col("status") == "ok")
    sums = read.groupBy("station", "obs_date", F.col("arrived_at").alias("known_from")).agg(
        *[running_total(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in REPORT_MEASURES]
    )
    so_far = Window.partitionBy("station", "obs_date").orderBy("known_from")

    def total(m: str) -> Column:
        exact = F.when(F.count(F.col(m)["exact"]).over(so_far) == F.count(F.lit(1)).over(so_far), F.sum(F.col(m)["exact"]).over(so_far))
        return F.coalesce(exact.cast("double"), F.sum(F.col(m)["approx"]).over(so_far))

    states = sums.select("station", "obs_date", "known_from", *[total(m).alias(m) for m in REPORT_MEASURES])
    return _with_final(states, ["station", "obs_date"], F.when(valid_day(), F.struct(*REPORT_MEASURES)))


def forecast_versions(days: DataFrame) -> DataFrame:
    """Every version of each station's calendar-day means, from the versions of its days.

    Returns ``station, md`` (month and day as one number) and the columns of a version.  A new
    version of a day takes the old one's part out of the sums and adds its own, so each is read once.
    """
    n = F.when(F.col("answer").isNotNull(), 1).otherwise(0)
    parts = {"n": n}
    for m in REPORT_MEASURES:
        value = F.col("answer")[m]
        exact = value.try_cast(MEAN_INPUT_TYPE)
        parts[f"{m}_exact"] = F.coalesce(exact, F.lit(0).cast(MEAN_INPUT_TYPE))
        parts[f"{m}_misfits"] = F.when(value.isNotNull() & exact.isNull(), 1).otherwise(0)
        parts[f"{m}_approx"] = F.coalesce(value, F.lit(0.0))
    of_day = Window.partitionBy("station", "obs_date").orderBy("known_from")
    values = days.select("station", "obs_date", "known_from", *[c.alias(name) for name, c in parts.items()])
    change = lambda name: F.col(name) - F.coalesce(F.lag(name).over(of_day), F.lit(0))
    changes = values.select("station", month_day_key(F.col("obs_date")).alias("md"), "known_from", *[change(p).alias(p) for p in parts])
    at_once = changes.groupBy("station", "md", "known_from").agg(*[F.sum(p).alias(p) for p in parts])
    so_far = Window.partitionBy("station", "md").orderBy("known_from")
    sums = at_once.select("station", "md", "known_from", *[F.sum(p).over(so_far).alias(p) for p in parts])

    def mean(m: str) -> Column:
        total = F.struct(F.when(F.col(f"{m}_misfits") == 0, F.col(f"{m}_exact")).alias("exact"), F.col(f"{m}_approx").alias("approx"))
        return mean_of_total(total, F.col("n"), FORECAST_PLACES[m]).alias(m)

    return _with_final(sums, ["station", "md"], F.when(F.col("n") > 0, F.struct(*[mean(m) for m in REPORT_MEASURES])))


def answers_as_known(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Date look-ups and one-day forecasts as they could be answered when they were asked.

    ``requests`` has ``submitted_at`` beside the columns of a menu request, ``lines`` has
    ``arrived_at``.  A valid look-up (choice 1) gets each station's daily row of the date, and a
    valid forecast (choice 4) each station's calendar-day means, both from the lines that had
    arrived by ``submitted_at``.  Returns ``request_id, choice, station, day``, the measures, and
    ``revised``: whether all lines, whenever they arrived, give another answer or none.
    """
    asked = classify_requests(requests).where("valid and choice in (1, 4)").select("request_id", "choice", "submitted_at", F.col("req_date").alias("day"))
    days = checkpoint_reliably(day_versions(lines))
    lookups = asked.where("choice = 1").withColumn("obs_date", F.col("day"))
    of_dates = days.join(lookups.select("obs_date").distinct(), "obs_date", "left_semi")
    forecasts = asked.where("choice = 4").withColumn("md", month_day_key(F.col("day")))
    parts = []
    for wanted, versions, key in ((lookups, of_dates, "obs_date"), (forecasts, forecast_versions(days), "md")):
        both = skew_safe_join(wanted, versions.where("answer is not null"), [key], spread_by="request_id")
        then = both.where("known_from <= submitted_at and (known_until is null or submitted_at < known_until)")
        parts.append(then.select("request_id", "choice", "station", "day", "answer.*", (~F.col("answer").eqNullSafe(F.col("final"))).alias("revised")))
    return parts[0].unionByName(parts[1])
