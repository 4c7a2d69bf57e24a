"""Cleaning: from parsed observation lines to one row per station and day.

Every measure of a station-day is the sum of its lines (a missing measure
adds 0), so repeated lines and twice-loaded files count each time.  A day is
kept only when the summed maximum, minimum and mean temperatures are all
above a floor (0 by default, where 0 also stands for "not measured").

Plan: one partial aggregation per input partition, one exchange on
``(station, obs_date)``, one final aggregation.  A busy station spreads over
its many days, and the partial aggregation collapses a busy day's many lines
before the exchange, so no task receives a hot station's raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.functions.numbers import combined_total, running_total, total_value
from pluvia.schema import MEASURES, TEMPERATURES
from pluvia.sources.observations import (
    classify_observation_lines,
    keep_station_prefix,
    parse_observations,
)


def station_day_sums(observations: DataFrame) -> DataFrame:
    """Per station and day: the four summed measures, the line count, and
    which temperatures no line carried.

    Returns ``station, obs_date``, the measures (doubles), ``lines``, and
    ``missing_max``, ``missing_min``, ``missing_avg``.  No validity filter.
    """
    sums = observations.groupBy("station", "obs_date").agg(
        *[total_value(running_total(F.coalesce(F.col(m), F.lit(0.0)))).alias(m) for m in MEASURES],
        F.count(F.lit(1)).alias("lines"),
        *[(F.count(m) == 0).alias("missing_" + m.split("_")[0]) for m in TEMPERATURES],
    )
    return sums


def valid_day(temp_floor: float = 0.0):
    """Predicate: the summed maximum, minimum and mean are all above the floor."""
    cond = None
    for t in TEMPERATURES:
        c = F.col(t) > F.lit(float(temp_floor))
        cond = c if cond is None else cond & c
    return cond


def has_readings():
    """Predicate: every temperature was read at least once on the day."""
    return ~(F.col("missing_max") | F.col("missing_min") | F.col("missing_avg"))


def merge_days(observations: DataFrame, temp_floor: float = 0.0) -> DataFrame:
    """Daily table from typed observation rows: sums per station-day, valid days only.

    A day needs a reading of every temperature, whatever the floor.
    """
    return (
        station_day_sums(observations)
        .where(valid_day(temp_floor) & has_readings())
        .select("station", "obs_date", *MEASURES)
    )


def clean_observations(
    lines: DataFrame, prefix: str | None = None, temp_floor: float = 0.0
) -> DataFrame:
    """Daily table of the stations whose code starts with ``prefix``.

    ``lines`` is a line table (``value`` and provenance).  Blank, header,
    short and malformed lines are skipped; ``prefix=None`` keeps every
    station.  Returns ``station, obs_date, precipitation, max_temp,
    min_temp, avg_temp``, unique on ``(station, obs_date)``.
    """
    return merge_days(parse_observations(lines, prefix, keep=()), temp_floor)


def rejected_station_days(
    lines: DataFrame, prefix: str | None = None, temp_floor: float = 0.0
) -> DataFrame:
    """Station-days the cleaning drops, with their summed temperatures.

    Returns ``station, obs_date, max_temp, min_temp, avg_temp, missing_max,
    missing_min, missing_avg``; a ``missing_*`` flag is true when no line of
    the day carried that measure.
    """
    sums = station_day_sums(parse_observations(lines, prefix, keep=()))
    return sums.where(~(valid_day(temp_floor) & has_readings())).select(
        "station", "obs_date", *TEMPERATURES, "missing_max", "missing_min", "missing_avg"
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Readable observation lines whose exact text occurs in more than one row.

    Returns ``value, occurrences, files``.  The text is compared exactly (a
    trailing carriage return counts).  Counting distinct files per text is
    done as a two-level aggregation, so no group holds a list of files.
    """
    ok = classify_observation_lines(lines.select("src_file", "value")).where(
        F.col("status") == "ok"
    )
    # Texts are counted by their hash first, so that only possible repeats are shuffled whole.
    hashed = ok.select("value", "src_file", F.xxhash64("value").alias("_h"))
    again = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    per_file = hashed.join(again, "_h", "left_semi").groupBy("value", "src_file").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("value")
        .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("files"))
        .where(F.col("occurrences") > 1)
    )


def late_line_audit(lines: DataFrame, prefix: str | None = None, temp_floor: float = 0.0) -> DataFrame:
    """What late deliveries change: station-days whose lines came in more than one delivery.

    ``lines`` must carry ``arrived_at`` (one time per delivered file).  The
    first delivery of a station-day is its earliest arrival; lines arriving
    later are late.  Returns ``station, obs_date, deliveries, first_arrival,
    last_arrival``, the temperature sums of the first delivery alone
    (``first_max``, ``first_min``, ``first_avg``) and of all lines
    (``max_temp``, ``min_temp``, ``avg_temp``), and whether the day
    qualified before and after (``valid_first``, ``valid_final``).

    Two aggregations: sums per station, day and delivery, then per station
    and day, where the first delivery is picked with ``min_by``.
    """
    kept = keep_station_prefix(lines, prefix).select("value", "arrived_at")
    obs = classify_observation_lines(kept, keep_value=False).where(F.col("status") == "ok")
    per_delivery = obs.groupBy("station", "obs_date", "arrived_at").agg(
        *[running_total(F.coalesce(F.col(t), F.lit(0.0))).alias(t) for t in TEMPERATURES]
    )
    per_day = per_delivery.groupBy("station", "obs_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.min_by(F.struct(*TEMPERATURES), F.col("arrived_at")).alias("_first"),
        *[combined_total(F.col(t)).alias(t) for t in TEMPERATURES],
    )
    floor = F.lit(temp_floor)
    late = per_day.where(F.col("deliveries") > 1).select(
        "station",
        "obs_date",
        "deliveries",
        "first_arrival",
        "last_arrival",
        *[total_value(F.col("_first")[t]).alias("first_" + t.split("_")[0]) for t in TEMPERATURES],
        *[total_value(F.col(t)).alias(t) for t in TEMPERATURES],
    )
    first_ok = (F.col("first_max") > floor) & (F.col("first_min") > floor) & (F.col("first_avg") > floor)
    return late.withColumn("valid_first", first_ok).withColumn("valid_final", valid_day(temp_floor))


def refresh_daily(fresh: DataFrame, archived: DataFrame) -> DataFrame:
    """An archived daily table brought up to date with freshly cleaned days.

    ``fresh`` has one row per station and day; ``archived`` may have several, with ``src_file``
    and ``line_no``, of which the last one stands.  Returns the daily columns and ``change``:
    ``added`` (fresh only), ``replaced`` (a fresh day in place of an archived one, even if
    equal) or ``kept`` (archived only).
    """
    key = ["station", "obs_date"]
    last = archived.groupBy(*key).agg(F.max_by(F.struct(*MEASURES), F.struct("src_file", "line_no")).alias("old"))
    both = fresh.select(*key, F.struct(*MEASURES).alias("new")).join(last, key, "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "kept").otherwise("replaced")
    return both.select(*key, F.coalesce("new", "old").alias("day"), change.alias("change")).select(*key, "day.*", "change")
