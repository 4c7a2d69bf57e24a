"""Rainfall over periods that daily totals cut in two, and how rare heavy days are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia.functions import evaluate_once
from pluvia.functions.dates import parse_dmy
from pluvia.functions.numbers import combined_total, decimal_of_trimmed, finite_or_null, running_total, total_value, trim_ws
from pluvia.sources.observations import FIELD_COUNT, MEASURE_FIELDS, SEPARATOR

DAY_MINUTES = 1440
EVENT_PART_DAYS = 32
TIME_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"


def rain_readings(lines: DataFrame) -> DataFrame:
    """``station, minute, rain`` of every different line with a date, a time and a rainfall.

    ``minute`` counts from the start of 1970.  Lines of equal text are one reading; they are
    recognised by a digest, so that the shuffle doesn't carry their text.
    """
    parts = lines.select(F.split("value", SEPARATOR, FIELD_COUNT).alias("f"), F.unhex(F.sha2("value", 256)).alias("digest"))
    fields = parts.where(F.size("f") == FIELD_COUNT).select(
        F.get("f", F.lit(0)).alias("station"),
        F.unix_date(parse_dmy(F.get("f", F.lit(1)))).cast("long").alias("day"),
        F.get("f", F.lit(2)).alias("time"),
        decimal_of_trimmed(trim_ws(F.get("f", F.lit(MEASURE_FIELDS["precipitation"])))).alias("amount"),
        "digest",
    )
    clock = F.when(F.col("time").rlike(TIME_PATTERN), F.substring("time", 1, 2).cast("int") * 60 + F.substring("time", 3, 2).cast("int"))
    timed = fields.select("station", (F.col("day") * DAY_MINUTES + clock).alias("minute"), finite_or_null(F.col("amount")).alias("rain"), "digest")
    read = evaluate_once(timed).where(F.col("minute").isNotNull() & F.col("rain").isNotNull())
    return read.dropDuplicates(["station", "minute", "digest"]).drop("digest")


def _time_of(minute):
    """The time of a minute that counts from the start of 1970."""
    day = F.floor(minute / DAY_MINUTES).cast("int")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(day, F.lit(0), F.pmod(minute, F.lit(DAY_MINUTES)).cast("int"))


def _join_close_ones(events: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Make one event of those of a key that follow each other by less than ``gap`` minutes."""
    in_time = Window.partitionBy(*keys).orderBy("first")
    parted = events.withColumn("_new", F.col("first") - F.lag("last").over(in_time) >= gap)
    return (
        parted.withColumn("_event", F.count_if("_new").over(in_time))
        .groupBy(*keys, "_event")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("readings").alias("readings"),
            combined_total(F.col("t")).alias("t"),
            F.max("strongest").alias("strongest"),
        )
        .drop("_event")
    )


def rain_events(lines: DataFrame, dry_hours: int = 6) -> DataFrame:
    """The separate rain events of each station, which end with ``dry_hours`` without rain.

    Lines of equal text are one reading, and only readings above 0 count.  Returns ``station,
    started_at, ended_at`` (times of the first and last reading), ``readings``, ``rain`` (their
    sum) and ``strongest`` (the largest one).

    Readings are first joined within parts of 32 days, so a busy station spreads over many tasks.
    What then has to be sorted by station are events at least ``dry_hours`` apart, and the pieces
    of those that cross from one part into the next.
    """
    minutes = (
        rain_readings(lines)
        .where("rain > 0")
        .groupBy("station", F.col("minute").alias("first"))
        .agg(F.count(F.lit(1)).alias("readings"), running_total(F.col("rain")).alias("t"), F.max("rain").alias("strongest"))
    )
    parted = minutes.select("*", F.col("first").alias("last"), F.floor(F.col("first") / (DAY_MINUTES * EVENT_PART_DAYS)).alias("part"))
    within = _join_close_ones(parted, ["station", "part"], dry_hours * 60).drop("part")
    events = _join_close_ones(within, ["station"], dry_hours * 60)
    return events.select(
        "station",
        _time_of(F.col("first")).alias("started_at"),
        _time_of(F.col("last")).alias("ended_at"),
        "readings",
        total_value(F.col("t")).alias("rain"),
        "strongest",
    )


def rain_return_levels(daily: DataFrame, years: tuple[int, ...] = (10, 50, 100), share: float = 0.98) -> DataFrame:
    """The daily rainfall that each station exceeds once in so many years.

    The threshold is the smallest rainfall with at least ``share`` of the station's days at or
    below it.  Days above it exceed it by amounts taken to be exponentially distributed, which
    gives the level for any number of years; gaps in the record don't matter.  Impossible
    rainfall (below 0 or above 2000 mm) is skipped, and repeated rows count.  Returns ``station,
    days, threshold`` and ``rain_<n>y`` for each number of years, null without a day above.

    Days are counted by station and amount first, so what is sorted for a station are its
    different amounts.
    """
    amounts = daily.where("precipitation between 0 and 2000").groupBy("station", "precipitation").agg(F.count(F.lit(1)).alias("n"))
    station = Window.partitionBy("station")
    less = F.coalesce(F.sum("n").over(station.orderBy("precipitation").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = amounts.select("*", F.sum("n").over(station).alias("days"), less.alias("less"))
    above = F.col("less") * 10_000 >= F.col("days") * round(share * 10_000)
    found = ranked.groupBy("station").agg(
        F.first("days").alias("days"),
        F.max(F.when(~above, F.col("precipitation"))).alias("threshold"),
        F.sum(F.when(above, F.col("n"))).alias("k"),
        F.sum(F.when(above, F.col("n") * F.col("precipitation"))).alias("total"),
    )
    excess = F.col("total") / F.col("k") - F.col("threshold")
    level = lambda t: F.col("threshold") + excess * F.log(F.lit(t * 365.25) * F.col("k") / F.col("days"))
    return found.select("station", "days", "threshold", *[level(t).alias(f"rain_{t}y") for t in years])


def heaviest_rain_24h(lines: DataFrame) -> DataFrame:
    """Per station and year, the heaviest rainfall of 24 hours, and when it was first reached.

    The 24 hours end at a reading and start after the minute one day before it; they may cross
    midnight and the year's end.  Returns ``station, year, rain_24h, ended_at``.

    Each minute's sum goes to its own day and the next one, so every window holds two days of
    one station at most, and a busy station spreads over its days.
    """
    minutes = rain_readings(lines).groupBy("station", "minute").agg(running_total(F.col("rain")).alias("t"))
    own_day = F.floor(F.col("minute") / DAY_MINUTES)
    spread = minutes.select("*", F.explode(F.array(own_day, own_day + 1)).alias("day"))
    last_day = Window.partitionBy("station", "day").orderBy("minute").rangeBetween(1 - DAY_MINUTES, 0)
    exact = F.when(F.count("t.exact").over(last_day) == F.count(F.lit(1)).over(last_day), F.sum("t.exact").over(last_day))
    summed = spread.select(
        "station", "day", "minute", F.coalesce(exact.cast("double"), F.sum("t.approx").over(last_day)).alias("rain")
    ).where(F.col("day") == own_day)
    return (
        summed.groupBy("station", F.year(F.date_from_unix_date(F.col("day").cast("int"))).alias("year"))
        .agg(F.max("rain").alias("rain_24h"), F.max_by(_time_of(F.col("minute")), F.struct("rain", -F.col("minute"))).alias("ended_at"))
    )
