"""Parsing raw sub-daily observation lines.

A line holds 19 fields separated by ``;`` without quoting.  Six of them are
used: 0 station, 1 date (``dd/MM/yyyy``), 3 precipitation, 6 maximum,
7 minimum and 16 mean temperature.  Lines are classified in one pass:

* ``skip``: blank, or a header (``Estacao`` after an optional byte-order mark);
* ``short``: fewer than 19 fields (a split with limit 19 keeps any rest in
  the last field, so longer lines are fine);
* ``bad_date``: the date is not a real, zero-padded ``dd/MM/yyyy`` date;
* ``bad_number``: a measure is neither blank nor a trimmed finite decimal;
* ``ok``: everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.functions import evaluate_once
from pluvia.functions.dates import parse_dmy
from pluvia.functions.numbers import decimal_of_trimmed, finite_or_null, is_blank, trim_ws

FIELD_COUNT = 19
SEPARATOR = ";"
# Field index of each measure.
MEASURE_FIELDS = {"precipitation": 3, "max_temp": 6, "min_temp": 7, "avg_temp": 16}
HEADER_PATTERN = "^\ufeff?Estacao"


def keep_station_prefix(lines: DataFrame, prefix: str | None) -> DataFrame:
    """Keep lines whose station code starts with ``prefix`` (``None`` keeps all).

    The test runs on the raw line, which starts with the station field, so it
    is pushed to the Parquet scan as a ``StringStartsWith`` filter.
    """
    if prefix is None:
        return lines
    if SEPARATOR in prefix or not prefix:
        raise ValueError(f"a station prefix must be non-empty text without ';': {prefix!r}")
    return lines.where(F.col("value").startswith(prefix))


def classify_observation_lines(lines: DataFrame, keep_value: bool = True) -> DataFrame:
    """Add ``status``, ``station``, ``obs_date`` and the four measures to each line.

    Measures are null where blank or unreadable; ``status`` says which.
    Other input columns are kept (``value`` only with ``keep_value``).  The
    parse runs in stages so that each field is split, trimmed and cast once.
    """
    f = F.split(F.col("value"), SEPARATOR, FIELD_COUNT)
    staged = lines.withColumn("_f", f)
    fields = staged.select(
        "*",
        F.get(F.col("_f"), 0).alias("station"),
        F.get(F.col("_f"), 1).alias("_date"),
        *[trim_ws(F.get(F.col("_f"), i)).alias("_t_" + m) for m, i in MEASURE_FIELDS.items()],
    )
    parsed = fields.select(
        "*",
        parse_dmy(F.col("_date")).alias("obs_date"),
        *[decimal_of_trimmed(F.col("_t_" + m)).alias("_v_" + m) for m in MEASURE_FIELDS],
    )
    checked = parsed.select(
        "*", *[finite_or_null(F.col("_v_" + m)).alias(m) for m in MEASURE_FIELDS]
    )
    bad_number = F.greatest(*[(F.col("_t_" + m) != "") & F.col(m).isNull() for m in MEASURE_FIELDS])
    status = (
        F.when(F.col("value").isNull() | is_blank(F.col("value")) | F.col("value").rlike(HEADER_PATTERN), "skip")
        .when(F.size("_f") < FIELD_COUNT, "short")
        .when(F.col("obs_date").isNull(), "bad_date")
        .when(bad_number, "bad_number")
        .otherwise("ok")
    )
    helpers = ["_f", "_date"] + [p + m for m in MEASURE_FIELDS for p in ("_t_", "_v_")]
    if not keep_value:
        helpers.append("value")
    return evaluate_once(checked.withColumn("status", status).drop(*helpers))


MALFORMED = ("bad_date", "bad_number")


def refuse_malformed(classified: DataFrame, malformed: tuple[str, ...], what: str) -> DataFrame:
    """Make evaluation fail on the first line whose status is in ``malformed``.

    The check is a filter that raises, naming the file and line, so column
    pruning cannot remove it and no separate scan is needed to find bad
    lines first.  A job writing the result fails before it commits.
    """
    where = F.lit("")
    if "src_file" in classified.columns:
        where = F.concat(F.lit(" in "), F.col("src_file"))
    if "line_no" in classified.columns:
        where = F.concat(where, F.lit(" line "), F.col("line_no").cast("string"))
    message = F.concat(F.lit(f"malformed {what} line: "), F.col("status"), where)
    refuse = F.when(F.col("status").isin(*malformed), F.raise_error(message))
    return classified.where(F.coalesce(refuse.cast("boolean"), F.lit(True)))


def parse_observations(
    lines: DataFrame,
    prefix: str | None = None,
    keep: tuple[str, ...] = ("src_file", "line_no"),
    on_error: str = "drop",
) -> DataFrame:
    """Typed rows of the readable observation lines.

    Returns the ``keep`` columns, ``station, obs_date`` and the four
    measures, null where blank.  Blank, header and short lines are dropped;
    repeated lines stay repeated.  A malformed line is dropped with
    ``on_error="drop"`` and stops the job with ``on_error="fail"``.
    ``prefix`` keeps one station prefix (only those lines are checked).
    Only ``keep`` and ``value`` are read from ``lines``.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    provenance = [c for c in ("src_file", "line_no") if c in lines.columns] if on_error == "fail" else []
    cols = tuple(dict.fromkeys((*keep, *provenance)))
    kept = keep_station_prefix(lines, prefix).select(*cols, "value")
    classified = classify_observation_lines(kept, keep_value=False)
    if on_error == "fail":
        classified = refuse_malformed(classified, MALFORMED, "observation")
    return classified.where(F.col("status") == "ok").select(
        *keep, "station", "obs_date", *MEASURE_FIELDS
    )


def observation_quarantine(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Short and malformed lines with the reason, once per ``(src_file, line_no)``.

    A file loaded twice gives identical rows; they are set aside once.  Only
    the few bad lines reach the shuffle that removes the copies.
    """
    if "line_no" not in lines.columns:
        # Lines read straight from text files carry no line number, and no
        # two of them are copies of each other.
        lines = lines.withColumn("line_no", F.lit(None).cast("long"))
        classified = classify_observation_lines(keep_station_prefix(lines, prefix))
        bad = classified.where(F.col("status").isin("short", "bad_date", "bad_number"))
        return bad.select("src_file", "line_no", F.col("status").alias("reason"), "value")
    classified = classify_observation_lines(keep_station_prefix(lines, prefix))
    bad = classified.where(F.col("status").isin("short", "bad_date", "bad_number"))
    return bad.select(
        "src_file", "line_no", F.col("status").alias("reason"), "value"
    ).dropDuplicates(["src_file", "line_no"])


# Reference SQL (DuckDB) for the same parse, over a view named obs_lines.  It
# defines the common table ``obs_parsed`` with the classified lines; query
# SQL appends ``, name AS (...) SELECT ...``.
SQL_WS = r"[ \t\n\v\f\r]"


def sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def sql_number(x: str) -> str:
    t = sql_trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
    )


def sql_dmy(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"AND year(try_strptime({x}, '%d/%m/%Y')) >= 1 "
        f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END"
    )


def _obs_measures() -> str:
    return ",\n    ".join(
        f"{sql_number(f'f[{i + 1}]')} AS {m}, {sql_trim(f'f[{i + 1}]')} = '' AS {m}_blank"
        for m, i in MEASURE_FIELDS.items()
    )


OBS_PARSED_SQL = f"""
WITH obs_split AS (
  SELECT src_file, line_no, value, arrived_at, string_split(value, ';') AS f FROM obs_lines
), obs_fields AS (
  SELECT src_file, line_no, value, arrived_at, len(f) AS n_fields,
    f[1] AS station,
    {sql_dmy('f[2]')} AS obs_date,
    {_obs_measures()}
  FROM obs_split
), obs_parsed AS (
  SELECT src_file, line_no, value, arrived_at, station, obs_date,
    precipitation, max_temp, min_temp, avg_temp,
    CASE
      WHEN value IS NULL OR regexp_full_match(value, '{SQL_WS}*') OR regexp_matches(value, '^\\x{{FEFF}}?Estacao') THEN 'skip'
      WHEN n_fields < 19 THEN 'short'
      WHEN obs_date IS NULL THEN 'bad_date'
      WHEN (NOT precipitation_blank AND precipitation IS NULL)
        OR (NOT max_temp_blank AND max_temp IS NULL)
        OR (NOT min_temp_blank AND min_temp IS NULL)
        OR (NOT avg_temp_blank AND avg_temp IS NULL) THEN 'bad_number'
      ELSE 'ok'
    END AS status
  FROM obs_fields
)"""
