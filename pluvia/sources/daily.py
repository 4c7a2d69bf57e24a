"""Parsing the archived daily table in its text layout.

A line is ``<station>_<dd/MM/yyyy>`` TAB precipitation TAB maximum TAB minimum
TAB mean, as an earlier cleaning run printed it.  Lines are split on TAB into
at most five fields (the last keeps any rest) and classified:

* ``skip``: blank or white space only;
* ``short``: fewer than five fields;
* ``bad_key``: no ``_`` in the key, or the text after the first ``_`` is not a
  real ``dd/MM/yyyy`` date;
* ``bad_number``: a measure, trimmed, is not a finite decimal;
* ``ok``: a daily row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.functions import evaluate_once
from pluvia.functions.dates import parse_dmy
from pluvia.functions.numbers import finite_or_null, is_blank, parse_decimal
from pluvia.schema import MEASURES
from pluvia.sources.observations import SQL_WS, refuse_malformed, sql_dmy, sql_number

FIELD_COUNT = 5
SEPARATOR = "\t"


def classify_daily_lines(lines: DataFrame, keep_value: bool = True) -> DataFrame:
    """Add ``status``, ``station``, ``obs_date`` and the four measures to each line.

    Other input columns are kept (``value`` only with ``keep_value``).
    """
    staged = lines.withColumn("_f", F.split(F.col("value"), SEPARATOR, FIELD_COUNT))
    key = F.get(F.col("_f"), 0)
    cut = F.instr(key, "_")
    parsed = staged.select(
        "*",
        F.when(cut > 0, F.substring_index(key, "_", 1)).alias("station"),
        F.when(cut > 0, parse_dmy(F.substr(key, cut + 1))).alias("obs_date"),
        *[parse_decimal(F.get(F.col("_f"), i + 1)).alias("_v_" + m) for i, m in enumerate(MEASURES)],
    )
    checked = parsed.select("*", *[finite_or_null(F.col("_v_" + m)).alias(m) for m in MEASURES])
    status = (
        F.when(F.col("value").isNull() | is_blank(F.col("value")), "skip")
        .when(F.size("_f") < FIELD_COUNT, "short")
        .when(F.col("obs_date").isNull(), "bad_key")
        .when(F.greatest(*[F.col(m).isNull() for m in MEASURES]), "bad_number")
        .otherwise("ok")
    )
    helpers = ["_f", *["_v_" + m for m in MEASURES]] + ([] if keep_value else ["value"])
    return evaluate_once(checked.withColumn("status", status).drop(*helpers))


def parse_daily(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed daily rows: ``station, obs_date, precipitation, max_temp, min_temp, avg_temp``.

    Unreadable lines are dropped with ``on_error="drop"`` and stop the job
    with ``on_error="fail"``; repeated lines give repeated rows.  Numbers
    are read as written, so ``1.0E-4`` is 0.0001.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    provenance = [c for c in ("src_file", "line_no") if c in lines.columns] if on_error == "fail" else []
    classified = classify_daily_lines(lines.select(*provenance, "value"), keep_value=False)
    if on_error == "fail":
        classified = refuse_malformed(classified, ("short", "bad_key", "bad_number"), "daily")
    return classified.where(F.col("status") == "ok").select("station", "obs_date", *MEASURES)


def parse_written_daily(lines: DataFrame) -> DataFrame:
    """Daily rows from text lines that this library wrote: the exact inverse of the text layout.

    The date and the numbers are taken from the end of the line, so a station code may hold
    underscores and tabs, which ``parse_daily`` takes for separators.
    """
    pattern = r"(?s)^(.*)_([0-9]{2}/[0-9]{2}/[0-9]{4})" + r"\t([^\t]*)" * len(MEASURES) + r"\z"
    part = lambda i: F.regexp_extract("value", pattern, i)
    return lines.select(
        part(1).alias("station"), parse_dmy(part(2)).alias("obs_date"), *[part(i + 3).cast("double").alias(m) for i, m in enumerate(MEASURES)]
    )


def daily_line_quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank daily lines that cannot be parsed, with the reason."""
    classified = classify_daily_lines(lines.select("src_file", "line_no", "value"))
    return classified.where(F.col("status").isin("short", "bad_key", "bad_number")).select(
        "src_file", "line_no", F.col("status").alias("reason"), "value"
    )


# Reference SQL (DuckDB) for the same parse, over a view named daily_lines.
# Defines the common table ``daily_parsed``; query SQL appends to it.
DAILY_PARSED_SQL = f"""
WITH daily_split AS (
  SELECT src_file, line_no, value, string_split(value, chr(9)) AS f FROM daily_lines
), daily_fields AS (
  SELECT src_file, line_no, value, len(f) AS n_fields,
    CASE WHEN instr(f[1], '_') > 0 THEN split_part(f[1], '_', 1) END AS station,
    CASE WHEN instr(f[1], '_') > 0 THEN {sql_dmy("substr(f[1], instr(f[1], '_') + 1)")} END AS obs_date,
    {sql_number('f[2]')} AS precipitation,
    {sql_number('f[3]')} AS max_temp,
    {sql_number('f[4]')} AS min_temp,
    {sql_number("array_to_string(f[5:], chr(9))")} AS avg_temp
  FROM daily_split
), daily_parsed AS (
  SELECT src_file, line_no, value, station, obs_date, precipitation, max_temp, min_temp, avg_temp,
    CASE
      WHEN value IS NULL OR regexp_full_match(value, '{SQL_WS}*') THEN 'skip'
      WHEN n_fields < 5 THEN 'short'
      WHEN obs_date IS NULL THEN 'bad_key'
      WHEN precipitation IS NULL OR max_temp IS NULL OR min_temp IS NULL OR avg_temp IS NULL
        THEN 'bad_number'
      ELSE 'ok'
    END AS status
  FROM daily_fields
)"""
