"""Column names and schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The four measures of a station-day, in the order the daily table stores them.
MEASURES = ("precipitation", "max_temp", "min_temp", "avg_temp")

# The three temperatures that must all be above the floor for a day to count.
TEMPERATURES = ("max_temp", "min_temp", "avg_temp")

# Order in which lookups and forecasts list the measures: precipitation last.
REPORT_MEASURES = ("max_temp", "min_temp", "avg_temp", "precipitation")

# Raw line tables: one row per line of a delivered text file.
LINES = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

OBS_LINES = T.StructType(LINES.fields + [T.StructField("arrived_at", T.TimestampNTZType())])

# The daily table: one row per station and day.
DAILY = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.DateType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)
