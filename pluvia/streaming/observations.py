"""Structured Streaming over observation lines arriving as files.

The input is a folder that receives Parquet files of observation lines
(``src_file, line_no, value, arrived_at``).  Three continuous jobs:

* ``start_clean_stream`` keeps each station-day's running sums in the
  state store (no watermark: a line arriving years late still changes its
  day) and writes the days that changed in each micro-batch to a change log;
  ``read_clean_stream`` gives the current daily table.
* ``start_quarantine_stream`` appends short and malformed lines to a table,
  once per ``(src_file, line_no)`` even when a file is delivered twice.
* ``start_yearly_stream`` keeps the day sums of all stations in the same way;
  ``read_yearly_stream`` summarises the current daily table by year.

All three resume from their checkpoint after a stop, without losing or
repeating a line.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvia.functions.numbers import running_total, total_value
from pluvia.operators.cleaning import valid_day
from pluvia.operators.summaries import yearly_summary
from pluvia.schema import MEASURES, OBS_LINES
from pluvia.sources.observations import classify_observation_lines, keep_station_prefix
from pluvia.streaming.changelog import change_writer, latest

# Large state (one entry per station-day) belongs in RocksDB, off the heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_ROW_COUNT = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


@contextmanager
def state_partitions_for_start(spark: SparkSession, partitions: int | None):
    """Start a stream with ``partitions`` shuffle (and state) partitions.

    A stream fixes its number of state partitions when it first starts and
    keeps it across restarts, so size it to the state, not to whatever the
    session happens to use.  The running query works on its own copy of the
    session settings, so the setting is restored as soon as it has started.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already chose one.

    It doesn't count its rows, which would take a lookup for every key written,
    unless the session sets ``ROCKSDB_ROW_COUNT``.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    if spark.conf.get(ROCKSDB_ROW_COUNT, None) is None:
        spark.conf.set(ROCKSDB_ROW_COUNT, "false")


def read_observation_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the observation-line files of a folder (or glob), oldest first."""
    reader = spark.readStream.schema(OBS_LINES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(spark: SparkSession, writer, available_now: bool, state_partitions: int | None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions_for_start(spark, state_partitions):
        return writer.start()


def start_clean_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    prefix: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the continuous cleaning of one station prefix into ``table``."""
    use_rocksdb_state(spark)
    lines = keep_station_prefix(read_observation_stream(spark, source, max_files_per_trigger), prefix)
    ok = classify_observation_lines(lines.select("value"), keep_value=False).where(
        F.col("status") == "ok"
    )
    sums = ok.groupBy("station", "obs_date").agg(
        *[running_total(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in MEASURES],
        F.count(F.lit(1)).alias("lines"),
    )
    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(change_writer(table, ["station", "obs_date"]))
        .option("checkpointLocation", checkpoint)
    )
    return _start(spark, writer, available_now, state_partitions)


def read_clean_stream(spark: SparkSession, table: str) -> DataFrame:
    """The current daily table kept by ``start_clean_stream``."""
    days = latest(spark, table, ["station", "obs_date"]).select(
        "station", "obs_date", *[total_value(F.col(m)).alias(m) for m in MEASURES]
    )
    return days.where(valid_day()).select("station", "obs_date", *MEASURES)


def start_quarantine_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
    prefix: str | None = None,
) -> StreamingQuery:
    """Start appending short and malformed lines of one station prefix to the Parquet table ``table``.

    Each line is remembered by its file and number for good, so a file that is
    delivered again years later adds nothing; the state grows with bad lines only.
    """
    use_rocksdb_state(spark)
    lines = keep_station_prefix(read_observation_stream(spark, source, max_files_per_trigger), prefix)
    bad = (
        classify_observation_lines(lines)
        .where(F.col("status").isin("short", "bad_date", "bad_number"))
        .dropDuplicates(["src_file", "line_no"])
        .select("src_file", "line_no", F.col("status").alias("reason"), "value")
    )
    writer = (
        bad.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    return _start(spark, writer, available_now, state_partitions)


def read_quarantine_stream(spark: SparkSession, table: str) -> DataFrame:
    """Lines set aside so far (only files the stream committed are read)."""
    return spark.read.parquet(table).select("src_file", "line_no", "reason", "value")


def start_yearly_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start keeping the day sums of every station, from which the yearly statistics are read."""
    return start_clean_stream(
        spark, source, table, checkpoint, None, available_now, max_files_per_trigger, state_partitions
    )


def read_yearly_stream(spark: SparkSession, table: str) -> DataFrame:
    """Current yearly statistics: ``station, year, max_temp, min_temp, avg_temp, rainy_days``."""
    return yearly_summary(read_clean_stream(spark, table))


__all__ = [
    "read_clean_stream",
    "read_observation_stream",
    "read_quarantine_stream",
    "read_yearly_stream",
    "start_clean_stream",
    "start_quarantine_stream",
    "start_yearly_stream",
]
