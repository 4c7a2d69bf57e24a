"""Streaming word count over book lines arriving as files.

Counts live in the state store, one entry per distinct token; each
micro-batch writes the tokens whose counts changed to a change log, so the
current table is the newest count of every word.  Each partition
pre-aggregates its tokens before the state update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvia.operators.words import token_rows
from pluvia.schema import LINES
from pluvia.streaming.changelog import change_writer, latest
from pluvia.streaming.observations import state_partitions_for_start, use_rocksdb_state


def start_word_count_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start keeping token counts of the line files under ``source`` current."""
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = token_rows(reader.parquet(source)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(change_writer(table, ["word"]))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions_for_start(spark, state_partitions):
        return writer.start()


def read_word_count_stream(spark: SparkSession, table: str) -> DataFrame:
    """Current ``word, count`` table kept by ``start_word_count_stream``."""
    return latest(spark, table, ["word"]).select("word", "count")
