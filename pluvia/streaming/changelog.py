"""A change-log sink for streaming aggregations in update mode.

Each micro-batch's updated rows (the new full value of every key that
changed) are written to ``<table>/changes/since=<s>/batch_id=<n>``, where s
is the newest snapshot before the batch.  Writing a batch
replaces that batch's folder, so a micro-batch that is replayed after a
failure rewrites the same rows instead of adding them again: the sink is
exactly-once together with the query's checkpoint.

Every ``snapshot_every`` batches the newest value of every key is written to
``<table>/snapshots/batch_id=<n>`` and then logged in
``<table>/snapshot_log/batch_id=<n>``.  The current table is the newest
logged snapshot overlaid with the changes after it, so reading it costs the
snapshot plus the recent changes, not the whole history.  A snapshot that
was not logged (a run stopped while writing it) is never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.sinks import write_table
from pluvia.sources.tables import read_if_exists

SNAPSHOT_EVERY = 50


def change_writer(
    table: str, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending a batch's changes to ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        since = _newest_snapshot(spark, table, batch_id)
        write_table(batch, f"{table}/changes/since={since}/batch_id={batch_id}")
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            write_table(latest(spark, table, keys, upto=batch_id), f"{table}/snapshots/batch_id={batch_id}")
            logged = spark.createDataFrame([(batch_id,)], "snapshot long")
            write_table(logged, f"{table}/snapshot_log/batch_id={batch_id}")

    return write


def _newest_snapshot(spark: SparkSession, table: str, before: int | None) -> int:
    """The newest logged snapshot, of those before a batch if one is given; -1 if there is none."""
    log = read_if_exists(spark, f"{table}/snapshot_log")
    if log is None:
        return -1
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    newest = log.agg(F.max("batch_id")).first()[0]
    return -1 if newest is None else newest


def latest(spark: SparkSession, table: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """The newest value of every key, up to and including batch ``upto`` (one exchange).

    Only the newest snapshot and the changes since it are opened.
    """
    snapshot = _newest_snapshot(spark, table, upto)
    changes = read_if_exists(spark, f"{table}/changes/since={snapshot}")
    if changes is not None and upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    if snapshot >= 0:
        base = spark.read.parquet(f"{table}/snapshots/batch_id={snapshot}").withColumn("batch_id", F.lit(snapshot))
        changes = base if changes is None else base.unionByName(changes)
    elif changes is None:
        raise FileNotFoundError(f"no change log at {table}")
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    newest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
