"""Tables that take new batches: a daily table and a word-count table.

A store is a folder of numbered versions plus a log.  A merge reads the
newest version that has a log entry, adds the batch, writes version n+1 and
only then its log entry.  A run stopped half way leaves a version without a
log entry, which the next merge ignores and overwrites.  A batch whose id
is already logged is skipped, so a batch is merged at most once.  Older
versions are kept for readers still using them.

The word-count store rewrites the whole table per version (a batch of books
touches almost every common word anyway):

    <store>/data/version=<n>/   the whole table after n merged batches
    <store>/log/version=<n>/    the id of the batch that made version n

The daily store is copy-on-write per year: a batch rewrites only the years
it touches, and the log of a version lists, for every year, the version
whose folder holds that year:

    <store>/data/version=<n>/year=<y>/   year y as rewritten by merge n
    <store>/log/version=<n>/             batch id, and (year, data version) for every year

It keeps the running sums of every station-day, including days that do not
(yet) qualify, so a late line can add or remove a day: the daily table is
the qualifying subset of the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.functions.numbers import combined_total, running_total, total_value
from pluvia.operators import words
from pluvia.operators.cleaning import valid_day
from pluvia.schema import DAILY, MEASURES
from pluvia.session import checkpoint_reliably
from pluvia.sinks import write_table
from pluvia.sources.observations import parse_observations
from pluvia.sources.tables import read_if_exists



def _complete_log(spark: SparkSession, store: str) -> DataFrame | None:
    """The log rows of all versions whose log is complete, or None for a new store.

    Every row tells how many its version has; a version that lacks some was
    interrupted or damaged and does not count.
    """
    log = read_if_exists(spark, f"{store}/log")
    if log is None:
        return None
    whole = log.groupBy("version").agg(F.count(F.lit(1)).alias("n"), F.max("entries").alias("all")).where("n = all")
    return log.join(whole.select("version"), "version", "left_semi")


def _write_log(spark: SparkSession, store: str, version: int, rows: list[tuple]) -> None:
    """Write a version's log as one file, which is there as a whole or not at all."""
    log = spark.createDataFrame([(*r, len(rows)) for r in rows], "batch_id string, year int, data_version int, entries long")
    write_table(log.coalesce(1), f"{store}/log/version={version}")


def _newest(log: DataFrame | None) -> int:
    return int(log.agg(F.max("version")).first()[0] or 0) if log is not None else 0


def _is_merged(log: DataFrame | None, batch_id: str) -> bool:
    return log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty()


def _read_version(spark: SparkSession, store: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{store}/data/version={version}")


def _merge(
    spark: SparkSession, store: str, batch: DataFrame, batch_id: str, combine
) -> bool:
    log = _complete_log(spark, store)
    if _is_merged(log, batch_id):
        return False
    version = _newest(log)
    merged = batch if version == 0 else combine(_read_version(spark, store, version), batch)
    write_table(merged, f"{store}/data/version={version + 1}")
    _write_log(spark, store, version + 1, [(batch_id, None, None)])
    return True


def _day_sums(lines: DataFrame, prefix: str | None) -> DataFrame:
    obs = parse_observations(lines, prefix, keep=())
    return obs.groupBy("station", "obs_date").agg(
        *[running_total(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in MEASURES],
        F.count(F.lit(1)).alias("lines"),
    )


def _add_day_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.select("station", "obs_date", *MEASURES, "lines")
        .unionByName(new)
        .groupBy("station", "obs_date")
        .agg(*[combined_total(F.col(m)).alias(m) for m in MEASURES], F.sum("lines").alias("lines"))
    )


def _data_versions(log: DataFrame | None) -> dict[int, int]:
    """For each calendar year the version that holds it, by the newest log."""
    if log is None:
        return {}
    rows = log.where((F.col("version") == _newest(log)) & F.col("year").isNotNull())
    return {int(r["year"]): int(r["data_version"]) for r in rows.select("year", "data_version").collect()}


def _year_paths(store: str, years: dict[int, int], which) -> list[str]:
    return [f"{store}/data/version={years[y]}/year={y}" for y in sorted(years) if y in which]


def upsert_daily_batch(
    spark: SparkSession, store: str, lines: DataFrame, batch_id: str, prefix: str | None = None
) -> bool:
    """Merge a batch of raw observation lines into the daily store by station and day.

    Only the years the batch touches are read and rewritten.  Returns False
    when the batch was merged before (nothing is done).
    """
    log = _complete_log(spark, store)
    if _is_merged(log, batch_id):
        return False
    version, years = _newest(log), _data_versions(log)
    batch = checkpoint_reliably(_day_sums(lines, prefix))  # read for its years and again for the merge
    # Calendar years touched by the batch: a short list whatever the data size.
    touched = {r[0] for r in batch.select(F.year("obs_date")).distinct().collect()}
    merged = batch
    old_paths = _year_paths(store, years, touched)
    if old_paths:
        merged = _add_day_sums(spark.read.parquet(*old_paths), batch)
    new_version = version + 1
    if touched:
        write_table(
            merged.withColumn("year", F.year("obs_date")).hint("rebalance", "year"),
            f"{store}/data/version={new_version}",
            partition_by=["year"],
        )
    manifest = {**years, **{y: new_version for y in touched}}
    _write_log(spark, store, new_version, [(batch_id, y, v) for y, v in sorted(manifest.items())] or [(batch_id, None, None)])
    return True


def read_daily_store(spark: SparkSession, store: str) -> DataFrame:
    """The current daily table: qualifying station-days of the newest version."""
    log = _complete_log(spark, store)
    years = _data_versions(log)
    if _newest(log) == 0:
        raise FileNotFoundError(f"no daily store at {store}")
    paths = _year_paths(store, years, years)
    if not paths:
        return spark.createDataFrame([], DAILY)
    sums = spark.read.parquet(*paths).select(
        "station", "obs_date", *[total_value(F.col(m)).alias(m) for m in MEASURES]
    )
    return sums.where(valid_day()).select("station", "obs_date", *MEASURES)


def merge_word_count_batch(spark: SparkSession, store: str, lines: DataFrame, batch_id: str) -> bool:
    """Add the token counts of a batch of lines to the word-count store by word."""
    return _merge(spark, store, words.word_count(lines), batch_id, words.merge_word_counts)


def read_word_count_store(spark: SparkSession, store: str) -> DataFrame:
    """The current ``word, count`` table."""
    version = _newest(_complete_log(spark, store))
    if version == 0:
        raise FileNotFoundError(f"no word-count store at {store}")
    return _read_version(spark, store, version).select("word", "count")


__all__ = [
    "merge_word_count_batch",
    "read_daily_store",
    "read_word_count_store",
    "upsert_daily_batch",
]
