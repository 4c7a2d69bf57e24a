"""Word counts of a folder of books, brought up to date by reading only what changed.

The folder has a sub-folder ``src_file=<name>`` for each book, with its text in one or more
files.  A store beside it remembers what was counted:

    <store>/books/run=<n>/    every book of the folder as of run n: its files, their sizes and
                              times, its number of words, and the run that counted it
    <store>/counts/run=<n>/   the word counts of each book that run n read
    <store>/totals/run=<n>/   every word's count over the whole folder as of run n
    <store>/done/run=<n>/     written last; a run without it was stopped and is done again
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.operators.words import word_count_by_file
from pluvia.session import checkpoint_reliably
from pluvia.sinks import write_table
from pluvia.sources.tables import read_if_exists

FILES = "path string, modificationTime timestamp, length long, content binary, src_file string"
BOOKS = "src_file string, files array<struct<path:string,length:bigint,modificationTime:timestamp>>, words long, counted_in long"


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List the folder in a few tasks for each core. Spark's default is a task for each book, which takes longer to start than to run."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(min(int(previous), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def list_books(spark: SparkSession, folder: str) -> DataFrame:
    """``src_file, files``: each book with the path, size and time of its files, whose content isn't read."""
    with _few_listing_tasks(spark):
        files = spark.read.format("binaryFile").schema(FILES).load(folder)
    return files.groupBy("src_file").agg(F.array_sort(F.collect_list(F.struct("path", "length", "modificationTime"))).alias("files"))


def write_books(lines: DataFrame, folder: str) -> None:
    """Write ``src_file, line_no, value`` as one text file for each book; books of the folder not among them stay.

    The rows are dealt by a hash of the name. By the name itself, Spark would reuse the partitions of
    an earlier join on it, which may then leave each book in many tasks, and so in many files.
    """
    ordered = lines.select("src_file", "line_no", "value").repartition(F.xxhash64("src_file")).sortWithinPartitions("src_file", "line_no")
    ordered.drop("line_no").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("src_file").text(folder)


def read_books(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """``src_file, value``: the lines of some files of the folder."""
    if not paths:
        return spark.createDataFrame([], "src_file string, value string")
    reader = spark.read.schema("value string, src_file string").option("basePath", folder).option("lineSep", "\n")
    with _few_listing_tasks(spark):
        return reader.text(paths).select("src_file", "value")


def _newest_run(spark: SparkSession, store: str) -> int:
    done = read_if_exists(spark, f"{store}/done")
    return int(done.agg(F.max("run")).first()[0]) if done is not None else 0


def refresh_word_counts(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Bring the store's counts up to date with the folder, reading only added and changed books.

    A book has changed if the names, sizes or times of its files have.  The counts of books that
    changed or went are taken out of the totals, and the new ones put in.  Returns ``src_file,
    change, words``: ``added``, ``changed``, ``unchanged`` or ``removed``, and the book's number
    of words now.
    """
    run = _newest_run(spark, store) + 1
    old = spark.read.schema(BOOKS).parquet(f"{store}/books/run={run - 1}") if run > 1 else spark.createDataFrame([], BOOKS)
    both = list_books(spark, folder).withColumnRenamed("files", "now").join(old, "src_file", "full_outer")
    change = (
        F.when(F.col("now").isNull(), "removed").when(F.col("files").isNull(), "added").when(F.col("now") != F.col("files"), "changed").otherwise("unchanged")
    )
    books = checkpoint_reliably(both.withColumn("change", change))

    # The names of the files to read, which Spark lists on the driver for any scan.
    paths = [r.path for r in books.where("change in ('added', 'changed')").select(F.explode("now.path").alias("path")).collect()]
    write_table(word_count_by_file(read_books(spark, folder, paths)), f"{store}/counts/run={run}")
    fresh = spark.read.parquet(f"{store}/counts/run={run}")

    parts = [fresh.select("word", "count")]
    if run > 1:
        gone = books.where("change in ('removed', 'changed')").select("src_file", F.col("counted_in").alias("run"))
        before = spark.read.parquet(f"{store}/counts").where(F.col("run") < run)
        parts.append(before.join(gone, ["src_file", "run"], "left_semi").select("word", (-F.col("count")).alias("count")))
        parts.append(spark.read.parquet(f"{store}/totals/run={run - 1}"))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    write_table(merged.groupBy("word").agg(F.sum("count").alias("count")).where("count > 0"), f"{store}/totals/run={run}")

    counted = fresh.groupBy("src_file").agg(F.sum("count").alias("counted"))
    same = F.col("change") == "unchanged"
    present = books.where("change <> 'removed'").join(counted, "src_file", "left")
    write_table(
        present.select(
            "src_file",
            F.col("now").alias("files"),
            F.when(same, F.col("words")).otherwise(F.coalesce("counted", F.lit(0))).alias("words"),
            F.when(same, F.col("counted_in")).otherwise(F.lit(run)).cast("long").alias("counted_in"),
        ),
        f"{store}/books/run={run}",
    )
    write_table(spark.range(1).coalesce(1), f"{store}/done/run={run}")
    now = spark.read.schema(BOOKS).parquet(f"{store}/books/run={run}").select("src_file", F.col("words").alias("n"))
    return books.join(now, "src_file", "left").select("src_file", "change", F.coalesce("n", F.lit(0)).alias("words"))


def read_folder_counts(spark: SparkSession, store: str) -> DataFrame:
    """``word, count`` over the whole folder, as of the newest complete run."""
    run = _newest_run(spark, store)
    if not run:
        raise FileNotFoundError(f"no word counts at {store}")
    return spark.read.parquet(f"{store}/totals/run={run}")
