"""Writers for daily tables, word counts, quarantines and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvia.functions.numbers import double_text
from pluvia.operators.words import word_count_lines
from pluvia.schema import DAILY, MEASURES


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, replace_all: bool = True
) -> None:
    """Write Parquet, replacing the target.

    ``replace_all`` replaces the whole folder (static overwrite); otherwise
    only the partitions present in ``df`` are replaced (dynamic overwrite).
    """
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static" if replace_all else "dynamic"
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text_lines(lines: DataFrame, path: str, order_by: list | None = None) -> None:
    """Write a ``value`` column as text files, replacing the target.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files, read in name order, hold the lines in order.
    """
    df = lines
    if order_by:
        df = df.orderBy(*order_by)
    df.select("value").write.mode("overwrite").text(path)


def daily_tsv_lines(daily: DataFrame) -> DataFrame:
    """The daily table in the archive's text layout.

    ``<station>_<dd/MM/yyyy>`` TAB precipitation TAB max TAB min TAB mean, each
    number the shortest text that reads back to the same double.
    """
    key = F.concat(F.col("station"), F.lit("_"), F.date_format("obs_date", "dd/MM/yyyy"))
    return daily.select(F.concat_ws("\t", key, *[double_text(F.col(m)) for m in MEASURES]).alias("value"))


def write_daily_tsv(daily: DataFrame, path: str) -> None:
    """Write the daily table as text lines sorted by their text."""
    write_text_lines(daily_tsv_lines(daily), path, order_by=["value"])


def write_daily_parquet(daily: DataFrame, path: str) -> None:
    """Write the daily table as Parquet partitioned by year, replacing all of it.

    Queries on one date or one year then read a single partition.  Rows are
    rebalanced on the year first, so each year is written by a few tasks
    (adaptive execution splits a large year and merges small ones) instead
    of every task writing a small file into every year.
    """
    with_year = daily.select("station", "obs_date", *MEASURES, F.year("obs_date").alias("year"))
    write_table(with_year.hint("rebalance", "year"), path, partition_by=["year"])


def write_daily(daily: DataFrame, path: str, format: str = "parquet") -> None:
    """Write the daily table as Parquet split by year, or as the archive's sorted TSV."""
    if format == "parquet":
        write_daily_parquet(daily, path)
    elif format == "tsv":
        write_daily_tsv(daily, path)
    else:
        raise ValueError(f"format must be 'parquet' or 'tsv', not {format!r}")


def read_daily_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a daily table written by ``write_daily_parquet`` (with ``year``)."""
    schema = T.StructType([*DAILY.fields, T.StructField("year", T.IntegerType())])  # an empty table has no files to tell it
    return spark.read.schema(schema).parquet(path)


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>count`` lines ordered by the word's UTF-8 bytes.

    Spark compares strings by their UTF-8 bytes, so ordering on ``word`` is
    byte order.
    """
    write_text_lines(word_count_lines(counts.orderBy("word")), path)


def write_quarantine(bad_lines: DataFrame, path: str) -> None:
    """Write set-aside lines (``src_file, line_no, reason, value``) as Parquet."""
    write_table(bad_lines, path)


def write_report(report: DataFrame, path: str, order_by: list[str]) -> None:
    """Write a rendered report's ``line`` column as text, in ``order_by`` order."""
    write_text_lines(report.orderBy(*order_by).select(F.col("line").alias("value")), path)
