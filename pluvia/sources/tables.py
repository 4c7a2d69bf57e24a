"""Readers for the line tables the jobs start from.

Each table is a Parquet dataset of text lines with their provenance
(``src_file``, ``line_no``).  Readers select only the columns a job needs, so
the scan's read schema stays narrow, and filters on ``value`` reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_table(
    spark: SparkSession, path: str, columns: list[str] | None = None, partitions: int | None = None
) -> DataFrame:
    """Read a Parquet table, keeping only ``columns`` when given.

    With ``partitions``, rows are dealt over that many tasks first, which
    helps where a table is one small file and the work on its rows is heavy.
    """
    df = spark.read.parquet(path)
    if columns:
        df = df.select(*columns)
    return df.repartition(partitions) if partitions else df


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder, or None if there is none; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of plain text files, with the file each came from.

    Returns ``src_file, value``.  Text files carry no line numbers, so jobs
    that need them read a line table instead.
    """
    df = spark.read.text(paths)
    return df.select(F.col("_metadata.file_path").alias("src_file"), "value")


def read_lines_by_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file directly in a folder, with the file's name, size and time.

    Returns ``file_name, file_size, modified_at, value``.  Spark skips empty
    files, sub-folders and names starting with ``_`` or ``.``.
    """
    df = spark.read.text(path)
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        "value",
    )
