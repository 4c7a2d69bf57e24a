"""Tables and binary files in the shared folder, written and read by Spark itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.session import new_work_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in a new folder below the shared one and read it back.

    For results that are costly to compute and read more than once.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_by(df: DataFrame, key: str, label: str) -> DataFrame:
    """As ``staged``, in buckets of ``key``: a later grouping or join by it needs no shuffle of this side."""
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, label)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only its name: the files stay, and the rows are read from them
    return rows


def write_binary_files(df: DataFrame, column: str, ending: bytes, path: str) -> None:
    """Write each row's bytes, followed by ``ending``, as a file of its own.

    The text writer puts a string's bytes and then the line separator into a file, in any
    file system and with Spark's commit protocol.  A format whose files all end in the same
    bytes can thus be written exactly.
    """
    writer = df.select(F.col(column).cast("string")).write.option("maxRecordsPerFile", 1)
    writer.option("encoding", "ISO-8859-1").option("lineSep", ending.decode("latin-1")).text(path)


def read_binary_files(spark, path: str) -> DataFrame:
    """``path, content`` for each file of a folder."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
