"""Joins that stay balanced when one key is hot.

A request table can ask for one date far more often than others.  Joined on
that key, every matching pair would meet in one task.  ``skew_safe_join``
spreads the rows of every key over a fixed number of buckets and copies the
other side, which has a bounded number of rows for each key, into all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(many: DataFrame, other: DataFrame, keys: list[str], spread_by: str, salts: int = 8) -> DataFrame:
    """Inner join of ``many`` and ``other`` on ``keys``, with each key split into ``salts`` buckets.

    ``spread_by`` is a column of ``many`` that varies within a key (such as a
    request id); its hash picks a row's bucket.
    """
    left = many.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts)).cast("int"))
    right = other.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right, [*keys, "_salt"], "inner").drop("_salt")
