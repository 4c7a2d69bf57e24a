"""Approximate counting in bounded memory.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``):
  each partition keeps a fixed-size register array per group, and the
  arrays merge across the shuffle.
* Token counts use a Count-Min sketch built from DataFrame operations: every
  token adds 1 to one cell in each of ``depth`` rows of ``width`` counters,
  chosen by independent hashes.  The sketch is the result of an ordinary
  aggregation on ``(row, cell)``, so its size is ``depth x width`` whatever
  the data size, and an estimate (the smallest of a token's cells) never
  falls below the true count.  With ``width = ceil(e / eps)`` a row
  overestimates by more than ``eps * N`` with probability at most ``1/e``,
  and all ``depth`` rows do so with probability at most ``e^-depth``.
* Frequent tokens use Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.operators.words import token_rows
from pluvia.sources.observations import parse_observations

# Relative standard deviation asked of HyperLogLog++.  Spark turns 0.01 into
# 2^14 registers, whose standard error is 1.04 / 128 = 0.81 %; 2 % is then
# about 2.5 standard errors, so an estimate is within 2 % of the true
# distinct count with probability of about 0.986.  Finer settings cost
# several times more per token.
VOCABULARY_RSD = 0.01
STATION_DAYS_RSD = 0.01


def approx_vocabulary_size(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row: ``distinct_words`` (estimate) and ``tokens_total`` (exact)."""
    return token_rows(lines, column).agg(
        F.approx_count_distinct("word", VOCABULARY_RSD).cast("double").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens_total"),
    )


def approx_station_day_count(lines: DataFrame) -> DataFrame:
    """Per station: estimated distinct days and the exact count of readable lines."""
    return (
        parse_observations(lines, keep=())
        .groupBy("station")
        .agg(
            F.approx_count_distinct("obs_date", STATION_DAYS_RSD).cast("double").alias("est_days"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def sketch_width(eps: float) -> int:
    """Counters per row so that one row's overestimate is at most ``eps * N`` w.p. 1 - 1/e."""
    return math.ceil(math.e / eps)


def sketch_depth(delta: float) -> int:
    """Rows so that every row overestimates with probability at most ``delta``."""
    return math.ceil(math.log(1.0 / delta))


def sketch_cells(words: Column, depth: int, width: int) -> Column:
    """Array of the ``depth`` cells a token falls in, one independent hash per row."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), words), F.lit(width)) for i in range(depth)])


def count_min_cells(words: DataFrame, depth: int, width: int) -> DataFrame:
    """The sketch as a table ``row, cell, n`` of at most ``depth * width`` rows.

    Each partition pre-aggregates its tokens to at most that many cells
    before the exchange.
    """
    return (
        words.select(F.posexplode(sketch_cells(F.col("word"), depth, width)).alias("row", "cell"))
        .groupBy("row", "cell")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def approx_word_counts(
    lines: DataFrame, column: str = "value", eps: float = 1e-4, delta: float = 0.01
) -> DataFrame:
    """``word, est_count`` for every distinct token, from a Count-Min sketch.

    Estimates never undercount, and exceed the true count by more than
    ``eps * N`` (``N`` token occurrences) for at most a ``delta`` share of
    tokens in expectation.  The sketch is ``ceil(ln 1/delta) x ceil(e/eps)``
    counters, a table whose size the parameters bound, so it is broadcast.
    Each distinct token looks up its cells with a broadcast join and keeps
    the smallest count; the distinct tokens are already partitioned by
    token, so that last aggregation needs no exchange.
    """
    words = token_rows(lines, column)
    depth, width = sketch_depth(delta), sketch_width(eps)
    cells = count_min_cells(words, depth, width)
    distinct = words.select("word").distinct()
    lookups = distinct.select(
        "word", F.posexplode(sketch_cells(F.col("word"), depth, width)).alias("row", "cell")
    )
    return (
        # The sketch has at most depth * width rows, fixed by the parameters.
        lookups.join(F.broadcast(cells), ["row", "cell"], "inner")
        .groupBy("word")
        .agg(F.min("n").alias("est_count"))
    )


def approx_frequent_words(lines: DataFrame, column: str = "value", share: float = 0.00095, eps: float = 5e-5) -> DataFrame:
    """Tokens holding about ``share`` of all occurrences or more, with estimated counts.

    One pass with Spark's frequent-items sketch, of a size that ``eps`` sets.  An estimate is
    never below the true count, and above it by ``eps`` of all occurrences at most.  So every
    token with at least ``share`` is returned, and none with less than ``share - eps``.
    Returns ``word, est_count``.
    """
    tracked = math.ceil(3.5 / eps)  # the sketch errs by at most 3.5 / (places it has)
    top = F.call_function("approx_top_k", F.col("word"), F.lit(math.ceil(1 / (share - eps))), F.lit(tracked))
    found = token_rows(lines, column).agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    return found.select("n", F.inline("top").alias("word", "est")).where(F.col("est") >= share * F.col("n")).select("word", F.col("est").cast("double").alias("est_count"))
