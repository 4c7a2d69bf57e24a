"""Exact means: Spark's result against Python decimals, ties and many rows included."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from pluvia.functions.numbers import mean_input, rounded_mean


def _expected(values, places):
    four = [Decimal(repr(v)).quantize(Decimal("0.0001"), ROUND_HALF_UP) for v in values]
    mean = sum(four) / Decimal(len(four))
    return float(mean.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def test_rounded_mean_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    groups = []
    for g in range(60):
        n = rng.choice([1, 2, 3, 4, 8, 1001, 2003])
        base = [round(rng.uniform(-30, 40), 1) for _ in range(n)]
        groups.append(base)
    # exact ties at one and two places, positive and negative, and a long tie
    groups += [[22.1, 22.2], [-22.1, -22.2], [2.65, 2.65], [0.25, 0.24, 0.26], [0.05] * 3001, [-0.05] * 3001]
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g int, v double")
    out = df.groupBy("g").agg(F.sum(mean_input(F.col("v"))).alias("s"), F.count("v").alias("n"))
    got = {
        r["g"]: (r["one"], r["two"])
        for r in out.select("g", rounded_mean(F.col("s"), F.col("n"), 1).alias("one"),
                            rounded_mean(F.col("s"), F.col("n"), 2).alias("two")).collect()
    }
    for g, vals in enumerate(groups):
        assert got[g] == (_expected(vals, 1), _expected(vals, 2)), (g, vals[:5])


def test_inputs_are_rounded_to_four_places(spark):
    df = spark.createDataFrame([(0.00025,), (0.00005,)], "v double")
    total = df.agg(F.sum(mean_input(F.col("v"))).alias("s"), F.count("v").alias("n"))
    row = total.select(rounded_mean(F.col("s"), F.col("n"), 4).alias("m")).collect()[0]
    assert row["m"] == 0.0002  # 0.0003 and 0.0001 after rounding half up
