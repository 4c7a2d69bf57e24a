"""Approximate counts against exact ones on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pluvia.operators import sketches
from pluvia.operators.words import token_rows, word_count
from pluvia.plans import jobs


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return jobs.corpus_lines(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def exact(corpus):
    return {r["word"]: r["count"] for r in word_count(corpus).collect()}


def test_vocabulary_size_within_two_percent(corpus, exact):
    row = sketches.approx_vocabulary_size(corpus).collect()[0]
    assert row["tokens_total"] == sum(exact.values())
    assert abs(row["distinct_words"] - len(exact)) <= 0.02 * len(exact)


def test_word_counts_never_undercount(corpus, exact):
    n = sum(exact.values())
    est = {r["word"]: r["est_count"] for r in sketches.approx_word_counts(corpus).collect()}
    assert set(est) == set(exact)
    assert all(est[w] >= c for w, c in exact.items())
    close = sum(1 for w, c in exact.items() if est[w] <= c + 1e-4 * n)
    assert close >= 0.99 * len(exact)


def test_frequent_words_bounds(corpus, exact):
    n = sum(exact.values())
    got = {r["word"]: r["est_count"] for r in sketches.approx_frequent_words(corpus).collect()}
    must = {w for w, c in exact.items() if c >= 0.001 * n}
    assert must <= set(got)
    assert all(exact[w] >= 0.0009 * n for w in got)
    assert all(abs(got[w] - exact[w]) <= 1e-4 * n for w in got)


def test_frequent_words_bounds_with_more_words_than_places(spark):
    """200,000 different words, one occurrence each, among words near the threshold."""
    rare = spark.range(200_000).select(F.concat(F.lit("w"), "id").alias("value"))
    shares = {f"often{i}": 170 + 4 * i for i in range(20)}
    often = spark.createDataFrame([(" ".join([w] * n),) for w, n in shares.items()], "value string")
    n = 200_000 + sum(shares.values())
    got = {r.word: r.est_count for r in sketches.approx_frequent_words(rare.unionByName(often).repartition(7)).collect()}
    assert {w for w, c in shares.items() if c >= 0.001 * n} <= set(got)
    assert all(shares[w] >= 0.0009 * n and 0 <= e - shares[w] <= 1e-4 * n for w, e in got.items())


def test_every_word_adds_to_one_cell_of_each_row(spark):
    words = spark.createDataFrame([("a",), ("b",), ("a",)], "word string")
    sums = sketches.count_min_cells(words, depth=3, width=5).groupBy("row").agg(F.sum("n").alias("n")).collect()
    assert sorted(tuple(r) for r in sums) == [(0, 3), (1, 3), (2, 3)]


def test_station_days_within_two_percent(spark, data_dir):
    lines = jobs.obs_lines(spark, f"{data_dir}/sf0.01")
    est = {r["station"]: r for r in sketches.approx_station_day_count(lines).collect()}
    parsed = jobs.parse_observations(spark, f"{data_dir}/sf0.01")
    exact = parsed.groupBy("station").agg(
        F.countDistinct("obs_date").alias("days"), F.count(F.lit(1)).alias("lines")
    ).collect()
    assert len(exact) == len(est)
    for r in exact:
        assert est[r["station"]]["lines"] == r["lines"]
        assert abs(est[r["station"]]["est_days"] - r["days"]) <= 0.02 * r["days"]


def test_token_rows_drop_blank_lines(spark):
    lines = spark.createDataFrame([(" \t",), ("",), ("a b",)], "value string")
    assert token_rows(lines).count() == 2
