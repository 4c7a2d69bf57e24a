"""Checking menu requests and answering them in bulk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pluvia.operators import requests as req
from pluvia.operators.joins import skew_safe_join
from tests.helpers import DAILY, SCHEMA

# Made-up requests with the kinds of typing mistakes users make.
REQUESTS = [
    (1, 1, "2000/01/01", "valid"),
    (2, 1, " 1996/2/9 ", "valid"),
    (3, 1, "2001/02/29", "bad_date"),
    (4, 1, "1996-02-29", "bad_date"),
    (5, 1, "29/02/1996", "bad_date"),
    (6, 1, None, "missing_arg"),
    (7, 1, "", "missing_arg"),
    (8, 4, "   ", "missing_arg"),
    (9, 2, "junk", "valid"),
    (10, 3, "1996", "valid"),
    (11, 3, "+1996", "valid"),
    (12, 3, "19x6", "bad_year"),
    (13, 3, "1996.0", "bad_year"),
    (14, 3, "1961", "year_out_of_range"),
    (15, 3, "2020", "year_out_of_range"),
    (16, 0, None, "bad_choice"),
    (17, 9, "x", "bad_choice"),
    (18, 4, "2019/13/01", "bad_date"),
    (19, 5, "amanha", "bad_date"),
    (20, 3, "9" * 45, "year_out_of_range"),
    (21, -1, None, "bad_choice"),
    (22, 3, None, "missing_arg"),
    (23, 5, "2024/12/29", "valid"),
    (24, 4, "2025/1/1", "valid"),
    (25, 3, "2000", "valid"),
    (26, 1, "2000/01/01", "valid"),
    (27, 3, "99999999999", "year_out_of_range"),
    (28, 3, "+0001996", "valid"),
]


def _requests(spark):
    return spark.createDataFrame([r[:3] for r in REQUESTS], "request_id bigint, choice int, arg string")


def test_request_validation(spark):
    got = {r["request_id"]: r for r in req.request_validation(_requests(spark)).collect()}
    for rid, _, _, verdict in REQUESTS:
        assert got[rid]["valid"] == (verdict == "valid"), rid
        assert got[rid]["reason"] == (None if verdict == "valid" else verdict), rid


def test_answers(spark):
    requests = _requests(spark)
    daily = spark.createDataFrame(DAILY, SCHEMA)
    lookups = sorted((r["request_id"], r["max_temp"]) for r in req.requested_date_lookups(requests, daily).collect())
    assert lookups == [(1, 28.4), (26, 28.4)]
    day = req.requested_day_forecasts(requests, daily).collect()
    assert [(r["request_id"], r["forecast_date"], r["precipitation"]) for r in day] == [(24, dt.date(2025, 1, 1), 2.65)]
    week = sorted((r["forecast_date"], r["precipitation"]) for r in req.requested_week_forecasts(requests, daily).collect())
    assert week == [(dt.date(2024, 12, 31), 0.0), (dt.date(2025, 1, 1), 2.7), (dt.date(2025, 1, 2), 0.0)]
    months = sorted((r["request_id"], r["month"], r["avg_temp"]) for r in req.requested_monthly_summaries(requests, daily).collect())
    assert months == [(25, 1, 22.2), (25, 2, 20.0)]


def test_menu_gives_the_answer_of_every_choice(spark):
    requests = _requests(spark)
    keys = {r["request_id"]: r["answer"] for r in req.request_answers(requests).collect()}
    assert len(keys) == len(REQUESTS) and keys[3] is None
    answers = {}
    for r in req.menu_requests(requests, spark.createDataFrame(DAILY, SCHEMA)).collect():
        answers.setdefault(r["answer"], []).append(r)
    assert [r["max_temp"] for r in answers[keys[1]]] == [28.4]
    assert keys[2] not in answers  # no data on that date
    assert sorted((r["year"], r["rainy_days"]) for r in answers[keys[9]]) == [(1999, 0), (2000, 2), (2001, 2)]
    assert sorted((r["month"], r["avg_temp"]) for r in answers[keys[25]]) == [(1, 22.2), (2, 20.0)]
    assert [(r["day"], r["precipitation"]) for r in answers[keys[24]]] == [(dt.date(2025, 1, 1), 2.65)]
    assert sorted(r["precipitation"] for r in answers[keys[23]]) == [0.0, 0.0, 2.7]


def test_skew_safe_join_equals_plain_join(spark):
    many = spark.range(5000).select(F.col("id").alias("rid"), (F.col("id") % 7 == 0).cast("int").alias("k"))
    other = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c"), (2, "d")], "k int, v string")
    salted = skew_safe_join(many, other, ["k"], spread_by="rid", salts=8)
    plain = many.join(other, "k")
    assert sorted(salted.select("rid", "k", "v").collect()) == sorted(plain.select("rid", "k", "v").collect())


def test_menu_answers_equal_the_bulk_answers_on_the_tables(spark, data_dir):
    from pluvia.plans import jobs

    root = f"{data_dir}/odd"
    requests = spark.read.parquet(f"{root}/weather_requests.parquet")
    sizes = {r["answer"]: r["count"] for r in jobs.menu_requests(spark, root).groupBy("answer").count().collect()}
    counts = {}
    for query in (jobs.requested_date_lookups, jobs.requested_day_forecasts,
                  jobs.requested_week_forecasts, jobs.requested_monthly_summaries):
        for r in query(spark, root).groupBy("request_id").count().collect():
            counts[r["request_id"]] = r["count"]
    served = [r for r in req.request_answers(requests).collect() if r["valid"] and r["choice"] != 2]
    assert len(served) > 100
    assert all(sizes.get(r["answer"], 0) == counts.get(r["request_id"], 0) for r in served)


def test_skew_safe_join_on_two_keys(spark):
    many = spark.range(3000).select(
        F.col("id").alias("rid"), (F.col("id") % 2).alias("a"), (F.col("id") % 3 == 0).cast("long").alias("b")
    )
    other = spark.createDataFrame([(0, 1, "x"), (1, 0, "y"), (1, 1, "z"), (0, 0, "w")], "a long, b long, v string")
    salted = skew_safe_join(many, other, ["a", "b"], spread_by="rid", salts=4)
    plain = many.join(other, ["a", "b"])
    assert sorted(salted.select("rid", "v").collect()) == sorted(plain.select("rid", "v").collect())
