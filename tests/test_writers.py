"""Writers: round trips, ordering, overwrite, and the argument-taking word count."""

from __future__ import annotations

import datetime as dt
import os
from pluvia.operators.summaries import monthly_summary, yearly_summary
from pluvia.plans import runs
from pluvia.sinks import (
    daily_tsv_lines,
    read_daily_parquet,
    write_daily_parquet,
    write_daily_tsv,
    write_report,
    write_word_counts,
)
from pluvia.sources.daily import parse_daily
from tests.helpers import DAILY, SCHEMA

D = dt.date
ODD_DAILY = DAILY + [
    ("90417", D(1990, 7, 4), 0.0001, 1e7, 5.300000000000001, 0.001),
    ("90417", D(1990, 7, 5), 12.5, 9999999.0, -0.5, 123456789.5),
]


def _text_lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                out += fh.read().split("\n")[:-1]
    return out


def test_tsv_layout_and_round_trip(spark, scratch):
    daily = spark.createDataFrame(ODD_DAILY, SCHEMA)
    lines = {r["value"] for r in daily_tsv_lines(daily).collect()}
    assert "90417_04/07/1990\t1.0E-4\t1.0E7\t5.300000000000001\t0.001" in lines
    assert "83377_01/01/2000\t5.2\t28.4\t17.3\t22.1" in lines
    write_daily_tsv(daily, scratch)
    written = _text_lines(scratch)
    assert written == sorted(written, key=lambda s: s.encode())
    back = parse_daily(spark.read.text(scratch))
    assert sorted(back.collect()) == sorted(daily.collect())


def test_parquet_by_year_replaces_previous_output(spark, scratch):
    daily = spark.createDataFrame(ODD_DAILY, SCHEMA)
    write_daily_parquet(daily, scratch)
    write_daily_parquet(daily.where("obs_date >= '2000-01-01'"), scratch)
    back = read_daily_parquet(spark, scratch)
    assert back.count() == 5
    assert "_SUCCESS" in os.listdir(scratch)
    assert {r["year"] for r in back.collect()} == {2000, 2001}


def test_word_counts_in_byte_order(spark, scratch):
    counts = spark.createDataFrame([("b", 1), ("a", 2), ("Z", 3), ("é", 4), ("中", 5), ("ab", 6), ("a\x0bz", 7)],
                                   "word string, count bigint")
    write_word_counts(counts, scratch)
    written = _text_lines(scratch)
    words = [w.split("\t")[0] for w in written]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert "a\x0bz\t7" in written


def test_word_count_to_folder_needs_two_arguments(spark, scratch, data_dir):
    corpus = f"{data_dir}/sf0.001/corpus_lines.parquet"
    target = os.path.join(scratch, "out")
    assert runs.word_count_to_folder(spark, [corpus]) is None
    assert runs.word_count_to_folder(spark, [corpus, target, "extra"]) is None
    assert not os.path.exists(target)
    counts = runs.word_count_to_folder(spark, [corpus, target])
    assert sorted(runs.read_word_counts(spark, target).collect()) == sorted(counts.collect())
