"""Streaming jobs on small made-up files delivered in two steps, with a restart."""

from __future__ import annotations

import datetime as dt

import pytest

from pluvia.operators.cleaning import clean_observations
from pluvia.operators.summaries import yearly_summary
from pluvia.operators.words import word_count
from pluvia.sources.observations import observation_quarantine
from pluvia.streaming import observations as obs_stream
from pluvia.streaming import words as word_stream
from tests.helpers import obs_line

T1, T2, T3 = dt.datetime(1965, 1, 5), dt.datetime(1990, 3, 1), dt.datetime(1990, 3, 2)
SCHEMA = "src_file string, line_no bigint, value string, arrived_at timestamp_ntz"

FIRST = [
    ("raw/a/obs_1.txt", 1, "Estacao;Data", T1),
    ("raw/a/obs_1.txt", 2, obs_line(date="01/01/1964", mx="20.0", avg="15.0"), T1),
    ("raw/a/obs_1.txt", 3, obs_line(date="01/01/1964", precip="2.0", mn="10.0"), T1),
    ("raw/a/obs_1.txt", 4, obs_line(date="02/01/1964", mx="NaN"), T1),
    ("raw/a/obs_1.txt", 5, obs_line(date="03/01/1964", fields=18), T1),
]
# A late file adds the missing minimum of 5 January 1964, and one file is
# delivered twice.
SECOND = [
    ("raw/a/obs_2.txt", 1, obs_line(date="05/01/1964", mx="22.0", avg="16.0"), T2),
    ("raw/a/late_3.txt", 1, obs_line(date="05/01/1964", mn="9.0"), T3),
    ("raw/a/late_3.txt", 2, obs_line(date="31/02/1964", mn="9.0"), T3),
]
SECOND_TWICE = SECOND + SECOND[1:]


def _deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(1).write.parquet(f"{folder}/{name}")


def _run(query):
    query.awaitTermination(600)
    assert not query.isActive and query.exception() is None


@pytest.fixture()
def replay(spark, scratch):
    """Deliver the first file, run, stop, deliver the rest, run again from the checkpoint."""

    def go(start, first=FIRST, second=SECOND_TWICE):
        incoming, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
        _deliver(spark, incoming, "d1", first)
        _run(start(spark, f"{incoming}/*", table, ckpt))
        _deliver(spark, incoming, "d2", second)
        _run(start(spark, f"{incoming}/*", table, ckpt))
        _run(start(spark, f"{incoming}/*", table, ckpt))  # nothing new: nothing changes
        return table

    return go


def _all_lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_clean_stream_equals_batch_cleaning(spark, replay):
    table = replay(obs_stream.start_clean_stream)
    got = sorted(obs_stream.read_clean_stream(spark, table).collect())
    want = sorted(clean_observations(_all_lines(spark, FIRST + SECOND_TWICE)).collect())
    assert got == want
    assert [r["obs_date"] for r in got] == [dt.date(1964, 1, 1), dt.date(1964, 1, 5)]


def test_quarantine_stream_sets_each_line_aside_once(spark, replay):
    table = replay(obs_stream.start_quarantine_stream)
    got = sorted(obs_stream.read_quarantine_stream(spark, table).collect())
    want = sorted(observation_quarantine(_all_lines(spark, FIRST + SECOND_TWICE)).collect())
    assert got == want and len(got) == 3


def test_yearly_stream_equals_batch_summary(spark, replay):
    table = replay(obs_stream.start_yearly_stream)
    got = sorted(obs_stream.read_yearly_stream(spark, table).collect())
    want = sorted(yearly_summary(clean_observations(_all_lines(spark, FIRST + SECOND_TWICE))).collect())
    assert got == want


def test_word_count_stream(spark, scratch):
    books = "src_file string, line_no bigint, value string"
    incoming, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    first = [("books/a.txt", 1, "the cat the"), ("books/a.txt", 2, "")]
    second = [("books/b.txt", 1, "a cat\x0bdog")]
    spark.createDataFrame(first, books).write.parquet(f"{incoming}/d1")
    _run(word_stream.start_word_count_stream(spark, f"{incoming}/*", table, ckpt))
    spark.createDataFrame(second, books).write.parquet(f"{incoming}/d2")
    _run(word_stream.start_word_count_stream(spark, f"{incoming}/*", table, ckpt))
    got = {r["word"]: r["count"] for r in word_stream.read_word_count_stream(spark, table).collect()}
    want = {r["word"]: r["count"] for r in word_count(spark.createDataFrame(first + second, books)).collect()}
    assert got == want == {"the": 2, "cat": 1, "a": 1, "cat\x0bdog": 1}


def test_change_log_snapshots_and_replays(spark, scratch):
    from pluvia.streaming.changelog import change_writer, latest

    write = change_writer(scratch, ["k"], snapshot_every=2)
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 1)],           # batch 2: snapshot of batches 0-2
        [("b", 5)],
        [("a", 3)],           # batch 4: snapshot of 0-4
        [("c", 9)],
    ]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "k string, v long"), i)
    write(spark.createDataFrame(batches[5], "k string, v long"), 5)  # a replayed batch
    got = {r["k"]: r["v"] for r in latest(spark, scratch, ["k"]).collect()}
    assert got == {"a": 3, "b": 5, "c": 9}
    logged = sorted(r["batch_id"] for r in spark.read.parquet(f"{scratch}/snapshot_log").collect())
    assert logged == [2, 4]
    assert {r["k"]: r["v"] for r in latest(spark, scratch, ["k"], upto=3).collect()} == {"a": 2, "b": 5, "c": 1}
