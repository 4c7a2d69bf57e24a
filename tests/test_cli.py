"""The command line: argument checks and a clean-then-report run."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pluvia.__main__ import main


def test_bad_arguments_stop_before_reading(scratch):
    with pytest.raises(ValueError):
        main(["report", "monthly", "--daily", "missing/", "--out", scratch, "--arg", "2020"])
    with pytest.raises(ValueError):
        main(["report", "date", "--daily", "missing/", "--out", scratch, "--arg", "2001/02/29"])


def test_clean_then_report(spark, scratch, data_dir):
    daily = os.path.join(scratch, "daily")
    report = os.path.join(scratch, "yearly")
    assert main(["clean", "--lines", f"{data_dir}/sf0.001/obs_lines.parquet", "--out", daily,
                 "--quarantine", os.path.join(scratch, "bad")]) == 0
    assert main(["report", "yearly", "--daily", daily, "--out", report]) == 0
    lines = spark.read.text(report).collect()
    assert lines and all(r["value"].endswith("天") for r in lines)
    assert spark.read.parquet(os.path.join(scratch, "bad")).count() > 0


def test_word_count_needs_two_paths(scratch, data_dir):
    target = os.path.join(scratch, "wc")
    assert main(["wordcount", f"{data_dir}/sf0.001/corpus_lines.parquet"]) == 0
    assert not os.path.exists(target)
    assert main(["wordcount", f"{data_dir}/sf0.001/corpus_lines.parquet", target]) == 0
    assert os.path.exists(os.path.join(target, "_SUCCESS"))


def test_quarantine_command(spark, scratch, data_dir):
    out = os.path.join(scratch, "bad_daily")
    assert main(["quarantine", "daily", "--lines", f"{data_dir}/odd/daily_lines.parquet", "--out", out]) == 0
    reasons = {r["reason"] for r in spark.read.parquet(out).collect()}
    assert reasons <= {"short", "bad_key", "bad_number"} and reasons


def test_clean_raw_text_files(spark, scratch):
    from pluvia.operators.cleaning import clean_observations
    from tests.helpers import lines_frame, obs_line

    # Made-up delivered files: one with CRLF line ends, one with a bad line.
    a = ["Estacao;x", obs_line(date="01/01/2000", mx="28.0", avg="20.0"), obs_line(date="01/01/2000", mn="15.0")]
    b = [obs_line(date="02/01/2000", mx="30.0", mn="16.0", avg="22.0"), obs_line(date="03/01/2000", mx="NaN")]
    folder = os.path.join(scratch, "raw")
    os.mkdir(folder)
    with open(os.path.join(folder, "a.txt"), "w", newline="") as fh:
        fh.write("\r\n".join(a) + "\r\n")
    with open(os.path.join(folder, "b.txt"), "w", newline="") as fh:
        fh.write("\n".join(b) + "\n")
    out, bad = os.path.join(scratch, "daily"), os.path.join(scratch, "bad")
    assert main(["clean", "--text", "--lines", folder, "--out", out, "--quarantine", bad]) == 0
    got = sorted(spark.read.parquet(out).drop("year").collect())
    assert got == sorted(clean_observations(lines_frame(spark, a + b)).collect())
    assert [r["reason"] for r in spark.read.parquet(bad).collect()] == ["bad_number"]
    with pytest.raises(Exception, match="malformed observation line: bad_number in .*b.txt"):
        main(["clean", "--text", "--strict", "--lines", folder, "--out", os.path.join(scratch, "strict")])


def test_requests_command(spark, scratch, data_dir):
    out = os.path.join(scratch, "answers")
    root = f"{data_dir}/sf0.001"
    assert main(["requests", "--requests", f"{root}/weather_requests.parquet",
                 "--daily", f"{root}/daily_lines.parquet", "--out", out]) == 0
    served = spark.read.parquet(f"{out}/requests")
    assert served.count() == spark.read.parquet(f"{root}/weather_requests.parquet").count()
    answers = spark.read.parquet(f"{out}/answers")
    assert answers.join(served, "answer", "left_anti").isEmpty() and not answers.isEmpty()


def test_stream_command_once(spark, scratch):
    from tests.helpers import obs_line

    rows = [("raw/a.txt", 1, obs_line(date="01/01/2000", mx="20.0", mn="10.0", avg="15.0"),
             dt.datetime(2000, 1, 2))]
    incoming = os.path.join(scratch, "incoming")
    spark.createDataFrame(rows, "src_file string, line_no bigint, value string, arrived_at timestamp_ntz") \
        .write.parquet(os.path.join(incoming, "d1"))
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    assert main(["stream", "--source", f"{incoming}/*", "--table", table, "--checkpoint", ckpt,
                 "--once", "--state-partitions", "2"]) == 0
    from pluvia.streaming.observations import read_clean_stream

    assert [r["max_temp"] for r in read_clean_stream(spark, table).collect()] == [20.0]
