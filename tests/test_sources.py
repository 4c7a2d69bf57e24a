"""Reading plain text files: lines with the file they came from."""

from __future__ import annotations

import os

from pluvia.operators.words import word_count
from pluvia.sources.tables import read_lines, read_lines_by_file, read_table


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_read_lines_by_file(spark, scratch):
    _write(os.path.join(scratch, "a.txt"), "one two\nthree\n")
    _write(os.path.join(scratch, "b.txt"), "four\r\nfive")
    _write(os.path.join(scratch, "empty.txt"), "")
    _write(os.path.join(scratch, "_hidden.txt"), "not read\n")
    os.mkdir(os.path.join(scratch, "sub"))
    got = sorted((r["file_name"], r["value"]) for r in read_lines_by_file(spark, scratch).collect())
    assert got == [("a.txt", "one two"), ("a.txt", "three"), ("b.txt", "five"), ("b.txt", "four")]
    sizes = {r["file_name"]: r["file_size"] for r in read_lines_by_file(spark, scratch).collect()}
    assert sizes == {"a.txt": 14, "b.txt": 10}


def test_read_lines_feeds_word_count(spark, scratch):
    _write(os.path.join(scratch, "a.txt"), "the cat\nthe\n")
    lines = read_lines(spark, scratch)
    assert {r["src_file"].rsplit("/", 1)[-1] for r in lines.collect()} == {"a.txt"}
    assert {r["word"]: r["count"] for r in word_count(lines).collect()} == {"the": 2, "cat": 1}


def test_read_table_selects_columns(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.001/obs_lines.parquet", ["value"])
    assert df.columns == ["value"] and df.count() > 0
