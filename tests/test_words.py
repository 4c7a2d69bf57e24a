"""Tokens and word counts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from pluvia.operators import words
from pluvia.operators.words import lines_by_file, word_count, word_count_by_file
from tests.helpers import lines_frame

# Made-up lines exercising every separator and the characters that are not:
# vertical tab, no-break space, ideographic space, and a composed and a
# decomposed e-acute, which are different tokens.
LINES = [
    "the cat  The cat,",
    "",
    " \t ",
    "the\tdog\fthe",
    "a\x0bb c\xa0d",
    "x\u3000y\r",
    "\u00e9 e\u0301",
]
COUNTS = {
    "The": 1,
    "a\x0bb": 1,
    "cat": 1,
    "cat,": 1,
    "c\xa0d": 1,
    "dog": 1,
    "the": 3,
    "x\u3000y": 1,
    "\u00e9": 1,
    "e\u0301": 1,
}


def test_word_count(spark):
    got = {r["word"]: r["count"] for r in word_count(lines_frame(spark, LINES)).collect()}
    assert got == COUNTS


def test_counts_add_up_to_tokens_and_files(spark):
    a = lines_frame(spark, LINES, "books/a_1.txt")
    b = lines_frame(spark, LINES[:4], "books/b_2.txt")
    both = a.unionByName(b)
    tokens = sum(len(re.findall(r"[^ \t\n\r\f]+", v)) for v in LINES + LINES[:4])
    assert word_count(both).agg(F.sum("count")).collect()[0][0] == tokens
    per_file = word_count_by_file(both).groupBy("word").agg(F.sum("count").alias("count"))
    assert sorted(per_file.collect()) == sorted(word_count(both).collect())


def test_lines_by_file_counts_copies_once(spark):
    a = lines_frame(spark, ["ab", "", " \t", "cde"], "books/a_1.txt")
    got = lines_by_file(a.unionByName(a)).collect()
    assert [tuple(r) for r in got] == [("books/a_1.txt", 4, 7, 2)]


def test_neighbouring_words_cross_line_ends_and_parts(spark):
    texts = ["a b", "", "c", " \t", "d e f", "g"]
    rows = [(book, 3 * i, t) for book in ("x", "y") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:3], "src_file string, line_no long, value string")
    for part_lines in (1, 4, 100):
        pairs = sorted(map(tuple, words.neighbouring_words(df, part_lines).collect()))
        assert pairs == sorted(2 * list(zip("abcdef", "bcdefg")))


def test_fixed_expressions_of_an_empty_shelf(spark):
    assert words.fixed_expressions(spark.createDataFrame([], "src_file string, line_no long, value string")).count() == 0
