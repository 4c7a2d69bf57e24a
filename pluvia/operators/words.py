"""Word counts over lines of text.

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed; everything else (case, punctuation, Unicode
form, vertical tab, no-break space) is kept exactly.  Counting is
``explode`` + ``groupBy``: each partition pre-aggregates its tokens, so a
frequent word crosses the shuffle once per partition, not once per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia.functions.text import tokens
from pluvia.session import checkpoint_reliably


def token_rows(lines: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``word`` plus the ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens(F.col(column))).alias("word"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word, count``: occurrences of every token in every line."""
    return token_rows(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_file(lines: DataFrame, column: str = "value") -> DataFrame:
    """``src_file, word, count``: occurrences of every token within each file."""
    return (
        token_rows(lines, column, keep=("src_file",))
        .groupBy("src_file", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count_lines(counts: DataFrame) -> DataFrame:
    """``word<TAB>count`` text per token, with no quoting or escaping."""
    return counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))


def merge_word_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Add new counts to stored ones by word (an upsert that sums)."""
    return (
        stored.select("word", "count")
        .unionByName(new.select("word", "count"))
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def lines_by_file(lines: DataFrame) -> DataFrame:
    """Per file: distinct line numbers, their characters and blank lines.

    Rows that repeat a ``(src_file, line_no)`` (a file loaded twice) describe
    the same line and count once.  Returns ``src_file, lines, chars,
    blank_lines``; characters are code points of the line as read.  Only the
    line's length and blank flag cross the shuffle that removes copies, not
    its text.
    """
    measured = lines.select(
        "src_file",
        "line_no",
        F.char_length("value").alias("chars"),
        F.col("value").rlike(r"^\s*$").alias("blank"),
    )
    once = measured.dropDuplicates(["src_file", "line_no"])
    return once.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("chars").cast("long").alias("chars"),
        F.count_if(F.col("blank")).alias("blank_lines"),
    )


def book_keywords(lines: DataFrame, top: int = 10) -> DataFrame:
    """The words that set each file apart: frequent in it, and found in few other files.

    A word's score is its count in the file times the logarithm of (files with words / files
    with this word), rounded to six places; ties go by the word's bytes.  Rows that repeat a
    ``(src_file, line_no)`` count once.  Returns ``src_file, rank, word, occurrences, score``.

    The counts are written once to the shared folder, since three steps read them.
    """
    counts = checkpoint_reliably(word_count_by_file(lines.dropDuplicates(["src_file", "line_no"])))
    books = counts.select("src_file").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    score = F.round(F.col("count") * F.log(F.lit(float(books)) / F.col("books")), 6)
    scored = counts.join(spread, "word").select("src_file", "word", F.col("count").alias("occurrences"), score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("src_file").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("src_file", "rank", "word", "occurrences", "score")


def neighbouring_words(lines: DataFrame, part_lines: int = 65_536) -> DataFrame:
    """``first_word, second_word`` for every two words that follow each other in a file.

    Words are neighbours across line ends and blank lines too, but not across files.  Rows that
    repeat a ``(src_file, line_no)`` count once.

    Pairs inside a line need no other line.  For the others only each line's first and last word
    are sorted, in parts of ``part_lines`` lines; then only the parts' own ends are sorted by file.
    So no task gets a whole book, and none gets its text.
    """
    once = lines.select("src_file", "line_no", "value").dropDuplicates(["src_file", "line_no"])
    words = once.select("src_file", "line_no", tokens(F.col("value")).alias("w")).where(F.size("w") > 0)
    words = checkpoint_reliably(words)
    n = F.size("w")
    inside = words.where(n > 1).select(F.inline(F.arrays_zip(F.slice("w", F.lit(1), n - 1).alias("a"), F.slice("w", F.lit(2), n - 1).alias("b"))))
    ends = words.select(
        "src_file",
        F.floor(F.col("line_no") / part_lines).alias("part"),
        F.col("line_no").alias("place"),
        F.get("w", F.lit(0)).alias("first"),
        F.element_at("w", -1).alias("last"),
    )
    parts = ends.groupBy("src_file", F.col("part").alias("place")).agg(F.min_by("first", "place").alias("first"), F.max_by("last", "place").alias("last"))

    def across(rows: DataFrame, keys: list[str]) -> DataFrame:
        before = F.lag("last").over(Window.partitionBy(*keys).orderBy("place"))
        return rows.select(before.alias("a"), F.col("first").alias("b")).where("a is not null")

    pairs = inside.unionByName(across(ends, ["src_file", "part"])).unionByName(across(parts, ["src_file"]))
    return pairs.select(F.col("a").alias("first_word"), F.col("b").alias("second_word"))


def fixed_expressions(lines: DataFrame, top: int = 100) -> DataFrame:
    """The word pairs that stand together far more often than chance would have it.

    They are ranked by the likelihood ratio of the pair's fourfold table: how often the first word
    stands first and the second one second, together and apart.  Pairs that occur once, or no more
    often than expected, are left out; ties go by the words' bytes.  Returns ``rank, first_word,
    second_word, occurrences, score``.
    """
    pairs = neighbouring_words(lines).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).cast("double").alias("a"))
    pairs = checkpoint_reliably(pairs)
    total = float(pairs.agg(F.sum("a")).first()[0] or 0.0)
    first = pairs.groupBy("first_word").agg(F.sum("a").alias("r"))
    second = pairs.groupBy("second_word").agg(F.sum("a").alias("c"))
    table = pairs.where("a > 1").join(first, "first_word").join(second, "second_word")
    a, r, c, n = F.col("a"), F.col("r"), F.col("c"), F.lit(total)
    cell = lambda seen, row, column: F.when(seen > 0, seen * F.log(seen * n / (row * column))).otherwise(F.lit(0.0))
    score = F.round(2 * (cell(a, r, c) + cell(r - a, r, n - c) + cell(c - a, n - r, c) + cell(n - r - c + a, n - r, n - c)), 3)
    best = table.where(a * n > r * c).select("first_word", "second_word", a.cast("long").alias("occurrences"), score.alias("score"))
    order = [F.desc("score"), F.col("first_word"), F.col("second_word")]
    return best.orderBy(*order).limit(top).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "first_word", "second_word", "occurrences", "score"
    )
