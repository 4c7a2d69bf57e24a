"""Refreshing a folder's word counts: right totals, and no reading of unchanged books."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

from pluvia.plans import book_folder


def write(folder: Path, books: dict[str, str]) -> None:
    """Made-up books, one text file each."""
    for name, text in books.items():
        (folder / f"src_file={name}").mkdir(parents=True, exist_ok=True)
        (folder / f"src_file={name}" / "text.txt").write_text(text)


def refresh(spark, folder, store):
    rows = book_folder.refresh_word_counts(spark, str(folder), str(store)).collect()
    return {r.src_file: (r.change, r.words) for r in rows}, {r.word: r["count"] for r in book_folder.read_folder_counts(spark, str(store)).collect()}


def test_only_changed_books_are_read(spark, tmp_path):
    folder, store = tmp_path / "books", tmp_path / "store"
    write(folder, {"a.txt": "one two two\n", "b.txt": "two three\r\n\n", "c.txt": "four\n", "empty.txt": " \n"})
    changes, counts = refresh(spark, folder, store)
    assert changes == {"a.txt": ("added", 3), "b.txt": ("added", 2), "c.txt": ("added", 1), "empty.txt": ("added", 0)}
    assert counts == Counter("one two two two three four".split())

    # An unchanged book whose text was swapped behind its size and time: reading it would show.
    kept = folder / "src_file=a.txt" / "text.txt"
    times = kept.stat()
    kept.write_text("six six six\n")
    os.utime(kept, ns=(times.st_atime_ns, times.st_mtime_ns))
    write(folder, {"b.txt": "three three five\n", "d.txt": "one\n"})
    (folder / "src_file=c.txt" / "text.txt").unlink()
    changes, counts = refresh(spark, folder, store)
    assert changes == {"a.txt": ("unchanged", 3), "b.txt": ("changed", 3), "c.txt": ("removed", 0), "d.txt": ("added", 1), "empty.txt": ("unchanged", 0)}
    assert counts == Counter("one two two three three five one".split())

    changes, again = refresh(spark, folder, store)
    assert {c for c, _ in changes.values()} == {"unchanged"} and again == counts


def test_a_stopped_run_is_done_again(spark, tmp_path):
    folder, store = tmp_path / "books", tmp_path / "store"
    write(folder, {"a.txt": "one\n"})
    refresh(spark, folder, store)
    write(folder, {"b.txt": "two two\n"})
    refresh(spark, folder, store)
    for file in (store / "done" / "run=2").iterdir():  # as if the second run had stopped before its end
        file.unlink()
    (store / "done" / "run=2").rmdir()
    changes, counts = refresh(spark, folder, store)
    assert changes == {"a.txt": ("unchanged", 1), "b.txt": ("added", 2)} and counts == {"one": 1, "two": 2}


def test_written_books_hold_their_lines_in_order(spark, tmp_path):
    lines = [("x/é 1.txt", i, f"line {i}\r") for i in range(50)] + [("y.txt", 1, "other")]
    df = spark.createDataFrame(lines, "src_file string, line_no long, value string").repartition(5)
    book_folder.write_books(df, str(tmp_path / "books"))
    books = {r.src_file: [f.path for f in r.files] for r in book_folder.list_books(spark, str(tmp_path / "books")).collect()}
    assert {name: len(paths) for name, paths in books.items()} == {"x/é 1.txt": 1, "y.txt": 1}
    read = book_folder.read_books(spark, str(tmp_path / "books"), books["x/é 1.txt"])
    assert [r.value for r in read.collect()] == [v for n, _, v in lines if n != "y.txt"]


def test_a_book_is_one_file_after_a_join_on_its_name(spark, tmp_path):
    lines = [(f"{name}.txt", i, f"line {i}") for name in "abc" for i in range(50)]
    df = spark.createDataFrame(lines, "src_file string, line_no long, value string")
    shelf = spark.createDataFrame([(f"{name}.txt",) for name in "abc"], "src_file string")
    # Planned as a join of shuffled sides, which proves small enough to broadcast when it runs.
    joins = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",  # so few lines would end in one task
    }
    before = {key: spark.conf.get(key, None) for key in joins}
    try:
        for key, value in joins.items():
            spark.conf.set(key, value)
        book_folder.write_books(df.join(shelf, "src_file", "left_semi"), str(tmp_path / "books"))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    for name in "abc":
        (book,) = (tmp_path / "books" / f"src_file={name}.txt").glob("part-*")
        assert book.read_text().splitlines() == [f"line {i}" for i in range(50)]
