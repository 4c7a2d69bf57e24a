"""Documents that contain passages of benchmark items, by a prefix-filtered join.

A passage is found where a document has all words of one of an item's windows in a
row.  Each window is entered under its rarest word only, counted over the whole
corpus: a document without that word cannot hold the window.  Where the word occurs,
its place in the window gives the one place where the window could stand; if the
document is long enough there, the words are compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, lower-case letters and everything beyond ASCII.  In UTF-8
# all bytes of the latter are over 127, so one table lowers letters and blanks the rest.
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()


def item_windows(words: list[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    """All runs of ``size`` words; the whole item if it is shorter, nothing if it is empty."""
    for i in range(max(1, len(words) - size + 1) if words else 0):
        yield tuple(words[i : i + size])


def prefix_index(windows: dict[tuple[bytes, ...], set[str]], rarity: dict[bytes, int]) -> dict:
    """The windows by their rarest word, then by its place and the window's length."""
    index: dict = defaultdict(lambda: defaultdict(dict))
    for window, items in windows.items():
        at = min(range(len(window)), key=lambda i: (rarity.get(window[i], 0), window[i], i))
        index[window[at]][at, len(window)][window] = items
    return {word: dict(places) for word, places in index.items()}


def matches(words: list[bytes], index: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """The merged ranges of words inside occurring windows, and the items of these windows."""
    if index.keys().isdisjoint(words):
        return [], set()
    found, items = [], set()
    for i, word in enumerate(words):
        for (at, size), group in index.get(word, {}).items():
            if i >= at and i - at + size <= len(words) and (hit := group.get(tuple(words[i - at : i - at + size]))) is not None:
                found.append((i - at, i - at + size))
                items |= hit
    merged: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged, items


def _columns(df: DataFrame, id_col: str, text_col: str, id_type: str) -> DataFrame:
    return df.select(F.col(id_col).cast(id_type).alias("id"), F.col(text_col).cast("string").alias("text"))


def _index(docs: DataFrame, items: list[tuple[str | None, str]], size: int) -> Broadcast:
    """The prefix index of one block of items, sent to all tasks; ``docs`` has the column ``text``."""
    sc = docs.sparkSession.sparkContext
    windows: dict = defaultdict(set)
    for item, text in items:
        for window in item_windows(words_of(text), size):
            windows[window] |= {item} - {None}
    vocabulary = sc.broadcast(frozenset(w for window in windows for w in window))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(vocabulary.value.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()
    return sc.broadcast(prefix_index(windows, {bytes(w): n for w, n in counts}))


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[str | None, str]]]:
    """The different items with a text, in blocks of about ``block_chars`` characters; at least one block."""
    items = _columns(benchmark, item_col, text_col, "string").filter(F.col("text") != "").distinct()
    n = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars) or 1
    for k in range(n):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).collect()]


def _scan(docs: DataFrame, index: Broadcast) -> DataFrame:
    """Occurrences of the windows of one index in all documents."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, spans, items = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                ranges, hit = matches(words, index.value)
                n_words.append(len(words))
                spans.append([{"start": a, "stop": b} for a, b in ranges])
                items.append(sorted(hit))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(n_words, pa.int64()), pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))],
                names=["row", "doc_id", "n_words", "spans", "items"],
            )

    return docs.mapInArrow(find, "row long, doc_id long, n_words long, spans array<struct<start: long, stop: long>>, items array<string>")


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    block_chars: int = 20_000_000,
) -> DataFrame:
    """One row for each document: ``doc_id, n_words, spans, items``.

    ``spans`` has the ranges of words (stop exclusive) inside occurring windows, merged,
    and ``items`` the ids of the items they come from, as sorted strings.  A null or empty
    text has no words and no spans.  Repeated rows are kept, repeated items count once, and
    an item without an id marks words but is not listed.  Other columns are ignored.

    The items are sent to all tasks in blocks of about ``block_chars`` characters, so that a
    benchmark of any size fits; each further block reads the documents again.
    """
    rows = _columns(docs, id_col, text_col, "long").withColumn("row", F.monotonically_increasing_id())
    scans = [_scan(rows, _index(rows, items, window)) for items in _item_blocks(benchmark, item_col, item_text_col, block_chars)]
    if len(scans) == 1:
        return scans[0].drop("row")
    every = scans[0]
    for more in scans[1:]:
        every = every.union(more)
    merged = every.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.drop("row")


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 10, block_chars: int = 20_000_000
) -> DataFrame:
    """The documents without any window of a benchmark item, with all their columns."""
    at = docs.columns.index(text_col)
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    for items in _item_blocks(benchmark, item_col, item_text_col, block_chars):
        index = _index(texts, items, window)

        def clean(batches: Iterator[pa.RecordBatch], index: Broadcast = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not matches(words_of(t.as_py()), index.value)[0] for t in batch.column(at)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def words_hit(spans: str = "spans"):
    """How many words lie in at least one of the sorted ranges of a column."""
    first = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("stop"))
    return F.aggregate(
        spans,
        first,
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0).cast("long"), x["stop"] - F.greatest(x["start"], s["stop"]))).alias("n"),
            F.greatest(s["stop"], x["stop"]).alias("stop"),
        ),
        lambda s: s["n"],
    )
