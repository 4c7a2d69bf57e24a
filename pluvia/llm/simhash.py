"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint has one bit for each bit of the shingles' hashes: 1 where over half
of the hashes have a 1.  Equal fingerprints are merged first.  The others are put
in buckets by bands of equal bits, such that two fingerprints within the radius
share at least one bucket.  Inside a bucket the bits are stored as planes, and one
bitwise operation updates the distances of many pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm.graph import connected_components
from pluvia.operators.joins import skew_safe_join
from pluvia.session import checkpoint_reliably

BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> bytes:
    """The 64 bits of a text's fingerprint, highest first; zero for a text without words."""
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return bytes(8)
    width = min(shingle, len(words))
    count, n = np.zeros(BITS, np.int64), len(words) - width + 1
    for i in range(0, n, 65_536):
        part = words[i : min(i + 65_536, n) + width - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(width))))
        hashes = np.frombuffer(b"".join(map(xxh64_digest, grams, repeat(42))), np.uint8)
        count += np.unpackbits(hashes).reshape(-1, BITS).sum(0, dtype=np.int32)
    return np.packbits(2 * count > n).tobytes()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, fp`` for every row: the fingerprint's bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = b"".join(fingerprint(t.as_py(), shingle) for t in batch.column(1))
            fp = np.frombuffer(prints, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fp)], names=["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def within(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Which pairs of columns of two bit-plane matrices (a row for each bit) differ in at most ``radius`` rows.

    Counters are bitwise: counter k holds bit k of every pair's distance.  They start
    so that the distance radius + 1 carries out of the highest one.  The block is
    abandoned once every pair has exceeded the radius.
    """
    n = left.shape[1]
    depth = (radius + 1).bit_length()
    start = (1 << depth) - 1 - radius
    full = np.packbits(np.ones(n, np.uint8))
    counters = [full.copy() if start >> k & 1 else np.zeros_like(full) for k in range(depth)]
    over = np.zeros_like(full)
    for i in range(0, len(left), 8):
        for carry in np.packbits(left[i : i + 8] ^ right[i : i + 8], axis=1):
            for k, c in enumerate(counters):
                counters[k], carry = c ^ carry, c & carry
            over |= carry
        if np.array_equal(over & full, full):
            return np.zeros(n, bool)
    return np.unpackbits(over, count=n) == 0


def spanning_links(bucket: np.ndarray, fps: np.ndarray, radius: int, block: int = 65_536) -> np.ndarray:
    """For each fingerprint the index of a linked one that stands for its group.

    Equal values of ``bucket`` stand together.  Each fingerprint is compared with the
    one ``step`` places on, for every step inside a bucket.
    """
    planes = np.ascontiguousarray(np.unpackbits(fps.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).T)
    root = np.arange(len(fps))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    at = np.arange(len(fps))
    for step in range(1, len(fps)):
        at = at[at + step < len(fps)]
        at = at[bucket[at] == bucket[at + step]]
        if not len(at):
            break
        for k in range(0, len(at), block):
            i = at[k : k + block]
            near = i[within(planes[:, i], planes[:, i + step], radius)]
            for a in near[root[near] != root[near + step]].tolist():
                a, b = find(a), find(a + step)
                root[max(a, b)] = min(a, b)
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def _bands(radius: int) -> list[tuple[int, list[int]]]:
    """For each bucket key its mask and the free bits outside it.

    The bits are cut into radius + 3 bands; two fingerprints within the radius are
    equal in at least three of them.
    """
    cuts = np.linspace(0, BITS, radius + 4).astype(int)
    bands = [range(a, b) for a, b in zip(cuts, cuts[1:])]
    out = []
    for kept in combinations(bands, 3):
        bits = {b for band in kept for b in band}
        out.append((_signed(sum(1 << b for b in bits)), sorted(set(range(BITS)) - bits)))
    return out


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def fingerprint_links(fps: DataFrame, radius: int = 2, max_bucket: int = 4096) -> DataFrame:
    """Edges ``a, b`` that join every group of linked fingerprints of the column ``fp`` (distinct values).

    Buckets of up to ``max_bucket`` fingerprints are compared bit-sliced, each in one
    task.  The fingerprints of larger buckets are joined exactly by another way whose
    work is in proportion to their number: with any ``radius`` free bits masked out,
    linked fingerprints become equal, and at most 2**radius can.
    """
    bands = _bands(radius)
    keys = F.array(*[F.struct(F.lit(i).alias("band"), F.col("fp").bitwiseAND(F.lit(m)).alias("value")) for i, (m, _) in enumerate(bands)])
    keyed = fps.select("fp", F.explode(keys).alias("k")).select("fp", "k.*")
    sizes = keyed.groupBy("band", "value").agg(F.count("*").alias("size")).filter("size > 1")
    keyed = keyed.join(sizes, ["band", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def links(t: pa.Table) -> pa.RecordBatch:
            band, value, fp = (t.column(c).to_numpy() for c in ("band", "value", "fp"))
            new = np.concatenate(([True], (band[1:] != band[:-1]) | (value[1:] != value[:-1])))
            root = spanning_links(np.cumsum(new), fp, radius)
            at = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(fp[at]), pa.array(fp[root[at]])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held = pa.concat_tables([*([held] if held is not None else []), pa.Table.from_batches([batch])])
            band, value = (held.column(c).to_numpy() for c in ("band", "value"))
            last = np.flatnonzero((band != band[-1]) | (value != value[-1]))
            if len(last):  # the last bucket may go on in the next batch
                yield links(held.slice(0, last[-1] + 1))
                held = held.slice(last[-1] + 1)
        if held is not None:
            yield links(held)

    small = keyed.filter(F.col("size") <= max_bucket).select("band", "value", "fp")
    small = small.repartition("band", "value").sortWithinPartitions("band", "value", "fp")
    edges = small.mapInArrow(compare, "a long, b long")
    large = keyed.filter(F.col("size") > max_bucket)
    masks = [F.array(*[F.lit(_signed(~sum(1 << b for b in some) % (1 << BITS))) for some in combinations(free, radius)]) for _, free in bands]
    masked = large.select("fp", F.explode(F.element_at(F.array(*masks), F.col("band") + 1)).alias("mask"))
    groups = masked.groupBy("mask", F.col("fp").bitwiseAND(F.col("mask"))).agg(F.collect_set("fp").alias("fps")).filter("size(fps) > 1")
    return edges.union(groups.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2, max_bucket: int = 4096
) -> DataFrame:
    """One row for each document: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id reachable over links.  A null or empty text has
    the fingerprint zero and is linked like any other.  Rows that repeat an id are kept.
    A row without an id is linked too, but never names its component, which is null if
    no member has an id.  Other columns are ignored.
    """
    prints = checkpoint_reliably(fingerprints(docs, id_col, text_col, shingle))
    distinct = checkpoint_reliably(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct.select("fp"), radius, max_bucket))
    distinct = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = distinct.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = distinct.join(names, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each group of near copies, with all its columns: the one with the smallest id.

    Rows are judged by their text, so different texts stay even if they share an id or have none.
    A document without an id stays only if its group has no other, and of equal rows one stays.
    """
    text = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    texts = docs.select(F.col(id_col).alias("_id"), text.alias("_text"))
    groups = near_duplicates(docs.select(text.alias("doc_id"), F.col(text_col).alias("text")), shingle=shingle, radius=radius)
    groups = groups.select(F.col("doc_id").alias("_text"), F.col("component_id").alias("part")).distinct()
    counted = texts.groupBy("_id", "_text").agg(F.count("*").alias("copies"))
    rows = checkpoint_reliably(skew_safe_join(counted, groups, ["_text"], spread_by="_id"))
    first = rows.groupBy("part").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_text")).alias("first"))
    gone = skew_safe_join(rows, first, ["part"], spread_by="_id").filter(~(F.col("_id").eqNullSafe(F.col("first._id")) & (F.col("_text") == F.col("first._text")))).select("_id", "_text")
    kept = docs.join(gone, F.col(id_col).eqNullSafe(F.col("_id")) & (text == F.col("_text")), "left_anti")
    if rows.filter("copies > 1").isEmpty():
        return kept
    return kept.withColumn("_text", text).dropDuplicates(["_text"]).select(docs.columns)
