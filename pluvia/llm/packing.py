"""Packing of documents into token sequences in the order of a space-filling curve.

Each document becomes a vector of hashed token counts, projected to a few dimensions.
Its place along a Hilbert curve through that space is its sort key, so that similar
documents stand near each other and share sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm.storage import staged
from pluvia.llm.tokens import shared_encoder

BUCKETS = 256


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (rows of ``bits``-bit coordinates) along the Hilbert curve.

    By Skilling's transform: undo the turns of each level, then read the bits of all
    coordinates in turn as one number.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        q, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> level & 1
    return key


def curve_keys(vectors: np.ndarray, dimensions: int = 4, bits: int = 8) -> np.ndarray:
    """Hilbert keys of hashed count vectors (one in each row), after a fixed random projection."""
    weights = np.sqrt(vectors)
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)
    places = weights @ np.random.default_rng(7).standard_normal((vectors.shape[1], dimensions))
    return hilbert_key(np.clip((places + 2) / 4 * (1 << bits), 0, (1 << bits) - 1), bits)


def tokenised(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", keys: bool = False) -> DataFrame:
    """``doc_id, ids, curve`` for every row: its token ids and the end id as little-endian integers.

    Their width is two bytes for vocabularies of up to 65,536 ids and four for larger ones.
    A null text is encoded as an empty one.  ``curve`` is 0 unless ``keys`` is set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype)
        for batch in batches:
            ids, counts = [], np.zeros((batch.num_rows if keys else 0, BUCKETS), np.float32)
            for i, own in enumerate(encoder.encode(batch.column(1))):
                if keys:
                    counts[i] = np.bincount(own.astype(np.uint32) * np.uint32(2654435769) >> np.uint32(24), minlength=BUCKETS)
                ids.append(np.concatenate((own, end)).tobytes())
            curve = curve_keys(counts) if keys else np.zeros(batch.num_rows, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(curve)], names=["doc_id", "ids", "curve"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary, curve long")


def fill_sequences(docs: Iterator[tuple[int | None, np.ndarray]], size: int) -> Iterator[list[tuple[int | None, int, np.ndarray, int]]]:
    """Sequences as lists of pieces (document, start, ids, ids of the whole document).

    Documents follow each other without a gap and are cut where a sequence is full.  What
    is left at the end is cut into sequences whose lengths are powers of two, which need no
    padding.
    """
    pieces: list = []
    room = size
    for doc_id, ids in docs:
        start = 0
        while start < len(ids):
            part = ids[start : start + room]
            pieces.append((doc_id, start, part, len(ids)))
            start, room = start + len(part), room - len(part)
            if not room:
                yield pieces
                pieces, room = [], size
    left = size - room
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            doc_id, start, ids, total = pieces.pop(0)
            sequence.append((doc_id, start, ids[:room], total))
            if len(ids) > room:
                pieces.insert(0, (doc_id, start + room, ids[room:], total))
            room -= min(room, len(ids))
        yield sequence


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens, similar ones together.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (the document's ids before
    the piece), ``length``, ``ids_crc32`` of its ids as 32-bit integers, ``doc_tokens`` (with the
    end id), ``sequence_id`` and ``offset`` in the sequence; with ``with_ids`` also ``ids``.  Each
    range of the curve is packed by one task, and only its last few sequences are shorter than
    ``size``, at a power of two.  A null or empty text has the end id alone; rows with a repeated
    or null id are packed like any other, and other columns are ignored.
    """
    dtype = shared_encoder(tokenizer).dtype
    names = [c.split()[0] for c in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40

        def read() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield doc_id, np.frombuffer(ids.as_buffer(), dtype)

        def out(rows: list) -> pa.RecordBatch:
            kinds = [pa.int64()] * len(names) + [pa.binary()] * with_ids
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names + ["ids"] * with_ids)

        rows: list = []
        for number, sequence in enumerate(fill_sequences(read(), size)):
            offset = 0
            for doc_id, start, ids, total in sequence:
                data = ids.astype("<u4").tobytes()
                rows.append((doc_id, start, len(ids), crc32(data), total, first + number, offset, *[data] * with_ids))
                offset += len(ids)
            if len(rows) >= 5000:
                yield out(rows)
                rows = []
        if rows:
            yield out(rows)

    ids = staged(tokenised(docs, tokenizer, end_id, id_col, text_col, keys=True), "tokens")
    ordered = ids.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    return ordered.select("doc_id", "ids").mapInArrow(run, PIECES + ", ids binary" * with_ids)
