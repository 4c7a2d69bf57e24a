"""Archives of token ids, compressed by a range asymmetric numeral system (rANS).

One table of frequencies, counted over the whole corpus, serves all blocks.  A block
codes its ids in interleaved lanes, each with a state of its own, so that one array
operation codes an id of every lane.  Blocks are independent; checkpoints inside them
hold the lanes' states, so that decoding can begin there, and a checksum covers the ids.

File: magic, size of the directory, directory, blocks, closing magic.  The directory is
an Arrow stream with the ids of the documents and their numbers of tokens; blocks follow
each other to the end of the file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pluvia.llm.packing import tokenised
from pluvia.llm.storage import read_binary_files, staged, write_binary_files
from pluvia.llm.tokens import shared_encoder

SCALE_BITS = 20  # frequencies add up to 2**SCALE_BITS
LOW = np.uint64(1 << 31)  # states lie in [2**31, 2**63) between two ids
WORD = np.uint64(32)
LANES, BLOCK, SEGMENT = 2048, 1 << 20, 1 << 18
MAGIC, ENDING = b"PLVTOK01", b"PLVTOKEN"
_FILE = struct.Struct(">QQQ")  # number, ids, size of the directory
_HEAD = struct.Struct("<QQQL")  # ids, words, lanes, checksum


class Table:
    """Frequencies scaled to 2**SCALE_BITS, for coding; every id that occurs has at least 1."""

    def __init__(self, counts: np.ndarray):
        total, scale = max(int(counts.sum()), 1), 1 << SCALE_BITS
        freq = np.where(counts > 0, np.maximum(1, counts.astype(np.float64) * (scale / total)), 0).astype(np.int64)
        order = np.argsort(-freq, kind="stable")
        excess = int(freq.sum()) - scale
        while excess > 0:  # taken from the most frequent ids, in proportion
            cut = np.minimum(freq[order] - 1, np.maximum(1, freq[order] * excess // freq.sum())).clip(0)
            cut = np.where(np.cumsum(cut) <= excess, cut, 0)
            freq[order] -= cut
            excess -= int(cut.sum())
        if counts.sum():
            freq[order[0]] -= excess
        self.freq = freq.astype(np.uint64)
        self.start = (np.cumsum(freq) - freq).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)


def encode_block(ids: np.ndarray, table: Table) -> bytes:
    """One block: head, checkpoints (place in the code and the lanes' states), code words."""
    lanes = max(1, min(LANES, len(ids)))
    state = np.full(lanes, LOW, np.uint64)
    words, marks = [], []
    for step in reversed(range(-(-len(ids) // lanes))):
        own = ids[step * lanes : (step + 1) * lanes]
        x, f = state[: len(own)], table.freq[own]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> WORD, x)
        div = x // f
        state[: len(own)] = (div << np.uint64(SCALE_BITS)) + (x - div * f) + table.start[own]
        if step * lanes % SEGMENT == 0:
            marks.append((len(words), state.copy()))
    sizes = np.cumsum([0, *map(len, words)])
    points = b"".join(struct.pack("<Q", sizes[-1] - sizes[at]) + s.astype("<u8").tobytes() for at, s in reversed(marks))
    head = _HEAD.pack(len(ids), sizes[-1], lanes, crc32(ids.astype("<u4").tobytes()))
    return head + points + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: memoryview, table: Table, first: int = 0) -> tuple[np.ndarray, int]:
    """The ids of the block at the start of ``data`` and the block's size in bytes.

    With ``first``, decoding begins at the last checkpoint up to that id, and the ids from
    ``first`` on are returned.  The checksum is compared where the whole block is decoded.
    """
    n, n_words, lanes, checksum = _HEAD.unpack_from(data)
    if not n:
        return np.empty(0, np.uint32), _HEAD.size
    point = 8 + 8 * lanes
    body = _HEAD.size + point * -(-n // SEGMENT)
    words = np.frombuffer(data, "<u4", n_words, body).astype(np.uint64)
    mark = first // SEGMENT
    at = struct.unpack_from("<Q", data, _HEAD.size + mark * point)[0]
    state = np.frombuffer(data, "<u8", lanes, _HEAD.size + mark * point + 8).astype(np.uint64)
    begin = mark * SEGMENT
    out = np.empty(n - begin, np.uint32)
    for start in range(0, len(out), lanes):
        x = state[: len(out) - start]
        slot = x & np.uint64((1 << SCALE_BITS) - 1)
        symbol = table.symbol[slot]
        out[start : start + lanes] = symbol
        x = table.freq[symbol] * (x >> np.uint64(SCALE_BITS)) + slot - table.start[symbol]
        low = np.flatnonzero(x < LOW)
        x[low] = x[low] << WORD | words[at : at + len(low)]
        at += len(low)
        state = x
    if not begin and crc32(out.tobytes()) != checksum:
        raise ValueError("damaged block: its checksum differs")
    return out[first - begin :], body + 4 * n_words


def encode_file(number: int, doc_ids: list[int | None], sizes: list[int], ids: np.ndarray, table: Table) -> bytes:
    """The bytes of one file, without the closing magic."""
    sink = pa.BufferOutputStream()
    listed = pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64())], names=["doc_id", "n_tokens"])
    with pa.ipc.new_stream(sink, listed.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(listed)
    directory = sink.getvalue().to_pybytes()
    blocks = [encode_block(ids[i : i + BLOCK], table) for i in range(0, len(ids), BLOCK)]
    return MAGIC + _FILE.pack(number, len(ids), len(directory)) + directory + b"".join(blocks)


def decode_file(data: memoryview, table: Table) -> tuple[int, list[int | None], np.ndarray, np.ndarray]:
    """A file's number, the ids and sizes of its documents, and all token ids."""
    if data[:8] != MAGIC or data[-8:] != ENDING:
        raise ValueError("not a token archive")
    number, n, size = _FILE.unpack_from(data, 8)
    at = 8 + _FILE.size
    listed = pa.ipc.open_stream(pa.py_buffer(data[at : at + size])).read_all()
    at += size
    out = []
    while at < len(data) - 8:
        ids, used = decode_block(data[at:], table)
        out.append(ids)
        at += used
    ids = np.concatenate([np.empty(0, np.uint32), *out])
    if len(ids) != n:
        raise ValueError("a block is missing")
    return number, listed.column(0).to_pylist(), listed.column(1).to_numpy(), ids


def _load_table(spark: SparkSession, path: str) -> Table:
    """The shared table; its rows are as many as the vocabulary's ids at most."""
    rows = spark.read.parquet(f"{path}/frequencies").toArrow()
    ids, n = rows.column("token").to_numpy(), rows.column("n").to_numpy()
    counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    counts[ids] = n
    return Table(counts)


def write_token_archive(
    docs: DataFrame, tokenizer: str, path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", file_ids: int = 8_000_000
) -> None:
    """Write the token ids of all documents to the new folder ``path``, by ascending document id.

    Each document's ids are followed by ``end_id``.  A null or empty text has the end id alone.
    Rows without an id come first, and rows that repeat one stand next to each other.  Other
    columns are ignored.  The folder holds the frequencies and files of about ``file_ids`` ids.
    """
    dtype = shared_encoder(tokenizer).dtype
    ids = staged(tokenised(docs, tokenizer, end_id, id_col, text_col).select("doc_id", "ids"), "tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for part in batch.column(0):
                n = np.bincount(np.frombuffer(part.as_buffer(), dtype), minlength=len(total))
                n[: len(total)] += total
                total = n
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["token", "n"])

    counts = ids.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts.coalesce(1).write.parquet(f"{path}/frequencies")
    table = docs.sparkSession.sparkContext.broadcast(_load_table(docs.sparkSession, path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        doc_ids, parts, size = [], [], 0

        def file() -> pa.RecordBatch:
            sizes = [len(p) for p in parts]
            content = encode_file(number, doc_ids, sizes, np.concatenate(parts), table.value)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

        for batch in batches:
            for doc_id, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(part.as_py(), dtype))
                size += len(parts[-1])
                if size >= file_ids:
                    yield file()
                    number, doc_ids, parts, size = number + 1, [], [], 0
        if parts:
            yield file()

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_binary_files(ordered.mapInArrow(encode, "content binary"), "content", ENDING, f"{path}/tokens")


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document of an archive.

    ``start`` counts the ids of all documents before it, and ``ids`` are little-endian 32-bit
    integers.  The running total over files is sent to all tasks: two numbers for each file, or
    2 MB for an archive of a trillion ids.
    """
    table = spark.sparkContext.broadcast(_load_table(spark, path))
    files = read_binary_files(spark, f"{path}/tokens")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                number, doc_ids, sizes, ids = decode_file(memoryview(content.as_buffer()).cast("B"), table.value)
                ends = np.cumsum(sizes)
                for i in range(0, len(ends), 2000):
                    at = slice(i, i + 2000)
                    parts = [ids[e - n : e].tobytes() for e, n in zip(ends[at], sizes[at])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number] * len(parts)), pa.array(doc_ids[at], pa.int64()), pa.array(ends[at] - sizes[at]), pa.array(sizes[at]), pa.array(parts, pa.binary())],
                        names=["file", "doc_id", "place", "n_tokens", "ids"],
                    )

    rows = files.select("content").mapInArrow(decode, "file long, doc_id long, place long, n_tokens long, ids binary")
    number = lambda at: F.conv(F.hex(F.substring("content", at, 8)), 16, 10).cast("long")
    heads = files.select(number(9).alias("file"), number(17).alias("n"))
    before = W.orderBy("file").rowsBetween(W.unboundedPreceding, -1)
    starts = heads.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "file").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")
