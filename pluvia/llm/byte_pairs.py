"""Byte-pair encoding of whole texts, with every distinct word of the corpus encoded once.

Texts are cut into words by the vocabulary's split pattern.  A block of documents keeps each of
its words once, and each document as a list of places in that list.  The blocks' words meet in
one shuffle, where each distinct word is encoded a single time; its ids go back to the blocks
that asked for them, and the documents are put together again from the places.  However often a
word occurs, a block sends it once, and the places themselves are never shuffled.
"""

from __future__ import annotations

from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm.storage import staged_by

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 24_000_000
ANSWER_WORDS = 250_000
IDS = pa.list_(pa.int32())


class _Places(dict):
    """The place of each word in order of first use."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


@lru_cache(maxsize=1)
def read_ranks(path: str) -> dict[bytes, int]:
    """The id of every token of a rank file."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _inverse(order: np.ndarray) -> np.ndarray:
    """Where each of the numbers from 0 on stands in ``order``."""
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order), dtype=np.int32)
    return places


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed; bytes of equal weight stand together, since high ones are mostly 0."""
    planes = np.ascontiguousarray(numbers.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * count, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, count).T).view("<i4").ravel()


def word_blocks(docs: DataFrame, pattern: str = SPLIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``block, doc_ids, lengths, places, words``: a row for each block of documents.

    A document has ``lengths`` words, and ``places`` says of each where it stands in the block's
    ``words``, which have no repeats and start with the most frequent.  A block holds texts of up to ``BLOCK_CHARS`` characters in
    all, or a single longer one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        block = TaskContext.get().partitionId() << 32
        words, places, ids, lengths, chars = _Places(), array("i"), [], [], 0

        def close() -> pa.RecordBatch:
            used = np.frombuffer(places, np.int32)
            order = np.argsort(-np.bincount(used, minlength=len(words)), kind="stable")
            row = [[block], [ids], [lengths], [_pack(_inverse(order)[used])], [pa.array(words, pa.string()).take(pa.array(order))]]
            kinds = [pa.int64(), pa.list_(pa.int64()), IDS, pa.binary(), pa.list_(pa.string())]
            return pa.RecordBatch.from_arrays(list(map(pa.array, row, kinds)), names=["block", "doc_ids", "lengths", "places", "words"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                if ids and chars + len(text) > BLOCK_CHARS:
                    yield close()
                    block += 1
                    words, places, ids, lengths, chars = _Places(), array("i"), [], [], 0
                before = len(places)
                places.extend(map(words.__getitem__, map(itemgetter(0), split.finditer(text))))
                ids.append(doc_id)
                lengths.append(len(places) - before)
                chars += len(text)
        if ids:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "block long, doc_ids array<long>, lengths array<int>, places binary, words array<string>")


def encode_words(words: DataFrame, ranks_file: str) -> DataFrame:
    """``of_block, answer``: the ids of the words in the rows of ``of_block, place, word``.

    Equal words meet in one partition and follow each other there, so that each distinct word is
    encoded once and its ids join all of its rows.  ``answer`` packs the places, numbers of ids and
    ids of many words of one block, since they return to it together.
    """

    def answers(blocks: np.ndarray, places: np.ndarray, ids: pa.ListArray) -> pa.RecordBatch:
        order = np.argsort(blocks, kind="stable")
        cuts = np.flatnonzero(np.diff(blocks[order], prepend=-1, append=-1))
        ids, packed = ids.take(pa.array(order)), []
        for start, end in zip(cuts[:-1], cuts[1:]):
            part = ids.slice(start, end - start)
            packed.append([_pack(x) for x in (places[order[start:end]], part.value_lengths().to_numpy(), part.flatten().to_numpy())])
        return pa.RecordBatch.from_arrays([pa.array(blocks[order][cuts[:-1]]), pa.array(packed, pa.list_(pa.binary()))], names=["of_block", "answer"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        merges = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=read_ranks(ranks_file), special_tokens={})
        last, last_ids, waiting, size = None, None, [], 0
        for batch in batches:
            codes = batch.column(2).dictionary_encode()
            distinct = codes.dictionary.to_pylist()
            ids = [last_ids if word == last else merges.encode_ordinary(word) for word in distinct]
            last, last_ids = distinct[-1], ids[-1]
            waiting.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(), pa.array(ids, IDS).take(codes.indices)))
            size += batch.num_rows
            if size >= ANSWER_WORDS:
                yield answers(*_joined(waiting))
                waiting, size = [], 0
        if waiting:
            yield answers(*_joined(waiting))

    together = words.select("of_block", "place", "word").repartition("word").sortWithinPartitions("word")
    return together.mapInArrow(run, "of_block long, answer array<binary>")


def _joined(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    blocks, places, ids = zip(*parts)
    return np.concatenate(blocks), np.concatenate(places), pa.concat_arrays(ids)


def _reassemble(block: pa.Table, answers: pa.Table) -> pa.Table:
    """The ids of each document of a block, from the ids of the block's words."""
    parts = [tuple(map(_unpack, answer)) for answer in answers["answer"].to_pylist()]
    places, counts, ids = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.int32)] * 3
    of_word = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(ids, pa.int32()))
    taken = of_word.take(pa.array(_inverse(places)[_unpack(block["places"][0].as_py())]))
    ends = np.concatenate(([0], np.cumsum(block["lengths"].combine_chunks().flatten().to_numpy())))
    return pa.table({"doc_id": block["doc_ids"].combine_chunks().flatten(), "ids": pa.ListArray.from_arrays(taken.offsets.take(pa.array(ends)), taken.values)})


def encode_documents(docs: DataFrame, ranks_file: str, pattern: str = SPLIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row: the token ids of the whole text, without special tokens.

    A null or empty text has no ids.  Rows with a repeated or null id are encoded like any other,
    and other columns are ignored.
    """
    blocks = staged_by(word_blocks(docs, pattern, id_col, text_col), "block", "words")
    words = blocks.select(F.col("block").alias("of_block"), F.posexplode("words").alias("place", "word"))
    coded = encode_words(words, ranks_file)
    texts = blocks.select("block", "doc_ids", "lengths", "places")
    return texts.groupBy("block").cogroup(coded.groupBy("of_block")).applyInArrow(_reassemble, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that each row's ``ids`` stand for.

    Every id is joined with its row of the table of tokens, which has a row for each id of the
    vocabulary and no more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_file)
        tokens = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        table = pa.array(tokens, pa.large_binary())
        slices = (batch.slice(i, 500) for batch in batches for i in range(0, batch.num_rows, 500))  # bytes take more room than ids
        for batch in slices:
            ids = batch.column(1)
            parts = pa.LargeListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]).cast(pa.int64()), table.take(ids.flatten()))
            decoded = pc.binary_join(parts, pa.scalar(b"", pa.large_binary())).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, decoded], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
