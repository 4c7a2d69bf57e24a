"""Byte-pair encoding by distinct words against the tokenizer library itself."""

from __future__ import annotations

import hashlib
import os

import pytest
import tiktoken

from pluvia.llm import byte_pairs, queries


@pytest.fixture(scope="module")
def ranks_file(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    return tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(ranks_file), special_tokens={})


def _sorted(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_ids_and_bytes_equal_the_library(documents, odd_documents, ranks_file, library):
    made = documents([(10, "Don't  stop,\n\n\tthey'll   see "), (11, "<|endoftext|> is text"), (12, " \x1c\x85\u3000x"), (13, "12345 x² ½")])
    rows = odd_documents.union(made)
    coded = byte_pairs.decode_documents(byte_pairs.encode_documents(rows, ranks_file), ranks_file)
    got = [(r.doc_id, r.ids, bytes(r.decoded)) for r in coded.collect()]
    want = [(r.doc_id, library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in rows.collect()]
    assert _sorted(got) == _sorted(want)


def test_small_blocks_give_the_same_ids(documents, ranks_file, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK_CHARS", 12)
    rows = documents([(i, f"the same words and {i}") for i in range(40)]).coalesce(2)
    blocks = byte_pairs.word_blocks(rows)
    assert blocks.select("block").distinct().count() == 40
    got = {r.doc_id: r.ids for r in byte_pairs.encode_documents(rows, ranks_file).collect()}
    assert got == {i: library.encode_ordinary(f"the same words and {i}") for i in range(40)}


def test_an_empty_table_gives_no_rows(documents, ranks_file):
    coded = byte_pairs.encode_documents(documents([]), ranks_file)
    assert byte_pairs.decode_documents(coded, ranks_file).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_job_matches_the_library(spark, data_dir, library, scale):
    folder = f"{data_dir}/{scale}"
    got = [tuple(r) for r in queries.encoded_documents(spark, folder).collect()]
    want = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode_ordinary(r.text or "")
        digests = (hashlib.sha256(b).hexdigest() for b in (" ".join(map(str, ids)).encode(), (r.text or "").encode()))
        want.append((r.doc_id, len(ids), *digests))
    assert _sorted(got) == _sorted(want)
