from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from pluvia.llm import packing, token_archive
from pluvia.llm.tokens import TextEncoder

TEXTS = ["Hello world", "  two  spaces ", "", None, "line\nbreak \n x", "tab\tand\x1funit", "it's 12,345 §  é", " lead", "漢字 かな　x", "<|endoftext|> a", "á b"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(tokenizers_dir, name):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("ab C.,'\n 1éstrevLLdm\u2019") for _ in range(rng.choice([3, 60]))) for _ in range(3000)]
    texts += [f"A{c}b {c} 1{c}.{c}{c}\nX{c}" for c in map(chr, range(0x2100))]
    encoder, library = TextEncoder(f"{tokenizers_dir}/{name}"), Tokenizer.from_file(f"{tokenizers_dir}/{name}")
    assert encoder.merges is not None
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_other_kinds_of_tokenizers_go_to_the_library(tmp_path):
    own = Tokenizer(models.WordLevel({"[UNK]": 0, "a": 1, "b": 2}, unk_token="[UNK]"))
    own.pre_tokenizer = pre_tokenizers.Whitespace()
    own.save(str(tmp_path / "own.json"))
    encoder = TextEncoder(str(tmp_path / "own.json"))
    assert [x.tolist() for x in encoder.encode(pa.array(["a b c", None]))] == [[1, 2, 0], []]


def test_hilbert_curve_visits_neighbours():
    side = 8
    points = np.array([(x, y, z) for x in range(side) for y in range(side) for z in range(side)])
    keys = packing.hilbert_key(points, 3)
    assert sorted(keys) == list(range(side**3))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_sequences_are_full_or_powers_of_two():
    docs = [(i, np.arange(n)) for i, n in enumerate([5, 40, 1, 16, 7, 30])]
    sequences = list(packing.fill_sequences(iter(docs), 16))
    assert [sum(len(p[2]) for p in s) for s in sequences] == [16] * 6 + [2, 1]
    pieces = [p for s in sequences for p in s]
    assert np.concatenate([p[2] for p in pieces]).tolist() == np.concatenate([d[1] for d in docs]).tolist()
    assert all(p[2].tolist() == list(range(p[1], p[1] + len(p[2]))) for p in pieces)


def test_packed_pieces_cover_odd_rows(odd_documents, tokenizers_dir):
    file = f"{tokenizers_dir}/byte_bpe_50k.json"
    rows = packing.pack_documents(odd_documents, file, size=64, with_ids=True).withColumn("crc", F.crc32("ids")).collect()
    assert all(r["crc"] == r["ids_crc32"] for r in rows)
    total = {}
    for r in rows:
        total[r["doc_id"]] = total.get(r["doc_id"], 0) + r["length"]
    whole = Tokenizer.from_file(file)
    assert total[1] == total[2] == 1 and total[4] == 2 * (len(whole.encode("same").ids) + 1)
    assert total[6] == len(whole.encode("x" * 200_000).ids) + 1
    assert packing.pack_documents(odd_documents.limit(0), file).count() == 0


@pytest.mark.parametrize("n", [0, 1, 5, 1024, 3000, 300_001])
def test_blocks_decode_from_the_start_and_from_checkpoints(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n), 5000).astype(np.uint16)
    ids[: n // 10] = 9
    table = token_archive.Table(np.bincount(ids, minlength=10))
    data = token_archive.encode_block(ids, table)
    got, used = token_archive.decode_block(memoryview(data), table)
    assert used == len(data) and (got == ids).all()
    for first in {0, n // 2, max(0, n - 1)}:
        assert (token_archive.decode_block(memoryview(data), table, first)[0] == ids[first:]).all()
    if n > 2000:
        damaged = bytearray(data)
        damaged[38] ^= 8  # in the state of the first lane
        with pytest.raises(ValueError):
            token_archive.decode_block(memoryview(bytes(damaged)), table)


def test_frequencies_fill_the_scale():
    for counts in ([1], [0, 3, 0], [1] * 50_000, [10**12] + [1] * 49_000, [7, 10**6, 1]):
        table = token_archive.Table(np.array(counts))
        assert table.freq.sum() == 1 << token_archive.SCALE_BITS
        assert ((table.freq > 0) == (np.array(counts) > 0)).all()


def test_archive_round_trip(spark, odd_documents, tokenizers_dir, scratch):
    file = f"{tokenizers_dir}/word_bpe_49k.json"
    token_archive.write_token_archive(odd_documents, file, f"{scratch}/archive", file_ids=20)
    rows = token_archive.read_token_archive(spark, f"{scratch}/archive").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 4, 5, 6]
    whole, start = Tokenizer.from_file(file), 0
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == whole.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        start += len(ids)
    token_archive.write_token_archive(odd_documents.limit(0), file, f"{scratch}/empty")
    assert token_archive.read_token_archive(spark, f"{scratch}/empty").count() == 0
