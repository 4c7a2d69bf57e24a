from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pluvia.llm import simhash
from pluvia.llm.graph import connected_components


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_fingerprint_counts_repeated_shingles():
    for text in ("A b c D e", "one two", "a a a a a b", "", None, "É é\x0bx"):
        assert int.from_bytes(simhash.fingerprint(text)) == brute_fingerprint(text)


def test_bit_sliced_distance_equals_popcount():
    rng = np.random.default_rng(1)
    left = rng.integers(0, 2, (64, 300), dtype=np.uint8)
    right = left ^ (rng.random((64, 300)) < 0.05)
    distance = (left != right).sum(0)
    for radius in range(6):
        assert (simhash.within(left, right, radius) == (distance <= radius)).all()


@pytest.mark.parametrize("max_bucket", [4096, 2])
def test_links_join_all_pairs_within_the_radius(spark, max_bucket):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(12)}
    signed = sorted(x - (1 << 64) if x >> 63 else x for x in prints)
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fp long"), 2, max_bucket)
    got = {n: n for n in signed} | {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == components(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in rows} == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}
    assert len(rows) == 71
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_of_odd_rows(spark, odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    assert len(rows) == 8
    by_id = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows}
    assert by_id[1] == by_id[2] == by_id[3] == ("0" * 16, 1)
    assert by_id[None][1] is None and by_id[4][1] == 4
    kept = simhash.keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 4, 5, 6]
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_rows_are_kept_by_their_text(documents):
    words = lambda letter: " ".join(f"{letter}{i}" for i in range(40))
    rows = [(7, words("a")), (7, words("b")), (3, words("b")), (None, words("c")), (None, words("d")), (None, words("a")), (9, words("e")), (9, words("e"))]
    kept = simhash.keep_one_of_each(documents(rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=repr) == sorted([(7, words("a")), (3, words("b")), (None, words("c")), (None, words("d")), (9, words("e"))], key=repr)
