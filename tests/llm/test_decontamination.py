from __future__ import annotations

import random

import pytest

from pluvia.llm import decontamination as d


def brute(text, items, size=10):
    words, hit, names = d.words_of(text), set(), set()
    for name, item in items:
        own = d.words_of(item)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i : i + size]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    names |= {str(name)} - {"None"}
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("block_chars", [10_000_000, 150])
def test_matches_equal_a_search_for_every_window(spark, documents, block_chars):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice("a b c D Ée 7".split()) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 9, 10, 14]))) for i in range(12)] + [(3, "a, b."), (None, "c c c"), (99, None)]
    rows = [(i, text(rng.randint(0, 40)) + " " + (rng.choice(items)[1] or "")) for i in range(40)] + [(77, None), (78, "")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = d.benchmark_matches(documents(rows), benchmark, block_chars=block_chars)
    got = {r["doc_id"]: (r["n_words"], r["hit"], r["items"]) for r in found.withColumn("hit", d.words_hit()).collect()}
    assert got == {i: brute(t, items) for i, t in rows}
    clean = d.remove_contaminated(documents(rows), benchmark, block_chars=block_chars)
    assert clean.columns == documents(rows).columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, v in got.items() if not v[1]}


def test_odd_rows_and_empty_tables(spark, odd_documents):
    none = spark.createDataFrame([], "item_id int, text string")
    assert {r["doc_id"]: r["n_words"] for r in d.benchmark_matches(odd_documents, none).collect()}[1] == 0
    assert d.benchmark_matches(odd_documents, none).count() == 8
    assert d.benchmark_matches(odd_documents.limit(0), none).count() == 0
