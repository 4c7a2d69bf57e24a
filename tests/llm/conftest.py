"""Tokenizer files and builders of small made-up tables."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def documents(spark):
    """A documents table from (id, text) pairs, with columns whose names the jobs also use."""

    def make(rows):
        data = [(i, t, "en", "x", 7, "own") for i, t in rows]
        return spark.createDataFrame(data, "doc_id long, text string, lang string, row string, n_words long, spans string")

    return make


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (4, "same"), (4, "same"), (5, "ünï çödé 漢字 \U0001f600 " * 3), (6, "x" * 200_000)]


@pytest.fixture()
def odd_documents(documents):
    """Null, empty, blank, repeated and very long texts, and a row without an id."""
    return documents(ODD)
