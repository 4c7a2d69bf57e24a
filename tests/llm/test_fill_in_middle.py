"""Fill-in-the-middle examples against a plain version with lists of lines."""

from __future__ import annotations

import hashlib
import re

import pytest

from pluvia.llm import queries
from pluvia.llm.fill_in_middle import fill_in_middle, original_text


def plain_example(doc_id, text, seed=7, rate=100, suffix_first=50):
    """The parts, form and output of one text, from its list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    parts = ["".join(p) for p in (lines[:a], lines[a:b], lines[b:])]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, None, text
    p, m, s = parts
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", p, m, s, f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", p, m, s, f"<P>{p}<S>{s}<M>{m}"


def _rows(df, **options):
    rows = fill_in_middle(df, **options).withColumn("back", original_text()).collect()
    return [(repr(r.doc_id), r.n, r.form, r.prefix, r.middle, r.suffix, r.output, r.back) for r in rows]


@pytest.mark.parametrize("options", [{}, {"rate": 40, "suffix_first": 0, "seed": 3}])
def test_examples_equal_the_plain_version(documents, odd_documents, options):
    made = [(20 + i, t) for i, t in enumerate(["a\n\n\nb", "\n", "one <P> mark\nb", "$1 \\2\r\nx\n", "é\U0001f600\n" * 5, "a\n" * 300_000, "<p>\n<S\n"])]
    rows = odd_documents.union(documents(made))
    want = [(repr(r.doc_id), *plain_example(r.doc_id, r.text, **options), r.text or "") for r in rows.collect()]
    key = lambda r: (r[0], str(r[-1]))
    assert sorted(_rows(rows, **options), key=key) == sorted(want, key=key)


def test_an_empty_table_gives_no_rows(documents):
    assert fill_in_middle(documents([])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_job_matches_the_plain_version(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        n, form, prefix, middle, _, output = plain_example(r.doc_id, r.text)
        want.append((r.doc_id, n, form, prefix and len(prefix), middle and len(middle), sha(output), sha(r.text or "")))
    want = [tuple(0 if v == "" else v for v in row) for row in want]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in queries.fill_in_middle_examples(spark, folder).collect())
