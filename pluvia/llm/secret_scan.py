"""Credentials in texts: known forms, and random strings found by their token efficiency.

A subword vocabulary has long tokens for what people write, so words and names take few
tokens.  A random string takes many: its characters per token are low.  Digests and
identifiers look as random but are no secrets, so their known forms are left out.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "opaque")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Known forms that are no secrets: digests in hexadecimal, UUIDs, numbers and dates,
# and names made of words and short numbers.  A word of 20 letters or more may be a key.
_HARMLESS = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9+/_=-]+"
    r"|(?:[A-Z]?[a-z]{1,18}|[A-Z]{1,19}|[0-9]{1,8})(?:[+/_=-]+(?:[A-Z]?[a-z]{1,18}|[A-Z]{1,19}|[0-9]{1,8}))*[+/_=-]*)"
)
# Long compounds of some languages take nearly as many tokens as a key, so what is written like
# a word needs a ratio this much lower.
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD_SHARE = 0.95

# How the .tiktoken vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_vocabulary(path: str):
    """A tiktoken encoding from a file of token ranks, kept for the next tasks of the worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def find_secrets(text: str, count_tokens, max_ratio: float) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every secret in a text, by start and then kind."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = sorted(span for _, *span in found)
    starts, reach = [a for a, _ in known], [0, *accumulate((b for _, b in known), max)]
    for m in _CANDIDATE.finditer(text):
        word = m[0]
        # Of the known spans that begin before the end of this one, the longest reaches into it.
        if _HARMLESS.fullmatch(word) or reach[bisect_left(starts, m.end())] > m.start():
            continue
        if len(word) < max_ratio * (_WORD_SHARE if _WORD.fullmatch(word) else 1) * count_tokens(word):
            found.append(("opaque", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """The text with every span, merged where they overlap, replaced by the mask."""
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def secret_spans(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_ratio: float = 2.0,
) -> DataFrame:
    """One row for each document: ``doc_id, spans``, an array of ``kind, start, stop``.

    Kinds: ``assign`` (a value given to a name such as password), ``access`` (a cloud access
    key), ``hex`` (24 or more hexadecimal digits) and ``opaque`` (20 or more characters that
    take more than one token of ``vocabulary`` per ``max_ratio`` characters, or per a little
    fewer if written like a word).  Places are code points, the end exclusive.  Null and empty
    texts have no spans, rows are never merged or dropped, and other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_vocabulary(vocabulary).encode_ordinary
        for batch in batches:
            spans = [find_secrets(t.as_py() or "", lambda w: len(encode(w)), max_ratio) for t in batch.column(1)]
            rows = [[{"kind": k, "start": a, "stop": b} for k, a, b in s] for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["doc_id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, stop: long>>")


def redact_secrets(docs: DataFrame, vocabulary: str, text_col: str = "text", mask: str = "[secret]", max_ratio: float = 2.0) -> DataFrame:
    """The same rows and columns with every secret in ``text_col`` replaced by ``mask``.

    A text without secrets, null or empty stays as it is.
    """
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_vocabulary(vocabulary).encode_ordinary
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for i, text in enumerate(texts):
                if text and (spans := find_secrets(text, lambda w: len(encode(w)), max_ratio)):
                    texts[i] = redact(text, spans, mask)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def span_digest(spans: str = "spans", kinds: tuple[str, ...] | None = None):
    """Spans of the given kinds as ``kind:start:end``, comma-joined."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else F.col(spans)
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
