"""The jobs on whole tables against plain Python, on the smallest and the dirty tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from pluvia.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def same(rows, want, columns=None):
    """Compare rows with tuples, in any order."""
    got = [tuple(r[c] for c in columns) if columns else tuple(r) for r in rows]
    assert Counter(map(repr, got)) == Counter(map(repr, want))


def test_quality_counts(spark, folder, texts):
    want = []
    for doc_id, text in texts:
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        symbols, copies = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines))
        want.append((doc_id, len(words), sum(map(len, words)), symbols, copies, len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words)))
    rows = queries.document_quality(spark, folder).collect()
    same(rows, want, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"])
    assert not any(r.kept and r.base_failed for r in rows)


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub(r"\D", "", m[0])) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m[0])) <= 15),
}
SECRET = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


@pytest.mark.parametrize(("job", "kinds", "by_place"), [("document_personal_data", PERSONAL, False), ("document_secrets", SECRET, True)])
def test_strict_spans(spark, folder, texts, job, kinds, by_place):
    want = []
    for doc_id, text in texts:
        spans = [(n, kind, *m.span()) for n, (kind, (pattern, fits)) in enumerate(kinds.items()) for m in re.finditer(pattern, text, re.A) if fits(m)]
        if by_place:
            spans.sort(key=lambda s: (s[2], s[0]))
        counts = Counter(s[1] for s in spans)
        want.append((doc_id, *[counts[k] for k in kinds], sha(",".join(f"{k}:{a}:{b}" for _, k, a, b in spans))))
    rows = getattr(queries, job)(spark, folder).collect()
    same(rows, want, ["doc_id", *[f"n_{k}" for k in kinds], "base_sha256"])
    assert all(Counter(s.split(":")[0] for s in r.spans.split(",") if s)[k] == r[f"n_{k}"] for r in rows for k in kinds)


def test_benchmark_passages(spark, folder, texts):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = split(r.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(r.item_id))
    sizes, want = {len(w) for w in windows}, []
    for doc_id, text in texts:
        words, hit, items = split(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        want.append((doc_id, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    same(queries.contaminated_documents(spark, folder).collect(), want, ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def test_packed_sequences(spark, folder, texts, tokenizers_dir):
    library = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    ids = {doc_id: np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4") for doc_id, text in texts}
    rows, sequences, covered = queries.packed_documents(spark, folder).collect(), defaultdict(list), Counter()
    for r in rows:
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert (len(own), crc32(own.tobytes()), len(ids[r.doc_id])) == (r.length, r.ids_crc32, r.doc_tokens)
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(ids) != len(texts) or covered == {d: len(x) for d, x in ids.items()}
    for pieces in map(sorted, sequences.values()):
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048


def test_archived_tokens(spark, folder, texts, tokenizers_dir):
    library, want, start = Tokenizer.from_file(f"{tokenizers_dir}/word_bpe_49k.json"), [], 0
    for doc_id, text in sorted(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    same(queries.archived_tokens(spark, folder).collect(), want, ["doc_id", "start", "n_tokens", "ids_crc32"])


def test_near_duplicates(spark, folder, texts):
    prints = []
    for _, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        prints.append(sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes)))
    ids, fps = np.array([d for d, _ in texts]), np.array(prints, np.uint64)
    close = np.bitwise_count(fps[:, None] ^ fps) <= 2
    least, before = ids, None
    while before is None or (least != before).any():  # each takes the smallest id it can reach
        least, before = np.where(close, least, ids.max()).min(axis=1), least
    want = [(int(d), f"{f:016x}", int(c)) for d, f, c in zip(ids, prints, least)]
    same(queries.near_duplicate_documents(spark, folder).collect(), want, ["doc_id", "fingerprint", "component_id"])


def test_archived_pages(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    first = {}
    for page_id, payload in sorted(pages):
        first.setdefault(payload, page_id)
    want = []
    for page_id, payload in pages:
        again = len(payload) >= 100 and first[payload] != page_id
        want.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[payload] if again else None))
    same(queries.archived_pages(spark, folder).collect(), want, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
