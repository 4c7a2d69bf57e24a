"""Token ids of whole texts, by the tokenizer files of the ``tokenizers`` library.

The library's own encoder spends most of its time on offsets that aren't needed here.  Two common
kinds of tokenizer file (bytes with their spaces, and lower-case words with a mark at their end)
therefore hand their vocabulary to the faster merge routine of ``tiktoken``, which gives the same
ids.  Texts with rare characters or the names of special tokens, and all texts of other kinds of
files, are encoded by the library itself.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

# How byte-level vocabularies cut a text, as the library does for files that leave it to the byte level.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
# Stands after each word of a vocabulary that marks the ends of words.
END = "\x00"
BETWEEN = "\x01"  # stands between texts that are cut together
# Texts of these characters can be cut by their bytes; others with word ends go to the library.
PLAIN = r"^[\t\n\r -~\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{17f}\x{2010}-\x{2027}]*$"
WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, LETTER, DIGIT, SIGN = range(4)


def _kinds() -> np.ndarray:
    """The kind of each first byte of a plain character."""
    kinds = np.full(256, SIGN, np.uint8)
    kinds[[1, 9, 10, 13, 32]] = SPACE
    kinds[48:58] = DIGIT
    kinds[[*range(65, 91), *range(97, 123), 0xC3, 0xC4, 0xC5]] = LETTER
    return kinds


KINDS = _kinds()


def mark_word_ends(texts: list[str]) -> list[str]:
    """The parts that ``WORD_END_SPLIT`` finds in plain lower-case texts, with ``END`` after each."""
    joined = BETWEEN.join(texts)
    b = np.frombuffer(joined.encode(), np.uint8)
    kind = KINDS[b]
    if not joined.isascii():
        more = np.flatnonzero((b & 0xC0) == 0x80)  # the further bytes of a character are of its kind
        for _ in range(2):
            kind[more] = kind[more - 1]
    changes = kind[1:] != kind[:-1]
    ends = np.append(changes, True) | (kind == DIGIT)
    marks = np.flatnonzero(b == ord("'"))
    marks = marks[np.append(True, kind[:-1] != SIGN)[marks]]  # may begin 's, 're and the like
    next1, next2 = (np.append(b, [0, 0])[marks + i] for i in (1, 2))
    one = np.isin(next1, list(b"stmd"))
    two = ((next1 == ord("r")) | (next1 == ord("v"))) & (next2 == ord("e")) | (next1 == ord("l")) & (next2 == ord("l"))
    ends[marks[one | two]] = False
    ends[marks[one] + 1] = True
    ends[marks[two] + 1] = False
    ends[marks[two] + 2] = True
    seen = (kind != SPACE) | (b == ord(BETWEEN))
    ends &= kind != SPACE
    b, ends = b[seen], np.flatnonzero(ends[seen]) + 1
    return np.insert(b, ends, ord(END)).tobytes().decode().split(BETWEEN)


def _byte_letters() -> dict[str, int]:
    """How byte-level vocabularies write a byte: visible ones as themselves, others from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def _merge_ranks(model: dict) -> dict[bytes, int] | None:
    """The bytes of every token with its id, if ids rise in the order of the merges."""
    vocab, suffix, letters = model["vocab"], model.get("end_of_word_suffix") or "", _byte_letters()
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    singles = 512 if suffix else 256
    if merged != list(range(singles, singles + len(merged))):
        return None
    ranks = {}
    for token, rank in vocab.items():
        if rank < singles + len(merged):
            word = token[: -len(suffix)] if suffix and token.endswith(suffix) else token
            ranks[bytes(letters[c] for c in word) + END.encode() * (word != token)] = rank
    return ranks


class TextEncoder:
    """Encode texts with a tokenizer file of the ``tokenizers`` library, without adding special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        spec = json.loads(self.tokenizer.to_str())
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.merges, self.word_ends = None, False
        split = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] == "BPE" and not spec["model"].get("dropout"):
            if split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not spec["normalizer"]:
                pattern = BYTE_LEVEL_SPLIT
            elif spec["model"].get("end_of_word_suffix") and WORD_END_SPLIT in json.dumps(split, ensure_ascii=False).replace("\\\\", "\\"):
                self.word_ends = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
                pattern = f"[^{END}]+{END}"
            else:
                return
            if ranks := _merge_ranks(spec["model"]):
                self.merges = tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def _prepared(self, texts: pa.Array) -> list[str | None]:
        """The texts as the merge routine takes them; None for those that the library encodes itself."""
        usable = pa.array([self.merges is not None] * len(texts))
        for name in self.special:
            usable = pc.and_(usable, pc.invert(pc.match_substring(texts, name)))
        if not self.word_ends:
            return [t if ok else None for t, ok in zip(texts.to_pylist(), usable.to_pylist())]
        usable = pc.and_(usable, pc.match_substring_regex(texts, PLAIN)).to_pylist()
        lower = pc.utf8_lower(texts).to_pylist()
        marked = mark_word_ends([t if ok else "" for t, ok in zip(lower, usable)])
        return [t if ok else None for t, ok in zip(marked, usable)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        for start in range(0, len(texts), 200):
            part = texts.slice(start, 200)
            for text, ready in zip(part, self._prepared(part)):
                if ready is not None:
                    yield self.merges.encode_to_numpy(ready, disallowed_special=()).astype(self.dtype)
                else:
                    yield np.array(self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids, self.dtype)


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept for the next tasks of the same worker."""
    return TextEncoder(path)
