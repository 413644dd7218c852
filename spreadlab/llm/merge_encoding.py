"""Byte-pair encoding with vocabularies in the tokenizers library's file format.

The library keeps offsets and strings of every token, which costs more than the
encoding itself.  Here the merges run in tiktoken instead, which gives the same
ids for two kinds of files:

* byte-level vocabularies without a normaliser (:class:`ByteEncoder`);
* lower-cased words with an end-of-word mark (:class:`WordEncoder`).  Words that
  occur again are looked up.

Any other file, and any text outside the characters that are known to be treated
alike, is left to the library.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import numpy as np

# Words whose ids a worker remembers; it starts over when they are reached.
REMEMBERED_WORDS = 200_000
BYTE_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
# The split pattern above for lower-cased texts of characters up to U+00FF.
_LETTERS, _NUMBERS, _SPACES = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
_WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+")
_BEYOND = re.compile("[^\x00-\xff]")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if
    it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(spec: dict) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, by id.  An end-of-word mark
    is left out."""
    alphabet, mark = byte_alphabet(), spec["model"]["end_of_word_suffix"] or ""
    special = {t["id"] for t in spec["added_tokens"]}
    out = [b""] * (1 + max([*spec["model"]["vocab"].values(), *special]))
    for token, i in spec["model"]["vocab"].items():
        if i not in special:
            out[i] = bytes(map(alphabet.__getitem__, token.removesuffix(mark)))
    return out


def _in_merge_order(spec: dict) -> bool:
    """Whether later merges have higher ids, so that ids can serve as ranks."""
    vocab, last = spec["model"]["vocab"], -1
    for merge in spec["model"]["merges"]:
        a, b = merge if isinstance(merge, list) else merge.split(" ")
        if vocab[a + b] <= last:
            return False
        last = vocab[a + b]
    return True


class _Library:
    def __init__(self, text: str, special_as_text: bool):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.encode_special_tokens = special_as_text

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


class ByteEncoder:
    """Texts to ids of a byte-level vocabulary.  Special tokens in texts are plain text."""

    def __init__(self, text: str):
        import tiktoken
        spec = json.loads(text)
        rules = spec["pre_tokenizer"]
        self.token_bytes = token_bytes(spec)
        self.library = _Library(text, True)
        self.ranks = None
        if (spec["normalizer"] is None and rules["type"] == "ByteLevel" and rules["use_regex"]
                and not rules["add_prefix_space"] and not spec["model"]["end_of_word_suffix"] and _in_merge_order(spec)):
            ranks = {b: i for i, b in enumerate(self.token_bytes) if b}
            self.ranks = tiktoken.Encoding("bytes", pat_str=BYTE_WORD, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.ranks is None:
            return self.library.encode(text)
        return self.ranks.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


class _KnownWords(dict):
    """Ids of words, encoded when they are first asked for."""

    def __init__(self, ranks):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = self.ranks.encode_ordinary(word + "\n")
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


class WordEncoder:
    """Texts to ids of a vocabulary of lower-cased words.  Special tokens in texts
    keep their ids, as the library has it by default."""

    def __init__(self, text: str):
        import tiktoken
        spec = json.loads(text)
        self.library = _Library(text, False)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.known = None
        mark = spec["model"]["end_of_word_suffix"]
        if mark and all(spec[k] == v for k, v in WORD_RULES.items()) and _in_merge_order(spec):
            # A line feed, which no word holds, stands for the end-of-word mark.
            plain = token_bytes(spec)
            ranks = {plain[i] + b"\n" * t.endswith(mark): i for t, i in spec["model"]["vocab"].items() if plain[i]}
            self.known = _KnownWords(tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks,
                                                       special_tokens={}))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.known is None or _BEYOND.search(text) or any(s in text for s in self.special):
            return self.library.encode(text)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, _WORD.findall(text.lower())))


@lru_cache(maxsize=1)
def word_encoder(text: str) -> WordEncoder:
    """One encoder per file and worker."""
    return WordEncoder(text)


@lru_cache(maxsize=1)
def byte_encoder(text: str) -> ByteEncoder:
    """One encoder per file and worker."""
    return ByteEncoder(text)
