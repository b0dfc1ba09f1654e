"""Tokenizing whole texts inside Spark tasks."""

from __future__ import annotations

import base64
import json
import struct

import numpy as np

CACHE_WORDS = 250_000
# The split pattern published with the byte-level rank files.
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Byte-level vocabularies write printable bytes as themselves and the others, in order, as characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class _Words(dict):
    """Ids of words, found on first use."""

    def __init__(self, find):
        self._find = find

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._find(word)
        return ids


class WordTokenizer:
    """Ids of a ``tokenizers`` file whose pieces never hold white space, as little-endian 32-bit bytes.

    No token crosses a blank or line break, so a text's ids are its words' ids
    in a row. Each distinct word, and each distinct piece of a word, is encoded
    once and remembered, up to ``CACHE_WORDS`` of either; most words of a corpus
    are a few frequent ones. A text that spells out a special token goes through
    the tokenizer as a whole, as it may stand inside a word.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        steps = json.loads(tokenizer.to_str())
        split = steps["pre_tokenizer"]["pretokenizers"][0]
        if split["type"] != "Split" or r"\s" not in split["pattern"]["Regex"]:
            raise ValueError(f"{path} doesn't drop white space before encoding")
        self._whole = tokenizer
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in steps["added_tokens"]) or "(?!)").search
        self._tokenize = tokenizer.model.tokenize
        self._normalize = tokenizer.normalizer.normalize_str
        self._lower = any(step["type"] == "Lowercase" for step in steps["normalizer"]["normalizers"])
        self._pieces = regex.compile(split["pattern"]["Regex"]).findall
        self._words = _Words(self._word)
        self._parts = _Words(self._part)

    def _part(self, piece: str) -> bytes:
        mapped = (piece if piece.isascii() and piece.isprintable()
                  else piece.encode().decode("latin-1").translate(_BYTE_CHARS))
        return struct.pack(f"<{len(ids)}I", *ids) if (ids := [t.id for t in self._tokenize(mapped)]) else b""

    def _word(self, word: str) -> bytes:
        if not word:
            return b""
        plain = max(word) < "\u0250" and word.isprintable()  # Latin letters: nothing to compose
        normal = (word.lower() if self._lower else word) if plain else self._normalize(word)
        if plain and word.isascii() and word.isalpha():
            return self._parts[normal]
        return b"".join(map(self._parts.__getitem__, self._pieces(normal)))

    def encode(self, text: str) -> bytes:
        """The text's ids, in order, as the bytes of an array."""
        if self._special(text):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        for known in (self._words, self._parts):
            if len(known) > CACHE_WORDS:
                known.clear()
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


class RankTokenizer:
    """Ids of a byte-level BPE given as a rank file; ``end`` is the first free id."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode([int(i) for i in ids])
