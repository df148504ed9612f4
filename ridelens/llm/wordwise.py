"""Encoding texts word by word, each distinct word once.

A few words make up most of any text, and tokenizers that split texts by a
pattern first give a word the same tokens wherever it stands.  So a text is cut
into words, and the tokens of words that were seen before are remembered.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

#: How byte-level tokenizers split texts unless their file says otherwise.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The pattern of vocabularies with word ends, which drop white space.
WORD_ENDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words without white space, and words with the white space before them.  Python takes four control characters for white space.
_BARE = re.compile(r"[^ \t\n\v\f\r]+")
_LED = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: Characters below this one are composed already, and no version of Unicode changed their classes.
_PLAIN_END = "ɐ"
#: The only one of them whose lower case has two characters.
_DOTTED_I = "İ"


def _byte_letters() -> dict[str, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one above U+00FF."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): chr(b) for b in shown} | {chr(b): chr(256 + i) for i, b in enumerate(hidden)}


class _Words(dict):
    """Token ids (as bytes) of the words seen so far; forgets all of them when it has ``most``."""

    def __init__(self, encode, most: int):
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts as a JSON file of the ``tokenizers`` library does, without begin or end tokens.

    ``wordwise`` tells whether the tokenizer is of a kind that can encode word
    by word; all others get whole texts.  Words with special strings or with
    characters beyond the Latin ones go through the whole tokenizer, the
    others straight to its model.  At most ``most`` words are remembered.
    """

    def __init__(self, spec: str, most: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        pattern, self._lower = _pattern(parts)
        self.wordwise = pattern is not None
        self._special = [t["content"] for t in parts.get("added_tokens", [])]
        self._cut = (_BARE if self._lower else _LED).findall
        self._split = regex.compile(pattern or "").findall
        self._model = self.tokenizer.model.tokenize
        self._letters = str.maketrans(_byte_letters())
        self._ids_of = _Words(self._encode_word, most).__getitem__

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word; one that has several parts is put together from them, as they occur in other words too."""
        plain = word.isascii()
        if not plain and (max(word) >= _PLAIN_END or _DOTTED_I in word):
            return self._whole(word)
        bare = word[1:] if word[:1] == " " else word
        if not bare.isalpha():
            for special in self._special:
                if special in word:
                    return self._whole(word)
            parts = self._split(word.lower() if self._lower else word)
            if len(parts) != 1:
                return b"".join(map(self._ids_of, parts))
            word, plain = parts[0], False
        elif self._lower:
            word = word.lower()
        if not plain or bare is not word:
            word = word.encode().decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._model(word)]).tobytes()

    def ids(self, text: str) -> bytes:
        """The token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not self.wordwise:
            return self._whole(text)
        return b"".join(map(self._ids_of, self._cut(text)))

    def counts(self, texts: list[str]) -> list[int]:
        """How many tokens each text has."""
        if not self.wordwise:
            return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [len(self.ids(text)) // 4 for text in texts]


def _pattern(parts: dict) -> tuple[str | None, bool]:
    """The tokenizer's pattern, if it encodes words apart from each other, and whether it lower-cases them and drops white space."""
    before, normalizer = parts.get("pre_tokenizer") or {}, parts.get("normalizer") or {}
    if any(t["lstrip"] or t["rstrip"] or t["normalized"] or re.search(r"\s", t["content"]) for t in parts.get("added_tokens", [])):
        return None, False
    if before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not normalizer:
        return BYTE_LEVEL, False
    split, *rest = before.get("pretokenizers") or [{}]
    cleaning = [(n["type"], n.get("pattern"), n.get("content")) for n in normalizer.get("normalizers", [])]
    if (
        split.get("pattern") == {"Regex": WORD_ENDS}
        and (split["behavior"], split["invert"]) == ("Removed", True)
        and [(r["type"], r.get("use_regex"), r["add_prefix_space"]) for r in rest] == [("ByteLevel", False, False)]
        and cleaning == [("NFC", None, None), ("Replace", {"Regex": r"\s+"}, " "), ("Lowercase", None, None)]
    ):
        return WORD_ENDS, True
    return None, False


@lru_cache(maxsize=2)
def encoder(spec: str) -> WordEncoder:
    """The encoder of a tokenizer's JSON text, kept for the next batches of the same Python worker."""
    return WordEncoder(spec)
