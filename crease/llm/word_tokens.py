"""Fast token ids for lower-casing byte-pair tokenizers whose last token of a word carries an end mark."""

from __future__ import annotations

import array
import json
import re
import unicodedata
from functools import cache

import tiktoken
from tokenizers import Tokenizer

from crease.llm.packing import byte_characters

WORD_END = "</w>"
# Stands for the end mark in the merge table; texts that hold it take the slow way.
END_BYTE = "\0"
# How these tokenizers split normalised text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
BEYOND_TABLES = re.compile("[\0\U00010000-\U0010ffff]")


def _ranges(category: str) -> str:
    """The characters of a Unicode category up to U+FFFF, as ranges of a regular expression."""
    inside = [unicodedata.category(chr(c))[0] == category for c in range(0x10000)] + [False]
    edges = [c for c in range(0x10001) if inside[c - 1 if c else -1] != inside[min(c, 0x10000)]]
    return "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in zip(edges[::2], edges[1::2]))


class WordEncoder:
    """Ids (little-endian unsigned 32-bit) of texts by a tokenizer file, remembering frequent words.

    Words are split by Python's own regular expressions and merged by tiktoken,
    several times faster than the file's own library. Files of another kind,
    and texts with its special tokens or rare characters, are left to that library.
    """

    MOST_WORDS = 500_000

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self._special = [t["content"] for t in settings["added_tokens"]]
        self._known = settings["model"].get("end_of_word_suffix") == WORD_END and SPLIT in json.dumps(settings["pre_tokenizer"]).replace("\\\\", "\\")
        self._words: dict[str, bytes] = {}
        if self._known:
            letters, numbers = _ranges("L"), _ranges("N")
            self._split = re.compile(f"[{letters}]+|'(?:s|t|re|ve|m|ll|d)|[{numbers}]|[^{WHITE_SPACE}{letters}{numbers}]+").findall
            to_byte = {c: b for b, c in byte_characters().items()}
            ranks = {}
            for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items():
                if token not in self._special:
                    text = token.removesuffix(WORD_END)
                    ranks[bytes(map(to_byte.__getitem__, text)) + END_BYTE.encode() * (text != token)] = i
            self._merge = tiktoken.Encoding("words", pat_str=rf"[^{END_BYTE}]+{END_BYTE}", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def ids(self, text: str) -> bytes:
        if not self._known or (not text.isascii() or END_BYTE in text) and BEYOND_TABLES.search(text) or any(s in text for s in self._special):
            return array.array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        # Capital sigma always becomes the same letter, wherever it stands.
        words = self._split(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        known = self._words
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > self.MOST_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = array.array("I", self._merge(word + END_BYTE)).tobytes()
            return b"".join(map(known.__getitem__, words))


@cache
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file, loaded once."""
    return WordEncoder(path)
