"""Token ids of texts by a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import tiktoken

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.json"
DOUBLE_SPACE = re.compile(r"\s\s")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED = 300_000


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, mapped to the byte.

    Printable Latin-1 characters stand for themselves; the other bytes follow in order from U+0100.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizer(dict):
    """Encodes texts as little-endian unsigned 32-bit ids.

    No token spans a space between two words, so texts are encoded word by word
    and the ids of recent words (each with the space before it) are remembered.
    The file's added tokens are found first, wherever they stand in a text, and
    the parts between them are encoded on their own.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        letters, self._added = byte_letters(), {t["content"]: array("I", [t["id"]]).tobytes() for t in content.get("added_tokens", ())}
        self._split = re.compile("|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or "(?!)")
        ranks = {bytes(letters[c] for c in t): k for t, k in content["model"]["vocab"].items() if t not in self._added}
        self._encode = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self._encode(" " + word)).tobytes()
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        out, at = [], 0
        for found in self._split.finditer(text):
            out += [self._encode_part(text[at:found.start()]), self._added[found[0]]]
            at = found.end()
        return b"".join(out) + self._encode_part(text[at:])

    def _encode_part(self, text: str) -> bytes:
        words = LONE_SPACE.split(text) if DOUBLE_SPACE.search(text) else text.split(" ")
        return array("I", self._encode(words[0])).tobytes() + b"".join(map(self.__getitem__, words[1:]))


@lru_cache(2)
def tokenizer(path: str | None = None) -> Tokenizer:
    """The tokenizer of a vocabulary file, kept for the life of the process.

    Without a path, the file named ``VOCABULARY`` in the folder that the
    environment variable TOKENIZER_DIR names on this machine.
    """
    return Tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
