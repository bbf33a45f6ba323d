"""Byte-level tokenizer for Spark tasks: the ids of a whole text, with a cache of words."""

from __future__ import annotations

import json
import re

import tiktoken

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 150_000


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: printable bytes stand for themselves, the rest follow from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder(dict):
    """Ids of texts as little-endian unsigned 32-bit bytes; as a dict, the ids of each word after a space.

    A text whose white space is all single characters splits into words at its
    spaces without changing any id, and most words come again: those are looked
    up. Any other text is encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        letters, special = byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.gaps = re.compile(r"\s\s|\s\Z")

    def whole(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all", disallowed_special=())
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def __missing__(self, word: str) -> bytes:
        ids = self.whole(" " + word)
        if len(word) < 40:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if self.gaps.search(text):
            return self.whole(text)
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))
