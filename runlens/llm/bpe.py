"""Byte-pair encoding through a table of chunks met before.

A tokenizer of this kind first cuts a text into pre-tokens and merges only inside them. A
boundary between words is always a boundary of pre-tokens, so a chunk between two spaces gives
the same tokens wherever it stands, and most chunks of a text were met before. Texts outside
plain Latin script, or with strings that may be special tokens, go to the tokenizer whole,
since its own character tables decide there.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

_PLAIN = re.compile(r"[\t\n\r\x20-\x7e\xa1-įı-ſ]*")
_LATIN = [chr(i) for i in (*range(0x20, 0x7F), *range(0xA1, 0x180)) if i != 0x130]
_L, _N = ("".join(re.escape(c) for c in _LATIN if unicodedata.category(c)[0] == kind) for kind in "LN")
#: The word vocabulary's pre-tokens: white space is dropped, digits stand alone.
WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_L}]+|[{_N}]|[^\s{_L}{_N}]+")


def is_plain(text: str) -> bool:
    """Whether chunks of the text may be looked up one by one."""
    return "<|" not in text and _PLAIN.fullmatch(text) is not None


class Chunks(dict):
    """``value(chunk)`` of the chunks met so far; a full table computes the others anew."""

    def __init__(self, value: Callable[[str], object], most: int = 500_000):
        super().__init__()
        self.value, self.most = value, most

    def __missing__(self, chunk: str):
        found = self.value(chunk)
        if len(self) < self.most:
            self[chunk] = found
        return found
