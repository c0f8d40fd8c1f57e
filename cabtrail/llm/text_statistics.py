"""Counts that describe the form of a text: words, symbols, capitals, repeated lines and phrases."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

SPACES = " \t\n\r\v\f"
SYMBOLS = b"#*$%&|<>"


class TextStatistics(NamedTuple):
    n_words: int  # runs of anything but ASCII white space
    word_chars: int
    n_symbols: int  # of # * $ % & | < >
    n_dup_lines: int  # lines with a word that equal an earlier line
    n_repeat_words: int  # words in three-word windows that the text has twice or more
    n_lines: int  # lines with a word
    n_capitals: int  # A to Z
    n_cries: int  # exclamation marks

    def shares(self) -> list[float]:
        """The counts in proportion to the text's size, in the order of ``SHARES``."""
        words, chars, lines = max(1, self.n_words), max(1, self.word_chars), max(1, self.n_lines)
        return [
            self.n_symbols / words,
            self.n_dup_lines / lines,
            self.n_repeat_words / words,
            self.n_capitals / chars,
            self.n_cries / words,
            self.word_chars / words,
            float(np.log1p(self.n_words)),
        ]


SHARES = ["symbols", "dup_lines", "repeat_words", "capitals", "cries", "word_length", "log_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at two or more places, the first place included."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(seen) + ids[1:]
    if len(seen) > 1 << 20:  # keeps the next product within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[which] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(again)] |= again
    return int(inside.sum())


def text_statistics(text: str) -> TextStatistics:
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    count = lambda marks: len(data) - len(data.translate(None, marks))
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - count(SPACES.encode()),
        n_symbols=count(SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeated_words(words),
        n_lines=len(lines),
        n_capitals=count(string.ascii_uppercase.encode()),
        n_cries=data.count(b"!"),
    )
