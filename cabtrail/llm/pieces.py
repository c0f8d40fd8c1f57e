"""Encode texts word by word, remembering what each word gave.

Tokenizers that split text before merging never join what stands before a
white-space run to what follows it.  A text can therefore be encoded as the
concatenation of its words, each with the white space in front of it, and a
word met before costs one lookup.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import regex

# A run of white space with the word behind it, or the white space that ends the text.
CHUNK = regex.compile(r"\s*\S+|\s+$")


class WordMemo:
    """``encode`` gives one bytes value for each of a list of chunks; values of a text are joined.

    Once the memo takes more than about ``limit`` bytes, only the quarter of its
    words that it met first stays, as common words are met early.  Memory thus
    stays bounded whatever the corpus holds.  ``tails`` are the signs
    that the tokenizer cuts from a letter or digit in front of them.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 120_000_000, tails: str = ".,"):
        self.encode = encode
        self.limit = limit
        self.tails = tails
        self.size = 0
        self.after_space: dict[str, bytes | None] = {}

    def shrink(self) -> None:
        self.after_space = dict(islice(self.after_space.items(), len(self.after_space) // 4))
        self.size //= 4

    def learn(self, words: set[str]) -> None:
        """Store the value of a space followed by each word; None for words that touch more white space."""
        self.after_space.update(dict.fromkeys(words))
        plain = {w for w in words if w and not w[0].isspace() and not w[-1].isspace()}
        # Signs behind a letter or digit are cut from it before merging.  Lower case may end in a mark, which would
        # stay with them.
        stems = {w: stem for w in plain if (stem := w.rstrip(self.tails)) != w and stem[-1:].lower().isalnum()}
        new = list((plain - stems.keys()) | {stem for stem in stems.values() if self.after_space.get(stem) is None})
        values = self.encode([" " + w for w in new])
        self.after_space.update(zip(new, values))
        tails = list({w[len(stem) :] for w, stem in stems.items()})
        ends = dict(zip(tails, self.encode(tails)))
        self.after_space.update((w, self.after_space[stem] + ends[w[len(stem) :]]) for w, stem in stems.items())
        # About 200 bytes go to the objects and the table entry of a word.
        self.size += sum(map(len, words)) + sum(map(len, values)) + 200 * len(words)

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [text.split(" ") for text in texts]
        words = set().union(*(parts[1:] for parts in split))
        new = words.difference(self.after_space)
        if new:
            if self.size > self.limit:
                self.shrink()
                new = words.difference(self.after_space)
            self.learn(new)
        heads = self.encode([parts[0] for parts in split])
        return [self.join(*row) for row in zip(texts, split, heads)]

    def join(self, text: str, parts: list[str], head: bytes) -> bytes:
        found = list(map(self.after_space.__getitem__, parts[1:]))
        if None in found or parts[0][-1:].isspace():
            return b"".join(self.encode(CHUNK.findall(text)))
        return head + b"".join(found)
