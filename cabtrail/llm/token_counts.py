"""Exact token counts at every prefix of a text.

For a pre-token, dynamic programming over its bytes finds the last token of
each prefix: the one token that ends there and that merging leaves apart from
the last token before it.  The count of a prefix is then one more than the
count where that token starts.  Counts of a whole text follow by summation, so
its length in tokens, the longest text within a budget, or the cost of any
cut are read off without encoding again.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache, partial
from itertools import accumulate

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from cabtrail.llm.batches import map_slices, texts_of
from cabtrail.llm.byte_bpe import SPLIT, read_bytes
from cabtrail.llm.pieces import WordMemo

SPACES = regex.compile(r"(?<!\s)\s{2,}+(?=\S)")
# What a cut inside a special string can join on its left, searched from the end.
LEFT_OF_SPECIAL = regex.compile(r"(?r)\s*[^\s\p{L}\p{N}]*\Z")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabulary files write for each byte: printable Latin-1 as is, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class PrefixCounts:
    """Prefix counts under a byte-level BPE vocabulary in the JSON form of the tokenizers library."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        letters = byte_letters()
        self.special = [t["content"] for t in spec["added_tokens"]]
        vocabulary = {
            bytes(letters[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in self.special
        }
        # Merges in order of rank: the pair of ids, and for an id its rank and the pair it was made of.
        self.rank = dict.fromkeys(vocabulary.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (bytes(letters[c] for c in side) for side in (left, right))
            pair = vocabulary[left], vocabulary[right]
            self.merged[pair] = rank
            self.rank[vocabulary[left + right]] = rank
            self.parts[vocabulary[left + right]] = pair
        self.apart: dict[tuple[int, int], bool] = {}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.split = regex.compile(SPLIT).findall
        self.endings = ahocorasick.Automaton()
        for piece, found in vocabulary.items():
            self.endings.add_word(piece.decode("latin-1"), (len(piece), found))
        self.endings.make_automaton()
        self.known: dict[str, bytes] = {}
        self.memo = WordMemo(lambda chunks: list(map(self.chunk, chunks)))

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the same two tokens.

        Both tokens are undone merge by merge, latest first.  Wherever the
        parts that touch could merge earlier than the merge just undone,
        merging would have crossed the border.  Answers are remembered in ``apart``.
        """
        a, b, before, apart = left, right, len(self.merged), True
        while True:
            if self.merged.get((a, b), before) < before:
                apart = False
                break
            rank_a, rank_b = self.rank[a], self.rank[b]
            if rank_a < 0 and rank_b < 0:
                break
            # On equal ranks the left one is made first, so the right one is undone first.
            if rank_a > rank_b:
                before, a = rank_a, self.parts[a][1]
            else:
                before, b = rank_b + 1, self.parts[b][0]
        if len(self.apart) > 1_000_000:
            self.apart.clear()
        self.apart[left, right] = apart
        return apart

    def token(self, token: str) -> list[int]:
        """Counts after each character of one pre-token."""
        data = token.encode()
        counts, last, done, known = [0], [-1], 0, self.apart.get
        for end, (length, found) in self.endings.iter(data.decode("latin-1")):
            # Tokens that end at the same byte come longest first; one of them fits.
            if end == done:
                start = end + 1 - length
                if start:
                    apart = known((last[start], found))
                    if apart is None:
                        apart = self.stays_apart(last[start], found)
                    if not apart:
                        continue
                last.append(found)
                counts.append(counts[start] + 1)
                done += 1
        if len(data) == len(token):
            return counts[1:]
        return [counts[end] for end in accumulate(len(c.encode()) for c in token)]

    def steps(self, token: str) -> bytes:
        """How much each character of a pre-token adds to the count, packed."""
        found = self.known.get(token)
        if found is None:
            counts = self.token(token)
            found = array("i", map(int.__sub__, counts, [0, *counts])).tobytes()
            if len(token) < 40:
                if len(self.known) > 300_000:
                    self.known.clear()
                self.known[token] = found
        return found

    def chunk(self, text: str) -> bytes:
        """The packed steps of a text without special tokens, from the steps of its pre-tokens."""
        steps = b"".join(map(self.steps, self.split(text)))
        if SPACES.search(text) is None:
            return steps
        # A text that ends with a run of spaces keeps the run whole; one that goes on gives its last space to what follows.
        counts = np.frombuffer(steps, "i4").cumsum()
        for run in SPACES.finditer(text):
            base = counts[run.start() - 1] if run.start() else 0
            counts[run.end() - 1] = base + self.token(run.group())[-1]
        return np.diff(counts, prepend=0).astype("i4").tobytes()

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the token counts of its prefixes of 1, 2, ... characters; a special string is one token."""
        special = [any(s in text for s in self.special) for text in texts]
        steps = self.memo(["" if own else text for own, text in zip(special, texts)])
        return [
            self.with_special(text) if own else np.frombuffer(packed, "i4").cumsum()
            for own, text, packed in zip(special, texts, steps)
        ]

    def with_special(self, text: str) -> np.ndarray:
        counts, total = [], 0
        # The ordinary text since the last special string, and the counts of its prefixes.
        before, own = "", np.zeros(1, np.int64)
        for i, part in enumerate(self.special_split.split(text)):
            if i % 2 == 0:
                before, own = part, total + np.append(0, np.frombuffer(self.chunk(part), "i4").cumsum())
                counts.append(own[1:])
                total = own[-1]
                continue
            # Cut short, the special string is ordinary text that joins what stands before it.
            left = LEFT_OF_SPECIAL.search(before).group()
            cut = np.frombuffer(self.chunk(left + part[:-1]), "i4").cumsum()[len(left) :]
            total += 1
            counts.append(np.append(own[len(before) - len(left)] + cut, total))
        return np.concatenate(counts)


def characters_within(counts: np.ndarray, limit: int) -> int:
    """The most characters that a text can keep and have at most ``limit`` tokens."""
    within = np.flatnonzero(counts <= limit)
    return int(within[-1]) + 1 if len(within) else 0


@lru_cache(maxsize=2)
def prefix_counts(content: bytes) -> PrefixCounts:
    return PrefixCounts(content)


def _count(content, limit, ids, texts):
    counts = prefix_counts(content)(texts)
    return {
        "doc_id": ids,
        "n_bytes": [len(t.encode()) for t in texts],
        "n_tokens": [int(c[-1]) if len(c) else 0 for c in counts],
        "chars_within_limit": [characters_within(c, limit) for c in counts],
    }


def _prefixes(content, ids, texts):
    return {"doc_id": ids, "prefix_tokens": [c.tolist() for c in prefix_counts(content)(texts)]}


def prefix_token_counts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``prefix_tokens``, the exact count after each character of the text (none for null or empty text)."""
    step = partial(_prefixes, read_bytes(vocabulary_path))
    return map_slices(texts_of(docs, id_col, text_col), step, "doc_id long, prefix_tokens array<int>")


def count_tokens(
    docs: DataFrame, vocabulary_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``chars_within_limit`` of every text.

    ``chars_within_limit`` is the length of the longest prefix with at most
    ``limit`` tokens.  A null or empty text has zeros.  Repeated rows and null
    ids give a row each; other columns are not read, whatever their names.
    """
    step = partial(_count, read_bytes(vocabulary_path), limit)
    return map_slices(
        texts_of(docs, id_col, text_col),
        step,
        "doc_id long, n_bytes long, n_tokens long, chars_within_limit long",
    )
