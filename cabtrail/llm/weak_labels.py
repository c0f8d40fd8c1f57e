"""A quality classifier learned without labels.

Simple heuristics vote on each document or abstain.  Expectation-maximisation
over the counts of all vote patterns estimates how often each heuristic is right
and with that how likely each document is to be good.  These likelihoods
train a linear scorer over hashed features of the text, which also sees what no
heuristic asks for.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.batches import map_slices, texts_of
from cabtrail.llm.text_statistics import SHARES, text_statistics

GOOD, BAD, NONE = "1", "0", "-"
# For each share: at or under the first limit is a vote for good, over the second one for bad.
LIMITS = {
    "symbols": (0.05, 0.2),
    "dup_lines": (0.1, 0.3),
    "repeat_words": (0.2, 0.5),
    "capitals": (0.1, 0.25),
    "cries": (0.05, 0.2),
    "word_length": (9.0, 12.0),
}
# The limits are wide: a vote against a good document is rare.  This least accuracy also keeps one kind of
# bad text, which may trip a single heuristic, from being taken for good text that the heuristic is wrong about.
RIGHT_ON_GOOD = 0.998
DIMENSIONS = 1024
# Shares from 0 to 1, whose ranges are tenths; those of the others double in size.
TENTHS = {"dup_lines", "repeat_words", "capitals"}
# Documents that the scorer is trained on, at most.
TRAIN_ROWS = 6000


def votes(shares: list[float], n_words: int) -> str:
    """One character for each heuristic; a text without words gets no votes."""
    value = dict(zip(SHARES, shares))
    ask = lambda name, good, bad: GOOD if value[name] <= good else BAD if value[name] > bad else NONE
    return "".join(ask(name, *limits) if n_words else NONE for name, limits in LIMITS.items())


def shape(word: str) -> str:
    """Letters and digits by kind, runs as one; other characters as they are."""
    stem = word.rstrip(".,")
    if stem.isalpha() and stem.islower():
        return "a" + word[len(stem) :]  # what the general way gives for most words
    digits_as_one = re.sub(r"[0-9]+", "0", word)
    # Looks for capitals from the start of a run only: from each letter, long runs would take the square of their length.
    return re.sub(r"[^\W\d_A]+", "a", re.sub(r"(?<![^\W\d_a-z])[^\W\d_a-z]*[A-Z][^\W\d_a-z]*", "A", digits_as_one))


class Shapes(dict):
    """Hashed shapes of whole words, remembered for a bounded number of short ones."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        found = crc32(shape(word).encode()) % DIMENSIONS
        if len(word) < 40:
            self[word] = found
        return found


shape_feature = Shapes().__getitem__


@lru_cache(maxsize=10_000)
def range_feature(name: str, part: int) -> int:
    return crc32(f"{name} {part}".encode()) % DIMENSIONS


def features(text: str, shares: list[float]) -> np.ndarray:
    """Shares of word shapes, and one feature for the range that each statistic lies in."""
    words = text.split()
    shapes = np.fromiter(map(shape_feature, words), np.int64, len(words))
    found = np.bincount(shapes, minlength=DIMENSIONS) / max(1, len(words))
    for name, value in zip(SHARES, shares):
        part = min(9, int(10 * value)) if name in TENTHS else int(math.log2(1 + value))
        found[range_feature(name, part)] += 1
    return found


def _votes(ids, texts):
    found = [text_statistics(t) for t in texts]
    return {"doc_id": ids, "votes": [votes(s.shares(), s.n_words) for s in found]}


def _features(places, texts):
    found = [text_statistics(t) for t in texts]
    made = [features(t, s.shares()) for t, s in zip(texts, found)]
    return {
        "place": places,
        "votes": [votes(s.shares(), s.n_words) for s in found],
        "at": [m.nonzero()[0] for m in made],
        "value": [m[m > 0] for m in made],
    }


def label_model(counts: dict[str, int], rounds: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """The likelihood that a document with each vote pattern is good, and each heuristic's accuracy on good and bad ones."""
    patterns = sorted(counts)
    n = np.array([counts[p] for p in patterns], float)
    good = np.array([[v == GOOD for v in p] for p in patterns], float)
    bad = np.array([[v == BAD for v in p] for p in patterns], float)
    # One firm vote against a document is rarer and says more than votes for it.
    likely = np.where(bad.any(axis=1), 0.2, 0.9)
    for _ in range(rounds):
        w_good, w_bad = n * likely, n * (1 - likely)
        prior = (w_good.sum() + 1) / (n.sum() + 2)
        # Smoothed as if each heuristic had been right four times out of five before.
        right_good = np.maximum((w_good @ good + 4) / (w_good @ (good + bad) + 5), RIGHT_ON_GOOD)
        right_bad = (w_bad @ bad + 4) / (w_bad @ (good + bad) + 5)
        odds = math.log(prior / (1 - prior))
        odds = odds + good @ np.log(right_good / (1 - right_bad)) + bad @ np.log((1 - right_good) / right_bad)
        likely = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns, likely.tolist())), np.column_stack([right_good, right_bad])


def train_scorer(x: np.ndarray, likely: np.ndarray, steps: int = 400, rate: float = 2.0) -> np.ndarray:
    """Weights of a logistic scorer (constant last) that meets the likelihoods, by gradient steps."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    w, speed = np.zeros(x.shape[1], np.float32), 0.0
    for _ in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - likely) / len(x) + 1e-5 * w
        speed = 0.9 * speed - rate * slope * 0.1
        w = w + speed
    return w


def _score(weights, ids, texts):
    found = [text_statistics(t) for t in texts]
    scores = []
    for text, s in zip(texts, found):
        total = float(weights[-1] + weights[:-1] @ features(text, s.shares()))
        scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, total)))) if s.n_words else 0.0)
    return {"doc_id": ids, "votes": [votes(s.shares(), s.n_words) for s in found], "score": scores}


def weak_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the heuristics' ``votes``, their joint ``likelihood`` and the trained ``score`` (0 to 1) of every document.

    The label model counts all documents; the scorer is trained on ``TRAIN_ROWS`` of them at most.
    A text without words (null, empty or blank) scores 0.  An empty
    table gives no rows.  Repeated rows give a row each; other columns are not read.
    """
    texts = texts_of(docs)
    voted = map_slices(texts, _votes, "doc_id long, votes string")
    # Three to the power of the heuristics at most.
    counts = {r.votes: r["count"] for r in voted.groupBy("votes").count().collect()}
    likely, _ = label_model(counts) if counts else ({}, None)
    share = TRAIN_ROWS / max(1, sum(counts.values()))
    # Ids may repeat or be null, so the text counts too; copies are still chosen together, hence the limit.
    placed = texts.select(F.xxhash64("doc_id", "text").alias("place"), "text")
    chosen = placed.where(F.pmod("place", F.lit(1_000_000)) < int(1_000_000 * min(1.0, share)) + 1)
    made = map_slices(chosen, _features, "place long, votes string, at array<int>, value array<double>")
    rows = made.orderBy("place").limit(TRAIN_ROWS).collect()
    x = np.zeros((len(rows), DIMENSIONS), np.float32)
    for i, row in enumerate(rows):
        x[i, row["at"]] = row["value"]
    weights = train_scorer(x, np.array([likely[r.votes] for r in rows], np.float32)) if rows else np.zeros(DIMENSIONS + 1)
    scored = map_slices(texts, partial(_score, weights), "doc_id long, votes string, score double")
    if not likely:
        return scored.select("doc_id", "votes", F.lit(0.0).alias("likelihood"), "score")
    known = F.create_map(*[F.lit(x) for pair in sorted(likely.items()) for x in pair])
    return scored.select("doc_id", "votes", F.element_at(known, F.col("votes")).alias("likelihood"), "score")
