"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled documents: one of words that
toxic documents use and ordinary ones don't, one of ordinary words.  Each word
of a text is a window.  It is compressed under both dictionaries; a word that
the toxic one shortens much more is a sign of toxic text.  How large a gain
counts is calibrated on labelled documents that the dictionaries were not made
from: only these show what words gain that neither dictionary holds.

Windows are written with two bytes for each character and behind a lead-in that
both dictionaries hold, so that even a short word is worth a match.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.batches import map_slices, slices, texts_of

ENCODING = "utf-16-le"
LEAD_IN = " of the and that with this "
SETTINGS = zstandard.ZstdCompressionParameters(
    window_log=20,
    chain_log=17,
    hash_log=17,
    search_log=5,
    min_match=4,
    target_length=32,
    strategy=zstandard.STRATEGY_BTULTRA,
    write_content_size=False,
    write_dict_id=False,
)
# Labelled documents of each class that the dictionaries and the calibration see at most.
LEARN_ROWS = 4000
ORDINARY_WORDS = 12_000
TOXIC_WORDS = 4_000
# One in so many of them is for the calibration, the others are for the dictionaries.
CALIBRATED = 3
# How many times more common a word must be in toxic documents.
LIFT = 20


class Compressed:
    """Extra bytes that a word takes behind the lead-in, under a dictionary of words (the most common last)."""

    def __init__(self, words: tuple[str, ...]):
        content = " ".join(["", *words, LEAD_IN.strip(), ""]).encode(ENCODING)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=SETTINGS)
        self.compress = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=SETTINGS).compress
        self.lead_in = LEAD_IN.encode(ENCODING)
        self.least = len(self.compress(self.lead_in))

    def __call__(self, word: bytes) -> int:
        return len(self.compress(self.lead_in + word)) - self.least


class Gains(dict):
    """Bytes that the toxic dictionary saves on a word; remembered for a bounded number of words."""

    def __init__(self, ordinary: tuple[str, ...], toxic: tuple[str, ...]):
        self.ordinary, self.toxic = Compressed(ordinary), Compressed(toxic)

    def __missing__(self, word: str) -> int:
        if len(self) > 600_000:
            self.clear()
        data = f"{word} ".encode(ENCODING)
        toxic = self.toxic(data)
        # Where the toxic dictionary hardly shortens the word there is nothing to compare.
        gain = self.ordinary(data) - toxic if toxic <= len(data) - 3 else 0
        if len(word) < 40:
            self[word] = gain
        return gain


@lru_cache(maxsize=2)
def gains(ordinary: tuple[str, ...], toxic: tuple[str, ...]) -> Gains:
    return Gains(ordinary, toxic)


def largest_gains(ordinary: tuple[str, ...], toxic: tuple[str, ...], texts: list[str]) -> list[tuple[int, int]]:
    """The two largest gains among the distinct words of each text, 0 where there are none."""
    gain = gains(ordinary, toxic).__getitem__
    return [tuple(heapq.nlargest(2, [*map(gain, set(text.lower().split())), 0, 0])) for text in texts]


def _largest(ordinary, toxic, ids, texts, labels):
    found = largest_gains(ordinary, toxic, texts)
    return {"first": [f for f, _ in found], "second": [s for _, s in found], "toxic": labels}


def learning_rows(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of at most ``LEARN_ROWS`` labelled documents of each class."""
    labels = labels.where(learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = [
        labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_ROWS) for kind in (0, 1)
    ]
    chosen = chosen[0].union(chosen[1]).dropDuplicates(["doc_id"])
    return texts_of(docs).join(F.broadcast(chosen), "doc_id").checkpoint()


def dictionary_words(rows: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Ordinary and toxic words for the dictionaries, each with the most common last.

    A toxic word must stand in several documents and behind several words: copies
    of a document repeat what surrounds a word, different authors don't.
    """
    n = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    split = rows.select("doc_id", "toxic", F.array_compact(F.split(F.lower("text"), r"\s+")).alias("words"))
    each = F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"))
    pairs = split.where("toxic = 1").select("doc_id", F.inline(each)).where("word != ''")
    uses = F.least(F.countDistinct("before"), F.countDistinct("doc_id"))
    toxic = pairs.groupBy("word").agg(uses.alias("uses"))
    ordinary = split.where("toxic = 0").select(F.explode(F.array_distinct("words")).alias("word")).where("word != ''")
    ordinary = ordinary.groupBy("word").count()
    enough = max(3, n.get(1, 0) // 200)
    share = n.get(1, 0) / max(1, n.get(0, 0))
    owned = (
        toxic.where(F.col("uses") >= enough)
        .join(ordinary, "word", "left")
        .where(F.col("uses") > LIFT * share * (F.coalesce("count", F.lit(0)) + 1))
        .orderBy(F.desc("uses"), "word")
        .limit(TOXIC_WORDS)
    )
    own = [r.word for r in owned.collect()]
    common = [r.word for r in ordinary.orderBy(F.desc("count"), "word").limit(ORDINARY_WORDS).collect()]
    return tuple(w for w in reversed(common) if w not in set(own)), tuple(reversed(own))


def calibrate(features: np.ndarray, toxic: np.ndarray, labelled: tuple[int, int]) -> np.ndarray:
    """Weights of a logistic score (constant first), by Newton steps with a small penalty.

    ``labelled`` counts the ordinary and the toxic documents that the rows were taken from.
    """
    x = np.column_stack([np.ones(len(features)), features])
    # Each class weighs as much as it has documents, however many of them were taken.
    share = np.array(labelled) / sum(labelled) / np.maximum(1, np.bincount(toxic.astype(int), minlength=2))
    weight = share[toxic.astype(int)] * len(toxic)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + 0.1 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


@dataclass
class ToxicityModel:
    """Words of both dictionaries and the weights of a score from the two largest gains (constant first)."""

    ordinary: tuple[str, ...]
    toxic: tuple[str, ...]
    weights: tuple[float, float, float]

    def scores(self, texts: list[str]) -> list[float]:
        constant, first, second = self.weights
        found = largest_gains(self.ordinary, self.toxic, texts)
        return [1 / (1 + math.exp(-(constant + first * a + second * b))) for a, b in found]


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> ToxicityModel | None:
    """A model from at most ``LEARN_ROWS`` labelled documents of each class; None without labels of both.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values are left out);
    ``learn`` says which of its rows may be used.
    """
    learn = F.lit(True) if learn is None else learn
    rows = learning_rows(docs, labels, learn)
    calibrated = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATED)) == 0
    ordinary, toxic = dictionary_words(rows.where(~calibrated))
    if not ordinary or not toxic:
        return None
    n = {r.toxic: r["count"] for r in labels.where(learn & F.col("toxic").isin(0, 1)).groupBy("toxic").count().collect()}
    step = partial(_largest, ordinary, toxic)
    for chosen in (rows.where(calibrated), rows):
        known = map_slices(chosen, step, "first int, second int, toxic int").collect()
        # So few labels that one class has none left for the calibration: all of them have to do.
        if len({r.toxic for r in known}) == 2:
            break
    known = np.array(sorted((r.first, r.second, r.toxic) for r in known), float)
    return ToxicityModel(ordinary, toxic, tuple(calibrate(known[:, :2], known[:, 2], (n[0], n[1])).tolist()))


def _score(model, ids, texts):
    return {"doc_id": ids, "score": model.scores(texts)}


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; toxic text scores 0.5 or more.

    Labels are used as in ``fit_toxicity``; without any of both classes every score is 0.
    A null or empty text scores like one without toxic words.  Repeated rows
    give a row each; other columns are not read.
    """
    model = fit_toxicity(docs, labels, learn)
    if model is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.0).alias("score"))
    return map_slices(texts_of(docs), partial(_score, model), "doc_id long, score double")


def _without_toxic(model, column, batches):
    for part in slices(batches):
        texts = [text or "" for text in part.column(column).to_pylist()]
        yield part.filter(pa.array([score < 0.5 for score in model.scores(texts)], pa.bool_()))


def without_toxic(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that score under 0.5, whole and with all their columns; no row is moved.

    Null and empty texts score low and stay.
    """
    model = fit_toxicity(docs, labels, learn)
    if model is None:
        return docs
    return docs.mapInArrow(partial(_without_toxic, model, docs.columns.index("text")), docs.schema)
