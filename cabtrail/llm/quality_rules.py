"""Quality rules: fixed limits on a text's form, then boosted trees over its statistics."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.batches import map_slices, texts_of
from cabtrail.llm.boosted_trees import BoostedTrees, fit_trees
from cabtrail.llm.text_statistics import SHARES, TextStatistics, text_statistics

# More symbols, repetition, capitals or exclamation marks never make a text better.
MONOTONIC = {"symbols": -1, "dup_lines": -1, "repeat_words": -1, "capitals": -1, "cries": -1}
# Labelled documents that the trees are fitted on at most.
LEARN_ROWS = 8000
LEAST_WORDS = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def base_failed(s: TextStatistics) -> bool:
    """Too short, or over half of its words in repeated phrases."""
    return s.n_words < LEAST_WORDS or 100 * s.n_repeat_words > 50 * s.n_words


def _shares(ids, texts):
    return {"doc_id": ids, "shares": [text_statistics(t).shares() for t in texts]}


def fit_rules(docs: DataFrame, labels: DataFrame) -> BoostedTrees | None:
    """Trees fitted on at most ``LEARN_ROWS`` labelled documents; None without labels of both classes."""
    chosen = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_ROWS).dropDuplicates(["doc_id"])
    rows = texts_of(docs).join(F.broadcast(chosen), "doc_id")
    known = map_slices(rows.select("doc_id", "text"), _shares, "doc_id long, shares array<double>").join(F.broadcast(chosen), "doc_id")
    found = known.select("doc_id", "shares", "quality").collect()
    found = sorted(found, key=lambda r: (r.doc_id, r.shares))
    y = np.array([r.quality for r in found], float)
    if len(set(y.tolist())) < 2:
        return None
    return fit_trees(np.array([r.shares for r in found]), y, [MONOTONIC.get(name, 0) for name in SHARES])


def _judge(trees, ids, texts):
    found = [text_statistics(t) for t in texts]
    failed = [base_failed(s) for s in found]
    score = trees.score(np.array([s.shares() for s in found]).reshape(-1, len(SHARES))) if trees else np.ones(len(found))
    made = {name: [getattr(s, name) for s in found] for name in COUNTS}
    kept = [not f and s >= 0.5 for f, s in zip(failed, score.tolist())]
    return {"doc_id": ids, **made, "base_failed": failed, "score": score, "kept": kept}


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the counts ``COUNTS``, ``base_failed``, ``score`` and ``kept`` of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0; other values are left
    out).  A null or empty text has zero counts and fails the fixed limits.
    Without labels of both classes only the fixed limits decide and scores are 1.  Repeated
    rows give a row each; other columns are not read.
    """
    counts = ", ".join(f"{name} long" for name in COUNTS)
    schema = f"doc_id long, {counts}, base_failed boolean, score double, kept boolean"
    return map_slices(texts_of(docs), partial(_judge, fit_rules(docs, labels)), schema)
