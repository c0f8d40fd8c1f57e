"""Tokenizer alignment against a plain comparison of byte ranges."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cabtrail.llm import alignment, queries

TEXTS = [
    "Hello wörld, it's 2025!",
    "",
    None,
    "  two  spaces\tand\nlines  ",
    "<|endoftext|> and </s> are plain text here",
    "語" * 30 + " naïve café ﬁne",
    "a ▁ b",
    "x" * 3000,
    "the cat and the dog and the end",
    "the cat and the dog and the end",
    " ",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain(paths):
    """Of each text the (id, start, end) of the tokens of both sides, by the libraries alone."""
    left = Tokenizer.from_file(paths[0])
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    found = []
    for text in TEXTS:
        if not text or "▁" in text:
            found.append(([], []))
            continue
        ids = left.encode(" " + text, add_special_tokens=False).ids
        # A token's bytes are what the vocabulary's entry stands for.
        sizes = [len(left.id_to_token(i)) for i in ids]
        pieces = right.encode(text)
        widths = [1 if right.is_byte(i) else len(right.id_to_piece(i).replace("▁", " ").encode()) for i in pieces]
        rows = []
        for own, lengths in ((ids, sizes), (pieces, widths)):
            ends = [sum(lengths[: n + 1]) for n in range(len(lengths))]
            rows.append([(i, end - size, end) for i, end, size in zip(own, ends, lengths)])
        assert rows[0][-1][2] == rows[1][-1][2] == len(f" {text}".encode())
        found.append(tuple(rows))
    return found


def groups_of(a, b):
    cuts = sorted({end for *_, end in a} & {end for *_, end in b})
    made, start = [], 0
    for cut in cuts:
        made.append("|".join(",".join(str(i) for i, _, end in side if start < end <= cut) for side in (a, b)))
        start = cut
    return ";".join(made)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string, n_a string")


def test_overlaps_and_groups_equal_plain_ranges(spark, paths, plain):
    found = {r.doc_id: r for r in alignment.align_documents(documents(spark, TEXTS), *paths).collect()}
    for i, (a, b) in enumerate(plain):
        shared = sum(start < end_b and start_b < end for _, start, end in a for _, start_b, end_b in b)
        assert (found[i].n_a, found[i].n_b, found[i].n_overlaps) == (len(a), len(b), shared), TEXTS[i]
        assert found[i].groups == groups_of(a, b), TEXTS[i]


@pytest.mark.parametrize("at_once", [4_000_000, 20])
def test_links_are_counted_over_all_documents(spark, tmp_path, monkeypatch, plain, at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", at_once)
    documents(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    links = [[(i, j) for i, _, end in a for j, _, end_b in b if end == end_b] for a, b in plain]
    counts = Counter(pair for row in links for pair in row)
    best = {j: max(n for (_, other), n in counts.items() if other == j) for _, j in counts}
    rows = queries.linked_tokens(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        own, groups = links[r.doc_id], groups_of(*plain[r.doc_id])
        assert (r.n_groups, r.n_links) == (len(own), len(own))
        assert r.count_sum == sum(counts[pair] for pair in own)
        assert r.n_best == sum(counts[pair] == best[pair[1]] for pair in own)
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_no_documents(spark, paths):
    assert alignment.linked_documents(documents(spark, TEXTS).limit(0), *paths).count() == 0
    assert alignment.linked_documents(documents(spark, [None, ""]), *paths).where("n_links = 0 and groups_sha256 = ''").count() == 2
