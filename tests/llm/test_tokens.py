"""Token ids, counts and files against the tokenizer libraries; the odd texts are made up for the test."""

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabtrail.llm import byte_bpe, huffman, token_counts, token_files
from cabtrail.llm.pieces import WordMemo

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, COUNTS, WORDS = (os.path.join(FOLDER, n) for n in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "word_bpe_49k.json"))
PARTS = ["a", "b", " ", "  ", "'s", "'re", "\n", "\t", "the", "ing", ".", ",,", "!", "<|endoftext|>", "1", "é", "中", "😀", "́", "　", "\x1c", "Σ", "İ", "İ."]


def odd_texts(n=400):
    rng = random.Random(7)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(n)] + ["word " * 5000, "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(odd_texts(150))]
    rows += [(1000, None, None, None), (1001, "", "", 0), (1002, "same text", "", 0), (1002, "same text", "", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens int")


def test_ids_equal_the_rank_file_library(spark, docs):
    ranks = {p: i for i, p in enumerate(byte_bpe.read_ranks(byte_bpe.read_bytes(RANKS)))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, RANKS), RANKS).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(found) == docs.count()
    for row in found:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded) == texts[row.doc_id].encode()


def test_counts_hold_at_every_prefix():
    library = Tokenizer.from_file(COUNTS)
    counts = token_counts.prefix_counts(byte_bpe.read_bytes(COUNTS))
    texts = odd_texts()[:120]
    for text, found in zip(texts, counts(texts)):
        assert found.tolist() == [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]


def test_counts_of_documents(spark, docs):
    library = Tokenizer.from_file(COUNTS)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in token_counts.count_tokens(docs, COUNTS, limit=5).collect():
        text = texts[row.doc_id]
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
        assert len(library.encode(text[: row.chars_within_limit], add_special_tokens=False).ids) <= 5
    assert token_counts.prefix_token_counts(docs.where("text = 'same text'"), COUNTS).first().prefix_tokens[-1] == 2


def test_files_keep_order_and_ids(spark, docs, tmp_path):
    library = Tokenizer.from_file(WORDS)
    token_files.write_token_files(docs, WORDS, 2, f"file://{tmp_path}/files")
    found = sorted(token_files.read_token_files(spark, f"file://{tmp_path}/files").collect(), key=lambda r: (r.doc_id, r.start))
    texts, start = {r.doc_id: r.text or "" for r in docs.collect()}, 0
    assert len(found) == docs.count()
    for row in found:
        ids = [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        start += len(ids)


def test_files_of_an_empty_table(spark, docs, tmp_path):
    token_files.write_token_files(docs.limit(0), WORDS, 2, f"file://{tmp_path}/none")
    assert token_files.read_token_files(spark, f"file://{tmp_path}/none").count() == 0


def test_rows_that_share_an_id_are_spread_over_parts(spark, tmp_path):
    texts = [f"{['one', 'two', 'three'][i % 3]} " * (i // 2) for i in range(300)]
    rows = [(7, t) for t in texts] + [(None, t) for t in texts[:60]] + [(7, texts[-1]), (3, None), (9, "last")]
    path = f"file://{tmp_path}/shared"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), WORDS, 2, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(f"{path}/tokens")
    assert stored.where("doc_id = 7").select("part").distinct().count() > 2
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    packed = [np.frombuffer(r.token_ids, "<u4").astype("<u2").tobytes() for r in found]
    order = [(r.doc_id is not None, r.doc_id or 0, len(ids), ids) for r, ids in zip(found, packed)]
    assert len(found) == len(rows) and order == sorted(order)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.lists(st.integers(0, 300), max_size=400), min_size=1, max_size=6))
def test_huffman_round_trip(runs):
    runs = [np.array(r, np.uint32) for r in runs]
    counts = np.bincount(np.concatenate(runs).astype(int), minlength=301)
    lengths = huffman.code_lengths(counts, 10)
    assert lengths.max(initial=0) <= 10 and (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
    code = huffman.HuffmanCode(lengths)
    back = code.decode([(len(r), *coded) for r, coded in zip(runs, code.encode(runs))])
    assert [b.tolist() for b in back] == [r.tolist() for r in runs]


def test_huffman_lengths_are_the_shortest():
    # Without a binding limit the total equals that of merging the two lightest trees again and again.
    import heapq

    counts = np.random.default_rng(1).integers(1, 1000, 60)
    heap, total = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    assert (huffman.code_lengths(counts) * counts).sum() == total


def test_capitals_keep_their_marks():
    # Some letters join with a mark in lower case only, so their case must not be changed first.
    library = Tokenizer.from_file(WORDS)
    texts = [f"a{letter}{chr(mark)} {letter}{chr(mark)}b" for letter in "HJTWYAÉ" for mark in range(0x300, 0x370)]
    found = token_files._tokens(token_files.read_bytes(WORDS), 2, range(len(texts)), texts)["ids"]
    for text, packed in zip(texts, found):
        assert np.frombuffer(packed, "<u2").tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], text


def test_spaces_line_ends_and_signs_give_the_library_ids():
    library, rng = Tokenizer.from_file(WORDS), np.random.default_rng(5)
    parts = [" ", "  ", "\n", "\r\n", "\t", "\u00a0", "\x1c", "~", "ab", "It's", "É", "9", "\u0301", *".,;:!?#*$%&|'<>", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 25))) for _ in range(5000)]
    found = token_files._tokens(token_files.read_bytes(WORDS), 2, range(len(texts)), texts)["ids"]
    for text, packed in zip(texts, found):
        assert np.frombuffer(packed, "<u2").tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], text


@pytest.mark.parametrize("text", ["end" + " " * 20_000, " " * 20_000 + "x", "a \t" * 5000, "a!<|endoftext|>" * 2000, "!" * 20_000 + "<|endoftext|>"])
def test_counts_of_long_runs(text):
    library = Tokenizer.from_file(COUNTS)
    assert token_counts.prefix_counts(byte_bpe.read_bytes(COUNTS))([text])[0][-1] == len(library.encode(text, add_special_tokens=False).ids)


def test_very_long_runs_take_seconds():
    counts = token_counts.prefix_counts(byte_bpe.read_bytes(COUNTS))
    texts = ["end" + " " * 1_000_000, "<|endoftext|>" * 100_000, " " * 100_000 + "<|endoftext|>" * 3]
    start = time.process_time()
    assert [len(c) for c in counts(texts)] == [len(t) for t in texts]
    assert time.process_time() - start < 60


def test_a_full_word_memo_keeps_the_words_it_met_first():
    asked = []

    def encode(chunks):
        asked.extend(chunks)
        return [c.encode() for c in chunks]

    memo = WordMemo(encode, limit=4000)
    texts = ["so common words", *(f"so rare{i} word{i}" for i in range(100))]
    assert [memo([text])[0].decode() for text in texts] == texts
    assert len(memo.after_space) < 40
    asked.clear()
    assert memo([texts[0]]) == [texts[0].encode()] and asked == ["so"]
