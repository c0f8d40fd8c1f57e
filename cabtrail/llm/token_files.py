"""Token-id files: every document's ids, Huffman-coded, in ascending order of document.

A folder holds ``code`` (the bits of each id's code, which define the codes)
and ``tokens``, one row for each document: its ids as bits, with checkpoints
that let a reader start in the middle.  Rows are sorted by document, and
``part`` numbers the files' ranges.  Both are Parquet, so that any storage that
Spark writes can hold them.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabtrail.llm.batches import map_slices, texts_of
from cabtrail.llm.byte_bpe import read_bytes
from cabtrail.llm.huffman import HuffmanCode, code_lengths
from cabtrail.llm.pieces import WordMemo
from cabtrail.session import new_work_folder

FILE_ROW = "part int, before long, doc_id long, n_tokens long, bits binary, checkpoints binary"


@lru_cache(maxsize=2)
def word_encoder(content: bytes) -> WordMemo:
    """Encodes texts to packed ids by a tokenizer that drops white space or keeps it with the word behind it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
    tokenizer = Tokenizer.from_str(content.decode())
    kind = id_type(content)

    def each(chunks: list[str]) -> list[bytes]:
        return [np.array(e.ids, kind).tobytes() for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def encode(chunks: list[str]) -> list[bytes]:
        made = []
        for i in range(0, len(chunks), 2000):
            part = chunks[i : i + 2000]
            if len(part) < 3 or not apart or any("~" in c for c in part):
                made += each(part)
                continue
            # One text for all of them costs less than a text for each.
            packed = each([" ~ ".join(part)])[0]
            ends = (len(mark) * np.flatnonzero(np.frombuffer(packed, kind) == np.frombuffer(mark, kind)[0])).tolist()
            made += [packed[a:b] for a, b in zip([0, *(e + len(mark) for e in ends)], [*ends, len(packed)])]
        return made

    mark, word, both = each([" ~ ", " word", " word ~  word"])
    # Where white space gives no ids, a sign between spaces has one of its own and keeps its neighbours apart.
    apart = len(mark) == np.dtype(kind).itemsize and both == word + mark + word
    return WordMemo(encode, 180_000_000, ".,;:!?#*$%&|")


@lru_cache(maxsize=2)
def folds_case(content: bytes) -> bool:
    """Whether the tokenizer lower-cases text itself; capitals then need not be remembered apart."""
    return '"Lowercase"' in json.dumps(json.loads(content)["normalizer"])


# Marks that the tokenizer may join to the letter before them; some letters have a joined form in one case only.
MARKS = re.compile("[\u0300-\u036f]")


def folded(text: str) -> str:
    """The text with A-Z in lower case where that can't change its ids.

    It could make a special token such as ``<|end|>``, or part a letter from its mark.
    """
    return text if "<|" in text or not text.isascii() and MARKS.search(text) else text.encode().lower().decode()


@lru_cache(maxsize=2)
def joins_space(content: bytes) -> bool:
    """Whether the tokenizer makes one space of every run of white space itself."""
    normalizer = json.loads(content)["normalizer"] or {}
    steps = normalizer.get("normalizers", [normalizer])
    return any(s.get("pattern") == {"Regex": r"\s+"} and s["content"] == " " for s in steps)


def spaced(text: str) -> str:
    """The text with one space for each run of spaces and line ends, so that words on both sides are remembered apart."""
    text = text.replace("\n", " ")
    while "  " in text:  # each turn halves the runs
        text = text.replace("  ", " ")
    return text


@lru_cache(maxsize=2)
def vocabulary_size(content: bytes) -> int:
    return Tokenizer.from_str(content.decode()).get_vocab_size()


def id_type(content: bytes) -> str:
    return "<u2" if vocabulary_size(content) <= 1 << 16 else "<u4"


def _tokens(content, end_id, ids, texts):
    end = np.array([end_id], id_type(content)).tobytes()
    texts = list(map(folded, texts)) if folds_case(content) else texts
    texts = list(map(spaced, texts)) if joins_space(content) else texts
    return {"doc_id": ids, "ids": [packed + end for packed in word_encoder(content)(texts)]}


def _count_ids(kind, size, batches):
    counts = np.zeros(size, np.int64)
    for batch in batches:
        for packed in batch.column(0):
            counts += np.bincount(np.frombuffer(packed.as_buffer(), kind), minlength=size)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["token_id", "n"])


@lru_cache(maxsize=2)
def huffman_code(lengths: bytes) -> HuffmanCode:
    return HuffmanCode(np.frombuffer(lengths, np.uint8))


def _code(lengths, kind, doc_ids, packed):
    runs = [np.frombuffer(p, kind) for p in packed]
    coded = huffman_code(lengths).encode(runs)
    return {
        "doc_id": doc_ids,
        "n_tokens": [len(r) for r in runs],
        "bits": [bits for bits, _ in coded],
        "checkpoints": [marks for _, marks in coded],
    }


def _number(batches):
    """Add the number of the sorted partition and the ids that stand before each document in it."""
    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        sizes = batch.column("n_tokens").to_numpy()
        before = total + np.cumsum(sizes) - sizes
        total += int(sizes.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(sizes), part, np.int32)), pa.array(before), *batch.columns],
            names=["part", "before", *batch.schema.names],
        )


def _decode(lengths, part, before, doc_ids, sizes, bits, marks):
    runs = huffman_code(lengths).decode(list(zip(sizes, bits, marks)))
    return {
        "part": part,
        "before": before,
        "doc_id": doc_ids,
        "n_tokens": sizes,
        "token_ids": [r.astype("<u4").tobytes() for r in runs],
    }


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, path: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize every text, append ``end_id`` and write the files to the new folder ``path``.

    A null or empty text is its end id alone.  Rows with a null id come first;
    rows that share an id stand side by side, ordered by their ids.  Other columns are
    not read, whatever their names.  The ids are kept once under the session's
    shared work folder, as they are needed for the counts and for the coding.
    """
    spark, content = docs.sparkSession, read_bytes(tokenizer_path)
    kind, size = id_type(content), max(vocabulary_size(content), end_id + 1)
    kept = new_work_folder(spark, "token-ids")
    tokens = map_slices(texts_of(docs, id_col, text_col), partial(_tokens, content, end_id), "doc_id long, ids binary")
    tokens.write.option("compression", "snappy").parquet(kept)
    tokens = spark.read.parquet(kept)
    # At most one row for each entry of the vocabulary.
    found = (
        tokens.select("ids")
        .mapInArrow(partial(_count_ids, kind, size), "token_id long, n long")
        .groupBy("token_id")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    counts = np.zeros(size, np.int64)
    for row in found:
        counts[row.token_id] = row.n
    lengths = code_lengths(counts)
    spark.createDataFrame([(lengths.tobytes(),)], "code_bits binary").coalesce(1).write.parquet(f"{path}/code")
    # Sorted before they are coded: finding the ranges reads the rows once more, which would code them twice.
    # Ranges of ids and lengths, so that rows that share an id don't all meet in one task.
    size_order = ["doc_id", F.octet_length("ids")]
    ordered = tokens.repartitionByRange(*size_order).sortWithinPartitions(*size_order, "ids")
    coded = map_slices(
        ordered, partial(_code, lengths.tobytes(), kind), "doc_id long, n_tokens long, bits binary, checkpoints binary"
    )
    (
        coded.mapInArrow(_number, FILE_ROW)
        .write.option("compression", "none")
        .parquet(f"{path}/tokens")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (packed little-endian unsigned 32-bit) from the files.

    ``start`` counts the ids of all documents before this one.
    """
    lengths = bytes(spark.read.parquet(f"{path}/code").first().code_bits)
    rows = spark.read.schema(FILE_ROW).parquet(f"{path}/tokens")
    # One row for each part goes through this running sum and to every task, not one for each document.
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("parts_before"))
    decoded = map_slices(rows, partial(_decode, lengths), "part int, before long, doc_id long, n_tokens long, token_ids binary")
    return decoded.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("parts_before") + F.col("before")).alias("start"), "n_tokens", "token_ids"
    )
