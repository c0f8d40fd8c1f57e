"""Align two tokenizers: which of their tokens share bytes, and which end together.

Both tokenizers encode the same bytes, a space and the text.  Laid end to end,
tokens have a start and an end in bytes, and a token of one side that starts
inside a token of the other shares bytes with it.  One ``merge_asof`` in each
direction finds, for every token start, the other side's token that covers it;
together they give all overlaps.  Where two overlapping tokens also end
together, neither side has a token across that place, so the text can be cut
there into groups that both tokenizers spell in full.
"""

from __future__ import annotations

import json
from array import array
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.llm.batches import map_slices, slices, texts_of
from cabtrail.llm.byte_bpe import ByteBpe, read_bytes
from cabtrail.llm.token_counts import byte_letters
from cabtrail.session import new_work_folder

# Pairs of ids whose counts go to every task at once (16 bytes each).
PAIRS_AT_ONCE = 4_000_000
# Words whose pieces a worker remembers, about 150 bytes each.
WORDS_KEPT = 400_000
# Links that a task counts at once.
LINKS_AT_ONCE = 2_000_000


class ByteLevelSide:
    """A byte-level BPE vocabulary in the JSON form of the tokenizers library; it reads a space and the text."""

    # Merging bytes never changes them.
    keeps_bytes = True

    def __init__(self, content: bytes):
        spec = json.loads(content)
        letters = byte_letters()
        added = {t["content"] for t in spec["added_tokens"]}
        vocabulary = {bytes(letters[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in added}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        made = [vocabulary[bytes(letters[c] for c in left + right)] for left, right in merges]
        if sorted(vocabulary.values()) != list(range(len(vocabulary))) or made != sorted(made):
            raise ValueError("ids must run from 0 in order of the merges")
        # Ids in order of the merges are ranks.
        self.pieces = sorted(vocabulary, key=vocabulary.get)
        self.lengths = np.array([len(p) for p in self.pieces])
        self.bpe = ByteBpe(self.pieces)
        self.bpe.encode.limit = 80_000_000

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(packed, np.uint32) for packed in self.bpe.encode([" " + text for text in texts])]


class SentencePieceSide:
    """A sentencepiece model with byte fallback; it puts the space in front itself.

    Where no piece has a space behind other characters, merging never joins two words, so words are
    encoded once and remembered.
    """

    # A model may normalise text, and it writes spaces as a letter that a text can hold too.
    keeps_bytes = False

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        texts = [self.model.id_to_piece(i).replace("▁", " ") for i in range(self.model.get_piece_size())]
        self.pieces = [bytes([int(t[3:-1], 16)]) if self.model.is_byte(i) else t.encode() for i, t in enumerate(texts)]
        self.lengths = np.array([len(p) for p in self.pieces])
        self.by_word = not any(" " in t.lstrip(" ") for t in texts)
        self.words: dict[str, bytes] = {}

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # Spaces that touch can merge with each other, as can a letter that is written like one.
        split = [text.split(" ") if self.by_word and "▁" not in text else [""] for text in texts]
        split = [None if "" in words else words for words in split]
        new = list({word for words in split if words for word in words if word not in self.words})
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
            new = list({word for words in split if words for word in words})
        self.words.update(zip(new, self.encode_whole(new)))
        others = iter(self.encode_whole([text for text, words in zip(texts, split) if not words]))
        packed = [b"".join(map(self.words.__getitem__, words)) if words else next(others) for words in split]
        return [np.frombuffer(p, np.uint32) for p in packed]


@lru_cache(maxsize=4)
def side(content: bytes) -> ByteLevelSide | SentencePieceSide:
    """The tokenizer in a file's content: JSON of the tokenizers library, or a sentencepiece model."""
    return ByteLevelSide(content) if content.lstrip()[:1] == b"{" else SentencePieceSide(content)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of a token of ``a`` and one of ``b`` that share bytes of a document.

    Both have ``row`` (the document), ``start``, ``end`` and ``token``, in order of ``start``;
    documents lie one behind the other.  The result has the columns of both, marked ``_a`` and ``_b``.
    """
    a = a.rename(columns={"end": "end_a", "token": "token_a"})
    b = b.rename(columns={"end": "end_b", "token": "token_b"})
    inside_b = pd.merge_asof(a, b, on="start", by="row")
    inside_a = pd.merge_asof(b, a.assign(start_a=a["start"]), on="start", by="row")
    # Tokens that start together were found from the other side.
    inside_a = inside_a[inside_a["start_a"] < inside_a["start"]]
    return pd.concat([inside_b, inside_a[inside_b.columns]], ignore_index=True)


@dataclass
class Aligned:
    """Of each text: tokens of both sides, overlaps, groups as text, and the linked ids (a * size of b + b)."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_overlaps: np.ndarray
    groups: list[str]
    links: list[np.ndarray]


@lru_cache(maxsize=2)
def rendered(content_a: bytes, content_b: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Each id as text with what follows it: inside its side of a group, then at its end."""
    texts = []
    for content, closing in ((content_a, "|"), (content_b, ";")):
        ids = range(len(side(content).pieces))
        texts.append(np.array([f"{i}," for i in ids] + [f"{i}{closing}" for i in ids], object))
    return texts[0], texts[1]


def _laid_out(tokens: list[np.ndarray], lengths: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    ids = np.concatenate([*tokens, np.zeros(0, np.uint32)]).astype(np.int64)
    lengths = lengths[ids]
    ends = np.cumsum(lengths)
    rows = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    return ids, pd.DataFrame({"row": rows, "start": ends - lengths, "end": ends, "token": np.arange(len(ids))})


def align(content_a: bytes, content_b: bytes, texts: list[str]) -> Aligned:
    """Align the tokens of a few texts; a text that either side doesn't spell exactly has no tokens."""
    sides = side(content_a), side(content_b)
    tokens = [s.encode(texts) for s in sides]
    for i, text in enumerate(texts):
        whole = b" " + text.encode()
        spelled = (b"".join(map(s.pieces.__getitem__, t[i].tolist())) for s, t in zip(sides, tokens) if not s.keeps_bytes)
        if not text or any(s != whole for s in spelled):
            for t in tokens:
                t[i] = t[i][:0]
    (ids_a, a), (ids_b, b) = (_laid_out(t, s.lengths) for t, s in zip(tokens, sides))
    pairs = overlaps(a, b)
    together = pairs[pairs["end_a"] == pairs["end_b"]].sort_values("token_a")
    last_a, last_b = together["token_a"].to_numpy(), together["token_b"].to_numpy()
    # Groups as text: the tokens of side a in a group, then those of side b.
    closes_a, closes_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    closes_a[last_a] = closes_b[last_b] = 1
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    text_a, text_b = rendered(content_a, content_b)
    parts = np.empty(len(ids_a) + len(ids_b), object)
    parts[np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a]] = text_a[ids_a + closes_a * (len(text_a) // 2)]
    parts[np.arange(len(ids_b)) + np.append(last_a + 1, 0)[group_b]] = text_b[ids_b + closes_b * (len(text_b) // 2)]
    n_a, n_b = (np.array([len(t) for t in side_tokens], np.int64) for side_tokens in tokens)
    ends = [0, *accumulate((n_a + n_b).tolist())]
    links = ids_a[last_a] * len(sides[1].pieces) + ids_b[last_b]
    n_links = np.bincount(a["row"].to_numpy()[last_a], minlength=len(texts))
    return Aligned(
        n_a,
        n_b,
        np.bincount(pairs["row"], minlength=len(texts)),
        ["".join(parts[start:end].tolist())[:-1] for start, end in zip(ends, ends[1:])],
        np.split(links, np.cumsum(n_links)[:-1]),
    )


def _align(content_a, content_b, ids, texts):
    found = align(content_a, content_b, texts)
    return {
        "doc_id": ids,
        "n_a": found.n_a,
        "n_b": found.n_b,
        "n_overlaps": found.n_overlaps,
        "groups": found.groups,
        "links": [links.astype("<i8").tobytes() for links in found.links],
    }


def align_documents(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizer files lie over each other in every text.

    ``n_a`` and ``n_b`` count the tokens, ``n_overlaps`` the pairs that share bytes.  ``groups``
    lists the ids of each group, such as ``a1,a2|b1;a3|b2,b3``, and ``links`` the pairs of ids that
    end together, packed as 64-bit integers ``a * size of vocabulary b + b``.
    A text that is null or empty, or that a tokenizer changes before encoding, has zeros and no
    groups.  Repeated rows and null ids give a row each; other columns are not read.
    """
    step = partial(_align, read_bytes(path_a), read_bytes(path_b))
    schema = "doc_id long, n_a long, n_b long, n_overlaps long, groups string, links binary"
    return map_slices(texts_of(docs, id_col, text_col), step, schema)


def _count_links(at_once, batches):
    def counted(waiting):
        links, n = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(links), pa.array(n)], names=["link", "n"])

    waiting, size = [], 0
    for batch in batches:
        for packed in batch.column(0):
            waiting.append(np.frombuffer(packed.as_buffer(), "<i8"))
            size += len(waiting[-1])
            if size > at_once:
                yield counted(waiting)
                waiting, size = [], 0
    if size:
        yield counted(waiting)


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``link``, ``n`` (how often it occurs in all documents) and ``best``: no other link of its b id occurs more often."""
    counts = aligned.select("links").mapInArrow(partial(_count_links, LINKS_AT_ONCE), "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    # At most one row for each id of side a comes together here.
    of_b = Window.partitionBy(F.col("link") % size_b)
    return counts.select("link", "n", (F.col("n") == F.max("n").over(of_b)).alias("best"))


def _add_counts(links, counts, best, batches):
    for batch in slices(batches):
        found = [np.frombuffer(packed.as_buffer(), "<i8") for packed in batch.column("links")]
        ends = np.cumsum([0, *map(len, found)])
        flat = np.concatenate([*found, np.zeros(0, np.int64)])
        at = np.minimum(np.searchsorted(links, flat), len(links) - 1)
        known = links[at] == flat
        for name, values in (("n_best", known & best[at]), ("count_sum", np.where(known, counts[at], 0))):
            sums = np.append(0, np.cumsum(values, dtype=np.int64))
            column = batch.schema.get_field_index(name)
            total = batch.column(column).to_numpy() + sums[ends[1:]] - sums[ends[:-1]]
            batch = batch.set_column(column, batch.schema.field(column), pa.array(total))
        yield batch


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each document ``count_sum``, the counts of its links, and ``n_best``, how many of them are best for their b id.

    Counts go to the tasks in parts of bounded size, one step over the same rows for each part.
    """
    parts = counts.count() // PAIRS_AT_ONCE + 1
    out = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        table = counts.where(F.pmod(F.xxhash64("link"), F.lit(parts)) == part).toArrow().sort_by("link")
        if table.num_rows:
            step = partial(_add_counts, *(table.column(c).to_numpy() for c in ("link", "n", "best")))
            out = out.mapInArrow(step, out.schema)
    return out


def linked_documents(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``align_documents`` with ``n_groups``, ``groups_sha256`` for the groups, and the corpus-wide counts of the links.

    Texts are encoded once; what the counts need is kept under the session's shared work folder.
    """
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "alignment")
    aligned = align_documents(docs, path_a, path_b, id_col, text_col).withColumn(
        "groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    )
    aligned.withColumnRenamed("groups", "groups_sha256").write.option("compression", "zstd").parquet(f"{folder}/documents")
    aligned = spark.read.parquet(f"{folder}/documents")
    link_counts(aligned, len(side(read_bytes(path_b)).pieces)).write.parquet(f"{folder}/counts")
    n_links = (F.octet_length("links") / 8).cast("long")
    found = with_link_counts(aligned.withColumn("n_groups", n_links), spark.read.parquet(f"{folder}/counts"))
    return found.withColumn("n_links", F.col("n_groups")).drop("links")
