"""Byte-level BPE through a sentencepiece model made from a rank file.

Every byte is written as one letter, every entry of the vocabulary becomes a
piece scored by its negative rank, and text is not normalised.  Merging the
best-scored pair first is then merging the lowest rank first, so the model
gives the ids of the rank file.  Decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
from functools import lru_cache, partial
from itertools import accumulate, chain

import numpy as np
import regex
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from cabtrail.llm.batches import map_slices, texts_of
from cabtrail.llm.pieces import WordMemo

# How text is cut before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters that stand for the bytes 0 to 255.
BYTE_LETTERS = {b: chr(0x100 + b) for b in range(256)}


def read_ranks(content: bytes) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line), by rank."""
    ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, content.splitlines())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def as_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_LETTERS)


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks; the unknown piece comes last."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, piece in enumerate(vocabulary):
        model.pieces.add(piece=as_letters(piece), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


class ByteBpe:
    """Encode texts to packed ids (little-endian unsigned 32-bit) and back."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.whole = {piece: np.uint32(i).tobytes() for i, piece in enumerate(vocabulary)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(vocabulary))
        self.split = regex.compile(SPLIT).findall
        self.encode = WordMemo(self.encode_chunks)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        cut = [[token.encode() for token in self.split(chunk)] for chunk in chunks]
        # A pre-token that is itself in the vocabulary is that id, without merging.
        new = list({token for tokens in cut for token in tokens if token not in self.whole})
        ids = self.model.encode([as_letters(token) for token in new], out_type=int, num_threads=1) if new else []
        packed = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = [0, *accumulate(4 * len(found) for found in ids)]
        merged = {token: packed[a:b] for token, a, b in zip(new, ends, ends[1:])}
        return [b"".join([self.whole.get(token) or merged[token] for token in tokens]) for tokens in cut]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_bpe(content: bytes) -> ByteBpe:
    """One model for each rank file in a Python worker, kept between tasks."""
    return ByteBpe(read_ranks(content))


def _encode(content, ids, texts):
    return {"doc_id": ids, "token_ids": byte_bpe(content).encode(texts)}


def _decode(content, ids, packed):
    decode = byte_bpe(content).decode
    return {"doc_id": ids, "token_ids": packed, "decoded": [None if p is None else decode(p) for p in packed]}


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids`` of every text: its ids as packed little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Strings that look like special tokens
    are ordinary text.  Repeated rows and null ids give a row each; other
    columns are not read, whatever their names.
    """
    return map_slices(
        texts_of(docs, id_col, text_col), partial(_encode, read_bytes(ranks_path)), "doc_id long, token_ids binary"
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``token_ids`` stand for; null ids stay null."""
    return map_slices(
        encoded.select("doc_id", "token_ids"),
        partial(_decode, read_bytes(ranks_path)),
        "doc_id long, token_ids binary, decoded binary",
    )
