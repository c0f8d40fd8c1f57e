"""Short codes for embedding vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted in rounds over all vectors, in whole numbers, so that
the result is the same whatever the partitions.  Vectors are kept in runs.  In
each run the parts at one position are sorted along a Hilbert curve and cut into
flat blocks of neighbours, each with its bounding box and sum.  A round first
measures the distance from every box to every entry: entries that cannot be
nearest to anything in a block are left out of its shortlist.  A block with one
entry left goes there whole, by its sum; the others are measured part by part.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cabtrail.llm.vectors import products, runs, usable_vectors, whole_numbers
from cabtrail.session import new_work_folder

RUN_VECTORS = 8192
BLOCK_PARTS = 64
PACKED = "places binary, parts binary, low binary, high binary, sums binary"


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place of each point on a Hilbert curve over its first 32 dimensions, as an unsigned 64-bit key."""
    dims = min(points.shape[1], 32)
    if not dims or not len(points):
        return np.zeros(len(points), np.uint64)
    bits = min(16, 64 // dims)
    low, high = points[:, :dims].min(axis=0), points[:, :dims].max(axis=0)
    axes = ((points[:, :dims] - low) * (1 << bits) // (high - low + 1)).T.copy()
    # Turn coordinates into the transposed index, one bit level at a time, the highest first.
    for level in reversed(range(1, bits)):
        below = (1 << level) - 1
        for axis in axes:
            turned = (axis >> level & 1).astype(bool)
            swap = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(turned, below, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flips = np.zeros(len(points), np.int64)
    for level in range(1, bits):
        flips ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= flips
    keys = np.zeros(len(points), np.uint64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << np.uint64(1) | (axis >> level & 1).astype(np.uint64)
    return keys


def pack_parts(parts: np.ndarray) -> dict[str, bytes]:
    """The parts at one position of a run in flat blocks: their places in the run, boxes and sums."""
    places = np.argsort(hilbert_keys(parts), kind="stable")
    parts = parts[places]
    starts = np.arange(0, len(parts), BLOCK_PARTS)
    return {
        "places": places.astype("<i4").tobytes(),
        "parts": parts.astype("<i4").tobytes(),
        "low": np.minimum.reduceat(parts, starts).astype("<i4").tobytes(),
        "high": np.maximum.reduceat(parts, starts).astype("<i4").tobytes(),
        "sums": np.add.reduceat(parts, starts).astype("<i8").tobytes(),
    }


def _pack(scale, size, positions, width, schema, batches):
    for run in runs(batches, size):
        whole = whole_numbers(run.column("vector"), scale, positions * width)
        packed = [pack_parts(part) for part in np.split(whole, positions, axis=1)]
        kept = run.drop_columns("vector").to_struct_array()
        rows = pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept)
        yield pa.RecordBatch.from_arrays([rows.cast(schema.field(0).type), pa.array([packed], schema.field(1).type)], schema=schema)


def shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each box which entries can be nearest to a point in it."""
    below, above = low[:, None] - book, book - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(high[:, None] - book, book - low[:, None]) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def assign(packed: dict[str, bytes], book: np.ndarray, whole_blocks: bool):
    """Yield, block by block, its number, its parts and the nearest entry of each: the lower one of two equally near.

    With ``whole_blocks`` a block that has one entry left comes with that entry alone.
    """
    width = book.shape[1]
    parts = np.frombuffer(packed["parts"], "<i4").reshape(-1, width).astype(np.int64)
    low, high = (np.frombuffer(packed[side], "<i4").reshape(-1, width).astype(np.int64) for side in ("low", "high"))
    squares = (book**2).sum(axis=1)
    for block, possible in enumerate(shortlists(low, high, book)):
        near = np.flatnonzero(possible)
        own = parts[block * BLOCK_PARTS : (block + 1) * BLOCK_PARTS]
        if len(near) == 1:
            yield block, own, near[0] if whole_blocks else np.full(len(own), near[0])
        else:
            # The part's own square is the same for every entry.
            yield block, own, near[np.argmin(squares[near] - 2 * products(own, book[near]), axis=1)]


def _entry_sums(books, batches):
    n = [np.zeros(len(book), np.int64) for book in books]
    sums = [np.zeros(book.shape, np.int64) for book in books]
    for batch in batches:
        for run in batch.column("packed"):
            for position, packed in enumerate(run.as_py()):
                whole = np.frombuffer(packed["sums"], "<i8").reshape(-1, books[position].shape[1])
                for block, parts, entries in assign(packed, books[position], True):
                    if np.ndim(entries):
                        np.add.at(sums[position], entries, parts)
                        n[position] += np.bincount(entries, minlength=len(n[position]))
                    else:
                        sums[position][entries] += whole[block]
                        n[position][entries] += len(parts)
    for position, (counts, totals) in enumerate(zip(n, sums)):
        used = np.flatnonzero(counts)
        columns = [pa.array(np.full(len(used), position)), pa.array(used), pa.array(counts[used])]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(totals[used].tolist(), pa.list_(pa.int64()))], names=["position", "entry", "n", "sums"])


def improved(packed: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: each entry moves to the mean of its parts, rounded down; unused ones stay."""
    found = packed.select("packed").mapInArrow(partial(_entry_sums, books), "position long, entry long, n long, sums array<long>")
    width = books[0].shape[1]
    means = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]
    books = [book.copy() for book in books]
    # One row for each entry in use.
    for row in found.groupBy("position", "entry").agg(F.sum("n").alias("n"), *means).collect():
        books[row.position][row.entry] = [row[f"s{i}"] // row.n for i in range(width)]
    return books


def _codes(books, schema, batches):
    for batch in batches:
        for kept, run in zip(batch.column("kept"), batch.column("packed")):
            codes, error = np.zeros((len(kept), len(books)), np.uint8), np.zeros(len(kept), np.int64)
            for position, packed in enumerate(run.as_py()):
                book, places = books[position], np.frombuffer(packed["places"], "<i4")
                for block, parts, entries in assign(packed, book, False):
                    own = places[block * BLOCK_PARTS : (block + 1) * BLOCK_PARTS]
                    codes[own, position] = entries
                    error[own] += ((parts - book[entries]) ** 2).sum(axis=1)
            text = codes.tobytes().hex()
            size = 2 * len(books)
            columns = [*kept.values.flatten(), pa.array([text[i : i + size] for i in range(0, len(text), size)], pa.string()), pa.array(error)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)


def books_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by position, entry and place in the entry."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame,
    keep: tuple[str, ...] = (),
    positions: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: float = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each of the ``positions`` parts that a vector is cut into.

    The table has ``vec_id``, the columns ``keep``, ``code`` (two hex digits for each part; ``entries`` is 256
    at most) and ``error``, the squared distance between the vector, as whole numbers
    ``floor(scale * x)``, and what its code stands for.  Codebooks start as the parts of the vectors with the smallest ids.
    Vectors that are null or hold a null, NaN or infinite component are left out.  Shorter vectors, and
    lengths that ``positions`` doesn't divide, are filled up with zeros; integers beyond ``vectors.LARGEST`` count as that.  Repeated rows give a row each.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, id_col, vector_col, *(F.col(c).alias(f"kept_{c}") for c in keep))
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // positions))
    first = usable.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()
    start = whole_numbers(first.column("vector").combine_chunks(), scale, positions * width)
    books = np.split(start, positions, axis=1)
    kept = usable.drop("vector").schema
    names = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in kept)
    schema = f"kept array<struct<{names}>>, packed array<struct<{PACKED.replace(' ', ': ').replace(',: ', ', ')}>>"
    path = new_work_folder(spark, "vector-runs")
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)
    usable.mapInArrow(partial(_pack, scale, RUN_VECTORS, positions, width, arrow), schema).write.parquet(path)
    packed = spark.read.parquet(path)
    for _ in range(rounds):
        books = improved(packed, books)
    coded = kept.add("code", "string").add("error", "long")
    found = packed.mapInArrow(partial(_codes, books, to_arrow_schema(coded)), coded)
    return found.withColumnsRenamed({f"kept_{c}": c for c in keep}), books
