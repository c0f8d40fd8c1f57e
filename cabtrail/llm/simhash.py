"""SimHash near-duplicates: fingerprints, links by pivot distance tables, and connected groups.

Fingerprints within ``max_bits`` differing bits are linked.  Only distinct
fingerprints are compared, so copies cost nothing.  Two linked fingerprints
agree on half of six bit blocks at least, which brings them together under some
choice of three blocks.  In such a group a table of distances to fixed
reference fingerprints (pivots) discards most pairs: by the triangle
inequality, two fingerprints can't be closer than the largest difference of
their distances to a pivot.  Survivors are compared bit by bit.  Each group
gives links that connect what it holds, not every pair.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.llm.batches import map_slices, texts_of

SEED = 42
BLOCKS = 6
# Groups with more distinct fingerprints than this are divided by further blocks.
LARGE_GROUP = 4096
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, dtype=np.uint64)


def fingerprint(text: str, shingle: int) -> int:
    """A bit is 1 if it is set in over half of the shingles' hashes; a text without words gives 0."""
    words = text.encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _fingerprints(shingle, ids, texts):
    return {"doc_id": ids, "fingerprint": [fingerprint(t, shingle) for t in texts]}


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every text; a null text has no words."""
    return map_slices(texts_of(docs, id_col, text_col), partial(_fingerprints, shingle), "doc_id long, fingerprint long")


def block_masks(bits: list[int], blocks: int, kept: int) -> list[int]:
    """Masks over ``bits``: every choice of ``kept`` out of ``blocks`` blocks of nearly equal size."""
    parts = [sum(1 << b for b in part.tolist()) for part in np.array_split(bits, blocks)]
    return [sum(choice) for choice in combinations(parts, kept)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def connect(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all distinct fingerprints connected at ``max_bits`` or fewer differing bits.

    Grows each connected set from one member.  A member is compared with what
    isn't in any set yet, by the pivot table first.
    """
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    rest, links = np.arange(len(values)), []
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            member = front.pop()
            near = np.flatnonzero((np.abs(table[rest] - table[member]) <= max_bits).all(axis=1))
            near = near[np.bitwise_count(values[rest[near]] ^ values[member]) <= max_bits]
            if len(near):
                found = rest[near]
                links += [(member, other) for other in found.tolist()]
                front += found.tolist()
                rest = np.delete(rest, near)
    return links


def _links(max_bits, batches):
    """Link the fingerprints of each group; rows come sorted by group."""

    def made(groups, values):
        starts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]).any(axis=1)]) if len(values) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(values)])
        a, b = [], []
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            own = values[start : start + size]
            for x, y in connect(own, max_bits):
                a.append(own[x])
                b.append(own[y])
        a, b = np.array(a, np.uint64).view(np.int64), np.array(b, np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    groups, values = np.zeros((0, 3), np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        groups = np.concatenate([groups, np.column_stack(columns[:3])])
        values = np.concatenate([values, columns[3].view(np.uint64)])
        if len(values):
            # The last group may go on in the next batch.
            last = len(values) - int(np.argmax((groups[::-1] != groups[-1]).any(axis=1))) if (groups != groups[-1]).any() else 0
            yield made(groups[:last], values[:last])
            groups, values = groups[last:], values[last:]
    yield made(groups, values)


def links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all that are linked at ``max_bits`` or fewer bits.

    A group of over ``LARGE_GROUP`` fingerprints is divided once more by blocks
    of the bits it doesn't share, so that no group can hold more than its few
    free bits allow.
    """
    masks = [signed(m) for m in block_masks(list(range(64)), BLOCKS, BLOCKS - max_bits)]
    keyed = distinct.select(
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "shared"),
        "fingerprint",
    )
    large = keyed.groupBy("choice", "shared").count().where(F.col("count") > LARGE_GROUP)
    large = large.select("choice", "shared", F.lit(True).alias("large"))
    finer = [
        F.array(*[F.lit(signed(m)) for m in block_masks([b for b in range(64) if not mask >> b & 1], BLOCKS, BLOCKS - max_bits)])
        for mask in masks
    ]
    whole = F.array(F.lit(0).cast("long"))
    further = F.when(F.col("large"), F.element_at(F.array(*finer), F.col("choice") + 1)).otherwise(whole)
    grouped = (
        keyed.join(large, ["choice", "shared"], "left")
        .select("choice", "shared", "fingerprint", F.explode(further).alias("mask"))
        .select(
            "choice",
            "shared",
            F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("finer"),
            "fingerprint",
        )
    )
    keys = ["choice", "shared", "finer"]
    rows = grouped.select(F.col("choice").cast("long"), "shared", "finer", "fingerprint")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(partial(_links, max_bits), "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for every node of the links ``a``, ``b``.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Links stay
    as many as before, and each round is kept in the shared checkpoint folder.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u")
        edges = (
            small.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(least.select("u", F.col("least").alias("v")))
            .where("u != v")
            .distinct()
            .checkpoint()
        )
        # The links of a finished star forest no longer change.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Texts without words have fingerprint 0 and are linked like any other.
    Repeated rows give a row each.  A null id stays null and never names a
    group that has another id.  Other columns are not read.
    """
    # Two longs for each document, read again below.
    marked = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    joined = components(links(distinct.select("fingerprint"), max_bits))
    roots = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    roots = roots.withColumn("root", F.coalesce("root", "fingerprint"))
    first = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(first, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
