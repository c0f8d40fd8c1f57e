"""Exact search for the vectors with the largest inner products, through a vector-approximation file.

The file holds vectors in blocks.  Beside its exact components every vector has
a coarse cell in each dimension, one byte each.  A search scans the cells of a
block, which bound every inner product from both sides, and then reads exact
vectors in the order of their bounds until no vector left can change the result.

Queries are packed too.  Packs of queries meet blocks of vectors in an ordinary
join, so neither is ever gathered in one place, however many there are.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtrail.llm.vectors import products, runs, usable_vectors, whole_numbers
from cabtrail.session import new_work_folder

BLOCK_VECTORS = 8192
PACK_QUERIES = 1024
CELLS = 256
# Exact vectors read at a time for a query, in the order of their bounds.
READ_AT_ONCE = 64
# Up to so many stripes hold one block each; a larger file has this many blocks or more in a stripe.
STRIPES, STRIPE_BLOCKS = 256, 32
# Less than any inner product.
NO_SCORE = -(1 << 62)
BLOCK = "n int, ids binary, low binary, step binary, cells binary, exact binary"


def _blocks(scale, size, batches):
    for run in runs(batches, size):
        exact = whole_numbers(run.column("vector"), scale)
        low = exact.min(axis=0)
        step = (exact.max(axis=0) - low) // CELLS + 1
        row = [
            run.num_rows,
            run.column("vec_id").to_numpy(zero_copy_only=False).astype("<i8").tobytes(),
            low.astype("<i8").tobytes(),
            step.astype("<i8").tobytes(),
            ((exact - low) // step).astype(np.uint8).tobytes(),
            exact.astype("<i4").tobytes(),
        ]
        names = ["n", "ids", "low", "step", "cells", "exact"]
        yield pa.RecordBatch.from_arrays([pa.array([row[0]], pa.int32()), *[pa.array([v]) for v in row[1:]]], names=names)


def write_approximation_file(
    vectors: DataFrame, path: str, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> None:
    """Write the vectors, as integers ``floor(scale * x)``, in blocks with their cells to the new folder ``path``.

    Vectors that are null or hold a null, NaN or infinite component, and rows with a null id, are left out.
    Integers beyond ``vectors.LARGEST`` count as that.
    """
    usable = usable_vectors(vectors, id_col, vector_col).where("vec_id is not null")
    usable.mapInArrow(partial(_blocks, scale, BLOCK_VECTORS), BLOCK).write.parquet(path)


def _packs(scale, size, batches):
    for run in runs(batches, size):
        ids = run.column("vec_id").to_numpy().astype("<i8")
        queries = whole_numbers(run.column("vector"), scale).astype("<i4")
        columns = [pa.array([len(ids)], pa.int32()), pa.array([ids.tobytes()]), pa.array([queries.tobytes()])]
        yield pa.RecordBatch.from_arrays(columns, names=["n_queries", "query_ids", "queries"])


def _array(value: pa.Scalar, kind: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


class Best:
    """The ``k`` best vectors found so far for each query of a pack; empty places have the id -1 and no score."""

    def __init__(self, row: dict, k: int):
        self.ids = _array(row["query_ids"], "<i8")
        self.queries = _array(row["queries"], "<i4").reshape(len(self.ids), -1).astype(np.int64)
        self.score = np.full((len(self.ids), k), NO_SCORE)
        self.found = np.full((len(self.ids), k), -1, np.int64)
        self.filled = np.zeros(len(self.ids), np.int64)

    def scan(self, row: dict) -> None:
        """Bring in a block: bounds from its cells, then exact vectors until the result is certain."""
        ids = _array(row["ids"], "<i8")
        low, step = _array(row["low"], "<i8"), _array(row["step"], "<i8")
        cells = _array(row["cells"], "u1").reshape(len(ids), -1)
        exact = _array(row["exact"], "<i4").reshape(len(ids), -1)
        # Components that one side lacks are zero and add nothing.
        width = min(self.queries.shape[1], exact.shape[1])
        queries, low, step, cells = self.queries[:, :width], low[:width], step[:width], cells[:, :width].astype(np.int64)
        k = self.score.shape[1]
        # A component lies up to step - 1 above the lower end of its cell.
        at_most = products(queries * step, cells) + (queries @ low + np.maximum(queries, 0) @ (step - 1))[:, None]
        # A query's own row is no result.
        order = np.argsort(self.ids)
        place = order[np.minimum(np.searchsorted(self.ids, ids, sorter=order), len(order) - 1)]
        own = np.flatnonzero(self.ids[place] == ids)
        at_most[place[own], own] = NO_SCORE
        least = self.score[:, -1]
        if len(ids) >= k:
            # At least k vectors of the block reach this.
            spread = np.abs(queries) @ (step - 1)
            least = np.maximum(least, np.partition(at_most, len(ids) - k, axis=1)[:, len(ids) - k] - spread)
        for i, query in enumerate(queries):
            near = np.flatnonzero(at_most[i] >= max(least[i], NO_SCORE + 1))
            near = near[np.argsort(-at_most[i, near], kind="stable")]
            for start in range(0, len(near), READ_AT_ONCE):
                part = near[start : start + READ_AT_ONCE]
                if self.filled[i] == k and at_most[i, part[0]] < self.score[i, -1]:
                    break
                self.add(i, exact[part, :width] @ query, ids[part])

    def add(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        k, old = self.score.shape[1], self.filled[i]
        scores = np.concatenate([self.score[i, :old], scores])
        ids = np.concatenate([self.found[i, :old], ids])
        best = np.lexsort((ids, -scores))[:k]
        self.filled[i] = len(best)
        self.score[i, : len(best)], self.found[i, : len(best)] = scores[best], ids[best]

    def rows(self) -> pa.RecordBatch:
        filled = np.arange(self.score.shape[1]) < self.filled[:, None]
        columns = [np.repeat(self.ids, self.filled), self.found[filled], self.score[filled]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def _search(k, batches):
    pack, best = None, None
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            # Blocks of one pack follow each other; what it has found so far rules out more of the next block.
            if row["pack"].as_py() != pack:
                if best:
                    yield best.rows()
                pack, best = row["pack"].as_py(), Best(row, k)
            best.scan(row)
    if best:
        yield best.rows()


def search(
    spark: SparkSession,
    path: str,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` largest inner products for each query.

    ``path`` is an approximation file written with the same ``scale``.  Equal scores go to the
    smaller id.  Rows of the file with the query's own id are no results.  A query has fewer rows
    where the file has fewer vectors.  Queries are left out under the same rules as vectors of the
    file; rows that share an id are one query, by the least of their vectors.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    n = max(blocks.count(), 1)
    stripes = max(min(n, STRIPES), n // STRIPE_BLOCKS)
    blocks = blocks.withColumn("stripe", F.pmod(F.xxhash64("ids"), F.lit(stripes)).cast("int"))
    usable = usable_vectors(queries, id_col, vector_col).where("vec_id is not null")
    packs = usable.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    packs = packs.mapInArrow(partial(_packs, scale, PACK_QUERIES), "n_queries int, query_ids binary, queries binary")
    packs = packs.select(
        F.xxhash64("query_ids").alias("pack"), "query_ids", "queries", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe")
    )
    # Many computations hang on few bytes here, so the number of tasks is given instead of left to their size.
    pairs = packs.repartition(stripes, "stripe").hint("merge").join(blocks.repartition(stripes, "stripe"), "stripe")
    found = pairs.mapInArrow(partial(_search, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Write the vectors to an approximation file under the shared work folder and search it for those that ``is_query`` marks."""
    path = new_work_folder(vectors.sparkSession, "vector-file")
    write_approximation_file(vectors, path, scale, id_col, vector_col)
    return search(vectors.sparkSession, path, vectors.where(is_query), k, scale, id_col, vector_col)
