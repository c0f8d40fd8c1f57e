"""Vector search and vector codes against plain versions, on small made-up vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabtrail.llm import queries, vector_codes, vector_search
from cabtrail.llm.vectors import products

VECTORS = "vec_id long, embedding array<float>, label int, rank string, stripe string, code string, n int"


def made_up_vectors(n, seed=1, dims=8, large=1.0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dims))
    return ((centres[rng.integers(0, 12, n)] + rng.normal(scale=0.3, size=(n, dims))) * large).astype(np.float32)


def table(spark, rows):
    return spark.createDataFrame([(i, v, l, "clash", "clash", "clash", 0) for i, v, l in rows], VECTORS)


def odd_rows(n=400, **made):
    rng = random.Random(5)
    rows = [(i, v.tolist(), rng.choice([None, 1, 2])) for i, v in enumerate(made_up_vectors(n, **made))]
    rows[10] = (10, rows[0][1], 1)  # a copy under another id
    rows[50] = (50, None, 1)
    rows[60] = (60, [None, *rows[60][1][1:]], None)
    rows[70] = (70, [float("nan"), *rows[70][1][1:]], 1)
    rows[80] = (80, [float("-inf"), *rows[80][1][1:]], 1)
    rows[100] = (100, rows[100][1][:5], 2)
    rows[110] = (110, [], 2)
    return rows


def usable(rows, scale):
    """Ids and whole-number vectors of the rows that take part, filled up with zeros."""
    kept = [(i, v) for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max((len(v) for _, v in kept), default=0)
    return [i for i, _ in kept], np.array([[int(np.floor(scale * float(x))) for x in v] + [0] * (width - len(v)) for _, v in kept])


def plain_search(rows, is_query, k, scale=256):
    ids, whole = usable(rows, scale)
    found = set()
    for i, query in zip(ids, whole):
        if is_query(i):
            scores = sorted((-int(v @ query), j) for j, v in zip(ids, whole) if j != i)[:k]
            found |= {(i, rank, j, -score) for rank, (score, j) in enumerate(scores, 1)}
    return found


@pytest.mark.parametrize("large", [1.0, 1e-3, 2e4])
def test_search_equals_all_inner_products(spark, monkeypatch, large):
    # Small blocks, so that results of several blocks and stripes come together.
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(vector_search, "PACK_QUERIES", 7)
    rows = odd_rows(large=large)
    found = vector_search.nearest(table(spark, rows).repartition(3), F.col("vec_id") % 10 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in found.collect()} == plain_search(rows, lambda i: i % 10 == 0, 5)


def test_repeated_rows_and_few_vectors(spark):
    a, b = [0.5, 0.5], [0.25, 0.0]
    rows = table(spark, [(1, a, 0), (1, a, 0), (2, b, 0), (3, b, 0), (3, b, 0), (None, a, 0)])
    found = vector_search.nearest(rows, F.col("vec_id") == 1, k=5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 8192), (3, 8192), (3, 8192)]
    assert vector_search.nearest(rows.limit(0), F.lit(True)).count() == 0
    assert vector_search.nearest(rows.where("vec_id = 2"), F.lit(True)).count() == 0


def test_products_are_exact_where_floating_point_rounds():
    a = np.array([[1 << 25, 1], [3, -5]])
    b = np.array([[1 << 25, 1], [(1 << 25) - 1, 7]]) << 4
    assert products(a, b).tolist() == [[int(x[0]) * int(y[0]) + int(x[1]) * int(y[1]) for y in b] for x in a]


def plain_codes(rows, positions=4, entries=256, rounds=4, scale=1024):
    ids, whole = usable(rows, scale)
    parts = np.split(np.pad(whole, ((0, 0), (0, -whole.shape[1] % positions))), positions, axis=1)
    first = np.argsort(ids, kind="stable")[:entries]
    codes, errors = [], 0
    for part in parts:
        book = part[first].copy()
        distances = lambda: ((part[:, None] - book) ** 2).sum(axis=2)
        for _ in range(rounds):
            nearest = distances().argmin(axis=1)
            for entry in set(nearest.tolist()):
                own = part[nearest == entry]
                book[entry] = own.sum(axis=0) // len(own)
        codes.append(distances().argmin(axis=1))
        errors = errors + distances().min(axis=1)
    return {(i, "".join(f"{c[row]:02x}" for c in codes), int(errors[row])) for row, i in enumerate(ids)}


@pytest.mark.parametrize("n, entries, large", [(400, 256, 1.0), (400, 20, 1.0), (130, 256, 1.0), (400, 20, 100.0)])
def test_codes_equal_plain_rounds(spark, monkeypatch, n, entries, large):
    monkeypatch.setattr(vector_codes, "RUN_VECTORS", 150)
    rows = odd_rows(n, large=large)
    coded, books = vector_codes.compress_vectors(table(spark, rows).repartition(2), keep=("label", "code"), entries=entries)
    assert coded.columns == ["vec_id", "label", "code", "code", "error"]
    assert {(r[0], r[3], r[4]) for r in coded.collect()} == plain_codes(rows, entries=entries)
    assert len(books) == 4 and all(len(book) == min(entries, len(usable(rows, 1)[0])) for book in books)


def test_codes_of_no_vectors_and_of_copies(spark):
    nothing, _ = vector_codes.compress_vectors(table(spark, [(1, None, 0)]))
    assert nothing.count() == 0
    same, _ = vector_codes.compress_vectors(table(spark, [(1, [0.5, 0.25, 1.0], 0)] * 300))
    assert {tuple(r) for r in same.collect()} == {(1, "00000000", 0)} and same.count() == 300


def test_boxes_rule_out_only_what_is_farther():
    rng = np.random.default_rng(3)
    points, book = rng.integers(-50, 50, (64, 3)), rng.integers(-200, 200, (30, 3))
    near = vector_codes.shortlists(points.min(axis=0)[None], points.max(axis=0)[None], book)[0]
    distances = ((points[:, None] - book) ** 2).sum(axis=2)
    assert near[distances.argmin(axis=1)].all() and not near.all()


def test_curve_passes_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    # Corners at the ends of the range make a cell of the curve one unit wide.
    points = np.vstack([cells, [[(1 << 16) - 1] * 3]])
    order = np.argsort(vector_codes.hilbert_keys(points))[:-1]
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_vector_queries(spark, tmp_path):
    rows = odd_rows(300)
    table(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.nearest_vectors(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == plain_search(rows, lambda i: i % 50 == 0, 5)
    label = {i: l for i, _, l in rows}
    plain = plain_codes(rows)
    total = {l: sum(error for i, _, error in plain if label[i] == l) for l in (None, 1, 2)}
    coded = queries.vector_code_table(spark, str(tmp_path)).collect()
    assert {tuple(r)[:4] for r in coded} == {(i, code, error, total[label[i]]) for i, code, error in plain}
    assert len({r.codebooks_sha256 for r in coded}) == 1 and len(coded) == len(plain)
