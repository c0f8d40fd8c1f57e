import math
import random

import pytest

from cabtrail.operators import quantiles
from cabtrail.operators.quantiles import approx_quantiles, exact_quantiles


def brute(values, p):
    xs = sorted(v for v in values if v is not None and not math.isnan(v))
    if not xs:
        return None
    return xs[max(1, math.ceil(p * len(xs))) - 1]


def frame(spark, columns: dict):
    n = max(len(v) for v in columns.values())
    rows = [tuple(columns[c][i] for c in columns) for i in range(n)]
    schema = ", ".join(f"{c} double" for c in columns)
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("within_bucket", [quantiles.WITHIN_BUCKET, 2])
def test_exact_matches_sorting(spark, monkeypatch, within_bucket):
    monkeypatch.setattr(quantiles, "WITHIN_BUCKET", within_bucket)
    rnd = random.Random(7)
    n = 3000
    cols = {
        "skewed": [rnd.expovariate(0.1) for _ in range(n)],
        "ties": [float(rnd.choice([0, 0, 0, 0, 0, 0, 1, 2])) for _ in range(n)],
        "holes": [None if i % 5 == 0 else (float("nan") if i % 7 == 0 else rnd.uniform(-5, 5)) for i in range(n)],
        "constant": [3.5] * n,
        "sizes": [rnd.choice([-1, 1]) * 10.0 ** rnd.randint(-300, 300) for _ in range(n)],
        "ends": [rnd.choice([-math.inf, -0.0, 0.0, 5e-324, math.inf]) for _ in range(n)],
        "close": [1 + rnd.randint(0, 5) * 2.0**-52 for _ in range(n)],
        "empty": [None] * n,
    }
    got = exact_quantiles(frame(spark, cols), list(cols), [0.25, 0.75])
    for c, vals in cols.items():
        assert got[c] == [brute(vals, 0.25), brute(vals, 0.75)], c


def test_small_inputs_and_ranks(spark):
    for n in (1, 2, 3, 4, 5, 8, 9):
        vals = [float(v) for v in range(n, 0, -1)]
        got = exact_quantiles(frame(spark, {"x": vals}), ["x"], [0.25, 0.75])
        assert got["x"] == [brute(vals, 0.25), brute(vals, 0.75)]


def test_hand_worked_quartiles(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0]
    assert exact_quantiles(frame(spark, {"x": vals}), ["x"], [0.25, 0.75])["x"] == [3.0, 7.0]


def test_approx_within_rank_error(spark):
    rnd = random.Random(3)
    vals = [rnd.gauss(0, 1) for _ in range(5000)]
    got = approx_quantiles(frame(spark, {"x": vals}), ["x"], [0.25, 0.75], accuracy=100)["x"]
    xs = sorted(vals)
    for p, q in zip([0.25, 0.75], got):
        rank = xs.index(q) + 1
        assert abs(rank - math.ceil(p * len(xs))) <= 0.01 * len(xs)
