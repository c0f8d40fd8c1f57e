"""Quartiles of many columns: a bounded-memory sketch, or exact by counting buckets.

Both modes ignore NULL and NaN and count repeated values.  The exact mode
returns the value at rank ``ceil(p * n)`` of the ascending values, with no
interpolation.  It counts the rows of every (column, bucket) with an ordinary
grouped aggregate, keeps the bucket that holds the rank and divides it again,
until the bucket's least and greatest value are the same.  Buckets are counted
inside each task before the shuffle and spread over all reducers, so no task
holds a column's values, and a few thousand counts per column reach the Spark
driver, however long the table is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 1000
# Buckets to each doubling of a value in the first pass, and within a bucket in later ones.
PER_DOUBLING = 8
WITHIN_BUCKET = 4096
# Doubles lie between 2^-1074 and 2^1024; infinity gets a bucket of its own.
LEAST_POWER, BEYOND_POWERS = -1075, 1025


def _clean(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    accuracy: int = APPROX_ACCURACY,
) -> dict[str, list[float | None]]:
    """``{column: [value per p]}`` from one aggregate; rank error ``n / accuracy``."""
    if not columns:
        return {}
    aggs = [
        F.percentile_approx(_clean(c), list(probs), accuracy).alias(f"q{i}")
        for i, c in enumerate(columns)
    ]
    row = df.agg(*aggs).first()
    out: dict[str, list[float | None]] = {}
    for i, c in enumerate(columns):
        vals = row[f"q{i}"]
        out[c] = [None] * len(probs) if vals is None else [None if v is None else float(v) for v in vals]
    return out


def _size_bucket(v: Column) -> Column:
    """A bucket by sign and order of magnitude, ascending with the value; zero is bucket 0."""
    power = F.least(F.log2(F.abs(v)), F.lit(float(BEYOND_POWERS)))
    size = F.floor(power * PER_DOUBLING) - LEAST_POWER * PER_DOUBLING + 1
    return F.when(v == 0, F.lit(0).cast("long")).when(v > 0, size).when(v < 0, -size)


def _inner_bucket(v: Column, low: float, high: float) -> Column:
    """Equal parts of the range from ``low`` to ``high``; its ends fall into different ones."""
    part = (v - F.lit(low)) / F.lit(high - low)
    return F.when((v >= F.lit(low)) & (v <= F.lit(high)), F.floor(part * WITHIN_BUCKET))


def _count_buckets(values: DataFrame, wanted: Sequence[tuple[str, Column]]) -> list[list[Row]]:
    """For each (column, its bucket) the non-empty buckets, ascending: rows ``n``, least and greatest value."""
    entries = [
        F.struct(F.lit(i).alias("search"), bucket.alias("bucket"), F.col(c).alias("value"))
        for i, (c, bucket) in enumerate(wanted)
    ]
    counted = (
        values.select(F.inline(F.array(*entries)))
        .filter(F.col("bucket").isNotNull())
        .groupBy("search", "bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    )
    found: list[list[Row]] = [[] for _ in wanted]
    for row in sorted(counted.collect(), key=lambda r: (r["search"], r["bucket"])):
        found[row["search"]].append(row)
    return found


def _holder(buckets: Sequence[Row], rank: int) -> tuple[Row, int]:
    """The bucket that holds the value at ``rank``, and the value's rank inside it."""
    for bucket in buckets:
        if rank <= bucket["n"]:
            return bucket, rank
        rank -= bucket["n"]
    raise RuntimeError("the input changed between two passes over it")


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float]
) -> dict[str, list[float | None]]:
    """``{column: [value at rank ceil(p*n) per p]}``, exactly.

    Takes one pass over ``df`` and usually two more; each divides the range in
    question by thousands.  ``df`` must give the same rows each time.
    """
    out: dict[str, list[float | None]] = {c: [None] * len(probs) for c in columns}
    if not columns:
        return out
    names = {c: f"v{i}" for i, c in enumerate(out)}
    values = df.select([_clean(c).alias(v) for c, v in names.items()])
    searches = []
    for c, buckets in zip(names, _count_buckets(values, [(v, _size_bucket(F.col(v))) for v in names.values()])):
        n = sum(b["n"] for b in buckets)
        searches += [(c, i, buckets, max(1, math.ceil(p * n))) for i, p in enumerate(probs) if n]
    while searches:
        open_ones = []
        for c, i, buckets, rank in searches:
            bucket, rank = _holder(buckets, rank)
            if bucket["low"] == bucket["high"]:
                out[c][i] = bucket["low"]
            else:
                open_ones.append((c, i, bucket, rank))
        if not open_ones:
            break
        wanted = [(names[c], _inner_bucket(F.col(names[c]), b["low"], b["high"])) for c, _, b, _ in open_ones]
        searches = [(c, i, b, rank) for (c, i, _, rank), b in zip(open_ones, _count_buckets(values, wanted))]
    return out


def grouped_quantiles(df: DataFrame, keys: Sequence[str], column: str, probs: Sequence[float]) -> DataFrame:
    """``keys``, ``n`` rows and the exact quantiles ``q0``, ``q1``, ... of ``column`` for every group at once.

    A quantile is the value at rank ``ceil(p * n)``, as in ``exact_quantiles``; groups are those with a value.
    Equal values of a group are counted before anything is sorted.  A group's counts are then added up by
    order of magnitude, and only the values of the buckets that hold a quantile are put in order, so
    no task gets all rows of a large group.
    """
    values = df.select(*keys, _clean(column).alias("value")).filter(F.col("value").isNotNull())
    counts = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("copies")).withColumn("bucket", _size_bucket(F.col("value")))
    by_bucket, by_value = Window.partitionBy(*keys).orderBy("bucket"), Window.partitionBy(*keys, "bucket").orderBy("value")
    buckets = counts.groupBy(*keys, "bucket").agg(F.sum("copies").alias("rows"))
    buckets = buckets.select(
        *keys,
        "bucket",
        (F.sum("rows").over(by_bucket) - F.col("rows")).alias("before"),
        F.sum("rows").over(Window.partitionBy(*keys)).alias("n"),
        "rows",
    )
    ranks = [F.greatest(F.ceil(F.lit(p) * F.col("n")), F.lit(1)) for p in probs]
    holds = F.lit(False)
    for rank in ranks:
        holds = holds | ((rank > F.col("before")) & (rank <= F.col("before") + F.col("rows")))
    placed = join_null_safe(counts, buckets.filter(holds).drop("rows"), [*keys, "bucket"])
    last = F.col("before") + F.sum("copies").over(by_value)
    placed = placed.withColumn("last", last)
    found = [
        F.max(F.when((rank > F.col("last") - F.col("copies")) & (rank <= F.col("last")), F.col("value"))).alias(f"q{i}")
        for i, rank in enumerate(ranks)
    ]
    return placed.groupBy(*keys).agg(F.max("n").alias("n"), *found)


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on equal columns, where NULL equals NULL; the columns of ``on`` appear once."""
    renamed = right.withColumnsRenamed({c: f"__right_{c}" for c in on})
    same = F.lit(True)
    for c in on:
        same = same & left[c].eqNullSafe(renamed[f"__right_{c}"])
    return left.join(renamed, same).drop(*[f"__right_{c}" for c in on])


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float] = (0.25, 0.75),
    mode: str = "exact",
    accuracy: int | None = None,
) -> dict[str, list[float | None]]:
    """Quantiles by ``mode``: ``"exact"`` or ``"approx"`` (a sketch of bounded size, by ``accuracy``)."""
    if mode == "exact":
        return exact_quantiles(df, columns, probs)
    if mode == "approx":
        return approx_quantiles(df, columns, probs, accuracy or APPROX_ACCURACY)
    raise ValueError(f"unknown quartile mode {mode!r}; use 'exact' or 'approx'")
