"""Shards along a Hilbert curve over several columns.

Each column is quantised to a few bits that keep its order.  The cells of the
grid so made are numbered along a Hilbert curve, which visits neighbours one
after the other.  Rows sorted by that number and cut into equal runs make
shards that each span a small range of every column, so that a filter on any of
them skips most files by their minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 4


def once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Position along the Hilbert curve of a cell given by one coordinate of ``bits`` bits for each dimension.

    Coordinates are turned level by level, from the highest bit down, so that each
    part of the curve joins the next; their Gray-coded bits, interleaved, are
    the position.
    """
    n = len(cells)
    point = F.array(*[c.cast("long") for c in cells])
    levels = F.array(*[F.lit(1 << b).cast("long") for b in range(bits - 1, 0, -1)])
    dims = F.array(*[F.lit(i) for i in range(n)])
    at = lambda p, i: F.element_at(p, i + 1)

    def turn(p: Column, level: Column, i: Column) -> Column:
        low = level - 1
        swap = (at(p, F.lit(0)).bitwiseXOR(at(p, i))).bitwiseAND(low)
        flip = at(p, i).bitwiseAND(level) != 0
        return F.transform(
            p,
            lambda v, j: F.when(flip, F.when(j == 0, v.bitwiseXOR(low)).otherwise(v))
            .when((i > 0) & ((j == 0) | (j == i)), v.bitwiseXOR(swap))
            .otherwise(v),
        )

    point = F.aggregate(levels, point, lambda p, level: F.aggregate(dims, p, lambda q, i: turn(q, level, i)))
    # Gray code across dimensions, then down the levels of the last one.
    xor = lambda a, b: a.bitwiseXOR(b)
    zero = F.lit(0).cast("long")
    every = F.array(*[F.lit(1 << b).cast("long") for b in range(bits - 1, -1, -1)])
    gray = lambda p: F.transform(p, lambda _, i: F.aggregate(F.slice(p, F.lit(1), i + 1), zero, xor))
    carry = lambda g: F.aggregate(
        levels, zero, lambda c, level: F.when(F.element_at(g, -1).bitwiseAND(level) != 0, xor(c, level - 1)).otherwise(c)
    )
    interleaved = lambda p: F.aggregate(
        every,
        zero,
        lambda done, bit: F.aggregate(
            p, done, lambda d, v: d * 2 + F.when(v.bitwiseAND(bit) != 0, F.lit(1)).otherwise(F.lit(0))
        ),
    )
    coded = lambda g: once(carry(g), lambda c: F.transform(g, lambda v: xor(v, c)))
    return once(once(once(point, gray), coded), interleaved)


def ordered_number(column: Column, shared: int) -> Column:
    """A number that orders strings by the six bytes behind the first ``shared`` characters."""
    tail = F.rpad(F.hex(F.encode(F.substring(column, shared + 1, 6), "UTF-8")), 12, "0")
    return F.conv(tail, 16, 10).cast("double")


def quantised(df: DataFrame, columns: list[str], bits: int) -> list[Column]:
    """Each column as a number of ``bits`` bits: how many of its quantiles lie below the value; nulls are 0."""
    texts = [c for c in columns if dict(df.dtypes)[c] == "string"]
    ends = df.agg(F.lit(0), *[f(c).alias(f"{f.__name__}_{i}") for i, c in enumerate(texts) for f in (F.min, F.max)]).first()
    numbers = {}
    for c in columns:
        if c in texts:
            low, high = (ends[f"{f}_{texts.index(c)}"] or "" for f in ("min", "max"))
            shared = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
            numbers[c] = ordered_number(F.col(c), shared)
        else:
            numbers[c] = F.col(c).cast("double")
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(numbers[c], steps, 1000).alias(f"cut_{i}") for i, c in enumerate(columns)]).first()
    cells = []
    for i, c in enumerate(columns):
        below = [F.when(numbers[c] > cut, 1).otherwise(0) for cut in sorted(set(cuts[i] or []))]
        cells.append(sum(below, F.lit(0)))
    return cells


# Columns of the counting below, under names that a table won't have.
PLACE, PART, BEFORE, TOTAL = (f"__shards_{name}" for name in ("place", "part", "before", "total"))


def hilbert_shards(
    df: DataFrame, columns: list[str], tie_columns: list[str], shards: int = 24, bits: int = BITS
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 within a shard) to the rows of ``df``.

    Shards are runs of the curve whose row counts differ by one at most.  Rows
    of one cell are ordered by ``tie_columns``; rows equal in these too may
    stand in either order.  Nulls sort first.  An empty table stays empty.  Give
    ``df`` only what has to move: every column of it is sorted.  Columns named
    ``shard``, ``slot`` or ``curve`` are replaced.
    """
    placed = df.withColumn("curve", hilbert_index(quantised(df, columns, bits), bits))
    # Sorted once and kept, so that both passes below see the same partitions.
    placed = placed.repartitionByRange("curve", *tie_columns).sortWithinPartitions("curve", *tie_columns).checkpoint()
    row = F.monotonically_increasing_id()
    placed = placed.withColumns({PLACE: row.bitwiseAND((1 << 33) - 1), PART: F.shiftright(row, 33)})
    # One row for each partition goes through this running sum.
    sizes = placed.groupBy(PART).agg(F.count("*").alias("n"))
    running = F.sum("n").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("n").over(Window.partitionBy())
    offsets = sizes.select(PART, (running - F.col("n")).alias(BEFORE), total.alias(TOTAL))
    rank, total = F.col(BEFORE) + F.col(PLACE), F.col(TOTAL)
    # The first (total mod shards) shards have a row more.
    size, longer = F.floor(total / shards), total % shards
    in_longer = rank < longer * (size + 1)
    rest = rank - longer * (size + 1)
    shard = F.when(in_longer, F.floor(rank / (size + 1))).otherwise(longer + F.floor(rest / F.greatest(size, F.lit(1))))
    slot = F.when(in_longer, rank % (size + 1)).otherwise(rest % F.greatest(size, F.lit(1)))
    kept = [c for c in df.columns if c not in ("shard", "slot", "curve")]
    return placed.join(F.broadcast(offsets), PART).select(
        *kept, shard.cast("int").alias("shard"), slot.cast("long").alias("slot"), "curve"
    )
