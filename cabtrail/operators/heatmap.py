"""Wide heatmaps: one row per y value, one column per x value.

Rows are aggregated by (y, x) pair first; only these few cells are then laid out
side by side, so the cost of a row doesn't grow with the number of columns.
Both shuffles carry aggregates, never input rows.  A pair with no rows is NULL for
every aggregate, count included; a pair whose values are all NULL counts 0.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AGGREGATES = ("avg", "sum", "count")
MAX_PIVOT_VALUES = 10_000


def _agg(name: str, value: Column) -> Column:
    if name == "avg":
        return F.avg(value)
    if name == "sum":
        return F.sum(value)
    return F.count(value)


def pivot_values(df: DataFrame, x: str, limit: int = MAX_PIVOT_VALUES) -> list:
    """Distinct x values present, NULL first then ascending (one small job)."""
    found = [r[0] for r in df.select(x).distinct().limit(limit + 1).collect()]
    if len(found) > limit:
        raise ValueError(f"{x} has more than {limit} distinct values; pass values explicitly")
    return ([None] if None in found else []) + sorted(v for v in found if v is not None)


def column_name(value) -> str:
    return "null" if value is None else str(value)


def heatmap(
    df: DataFrame,
    x: str,
    y: str,
    value: str,
    agg: str = "avg",
    values: Sequence | None = None,
) -> DataFrame:
    """Aggregate ``value`` for each (y, x) pair in wide form.

    ``values`` fixes the x columns (and saves the discovery job); without it
    the columns are the x values present, NULL first, then ascending.  A NULL
    y is its own row.  ``agg`` is ``avg``, ``sum`` or ``count``.
    """
    if agg not in AGGREGATES:
        raise ValueError(f"unknown aggregate {agg!r}; use one of {', '.join(AGGREGATES)}")
    xs = list(values) if values is not None else pivot_values(df, x)
    pairs = df.groupBy(F.col(y).alias("__y"), F.col(x).alias("x")).agg(_agg(agg, F.col(value)).alias("cell"))
    wide = []
    for v in xs:
        hit = F.col("x").isNull() if v is None else F.col("x") == F.lit(v)
        wide.append(F.max(F.when(hit, F.col("cell"))).alias(column_name(v)))
    return pairs.groupBy("__y").agg(*wide).withColumnRenamed("__y", y)


def heatmap_path(root: str, x: str, y: str, value: str, agg: str) -> str:
    """Output folder under a caller-given root, named by axes, value and aggregate."""
    return os.path.join(root, f"heatmap_{value}_{agg}_by_{y}_and_{x}")


def write_heatmap_csv(table: DataFrame, root: str, x: str, y: str, value: str, agg: str) -> str:
    """Overwrite the heatmap as a CSV folder with a header line; return its path."""
    path = heatmap_path(root, x, y, value, agg)
    exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    table.repartition(1).write.mode("overwrite").options(**exact).csv(path)
    return path
