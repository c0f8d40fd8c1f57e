"""Null and interquartile-range rules.

Outlier handling is split into *fit* (one quartile computation, giving
``Fence`` values) and *apply* (lazy predicates with the fences inlined as
literals), so kept and rejected rows of a pass always use the same fences.
Rules on columns the table lacks are skipped, as are rules on columns with
no quartiles (no non-NULL values); with no rule left every row is kept.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabtrail.operators.quantiles import quantiles


@dataclass(frozen=True)
class Rule:
    """An interquartile-range rule on one column, narrowed by inclusive bounds."""

    column: str
    min: float | None = None
    max: float | None = None


@dataclass(frozen=True)
class Fence:
    """Fitted limits of one rule: ``lower = q1 - k*iqr`` and ``upper = q3 + k*iqr``."""

    column: str
    q1: float
    q3: float
    iqr: float
    lower: float
    upper: float
    min_bound: float | None = None
    max_bound: float | None = None

    def _value(self) -> Column:
        return F.col(self.column)

    def inside(self) -> Column:
        """True when the value is within the fences and bounds, ends included.

        NULL for a NULL value; NaN compares above every number and fails.
        """
        v = self._value()
        lowest = self.lower if self.min_bound is None else max(self.lower, float(self.min_bound))
        highest = self.upper if self.max_bound is None else min(self.upper, float(self.max_bound))
        if lowest == highest:
            return v == F.lit(lowest)
        return (v >= F.lit(lowest)) & (v <= F.lit(highest))

    def fails(self) -> Column:
        """True when the value is outside, or NULL: the complement of ``inside``."""
        return ~F.coalesce(self.inside(), F.lit(False))

    def breaks(self) -> Column:
        """The stand-alone outlier test.

        A bound is broken strictly; the fences are broken strictly when the
        range is positive, and by a NULL value when the range is zero.  A NULL
        value in a column with a positive range breaks nothing.
        """
        v = self._value()
        tests = []
        if self.min_bound is not None:
            tests.append(v < F.lit(float(self.min_bound)))
        if self.max_bound is not None:
            tests.append(v > F.lit(float(self.max_bound)))
        if self.q3 > self.q1:
            tests.append((v < F.lit(self.lower)) | (v > F.lit(self.upper)))
        else:
            tests.append(v.isNull())
        out = tests[0]
        for t in tests[1:]:
            out = out | t
        return F.coalesce(out, F.lit(False))


def present(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """The listed columns the table has, compared case-sensitively, in list order."""
    have = set(df.columns)
    return [c for c in columns if c in have]


def _is_missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def has_required(df: DataFrame, columns: Sequence[str]) -> Column:
    """True when no listed column that exists is NULL or NaN."""
    keep = F.lit(True)
    for c in present(df, columns):
        keep = keep & ~_is_missing(df, c)
    return keep


def missing_required(df: DataFrame, columns: Sequence[str], nan_is_missing: bool = True) -> Column | None:
    """The name of the first listed column that is NULL (or NaN), else NULL."""
    cols = present(df, columns)
    if not cols:
        return None
    tests = [_is_missing(df, c) if nan_is_missing else F.col(c).isNull() for c in cols]
    return F.coalesce(*[F.when(t, F.lit(c)) for t, c in zip(tests, cols)])


def drop_missing_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with NULL or NaN in any listed column that exists."""
    return df.filter(has_required(df, columns))


def missing_required_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with NULL in any listed column that exists; NaN does not count here.

    With no listed column present the result is empty with the input's columns.
    """
    reason = missing_required(df, columns, nan_is_missing=False)
    return df.filter(F.lit(False)) if reason is None else df.filter(reason.isNotNull())


def fill_missing_optional(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace NULL and NaN with ``value`` in the listed numeric columns.

    String and other non-numeric columns are never changed.
    """
    numeric = [
        c for c in present(df, columns) if isinstance(df.schema[c].dataType, T.NumericType)
    ]
    if not numeric:
        return df
    return df.withColumns({c: fill_value(df, c, value) for c in numeric})


def fill_value(df: DataFrame, column: str, value: float) -> Column:
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.nanvl(c, F.lit(value).cast(dtype)), F.lit(value).cast(dtype))
    return F.coalesce(c, F.lit(value).cast(dtype))


def fit_fences(
    df: DataFrame,
    rules: Sequence[Rule],
    multiplier: float = 1.5,
    mode: str = "exact",
    accuracy: int | None = None,
    zero_iqr: str = "fence",
) -> list[Fence]:
    """Quartiles of every applicable rule column in one computation, then fences.

    Rules on absent columns, or on columns whose quartiles are NULL, are left out.
    A range of zero leaves only the quartile itself inside the fences, which
    rejects every trip with a fee that most trips don't pay; ``zero_iqr="skip"``
    then applies the rule's own bounds alone.
    """
    if zero_iqr not in ("fence", "skip"):
        raise ValueError(f"unknown zero_iqr {zero_iqr!r}; use 'fence' or 'skip'")
    have = set(df.columns)
    usable = [r for r in rules if r.column in have]
    q = quantiles(df, [r.column for r in usable], (0.25, 0.75), mode=mode, accuracy=accuracy)
    fences = []
    for r in usable:
        q1, q3 = q[r.column]
        if q1 is None or q3 is None:
            continue
        iqr = q3 - q1
        reach = math.inf if iqr == 0 and zero_iqr == "skip" else multiplier * iqr
        fences.append(Fence(r.column, q1, q3, iqr, q1 - reach, q3 + reach, r.min, r.max))
    return fences


FENCE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("iqr", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("min_bound", T.DoubleType()),
    ]
)


def fences_frame(spark: SparkSession, fences: Sequence[Fence]) -> DataFrame:
    """One row per fitted rule, for reports and audits."""
    rows = [
        (f.column, f.q1, f.q3, f.iqr, f.lower, f.upper, None if f.min_bound is None else float(f.min_bound))
        for f in fences
    ]
    return spark.createDataFrame(rows, FENCE_SCHEMA)


def inside_all(fences: Sequence[Fence]) -> Column:
    """True when the row is inside every fence and bound; false or NULL otherwise."""
    keep = F.lit(True)
    for f in fences:
        keep = keep & f.inside()
    return keep


def iqr_inliers(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Rows inside every fence and bound; a NULL value fails."""
    return df.filter(inside_all(fences))


def iqr_outliers(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Rows breaking some fence or bound (see ``Fence.breaks``).

    With no fence the result is empty with the input's columns.  A row can be
    in neither this nor ``iqr_inliers``: a NULL under a positive range, or a
    value other than q1 under a zero range.
    """
    if not fences:
        return df.filter(F.lit(False))
    hit = fences[0].breaks()
    for f in fences[1:]:
        hit = hit | f.breaks()
    return df.filter(hit)


def first_failed_fence(fences: Sequence[Fence]) -> Column | None:
    """The column of the first fence (in rule order) the row fails, else NULL."""
    if not fences:
        return None
    return F.coalesce(*[F.when(f.fails(), F.lit(f.column)) for f in fences])
