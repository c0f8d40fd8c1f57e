"""Renames, period filters and borough filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from cabtrail.functions.time import local_time


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename every mapped column at once, so that names can be swapped.

    Columns keep their positions and values; unmapped columns and mapping keys
    that name no column are left alone.  Names match case-sensitively.
    """
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def filter_period(df: DataFrame, column: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= column < end``; NULL times are dropped.

    The bare column is compared with literals so that the bounds reach the
    Parquet scan as pushed filters and row groups outside the period are skipped.
    """
    c = F.col(column)
    return df.filter((c >= local_time(start)) & (c < local_time(end)))


def filter_between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= column <= hi``, both ends included; NULLs are dropped."""
    c = F.col(column)
    return df.filter((c >= local_time(lo)) & (c <= local_time(hi)))


def excluded_borough(column: str, excluded: Sequence[str]):
    """True when the borough is NULL or exactly one of ``excluded``."""
    c = F.col(column)
    return c.isNull() | c.isin(*excluded)


def excluded_borough_reason(columns: Sequence[str], excluded: Sequence[str]):
    """The first of ``columns`` whose borough is NULL or excluded, else NULL."""
    return F.coalesce(*[F.when(excluded_borough(c, excluded), F.lit(c)) for c in columns])


def in_service_area(columns: Sequence[str], excluded: Sequence[str]):
    """True when the borough in each of ``columns`` is known and not excluded."""
    keep = F.lit(True)
    for c in columns:
        keep = keep & ~excluded_borough(c, excluded)
    return keep


def filter_excluded_boroughs(
    df: DataFrame, columns: Sequence[str], excluded: Sequence[str]
) -> DataFrame:
    """Drop rows whose borough in any of ``columns`` is NULL or excluded (exact text)."""
    return df.filter(in_service_area(columns, excluded))
