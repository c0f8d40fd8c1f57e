"""Monthly trip deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabtrail.schemas import RAW_TRIP_SCHEMA


def conform(df: DataFrame, schema: T.StructType = RAW_TRIP_SCHEMA) -> DataFrame:
    """Select the declared columns in declared order and types; absent ones are NULL."""
    have = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def stored_schema(delivered: T.StructType, schema: T.StructType) -> T.StructType:
    """The declared columns with the types that a delivery stores them in.

    A column it lacks keeps its declared type and reads as NULL.  One that
    it names in another case is left out, because Spark would take it for the declared one.
    """
    types = {f.name: f.dataType for f in delivered.fields}
    any_case = {name.lower() for name in types}
    return T.StructType(
        [
            T.StructField(f.name, types.get(f.name, f.dataType))
            for f in schema.fields
            if f.name in types or f.name.lower() not in any_case
        ]
    )


def scan_trip_files(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType = RAW_TRIP_SCHEMA
) -> DataFrame:
    """Read delivery files whose schemas drift, combined by column name.

    Each path is one delivery, a file or a folder of files alike.  A column it lacks is NULL in its
    rows, names match exactly, other types are cast to the declared ones, and
    no row is dropped or merged.  Deliveries that store the declared columns in the
    same types share a scan, so the plan stays flat for thousands of files
    and filters on the result reach every file's row groups.
    """
    deliveries: dict[T.StructType, list[str]] = {}
    for path in paths:
        deliveries.setdefault(stored_schema(spark.read.parquet(path).schema, schema), []).append(path)
    if not deliveries:
        raise ValueError("no trip files to read")
    return union_by_name([conform(spark.read.schema(s).parquet(*own), schema) for s, own in deliveries.items()])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from an input is NULL there."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw trip table (one or many Parquet files) with the declared schema."""
    return scan_trip_files(spark, [path])
