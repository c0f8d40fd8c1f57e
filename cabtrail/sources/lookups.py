"""Zone and hourly weather lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabtrail.functions.time import hour_of_day, hour_start, local_time, parse_local_time, trip_date
from cabtrail.operators.enrich import check_lookup
from cabtrail.schemas import RAW_WEATHER_SCHEMA, ZONE_SCHEMA
from cabtrail.sources.snapshots import CSV_READ
from cabtrail.sources.trips import conform, union_by_name


def checked_zone_lookup(zones: DataFrame) -> tuple[DataFrame, int]:
    """The zone table in declared types and its row count.

    Fails on a NULL or repeated LocationID.  Labels are kept exactly as given:
    no trimming or case change, and repeated or NULL zone names stay.
    """
    out = conform(zones, ZONE_SCHEMA)
    return out, check_lookup(out, ["LocationID"], "zone lookup")


def load_zone_lookup(zones: DataFrame) -> DataFrame:
    """The validated zone table (see ``checked_zone_lookup``)."""
    return checked_zone_lookup(zones)[0]


class LookupColumnError(ValueError):
    """A lookup file lacks a column that the lookup needs."""


def read_csv_by_name(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """CSV files with a header as one table: the declared columns, found by name in each file's own header.

    ``path`` is a file, a folder of files or a list of these.  Files may order their columns
    differently and have further ones, which are left out; one that lacks a declared column is an
    error.  Text stays as it is, outer spaces included.  An empty cell is NULL unless it is quoted, and a
    value that isn't of the declared type is NULL.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("_metadata.file_path")
    by_header: dict[tuple[str, ...], list[str]] = {}
    # A lookup has few files; only their paths and headers come here.
    for file in sorted(r.file_path for r in files.collect()):
        header = spark.read.options(**CSV_READ).csv(file).columns
        if missing := [c for c in schema.names if c not in header]:
            raise LookupColumnError(f"{file} lacks {', '.join(missing)}")
        by_header.setdefault(tuple(header), []).append(file)
    if not by_header:
        raise LookupColumnError(f"no lookup files in {path}")
    tables = []
    for header, same in by_header.items():
        text = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).options(**CSV_READ).csv(same)
        tables.append(text.select([F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields]))
    return union_by_name(tables)


def read_zone_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A zone lookup stored as CSV with a header, in declared types."""
    return read_csv_by_name(spark, path, ZONE_SCHEMA)


def read_weather_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Hourly weather stored as CSV with a header; the time stays text until parsed."""
    return read_csv_by_name(spark, path, RAW_WEATHER_SCHEMA)


def weather_times(raw: DataFrame) -> DataFrame:
    """Raw hourly weather with its text time parsed (NULL when unreadable)."""
    w = conform(raw, RAW_WEATHER_SCHEMA)
    return w.withColumn("parsed_time", parse_local_time("time"))


def unreadable_weather_rows(raw: DataFrame) -> DataFrame:
    """Weather rows whose time cannot be read, with the reason, for quarantine."""
    return (
        weather_times(raw)
        .filter(F.col("parsed_time").isNull())
        .drop("parsed_time")
        .withColumn("reject_reason", F.lit("unreadable time"))
    )


def load_weather_lookup(raw: DataFrame) -> DataFrame:
    """One row per local date and hour, keyed for the trip join.

    Exact repeated rows count once; each reading is then the mean of the
    hour's non-NULL values.  Unreadable times are left out (see
    ``unreadable_weather_rows``); hours absent from the input stay absent.
    """
    w = weather_times(raw).filter(F.col("parsed_time").isNotNull())
    return (
        w.dropDuplicates(["time", "temperature", "precipitation", "windspeed"])
        .select(hour_start("parsed_time").alias("time"), "temperature", "precipitation", "windspeed")
        .groupBy("time")
        .agg(
            F.avg("temperature").alias("temperature"),
            F.avg("precipitation").alias("precipitation"),
            F.avg("windspeed").alias("windspeed"),
        )
        .select(
            trip_date("time").alias("date"),
            hour_of_day("time").alias("hour_of_day"),
            "time",
            "temperature",
            "precipitation",
            "windspeed",
        )
    )


def refresh_weather(lookup: DataFrame, replies: DataFrame) -> DataFrame:
    """The hourly lookup with fetched replies merged in, in the columns of a raw weather table.

    ``lookup`` is the result of ``load_weather_lookup`` and ``replies`` that of
    ``payloads.dated_readings``.  An hour that any reply holds takes all three readings, NULL included,
    from the latest fetch (then the higher reply ID, then the later entry); other hours keep theirs.
    """
    readings = ["temperature", "precipitation", "windspeed"]
    fetched = (
        replies.filter(F.col("time").isNotNull())
        .groupBy(hour_start("time").alias("time"))
        .agg(F.max_by(F.struct(*readings), F.struct("fetched_at", "payload_id", "entry")).alias("latest"))
    )
    merged = lookup.select("time", F.struct(*readings).alias("stored")).join(fetched, "time", "full")
    chosen = F.when(F.col("latest").isNotNull(), F.col("latest")).otherwise(F.col("stored"))
    return merged.select(F.col("time").cast("string").alias("time"), chosen.alias("chosen")).select("time", "chosen.*")


def weather_gaps(raw: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Hours of ``[start, end)`` with no weather row ('missing') or several ('repeated').

    Exact copies count as separate rows here; unreadable times are ignored.
    The calendar of hours is generated by Spark (``sequence``), so the report
    grows with the period, not with a list built on the Spark driver.
    """
    spark = raw.sparkSession
    hours = spark.range(1).select(
        F.explode(
            F.sequence(
                local_time(start),
                local_time(end - dt.timedelta(hours=1)),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour")
    )
    per_hour = (
        weather_times(raw)
        .filter(F.col("parsed_time").isNotNull())
        .groupBy(F.col("parsed_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    joined = hours.join(per_hour, "hour", "left")
    return joined.filter(F.col("rows").isNull() | (F.col("rows") > 1)).select(
        "hour",
        F.when(F.col("rows").isNull(), F.lit("missing")).otherwise(F.lit("repeated")).alias("issue"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
