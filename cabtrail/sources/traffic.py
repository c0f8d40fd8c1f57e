"""Road-link speed readings from the traffic feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.time import hour_of_day, hour_start
from cabtrail.operators.relational import filter_between
from cabtrail.sources.trips import conform
from cabtrail.schemas import TRAFFIC_SCHEMA

SENSOR_FAULT = -101


def traffic_range_extract(traffic: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Readings with ``lo <= data_as_of <= hi``, every column passed through.

    Republished copies stay; rows without ``data_as_of`` are left out.  The
    bounds are literals on the bare column, so they reach the Parquet scan.
    """
    return filter_between(conform(traffic, TRAFFIC_SCHEMA), "data_as_of", lo, hi)


def is_usable_reading() -> Column:
    """Whether the sensor was well and measured moving traffic."""
    return (F.col("status") == 0) & (F.col("speed") > 0) & ~F.isnan("speed")


def link_hourly_speed(readings: DataFrame) -> DataFrame:
    """Per road link and hour: distinct readings, their mean speed, and faults.

    Rows with the same ``reading_id`` are copies and count once.  Copies are
    collapsed by a grouped aggregate on the reading (partial aggregation
    first, so a republished burst costs one row per task), and the hourly
    aggregate is partial again before its exchange, so even a link-hour
    holding a large share of all readings is never shuffled as raw rows.
    """
    keyed = readings.select(
        "link_id", hour_start("data_as_of").alias("hour_start"), "reading_id", "speed", "status"
    )
    once = keyed.groupBy("link_id", "hour_start", "reading_id").agg(
        F.max("speed").alias("speed"), F.max("status").alias("status")
    )
    return once.groupBy("link_id", "hour_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("speed").alias("avg_speed"),
        F.count_if(F.col("status") == SENSOR_FAULT).alias("faults"),
    )


def with_reading_hour(readings: DataFrame) -> DataFrame:
    return readings.withColumn("hour_of_day", hour_of_day("data_as_of"))


def area_hourly_speed(readings: DataFrame) -> DataFrame:
    """Mean speed and distinct readings per borough and hour of the feed.

    Copies (same ``reading_id``) count once, readings of a faulty sensor not at all.  The result has one row per
    borough and hour, so its size follows the period, not the traffic volume.
    """
    keyed = readings.filter(F.col("borough").isNotNull() & (F.col("status") != SENSOR_FAULT)).select(
        "borough", hour_start("data_as_of").alias("hour_start"), "reading_id", "speed"
    )
    once = keyed.groupBy("borough", "hour_start", "reading_id").agg(F.max("speed").alias("speed"))
    return once.groupBy("borough", "hour_start").agg(
        F.avg("speed").alias("area_speed"), F.count(F.lit(1)).alias("area_readings")
    )
