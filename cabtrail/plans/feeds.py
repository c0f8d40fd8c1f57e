"""Jobs over the enrichment feeds: weather replies and road traffic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.functions.time import hour_start
from cabtrail.operators.enrich import join_on_keys
from cabtrail.operators.heatmap import heatmap
from cabtrail.plans.preparation_jobs import prepared_trips
from cabtrail.schemas import TRAFFIC_SCHEMA
from cabtrail.session import new_work_folder
from cabtrail.sources import lookups
from cabtrail.sources import payloads as weather_replies
from cabtrail.sources import traffic as feed
from cabtrail.sources.snapshots import SECONDS, read_csv_snapshot, write_csv_snapshot
from cabtrail.sources.tables import read_payloads, read_traffic, read_weather

# The traffic readings that matter for the trip period, both ends included.
TRAFFIC_FROM = dt.datetime(2025, 1, 1, 0, 0, 0)
TRAFFIC_TO = dt.datetime(2025, 3, 31, 23, 59, 59)


def weather_json_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows of every valid weather reply.

    Invalid replies are written to a quarantine table with their reason, and
    the rows to a CSV weather lookup with a header.
    """
    payloads = read_payloads(spark, root)
    folder = new_work_folder(spark, "weather_replies")
    weather_replies.invalid_payloads(payloads).write.mode("overwrite").parquet(f"{folder}/rejects")
    rows = weather_replies.weather_json_to_rows(payloads)
    write_csv_snapshot(rows, f"{folder}/weather_csv", time_format=SECONDS)
    return read_csv_snapshot(spark, f"{folder}/weather_csv", rows.schema, SECONDS)


def refresh_weather_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Bring fetched weather replies into the hourly lookup that trips are joined with.

    The merged lookup is written as CSV with a header and read back as the preparation reads it;
    invalid replies are written to a quarantine table with their reason.
    """
    payloads = read_payloads(spark, root)
    folder = new_work_folder(spark, "weather_refresh")
    weather_replies.invalid_payloads(payloads).write.mode("overwrite").parquet(f"{folder}/rejects")
    stored = lookups.load_weather_lookup(read_weather(spark, root))
    merged = lookups.refresh_weather(stored, weather_replies.dated_readings(payloads))
    path = write_csv_snapshot(merged, f"{folder}/hourly_weather.csv")
    return lookups.load_weather_lookup(lookups.read_weather_csv(spark, path))


def traffic_range_extract(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the trip period, written as CSV with a header and read back."""
    rows = feed.traffic_range_extract(read_traffic(spark, root), TRAFFIC_FROM, TRAFFIC_TO)
    path = f"{new_work_folder(spark, 'traffic_extract')}/traffic_csv"
    write_csv_snapshot(rows, path)
    return read_csv_snapshot(spark, path, TRAFFIC_SCHEMA)


def _period_readings(spark: SparkSession, root: str) -> DataFrame:
    return feed.traffic_range_extract(read_traffic(spark, root), TRAFFIC_FROM, TRAFFIC_TO)


def traffic_speed_by_borough_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean road speed by borough and hour of day, copies included."""
    readings = feed.with_reading_hour(_period_readings(spark, root))
    return heatmap(readings, "hour_of_day", "borough", "speed", "avg", range(24))


def traffic_link_hourly_speed(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings, mean speed and faults per link and hour."""
    return feed.link_hourly_speed(_period_readings(spark, root))


def join_traffic_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Prepared trips with the road speed of their pickup and dropoff boroughs in the pickup hour.

    Traffic readings are first reduced to one row per borough and hour (a
    time-bucket join rather than a per-reading range join); that table is
    size-checked and broadcast, so trip rows are not shuffled.  An hour with
    no readings in a borough gives NULL.
    """
    speeds = feed.area_hourly_speed(_period_readings(spark, root)).checkpoint(eager=True)
    trips = prepared_trips(spark, root).withColumn("hour_start", hour_start("start_time"))
    out = trips
    for end in ("pickup", "dropoff"):
        side = speeds.select(
            F.col("borough").alias(f"{end}_borough"),
            "hour_start",
            F.col("area_speed").alias(f"{end}_area_speed"),
            F.col("area_readings").alias(f"{end}_area_readings"),
        )
        out = join_on_keys(
            out, side, [f"{end}_borough", "hour_start"], [f"{end}_area_speed", f"{end}_area_readings"],
            name=f"{end} area speed",
        )
    return out.select(
        "start_time",
        "end_time",
        "pickup_borough",
        "dropoff_borough",
        "route",
        "fare",
        "trip_duration_min",
        "speed_mph",
        "hour_start",
        "pickup_area_speed",
        "pickup_area_readings",
        "dropoff_area_speed",
        "dropoff_area_readings",
    )
