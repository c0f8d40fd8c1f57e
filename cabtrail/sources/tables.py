"""The folder of Parquet tables the jobs read: one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabtrail.schemas import (
    RAW_TRIP_SCHEMA,
    RAW_WEATHER_SCHEMA,
    TRAFFIC_SCHEMA,
    WEATHER_PAYLOAD_SCHEMA,
    ZONE_SCHEMA,
)
from cabtrail.sources.trips import scan_trip_files

TRIPS = "trip_records"
ZONES = "taxi_zones"
WEATHER = "hourly_weather"
PAYLOADS = "weather_payloads"
TRAFFIC = "traffic_speeds"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_trips(spark: SparkSession, root: str) -> DataFrame:
    return scan_trip_files(spark, [table_path(root, TRIPS)], RAW_TRIP_SCHEMA)


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ZONE_SCHEMA).parquet(table_path(root, ZONES))


def read_weather(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RAW_WEATHER_SCHEMA).parquet(table_path(root, WEATHER))


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(WEATHER_PAYLOAD_SCHEMA).parquet(table_path(root, PAYLOADS))


def read_traffic(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TRAFFIC_SCHEMA).parquet(table_path(root, TRAFFIC))
