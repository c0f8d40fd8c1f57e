"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 delivered trip columns, in delivery order, plus the file each row came in.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Hourly weather as fetched: the time is still text.
RAW_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("windspeed", T.DoubleType()),
    ]
)

WEATHER_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("windspeed", T.DoubleType()),
    ]
)

WEATHER_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The part of a weather reply the jobs use: parallel hourly arrays.
WEATHER_REPLY_SCHEMA = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
                    T.StructField("precipitation", T.ArrayType(T.DoubleType())),
                    T.StructField("windspeed_10m", T.ArrayType(T.DoubleType())),
                ]
            ),
        )
    ]
)

TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("link_id", T.LongType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("travel_time", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("data_as_of", T.TimestampNTZType()),
        T.StructField("link_points", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("link_name", T.StringType()),
    ]
)

# The 33 columns of an enriched trip, in output order.
ENRICHED_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("driver_id", T.IntegerType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("distance_miles", T.DoubleType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("tip", T.DoubleType()),
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("pickup_zone", T.StringType()),
        T.StructField("pickup_service_zone", T.StringType()),
        T.StructField("dropoff_borough", T.StringType()),
        T.StructField("dropoff_zone", T.StringType()),
        T.StructField("dropoff_service_zone", T.StringType()),
        T.StructField("trip_duration_min", T.DoubleType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("speed_mph", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("other_fees", T.DoubleType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("is_night", T.IntegerType()),
        T.StructField("is_rush_hour", T.IntegerType()),
        T.StructField("tip_percent", T.DoubleType()),
        T.StructField("fare_per_mile", T.DoubleType()),
        T.StructField("tipped", T.IntegerType()),
        T.StructField("fare_per_min", T.DoubleType()),
        T.StructField("is_raining", T.IntegerType()),
        T.StructField("bad_weather", T.IntegerType()),
        T.StructField("route", T.StringType()),
    ]
)

ENRICHED_TRIP_COLUMNS = [f.name for f in ENRICHED_TRIP_SCHEMA.fields]
