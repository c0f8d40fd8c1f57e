"""Column builders: native Spark expressions, no Python UDFs."""

from cabtrail.functions.features import (
    bad_weather,
    fare_per_mile,
    fare_per_min,
    flag,
    is_night,
    is_raining,
    is_rush_hour,
    is_weekend,
    other_fees,
    route,
    safe_ratio,
    speed_mph,
    tip_percent,
    tipped,
)
from cabtrail.functions.time import (
    day_of_week,
    hour_of_day,
    hour_start,
    parse_local_time,
    trip_date,
    trip_duration_min,
    trip_month,
)

__all__ = [
    "bad_weather",
    "day_of_week",
    "fare_per_mile",
    "fare_per_min",
    "flag",
    "hour_of_day",
    "hour_start",
    "is_night",
    "is_raining",
    "is_rush_hour",
    "is_weekend",
    "other_fees",
    "parse_local_time",
    "route",
    "safe_ratio",
    "speed_mph",
    "tip_percent",
    "tipped",
    "trip_date",
    "trip_duration_min",
    "trip_month",
]
