"""Trip vocabulary, cleaning rules and thresholds.

The values here define what a cleaned and enriched trip is; the operators
themselves are generic and take these as arguments.
"""

from __future__ import annotations

import datetime as dt

from cabtrail.operators.quality import Rule

# Raw delivery names -> standard trip vocabulary.  passenger_count, mta_tax,
# payment_type and source_file keep their names.  driver_id holds the vendor code.
TRIP_RENAMES = {
    "VendorID": "driver_id",
    "tpep_pickup_datetime": "start_time",
    "tpep_dropoff_datetime": "end_time",
    "passenger_count": "passenger_count",
    "trip_distance": "distance_miles",
    "RatecodeID": "rate_code_id",
    "store_and_fwd_flag": "stored_forwarded",
    "PULocationID": "pickup_location",
    "DOLocationID": "dropoff_location",
    "fare_amount": "fare",
    "extra": "extra_fees",
    "mta_tax": "mta_tax",
    "tip_amount": "tip",
    "tolls_amount": "tolls",
    "improvement_surcharge": "improvement_fee",
    "total_amount": "total_paid",
    "congestion_surcharge": "congestion_fee",
    "Airport_fee": "airport_fee",
    "cbd_congestion_fee": "cbd_fee",
}

# The trip period: pickups in [start, end), local wall-clock time.
PERIOD_START = dt.datetime(2025, 1, 1)
PERIOD_END = dt.datetime(2025, 4, 1)

# A raw trip is unusable without these (checked in this order).
RAW_REQUIRED = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "passenger_count",
    "PULocationID",
    "DOLocationID",
]

# Optional raw amounts: a missing value means nothing was charged.
RAW_FILL = [
    "tip_amount",
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

# Interquartile-range rules of the raw pass, with hard minimums, in the order
# a rejected row reports its first failed rule.
RAW_RULES = [
    Rule("fare_amount", min=2.5),
    Rule("trip_distance", min=0.1),
    Rule("extra", min=0.0),
    Rule("tip_amount", min=0.0),
    Rule("mta_tax", min=0.0),
    Rule("tolls_amount", min=0.0),
    Rule("improvement_surcharge", min=0.0),
    Rule("total_amount", min=0.0),
    Rule("congestion_surcharge", min=0.0),
    Rule("Airport_fee", min=0.0),
    Rule("cbd_congestion_fee", min=0.0),
]

# The derived pass runs over enriched trips.
DERIVED_REQUIRED = ["passenger_count"]
DERIVED_FILL = ["temperature", "precipitation", "windspeed"]
DERIVED_RULES = [
    Rule("trip_duration_min", min=1.0),
    Rule("speed_mph", min=1.0),
    Rule("fare_per_mile", min=0.0),
    Rule("fare_per_min", min=0.0),
]

IQR_MULTIPLIER = 1.5

# Where a trip's zone labels put the boroughs of its ends.
TRIP_BOROUGHS = ["pickup_borough", "dropoff_borough"]
# Boroughs that put a trip outside the service area (exact text).
EXCLUDED_BOROUGHS = ["Unknown", "N/A", "EWR"]

# The seven surcharge and fee columns summed into other_fees, in summing order.
FEE_COLUMNS = [
    "extra_fees",
    "mta_tax",
    "tolls",
    "improvement_fee",
    "congestion_fee",
    "airport_fee",
    "cbd_fee",
]

# Columns not needed once fees are summed and lookups are joined.
PRUNED_COLUMNS = [
    "pickup_location",
    "dropoff_location",
    "rate_code_id",
    "payment_type",
    "total_paid",
    "stored_forwarded",
    *FEE_COLUMNS,
]

# Weather thresholds in the data's own units (mm per hour, km/h), strict.
BAD_WEATHER_PRECIPITATION = 0.2
BAD_WEATHER_WINDSPEED = 20.0

# The lookup labels joined for each trip end.
ZONE_LABELS = {"Borough": "borough", "Zone": "zone", "service_zone": "service_zone"}
