"""Jobs that run one preparation step over the raw trip table.

Each shows a single operator on real input: the standard renames, the period
filter, the null and fence rules, the lookups and the feature builders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail import presets as P
from cabtrail import functions as fx
from cabtrail.operators import quality as Q
from cabtrail.operators.heatmap import heatmap, write_heatmap_csv
from cabtrail.operators.quantiles import quantiles
from cabtrail.operators.relational import excluded_borough_reason, filter_excluded_boroughs, filter_period, rename_columns
from cabtrail.plans.prepare import (
    REASON,
    PrepareConfig,
    add_model_features,
    add_time_features,
    add_weather,
    in_period,
    prune_columns,
    standardize,
)
from cabtrail.operators.enrich import label_zones
from cabtrail.session import new_work_folder
from cabtrail.sources.lookups import checked_zone_lookup, load_weather_lookup
from cabtrail.sources.tables import read_trips, read_weather, read_zones

DEFAULT = PrepareConfig()

# Rules of the stand-alone fence jobs: the three core amounts of a trip.
CORE_RULES = [Q.Rule("fare_amount", min=2.5), Q.Rule("trip_distance", min=0.1), Q.Rule("total_amount", min=0.0)]

# Columns profiled by the quartile jobs.
QUARTILE_COLUMNS = ["fare_amount", "trip_distance", "total_amount", "tip_amount", "extra", "tolls_amount"]


def standardize_trip_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw trip columns renamed to the standard vocabulary, order and values kept."""
    return standardize(read_trips(spark, root))


def rename_columns_swap(spark: SparkSession, root: str) -> DataFrame:
    """A simultaneous swap of fare and tip names; an unknown key is ignored."""
    mapping = {"fare_amount": "tip_amount", "tip_amount": "fare_amount", "no_such_column": "other"}
    return rename_columns(read_trips(spark, root), mapping)


def filter_pickup_period(spark: SparkSession, root: str) -> DataFrame:
    """Trips with pickups in the first quarter of 2025 (half-open)."""
    return filter_period(read_trips(spark, root), "tpep_pickup_datetime", P.PERIOD_START, P.PERIOD_END)


def drop_missing_required(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips without a NULL or NaN in any required column."""
    return Q.drop_missing_required(read_trips(spark, root), P.RAW_REQUIRED)


def missing_required_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with NULL in a required column, for quarantine (NaN does not count)."""
    return Q.missing_required_rows(read_trips(spark, root), P.RAW_REQUIRED)


def fill_missing_optional(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with NULL and NaN optional amounts replaced by 0.0."""
    return Q.fill_missing_optional(read_trips(spark, root), P.RAW_FILL, 0.0)


def iqr_inliers(spark: SparkSession, root: str) -> DataFrame:
    """Trips inside the fences and minimums of fare, distance and total."""
    trips = read_trips(spark, root)
    return Q.iqr_inliers(trips, Q.fit_fences(trips, CORE_RULES, P.IQR_MULTIPLIER, "exact"))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trips breaking a fence or minimum of fare, distance or total."""
    trips = read_trips(spark, root)
    return Q.iqr_outliers(trips, Q.fit_fences(trips, CORE_RULES, P.IQR_MULTIPLIER, "exact"))


def _quartile_table(spark: SparkSession, root: str, mode: str) -> DataFrame:
    q = quantiles(read_trips(spark, root), QUARTILE_COLUMNS, (0.25, 0.75), mode=mode)
    return spark.createDataFrame(
        [(c, q[c][0], q[c][1]) for c in QUARTILE_COLUMNS], "column_name string, q1 double, q3 double"
    )


def column_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles (bounded sketch) of six trip amounts."""
    return _quartile_table(spark, root, "approx")


def column_quartiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of six trip amounts."""
    return _quartile_table(spark, root, "exact")


def _standard_period(spark: SparkSession, root: str) -> DataFrame:
    return standardize(in_period(read_trips(spark, root), DEFAULT))


def _label(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    zones, rows = checked_zone_lookup(read_zones(spark, root))
    return label_zones(
        df, zones, {"pickup_location": "pickup", "dropoff_location": "dropoff"}, P.ZONE_LABELS, rows=rows
    )


def label_trip_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every in-period trip with borough, zone and service zone of both ends."""
    return _label(spark, root, _standard_period(spark, root))


def enrich_locations(spark: SparkSession, root: str) -> DataFrame:
    """Labelled trips minus those with an excluded or missing borough, which are written to a quarantine table."""
    labelled = label_trip_zones(spark, root)
    rejects = labelled.withColumn(REASON, excluded_borough_reason(P.TRIP_BOROUGHS, P.EXCLUDED_BOROUGHS))
    rejects.where(F.col(REASON).isNotNull()).write.parquet(f"{new_work_folder(spark, 'enrich_locations')}/rejects")
    return filter_excluded_boroughs(labelled, P.TRIP_BOROUGHS, P.EXCLUDED_BOROUGHS)


def time_features(spark: SparkSession, root: str) -> DataFrame:
    """Duration, calendar parts and speed of every in-period trip."""
    return add_time_features(_standard_period(spark, root)).select(
        "start_time",
        "end_time",
        "distance_miles",
        "trip_duration_min",
        "hour_of_day",
        "day_of_week",
        "date",
        "month",
        "speed_mph",
    )


def _weathered(spark: SparkSession, root: str, trips: DataFrame) -> DataFrame:
    lookup = load_weather_lookup(read_weather(spark, root))
    return add_weather(add_time_features(trips), lookup, DEFAULT)


def join_hourly_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each in-period trip with the readings of its pickup hour (exact match)."""
    return _weathered(spark, root, _standard_period(spark, root)).select(
        "hour_of_day", "date", "start_time", "fare", "temperature", "precipitation", "windspeed"
    )


def prune_trip_columns(spark: SparkSession, root: str) -> DataFrame:
    """Fees summed into other_fees; keys, codes and fee columns dropped."""
    return prune_columns(_standard_period(spark, root))


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """The ten model features over labelled, timed and weathered trips."""
    labelled = _label(spark, root, _standard_period(spark, root))
    featured = add_model_features(_weathered(spark, root, labelled))
    return featured.select(
        "fare",
        "tip",
        "distance_miles",
        "trip_duration_min",
        "hour_of_day",
        "day_of_week",
        "precipitation",
        "windspeed",
        "pickup_zone",
        "dropoff_zone",
        "is_weekend",
        "is_night",
        "is_rush_hour",
        "tip_percent",
        "fare_per_mile",
        "tipped",
        "fare_per_min",
        "is_raining",
        "bad_weather",
        "route",
    )


def _written_heatmap(table: DataFrame, x: str, y: str, value: str, agg: str) -> DataFrame:
    spark = table.sparkSession
    schema = table.schema
    path = write_heatmap_csv(table, new_work_folder(spark, "heatmaps"), x, y, value, agg)
    return spark.read.schema(schema).option("header", True).csv(path)


def _period_cells(spark: SparkSession, root: str) -> DataFrame:
    trips = in_period(read_trips(spark, root), DEFAULT)
    return trips.select(
        fx.hour_of_day("tpep_pickup_datetime").alias("hour_of_day"),
        fx.day_of_week("tpep_pickup_datetime").alias("day_of_week"),
        fx.trip_date("tpep_pickup_datetime").alias("date"),
        "VendorID",
        "payment_type",
        "fare_amount",
        "total_amount",
    )


def heatmap_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare by pickup hour and weekday; written as CSV and read back."""
    t = heatmap(_period_cells(spark, root), "day_of_week", "hour_of_day", "fare_amount", "avg", range(1, 8))
    return _written_heatmap(t, "day_of_week", "hour_of_day", "fare_amount", "avg")


def heatmap_sum(spark: SparkSession, root: str) -> DataFrame:
    """Total amount by vendor and payment type; written as CSV and read back."""
    t = heatmap(_period_cells(spark, root), "payment_type", "VendorID", "total_amount", "sum")
    return _written_heatmap(t, "payment_type", "VendorID", "total_amount", "sum")


def heatmap_count(spark: SparkSession, root: str) -> DataFrame:
    """Fares recorded per pickup day and hour; written as CSV and read back."""
    t = heatmap(_period_cells(spark, root), "hour_of_day", "date", "fare_amount", "count", range(24))
    return _written_heatmap(t, "hour_of_day", "date", "fare_amount", "count")


