"""Reports over prepared trips and checks of the raw inputs.

Wide reports use the heatmap operator with known axis domains (hours,
weekdays, months, flags), which saves the value-discovery job; long reports
are plain grouped aggregates.  All aggregate with map-side partial
aggregation, so a hot key (one zone holding a tenth of all trips) costs one
partial row per input partition, not a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cabtrail import presets as P
from cabtrail.operators.enrich import sized_for_join
from cabtrail.operators.heatmap import heatmap
from cabtrail.operators.quality import missing_required
from cabtrail.plans.preparation_jobs import prepared_trips
from cabtrail.plans.prepare import in_period, PrepareConfig
from cabtrail.session import new_work_folder
from cabtrail.sources import lookups
from cabtrail.sources.tables import read_trips, read_weather, read_zones
from cabtrail.sources.snapshots import read_csv_snapshot, write_csv_snapshot
from cabtrail.functions.time import local_time

HOURS = range(24)
WEEKDAYS = range(1, 8)
MONTHS = range(1, 4)
FLAGS = range(2)


def tip_percent_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Mean tip percent by pickup hour (rows) and weekday 1 = Monday .. 7 = Sunday (columns)."""
    return heatmap(prepared_trips(spark, root), "day_of_week", "hour_of_day", "tip_percent", "avg", WEEKDAYS)


def duration_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Mean trip minutes by pickup hour and weekday."""
    return heatmap(prepared_trips(spark, root), "day_of_week", "hour_of_day", "trip_duration_min", "avg", WEEKDAYS)


def speed_by_borough_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed by pickup borough (rows, exact text) and pickup hour (columns)."""
    return heatmap(prepared_trips(spark, root), "hour_of_day", "pickup_borough", "speed_mph", "avg", HOURS)


def fare_by_weather_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare by bad-weather flag and pickup hour, to compare bad and normal weather."""
    return heatmap(prepared_trips(spark, root), "hour_of_day", "bad_weather", "fare", "avg", HOURS)


def rain_speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed by rain flag and pickup hour."""
    return heatmap(prepared_trips(spark, root), "hour_of_day", "is_raining", "speed_mph", "avg", HOURS)


def zone_fare_per_mile_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare per mile by pickup zone name and month; a name on several IDs is one row."""
    return heatmap(prepared_trips(spark, root), "month", "pickup_zone", "fare_per_mile", "avg", MONTHS)


def other_fees_by_month_borough(spark: SparkSession, root: str) -> DataFrame:
    """Total surcharges and fees by pickup borough and month."""
    return heatmap(prepared_trips(spark, root), "month", "pickup_borough", "other_fees", "sum", MONTHS)


def tip_rate_night_weekend(spark: SparkSession, root: str) -> DataFrame:
    """Share of tipped trips by night flag (rows) and weekend flag (columns)."""
    return heatmap(prepared_trips(spark, root), "is_weekend", "is_night", "tipped", "avg", FLAGS)


def revenue_by_vendor_month(spark: SparkSession, root: str) -> DataFrame:
    """Total fare by vendor code and month."""
    return heatmap(prepared_trips(spark, root), "month", "driver_id", "fare", "sum", MONTHS)


def passengers_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trips by passenger count and pickup hour; NULL where a pair has no trips."""
    return heatmap(prepared_trips(spark, root), "hour_of_day", "passenger_count", "fare", "count", HOURS)


def borough_flow_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean fare per (pickup borough, dropoff borough), long form."""
    return (
        prepared_trips(spark, root)
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("avg_fare"))
    )


def route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean fare per zone-to-zone route string."""
    return (
        prepared_trips(spark, root)
        .groupBy("route")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("avg_fare"))
    )


def airport_trips_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Airport pickups per hour and weekday, long form."""
    return (
        prepared_trips(spark, root)
        .filter(F.col("pickup_service_zone") == "Airports")
        .groupBy("hour_of_day", "day_of_week")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("avg_fare"))
    )


def hourly_demand_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean fare and the hour's weather per pickup date and hour."""
    return (
        prepared_trips(spark, root)
        .groupBy("date", "hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare").alias("avg_fare"),
            F.max("temperature").alias("temperature"),
            F.max("precipitation").alias("precipitation"),
            F.max("windspeed").alias("windspeed"),
        )
    )


def write_trips_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Prepared trips written as a Parquet table partitioned by date, read back."""
    trips = prepared_trips(spark, root)
    path = f"{new_work_folder(spark, 'trips_by_date')}/trips"
    # Rows of a date meet in one task, or a few for a large date, so that each date has few files.
    by_date = trips.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "static")
    by_date.partitionBy("date").parquet(path)
    return spark.read.schema(trips.schema).parquet(path).select(*trips.columns)


def unmatched_locations(spark: SparkSession, root: str) -> DataFrame:
    """In-period trips per role and location ID that has no zone (NULL included)."""
    trips = in_period(read_trips(spark, root), PrepareConfig())
    zones, zone_rows = lookups.checked_zone_lookup(read_zones(spark, root))
    zones = sized_for_join(zones.select("LocationID"), zone_rows)
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
            )
        ).alias("e")
    ).select("e.role", "e.location_id")
    # Count first (partial aggregation collapses hot IDs), then anti-join the
    # few distinct IDs against the small zone table.
    counted = ends.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    return counted.join(zones, counted["location_id"] == zones["LocationID"], "left_anti")


_FILE_MONTH = r"(\d{4}-\d{2})"


def late_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose delivery file month differs from the pickup month (or no pickup)."""
    trips = read_trips(spark, root)
    file_month = F.regexp_extract("source_file", _FILE_MONTH, 1)
    pickup_month = F.date_format("tpep_pickup_datetime", "yyyy-MM")
    return (
        trips.select("source_file", file_month.alias("file_month"), pickup_month.alias("pickup_month"))
        .filter(F.col("pickup_month").isNull() | (F.col("pickup_month") != F.col("file_month")))
        .groupBy("source_file", "pickup_month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, NaNs and negatives per raw trip column, from one aggregate."""
    trips = read_trips(spark, root)
    aggs, spec = [F.count(F.lit(1)).alias("rows")], []
    for i, f in enumerate(trips.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        is_numeric = isinstance(f.dataType, T.NumericType)
        if is_double:
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan{i}"))
        if is_numeric:
            neg = (c < 0) & ~F.isnan(c) if is_double else c < 0
            aggs.append(F.count_if(neg).alias(f"neg{i}"))
        spec.append((i, f.name, is_double, is_numeric))
    wide = trips.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("rows").alias("rows"),
            F.col(f"n{i}").alias("nulls"),
            (F.col(f"nan{i}") if is_double else F.lit(None).cast("bigint")).alias("nans"),
            (F.col(f"neg{i}") if is_numeric else F.lit(None).cast("bigint")).alias("negatives"),
        )
        for i, name, is_double, is_numeric in spec
    ]
    return wide.select(F.inline(F.array(*entries)))


def file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery file: rows, rows in the period, in-period rows missing a required value."""
    trips = read_trips(spark, root)
    c = F.col("tpep_pickup_datetime")
    inside = (c >= local_time(P.PERIOD_START)) & (c < local_time(P.PERIOD_END))
    missing = missing_required(trips, P.RAW_REQUIRED).isNotNull()
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(inside).alias("in_period"),
        F.count_if(inside & missing).alias("missing_required"),
    )


def zone_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Zone names held by two or more zone IDs, with the IDs in ascending order."""
    zones = read_zones(spark, root).filter(F.col("Zone").isNotNull())
    return (
        zones.groupBy(F.col("Zone").alias("zone"))
        .agg(F.count("LocationID").alias("ids"), F.array_sort(F.collect_list("LocationID")).alias("location_ids"))
        .filter(F.col("ids") > 1)
    )


def load_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup in declared types; fails on a NULL or repeated LocationID."""
    return lookups.load_zone_lookup(read_zones(spark, root))


def load_weather_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The weather lookup; unreadable rows are written to a quarantine table."""
    raw = read_weather(spark, root)
    folder = new_work_folder(spark, "weather_lookup")
    lookups.unreadable_weather_rows(raw).write.mode("overwrite").parquet(f"{folder}/rejects")
    return lookups.load_weather_lookup(raw)


def weather_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours of the trip period with no weather reading or with several."""
    return lookups.weather_gaps(read_weather(spark, root), P.PERIOD_START, P.PERIOD_END)


def lookup_csv_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup stored as a CSV snapshot and read back unchanged."""
    zones = read_zones(spark, root)
    path = f"{new_work_folder(spark, 'zone_snapshot')}/taxi_zones_csv"
    write_csv_snapshot(zones, path)
    return read_csv_snapshot(spark, path, zones.schema)


def duplicate_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows that repeat another row exactly: per file, the repeated rows and extra copies.

    Rows are told apart by 128 bits of hashes over every column and its NULLs, so a task holds a few dozen
    bytes for each row it counts, not all 21 values.  Copies are counted inside each task
    before the shuffle.
    """
    trips = read_trips(spark, root)
    # Hashes pass over NULLs, so where they stand is hashed too.
    parts = [F.col(c) for c in trips.columns] + [F.isnull(c) for c in trips.columns]
    keys = trips.select("source_file", F.xxhash64(*parts).alias("a"), F.xxhash64(*reversed(parts)).alias("b"))
    groups = keys.groupBy("source_file", "a", "b").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return groups.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("repeated_rows"),
        F.sum(F.col("copies") - 1).alias("extra_copies"),
    )


TOP_ZONES = 10


def top_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """The pickup zones with the most prepared trips, with their revenue and rank.

    Trips are counted per borough and zone name: prepared trips no longer hold
    zone IDs, so IDs that share a name count as one zone (partial aggregation absorbs a zone holding a
    large share of trips); only the per-zone totals are ranked.
    """
    per_zone = (
        prepared_trips(spark, root)
        .groupBy("pickup_borough", "pickup_zone")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fare_total"))
    )
    ranked = per_zone.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("trips"), F.asc_nulls_last("pickup_zone"), F.asc("pickup_borough")))
    )
    return ranked.filter(F.col("rank") <= TOP_ZONES)
