"""Table-level jobs of the preparation: each takes a session and the folder of
input tables, and returns the result as a DataFrame.

Jobs that the preparation defines as writing tables write them under a fresh
folder in the session's checkpoint root and return the written table read
back, which also cuts the lineage of what follows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail import functions as fx
from cabtrail.operators.heatmap import heatmap
from cabtrail.operators.quality import fences_frame
from cabtrail.plans.prepare import (
    DELIVERED,
    REASON,
    STAGE,
    PrepareConfig,
    clean_raw,
    outputs_under,
    prepare,
    save_fences,
    surviving,
    write_preparation,
    write_rejects,
)
from cabtrail.schemas import ENRICHED_TRIP_COLUMNS, RAW_TRIP_COLUMNS, RAW_WEATHER_SCHEMA, ZONE_SCHEMA
from cabtrail.session import new_work_folder
from cabtrail.sources.lookups import checked_zone_lookup, load_weather_lookup, read_weather_csv, read_zone_csv
from cabtrail.sources.tables import read_trips, read_weather, read_zones
from cabtrail.sources.trips import scan_trip_files

DEFAULT = PrepareConfig()


def prepared(spark: SparkSession, root: str, cfg: PrepareConfig = DEFAULT, keep_delivered: bool = True):
    """Fit both passes over the tables in ``root``; lazy kept and rejected frames (see ``prepare``).

    The weather lookup is an aggregate of the raw readings; it is written once
    to the checkpoint folder so that each pass broadcasts it from a plain scan.
    """
    weather = load_weather_lookup(read_weather(spark, root)).checkpoint(eager=True)
    zones, zone_rows = checked_zone_lookup(read_zones(spark, root))
    return prepare(read_trips(spark, root), zones, weather, cfg, zone_rows, keep_delivered)


# Names the trips of an earlier preparation in the session's settings.
SAVED_TRIPS = "spark.cabtrail.preparedTrips"


def prepared_trips(spark: SparkSession, root: str, cfg: PrepareConfig = DEFAULT) -> DataFrame:
    """The kept, enriched trips: the input of every trip report.

    They are read from the table that the setting ``spark.cabtrail.preparedTrips`` names, such as the
    ``trips`` that ``write_preparation`` stored.  Without it they are prepared anew, which takes far longer
    than most reports.
    """
    saved = spark.conf.get(SAVED_TRIPS, None)
    if saved:
        return spark.read.parquet(saved).select(*ENRICHED_TRIP_COLUMNS)
    return prepared(spark, root, cfg, keep_delivered=False).trips


def save_prepared_trips(spark: SparkSession, root: str) -> str:
    """Prepare the trips in ``root``, write them with their rejects and fences, and return the path of the trips."""
    return write_preparation(prepared(spark, root), new_work_folder(spark, "prepared_trips")).trips


def save_period_fences(spark: SparkSession, root: str, cfg: PrepareConfig, path: str) -> str:
    """Fit the fences of both passes to the trips of ``cfg``'s period and save them at ``path`` for later deliveries."""
    save_fences(spark, prepared(spark, root, cfg, keep_delivered=False), path)
    return path


def clean_trips_keep_fees(spark: SparkSession, root: str) -> DataFrame:
    """Raw cleaning pass that keeps trips with a toll or fee that most trips don't pay.

    A column whose quartiles are equal has no fences there, only its minimum.
    """
    return clean_trips(spark, root, replace(DEFAULT, zero_iqr="skip"))


def clean_trips(spark: SparkSession, root: str, cfg: PrepareConfig = DEFAULT) -> DataFrame:
    """Raw cleaning pass; writes kept rows and the quarantine as separate tables."""
    prep = clean_raw(read_trips(spark, root), cfg)
    folder = new_work_folder(spark, "clean_trips")
    kept = surviving(prep.judged).select(*RAW_TRIP_COLUMNS)
    kept.write.mode("overwrite").parquet(f"{folder}/kept")
    prep.quarantine.write.mode("overwrite").partitionBy(STAGE).parquet(f"{folder}/quarantine")
    return spark.read.schema(kept.schema).parquet(f"{folder}/kept")


def clean_trips_derived(spark: SparkSession, root: str) -> DataFrame:
    """Derived cleaning pass; writes its rejects with their first failed rule."""
    prep = prepared(spark, root)
    folder = new_work_folder(spark, "clean_trips_derived")
    out = write_preparation(prep, folder)
    return spark.read.parquet(out.trips).select(*ENRICHED_TRIP_COLUMNS)


def prepare_trips(spark: SparkSession, root: str) -> DataFrame:
    """The whole job: writes enriched trips, rejects by stage and fences."""
    prep = prepared(spark, root)
    folder = new_work_folder(spark, "prepare_trips")
    out = write_preparation(prep, folder)
    return spark.read.parquet(out.trips).select(*ENRICHED_TRIP_COLUMNS)


def trip_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected in-period row as delivered, with stage and first failed rule.

    Only the reject tables are written; a stage that rejects nothing leaves no file.
    """
    prep = prepared(spark, root)
    out = outputs_under(new_work_folder(spark, "trip_quarantine"))
    write_rejects(prep, out)
    raw = spark.read.schema(prep.raw_rejects.schema).parquet(out.raw_rejects).select(*RAW_TRIP_COLUMNS, STAGE, REASON)
    derived = spark.read.schema(prep.derived_rejects.schema).parquet(out.derived_rejects)
    return raw.unionByName(derived.select(f"{DELIVERED}.*", STAGE, REASON))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per stage and reason, for monitoring a run."""
    q = prepared(spark, root).quarantine
    return q.groupBy(STAGE, REASON).agg(F.count(F.lit(1)).alias("rows"))


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Fences of the raw pass: quartiles, range, limits and minimum per column."""
    prep = clean_raw(read_trips(spark, root), DEFAULT)
    return fences_frame(spark, prep.raw_fences)


def preparation_fences(spark: SparkSession, root: str) -> DataFrame:
    """Fences of both passes, with the pass each belongs to."""
    return prepared(spark, root, keep_delivered=False).fences()


def fare_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Average fare by pickup hour and weekday over trips kept by the raw pass."""
    kept = surviving(clean_raw(read_trips(spark, root), DEFAULT).judged)
    cells = kept.select(
        fx.hour_of_day("tpep_pickup_datetime").alias("hour_of_day"),
        fx.day_of_week("tpep_pickup_datetime").alias("day_of_week"),
        "fare_amount",
    )
    return heatmap(cells, "day_of_week", "hour_of_day", "fare_amount", "avg", values=range(1, 8))


def _read_lookup(spark: SparkSession, path: str, csv_reader, parquet_schema) -> DataFrame:
    if path.lower().rstrip("/").endswith(".csv"):
        return csv_reader(spark, path)
    return spark.read.schema(parquet_schema).parquet(path)


def prepare_trip_files(
    spark: SparkSession,
    trip_paths: list[str],
    zone_path: str,
    weather_path: str,
    output_root: str,
    cfg: PrepareConfig = DEFAULT,
    partition_by_date: bool = False,
):
    """Prepare monthly trip files with zone and weather lookups given as paths.

    Lookups may be CSV (with a header) or Parquet.  Writes the enriched trips,
    the rejects of each stage and the fences under ``output_root`` and returns
    the written locations with the fences of both passes.
    """
    trips = scan_trip_files(spark, trip_paths)
    zones, zone_rows = checked_zone_lookup(_read_lookup(spark, zone_path, read_zone_csv, ZONE_SCHEMA))
    weather = load_weather_lookup(_read_lookup(spark, weather_path, read_weather_csv, RAW_WEATHER_SCHEMA))
    prep = prepare(trips, zones, weather.checkpoint(eager=True), cfg, zone_rows)
    return write_preparation(prep, output_root, partition_by_date), prep.raw_fences, prep.derived_fences
