"""The incremental jobs: loading and preparing trip files, hourly pickups, and the traffic feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.functions.time import hour_start, local_time
from cabtrail.operators.enrich import MAX_BROADCAST_ROWS, check_lookup, sized_for_join
from cabtrail.plans.prepare import PrepareConfig, load_fences, prepare_rowwise, prepare_with_fences, shared_out
from cabtrail.schemas import ENRICHED_TRIP_COLUMNS, ENRICHED_TRIP_SCHEMA, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, TRAFFIC_SCHEMA
from cabtrail.sources.traffic import is_usable_reading, traffic_range_extract
from cabtrail.sources.trips import conform
from cabtrail.streaming.runner import landing_stream, run_available


def ingest_new_files(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append newly landed trip files to the raw trip table (Parquet) and return it.

    The file source remembers which files it has read, and the Parquet sink
    records each committed micro-batch, so every landed file is loaded once
    and whole.  Columns are matched by name; one a file lacks is NULL.
    """
    trips = shared_out(landing_stream(spark, landing, RAW_TRIP_SCHEMA, pattern, max_files_per_trigger))
    writer = trips.select(*RAW_TRIP_COLUMNS).writeStream.format("parquet").outputMode("append")
    run_available(writer, checkpoint, target)
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(target)


def stream_traffic_range(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    lo: dt.datetime,
    hi: dt.datetime,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep readings with ``lo <= data_as_of <= hi`` from the feed, appended to Parquet.

    The filter is stateless, so a reading published late is kept like any
    other (no watermark drops it); republished copies stay separate rows.
    """
    readings = landing_stream(spark, landing, TRAFFIC_SCHEMA, pattern, max_files_per_trigger)
    writer = traffic_range_extract(readings, lo, hi).writeStream.format("parquet").outputMode("append")
    run_available(writer, checkpoint, target)
    return spark.read.schema(TRAFFIC_SCHEMA).parquet(target)


def stream_enrich_trips(
    spark: SparkSession,
    landing: str,
    zones: DataFrame,
    weather_lookup: DataFrame,
    target: str,
    checkpoint: str,
    cfg: PrepareConfig = PrepareConfig(),
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Enrich trip files as they land with the row-wise preparation stages.

    Zones and weather are static lookups, checked once and broadcast to every
    micro-batch; kept trips are appended in the 33 enriched columns.
    """
    zone_rows = check_lookup(zones, ["LocationID"], "zone lookup")
    weather_rows = check_lookup(weather_lookup, ["date", "hour_of_day"], "weather lookup")
    trips = landing_stream(spark, landing, RAW_TRIP_SCHEMA, pattern, max_files_per_trigger)
    prep = prepare_rowwise(trips, zones, weather_lookup, cfg, zone_rows, weather_rows)
    writer = prep.trips.writeStream.format("parquet").outputMode("append")
    run_available(writer, checkpoint, target)
    return spark.read.parquet(target).select(*ENRICHED_TRIP_COLUMNS)


def _write_updates(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, replaced if the batch is run again after
        # a failure, so each batch's updates are stored exactly once.
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def latest_counts(spark: SparkSession, target: str, keys: list[str], value: str) -> DataFrame:
    """The newest running value per key from the stored micro-batch updates."""
    updates = spark.read.parquet(target)
    return updates.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def stream_hourly_pickups(
    spark: SparkSession,
    landing: str,
    zones: DataFrame,
    target: str,
    checkpoint: str,
    cfg: PrepareConfig = PrepareConfig(),
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Running trip counts per pickup hour and borough over landing trip files.

    A stateful streaming aggregate keeps one count per (hour, borough) in the
    state store, so a trip delivered late in a later file still adds to its
    hour.  Each micro-batch stores the counts it changed; the result is the
    newest count per key.
    """
    rows = check_lookup(zones, ["LocationID"], "zone lookup")
    side = sized_for_join(
        conform(zones, zones.schema).select(F.col("LocationID").alias("__zone_id"), F.col("Borough").alias("pickup_borough")),
        rows,
        max_broadcast_rows,
    )
    c = F.col("tpep_pickup_datetime")
    trips = landing_stream(spark, landing, RAW_TRIP_SCHEMA, pattern, max_files_per_trigger).filter(
        (c >= local_time(cfg.period_start)) & (c < local_time(cfg.period_end))
    )
    labelled = trips.join(side, trips["PULocationID"] == side["__zone_id"], "left")
    counts = labelled.groupBy(hour_start("tpep_pickup_datetime").alias("hour_start"), "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_write_updates(target))
    run_available(writer, checkpoint)
    return latest_counts(spark, target, ["hour_start", "pickup_borough"], "trips")



def _write_prepared(spark_paths, lookups, fences, cfg):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Folders are replaced if the batch runs again after a failure, so each row is stored once.
        prep = prepare_with_fences(batch, lookups[0], lookups[1], *fences, cfg, *lookups[2:])
        for table, path in zip((prep.trips, prep.quarantine), spark_paths):
            table.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def stream_prepare_trips(
    spark: SparkSession,
    landing: str,
    zones: DataFrame,
    weather_lookup: DataFrame,
    fences: str,
    target: str,
    checkpoint: str,
    cfg: PrepareConfig = PrepareConfig(),
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Prepare trip files fully as they land, with the fences saved at ``fences`` by an earlier preparation.

    Nothing is fitted on landed rows, so published trips never change and the order of the files
    doesn't matter.  Kept trips go to ``target/trips`` and rejected rows, as delivered and with stage and
    reason, to ``target/quarantine``; together they are the landed rows of the period.  Returns the kept trips.
    """
    zone_rows = check_lookup(zones, ["LocationID"], "zone lookup")
    weather_rows = check_lookup(weather_lookup, ["date", "hour_of_day"], "weather lookup")
    write = _write_prepared(
        (f"{target}/trips", f"{target}/quarantine"),
        (zones, weather_lookup, zone_rows, weather_rows),
        load_fences(spark, fences),
        cfg,
    )
    trips = landing_stream(spark, landing, RAW_TRIP_SCHEMA, pattern, max_files_per_trigger)
    run_available(trips.writeStream.foreachBatch(write), checkpoint)
    return spark.read.schema(ENRICHED_TRIP_SCHEMA).parquet(f"{target}/trips").select(*ENRICHED_TRIP_COLUMNS)


LINK_STATUS = ["data_as_of", "reading_id", "speed", "travel_time", "borough", "link_name"]


def stream_link_status(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The latest usable reading of every road link from the landing traffic feed.

    State holds one reading for each link: that with the latest time, then the highest ID.  A late
    reading or a republished copy is never greater, so it changes nothing.  Each micro-batch stores
    the links it changed; the greatest reading stored for a link is its current one.
    """
    readings = landing_stream(spark, landing, TRAFFIC_SCHEMA, pattern, max_files_per_trigger)
    usable = readings.filter(is_usable_reading() & F.col("data_as_of").isNotNull())
    latest = usable.groupBy("link_id").agg(F.max(F.struct(*LINK_STATUS)).alias("reading"))
    run_available(latest.writeStream.outputMode("update").foreachBatch(_write_updates(target)), checkpoint)
    stored = spark.read.parquet(target).groupBy("link_id").agg(F.max("reading").alias("reading"))
    return stored.select("link_id", *[f"reading.{c}" for c in ("reading_id", "data_as_of", *LINK_STATUS[2:])])
