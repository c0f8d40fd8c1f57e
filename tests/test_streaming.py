"""Incremental jobs over small landing folders built by the tests."""

import datetime as dt
import glob
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from cabtrail.plans.prepare import PrepareConfig, load_fences, prepare, save_fences
from cabtrail.schemas import RAW_TRIP_SCHEMA, TRAFFIC_SCHEMA
from cabtrail.sources.lookups import load_weather_lookup
from cabtrail.sources.tables import read_trips, read_weather, read_zones
from cabtrail.sources.trips import conform
from cabtrail.streaming import jobs


def fresh() -> str:
    return tempfile.mkdtemp(prefix="cabtrail-stream-", dir="/tmp")


def trip_rows(spark, vendor: int, pickups: list[dt.datetime], source: str, with_cbd: bool = True):
    rows = [(vendor, t, t + dt.timedelta(minutes=12), 1, 2.0, 12.5, 0.75, source) for t in pickups]
    df = spark.createDataFrame(
        rows,
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count bigint, trip_distance double, fare_amount double, cbd_congestion_fee double, source_file string",
    )
    return df if with_cbd else df.drop("cbd_congestion_fee")


def land(df, folder: str) -> None:
    df.coalesce(1).write.mode("errorifexists").parquet(folder)


def test_ingest_loads_each_file_once_across_reruns(spark):
    root = fresh()
    landing, target, ckpt = f"{root}/landing", f"{root}/target", f"{root}/ckpt"
    feb = trip_rows(spark, 2, [dt.datetime(2025, 2, 3, 9)] * 2, "trips_2025-02_s000.parquet")
    jan = trip_rows(spark, 1, [dt.datetime(2025, 1, 5, 8)], "trips_2025-01_s000.parquet", with_cbd=False)
    land(feb, f"{landing}/feb")
    assert jobs.ingest_new_files(spark, landing, target, ckpt).count() == 2
    land(jan, f"{landing}/jan")
    out = jobs.ingest_new_files(spark, landing, target, ckpt)
    again = jobs.ingest_new_files(spark, landing, target, ckpt)
    assert out.count() == again.count() == 3
    assert again.columns == [f.name for f in RAW_TRIP_SCHEMA.fields]
    jan_row = again.filter(F.col("VendorID") == 1).first()
    assert jan_row.cbd_congestion_fee is None and jan_row.fare_amount == 12.5


def test_traffic_stream_keeps_late_readings_and_copies(spark):
    root = fresh()
    landing = f"{root}/landing"

    def reading(rid, when):
        return (rid, 7, 30.0, 60, 0, when, "40.1,-73.9 40.2,-73.8", "Agency", "Alder Point", "Link")

    early = [reading(1, dt.datetime(2025, 3, 1)), reading(2, dt.datetime(2025, 4, 2))]
    late = [reading(3, dt.datetime(2025, 1, 1)), reading(3, dt.datetime(2025, 1, 1)), reading(4, dt.datetime(2025, 3, 31, 23, 59, 59))]
    land(spark.createDataFrame(early, TRAFFIC_SCHEMA), f"{landing}/b0")
    lo, hi = dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 31, 23, 59, 59)
    jobs.stream_traffic_range(spark, landing, f"{root}/out", f"{root}/ckpt", lo, hi)
    land(spark.createDataFrame(late, TRAFFIC_SCHEMA), f"{landing}/b1")
    out = jobs.stream_traffic_range(spark, landing, f"{root}/out", f"{root}/ckpt", lo, hi)
    assert sorted(r.reading_id for r in out.collect()) == [1, 3, 3, 4]


def test_hourly_pickups_count_late_deliveries(spark):
    root = fresh()
    landing = f"{root}/landing"
    zones = spark.createDataFrame([(1, "Alder Point", "Z", "Yellow Zone")], "LocationID int, Borough string, Zone string, service_zone string")
    hour = dt.datetime(2025, 1, 31, 23, 10)
    first = conform(trip_rows(spark, 1, [hour, hour], "trips_2025-01_s000.parquet").withColumn("PULocationID", F.lit(1)))
    late = conform(trip_rows(spark, 1, [hour], "trips_2025-02_s000.parquet").withColumn("PULocationID", F.lit(1)))
    land(first, f"{landing}/a")
    jobs.stream_hourly_pickups(spark, landing, zones, f"{root}/counts", f"{root}/ckpt")
    land(late, f"{landing}/b")
    out = jobs.stream_hourly_pickups(spark, landing, zones, f"{root}/counts", f"{root}/ckpt")
    again = jobs.stream_hourly_pickups(spark, landing, zones, f"{root}/counts", f"{root}/ckpt")
    rows = [tuple(r) for r in again.collect()]
    assert rows == [(dt.datetime(2025, 1, 31, 23), "Alder Point", 3)]
    assert out.count() == 1


def test_files_with_old_time_stamps_are_loaded(spark):
    root = fresh()
    landing, target, ckpt = f"{root}/landing", f"{root}/target", f"{root}/ckpt"
    land(trip_rows(spark, 2, [dt.datetime(2025, 2, 3, 9)], "trips_2025-02_s000.parquet"), f"{landing}/feb")
    assert jobs.ingest_new_files(spark, landing, target, ckpt).count() == 1
    land(trip_rows(spark, 1, [dt.datetime(2025, 1, 5, 8)], "trips_2025-01_s000.parquet"), f"{landing}/jan")
    month_ago = time.time() - 30 * 24 * 3600
    for path in glob.glob(f"{landing}/jan/*.parquet"):
        os.utime(path, (month_ago, month_ago))
    assert jobs.ingest_new_files(spark, landing, target, ckpt).count() == 2


def test_a_file_that_one_task_reads_is_written_by_many(spark, data_dir):
    tables, root = os.path.join(data_dir, "sf0.001"), fresh()
    zones, weather = read_zones(spark, tables), load_weather_lookup(read_weather(spark, tables)).checkpoint()
    land(read_trips(spark, tables), f"{root}/landing/all")
    assert len(glob.glob(f"{root}/landing/all/*.parquet")) == 1
    found = jobs.stream_enrich_trips(spark, f"{root}/landing", zones, weather, f"{root}/out", f"{root}/ckpt")
    loaded = jobs.ingest_new_files(spark, f"{root}/landing", f"{root}/raw", f"{root}/ckpt-raw")
    assert len(found.inputFiles()) == len(loaded.inputFiles()) == spark.sparkContext.defaultParallelism > 1


@pytest.mark.parametrize("backwards", [False, True])
def test_streamed_preparation_equals_the_whole_one(spark, data_dir, backwards):
    # With fences saved from the same trips, landing them file by file gives what one preparation gives.
    tables, root = os.path.join(data_dir, "sf0.001"), fresh()
    trips, weather = read_trips(spark, tables), load_weather_lookup(read_weather(spark, tables)).checkpoint()
    zones, cfg = read_zones(spark, tables), PrepareConfig(zero_iqr="skip")
    whole = prepare(trips, zones, weather, cfg)
    save_fences(spark, whole, f"{root}/fences")
    assert load_fences(spark, f"{root}/fences") == (whole.raw_fences, whole.derived_fences)
    files = sorted((r[0] for r in trips.select("source_file").distinct().collect()), reverse=backwards)
    for i, landed in enumerate((files[: len(files) // 2], files[len(files) // 2 :], [])):
        if landed:
            land(trips.filter(F.col("source_file").isin(landed)), f"{root}/landing/{i}")
        kept = jobs.stream_prepare_trips(spark, f"{root}/landing", zones, weather, f"{root}/fences", f"{root}/out", f"{root}/ckpt", cfg)
    for found, wanted in ((kept, whole.trips), (spark.read.parquet(f"{root}/out/quarantine").drop("batch_id"), whole.quarantine)):
        assert found.count() == wanted.count() > 0
        assert found.exceptAll(wanted).count() == 0


def test_link_status_keeps_the_latest_reading(spark):
    # Made-up readings: a fault, a stalled sensor, one without time, a tie in time, a late one and a copy.
    root, noon = fresh(), dt.datetime(2025, 1, 1, 12)

    def reading(rid, link, minutes, speed=30.0, status=0, borough="Alder Point"):
        when = None if minutes is None else noon + dt.timedelta(minutes=minutes)
        return (rid, link, speed, 60, status, when, "40.1,-73.9", "Agency", borough, " Link ")

    newest = [reading(5, 1, 10, 31.0), reading(6, 1, 10, 32.0, borough=None), reading(9, 1, 20, status=-101), reading(10, 1, 30, 0.0)]
    late = [reading(2, 1, 5), reading(6, 1, 10, 32.0, borough=None), reading(7, 2, None), reading(8, 1, 40, float("nan")), reading(3, 3, 0)]
    for n, batch in enumerate((newest, late, [])):
        if batch:
            land(spark.createDataFrame(batch, TRAFFIC_SCHEMA), f"{root}/landing/{n}")
        found = jobs.stream_link_status(spark, f"{root}/landing", f"{root}/links", f"{root}/ckpt")
    rows = {tuple(r) for r in found.collect()}
    ten = noon + dt.timedelta(minutes=10)
    assert rows == {(1, 6, ten, 32.0, 60, None, " Link "), (3, 3, noon, 30.0, 60, "Alder Point", " Link ")}
