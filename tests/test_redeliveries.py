"""Corrected deliveries replace the faulty ones, whatever the order in which they come."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cabtrail.plans.prepare import Preparation, PrepareConfig, bounds_only, prepare_rowwise, save_fences
from cabtrail.plans.redeliveries import load_trip_versions, read_newest
from cabtrail.sources.lookups import load_weather_lookup
from cabtrail.sources.tables import read_trips, read_weather, read_zones


def same_rows(found, wanted):
    assert found.count() == wanted.count() > 0
    assert found.exceptAll(wanted.select(*found.columns)).count() == 0


@pytest.mark.parametrize("order", [["faulty", "corrected", "faulty"], ["corrected", "faulty", "corrected"]])
def test_newest_versions_alone_remain(spark, data_dir, order):
    tables = os.path.join(data_dir, "sf0.001")
    target = tempfile.mkdtemp(prefix="redeliveries-", dir="/tmp")
    trips, zones = read_trips(spark, tables), read_zones(spark, tables)
    weather = load_weather_lookup(read_weather(spark, tables)).checkpoint()
    cfg = PrepareConfig()
    fences = bounds_only(cfg.raw_rules), bounds_only(cfg.derived_rules)
    save_fences(spark, Preparation(trips, None, *fences), f"{target}/fences")
    # Made-up fault: the first version of every file lacks a vendor and has one passenger in each trip.
    february = F.col("source_file").contains("2025-02")
    faulty = trips.filter("VendorID <> 1").withColumn("passenger_count", F.lit(1).cast("long"))
    sent = {"faulty": faulty.withColumn("version", F.lit(1)), "corrected": trips.filter(february).withColumn("version", F.lit(2))}
    for name in order:
        load_trip_versions(sent[name], zones, weather, f"{target}/fences", f"{target}/out", cfg)
    assert len(os.listdir(f"{target}/out/trips")) == 2

    latest = trips.filter(february).unionByName(faulty.filter(~february))
    wanted = prepare_rowwise(latest, zones, weather, cfg)
    found = read_newest(spark, f"{target}/out")
    same_rows(found.drop("source_file", "version"), wanted.trips)
    assert found.filter((F.col("version") == 2) != february).count() == 0
    same_rows(read_newest(spark, f"{target}/out", "quarantine").drop("version"), wanted.quarantine)

    # A load that was stopped before it finished leaves rows that nobody reads.
    before = found.count()
    found.drop("version").write.parquet(f"{target}/out/trips/load=run-stopped")
    assert read_newest(spark, f"{target}/out").count() == before
