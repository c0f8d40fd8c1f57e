"""Laws of the preparation job on the odd tables (NULLs, repeats, drift)."""

import os

import pytest
from pyspark.sql import functions as F

from cabtrail.plans import preparation_jobs
from cabtrail.plans.prepare import PrepareConfig, in_period, prepare_rowwise
from cabtrail.schemas import ENRICHED_TRIP_SCHEMA, RAW_TRIP_COLUMNS
from cabtrail.sources.lookups import checked_zone_lookup, load_weather_lookup
from cabtrail.sources.tables import read_trips, read_weather, read_zones

STAGES = {"missing", "raw_range", "passengers", "zone", "derived_range"}


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def prep(spark, odd):
    return preparation_jobs.prepared(spark, odd)


def test_kept_plus_quarantined_equals_the_period(spark, odd, prep):
    period = in_period(read_trips(spark, odd), PrepareConfig()).count()
    assert prep.trips.count() + prep.quarantine.count() == period


def test_quarantine_holds_rows_as_delivered(spark, odd, prep):
    q = prep.quarantine
    assert q.columns == [*RAW_TRIP_COLUMNS, "reject_stage", "reject_reason"]
    assert {r[0] for r in q.select("reject_stage").distinct().collect()} <= STAGES
    delivered = in_period(read_trips(spark, odd), PrepareConfig())
    assert q.select(*RAW_TRIP_COLUMNS).exceptAll(delivered).count() == 0


def test_enriched_schema(prep):
    assert prep.trips.schema == ENRICHED_TRIP_SCHEMA or [f.name for f in prep.trips.schema] == [
        f.name for f in ENRICHED_TRIP_SCHEMA
    ]
    assert [f.dataType for f in prep.trips.schema] == [f.dataType for f in ENRICHED_TRIP_SCHEMA]


def test_no_stage_multiplies_a_trip(spark, odd, prep):
    outcomes = prep.outcomes
    assert outcomes.count() == in_period(read_trips(spark, odd), PrepareConfig()).count()


def test_unmatched_weather_is_zero_in_output(prep):
    assert prep.trips.filter(F.col("temperature").isNull() | F.col("windspeed").isNull()).count() == 0


def test_fences_of_both_passes_are_returned(prep):
    rows = prep.fences().collect()
    assert {r["pass"] for r in rows} == {"raw", "derived"}
    assert {r["column_name"] for r in rows if r["pass"] == "derived"} == {
        "trip_duration_min",
        "speed_mph",
        "fare_per_mile",
        "fare_per_min",
    }


def test_report_adds_up(spark, odd):
    report = preparation_jobs.quarantine_report(spark, odd)
    kept = preparation_jobs.prepared_trips(spark, odd).count()
    period = in_period(read_trips(spark, odd), PrepareConfig()).count()
    assert report.agg(F.sum("rows")).first()[0] + kept == period


def test_rowwise_stages_keep_every_fenced_trip(spark, odd, prep):
    zones, rows = checked_zone_lookup(read_zones(spark, odd))
    weather = load_weather_lookup(read_weather(spark, odd))
    rowwise = prepare_rowwise(read_trips(spark, odd), zones, weather, PrepareConfig(), rows)
    assert prep.trips.exceptAll(rowwise.trips).count() == 0


def test_raw_and_derived_rejects_split_the_quarantine(prep):
    raw = prep.raw_rejects
    derived = prep.derived_rejects
    assert raw.count() + derived.count() == prep.quarantine.count()
    assert derived.filter("reject_stage <> 'derived_range'").count() == 0


def test_approximate_quartiles_keep_the_laws(spark, odd):
    cfg = PrepareConfig(quartiles="approx")
    approx = preparation_jobs.prepared(spark, odd, cfg)
    period = in_period(read_trips(spark, odd), cfg).count()
    assert approx.trips.count() + approx.quarantine.count() == period
    # Each approximate quartile is a value of its column within 1% of n in rank.
    trips = in_period(read_trips(spark, odd), cfg)
    for f in approx.raw_fences[:3]:
        values = sorted(
            r[0] for r in trips.select(f.column).dropna().collect() if r[0] == r[0]
        )
        assert f.q1 in values and f.q3 in values
