"""Plan shape: broadcast lookups, pushed period filter, pruned scans, compiled methods, no Python."""

import os
import re

import pytest

from cabtrail.operators.quality import Fence
from cabtrail.plans import preparation_jobs, reports
from cabtrail.plans.prepare import DELIVERED, PrepareConfig, enriched_by_raw_pass, prepare_with_fences
from cabtrail.sources.lookups import checked_zone_lookup, load_weather_lookup
from cabtrail.sources.tables import read_trips, read_weather, read_zones
from cabtrail.sources.trips import conform

# The JVM leaves methods with more bytes than this to its interpreter.
COMPILED_BYTES = 8000


def plan(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def largest_method(df) -> int:
    debug = getattr(getattr(df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    codes = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(codes.apply(i)._3().maxMethodCodeSize() for i in range(codes.size()))


@pytest.fixture
def enriched(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    zones, rows = checked_zone_lookup(read_zones(spark, root))
    weather = load_weather_lookup(read_weather(spark, root)).checkpoint()
    return enriched_by_raw_pass(read_trips(spark, root), zones, weather, zone_rows=rows)[1]


def test_enriched_trips_plan(enriched):
    text = plan(enriched.drop(DELIVERED))
    joins = [line for line in text.splitlines() if re.match(r"^\(\d+\) BroadcastHashJoin", line)]
    assert len(joins) == 3
    assert "SortMergeJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in text and "LessThan(tpep_pickup_datetime" in text
    trip_scan = next(line for line in text.splitlines() if line.startswith("ReadSchema") and "tpep_pickup" in line)
    assert "RatecodeID" not in trip_scan and "store_and_fwd_flag" not in trip_scan


def test_trips_judged_by_known_fences_run_as_compiled_code(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    zones, rows = checked_zone_lookup(read_zones(spark, root))
    weather = load_weather_lookup(read_weather(spark, root)).checkpoint()
    # Fences that are limited on both sides need the most code.
    cfg = PrepareConfig()
    fences = [[Fence(r.column, 1.0, 2.0, 1.0, -0.5, 3.5, r.min) for r in rules] for rules in (cfg.raw_rules, cfg.derived_rules)]
    prep = prepare_with_fences(read_trips(spark, root), zones, weather, *fences, cfg, rows)
    # An adaptive plan has no code before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [largest_method(df) for df in (prep.trips, prep.raw_rejects, prep.derived_rejects)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(sizes) < COMPILED_BYTES


def test_prepared_trips_read_the_stored_table_alone(spark, data_dir):
    text = plan(preparation_jobs.prepared_trips(spark, os.path.join(data_dir, "sf0.001")))
    assert "Join" not in text and "Exchange" not in text and text.count("ReadSchema") == 1


def test_generated_methods_are_small_enough_to_compile(spark, data_dir, enriched):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        prep = preparation_jobs.prepared(spark, os.path.join(data_dir, "sf0.001"))
        frames = [enriched, prep.trips, prep.raw_rejects, prep.derived_rejects]
        assert max(map(largest_method, frames)) < COMPILED_BYTES
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_heatmap_shuffles_aggregates_only(spark, data_dir):
    df = reports.tip_percent_by_hour_weekday(spark, os.path.join(data_dir, "sf0.001"))
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2
    assert all("HashAggregate" in lines[i + 1] and "partial_" in lines[i + 1] for i in shuffles)


def test_repeated_trips_are_counted_by_hashes(spark, tmp_path):
    # Made-up rows: two copies, and two rows that differ only in which fee is missing.
    rows = [("f", 1.0, None)] * 2 + [("f", None, 1.0), ("f", 2.0, 0.0), ("f", 2.0, -0.0), ("g", 1.0, None)]
    trips = conform(spark.createDataFrame(rows, "source_file string, extra double, mta_tax double"))
    trips.write.parquet(f"{tmp_path}/trip_records.parquet")
    found = reports.duplicate_trip_rows(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [("f", 2, 2)]
    # Before the shuffle a task holds one short key for each row, not the row.
    assert {int(n) for n in re.findall(r"Keys \[(\d+)\]: \[source_file", plan(found))} == {1, 3}
