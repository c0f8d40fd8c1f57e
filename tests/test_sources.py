"""Round trips of sources and sinks through fresh folders."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cabtrail.operators.heatmap import heatmap, write_heatmap_csv
from cabtrail.plans.prepare import write_preparation
from cabtrail.plans import preparation_jobs
from cabtrail.schemas import RAW_TRIP_SCHEMA, WEATHER_PAYLOAD_SCHEMA, ZONE_SCHEMA
from cabtrail.sources.lookups import (
    LookupColumnError,
    load_weather_lookup,
    read_weather_csv,
    read_zone_csv,
    refresh_weather,
    unreadable_weather_rows,
    weather_gaps,
)
from cabtrail.sources.payloads import invalid_payloads, weather_json_to_rows
from cabtrail.sources.snapshots import SECONDS, read_csv_snapshot, write_csv_snapshot
from cabtrail.sources.traffic import area_hourly_speed
from cabtrail.sources.trips import scan_trip_files, union_by_name


def fresh() -> str:
    return tempfile.mkdtemp(prefix="cabtrail-test-", dir="/tmp")


def test_scan_unions_drifting_files_by_name(spark):
    root = fresh()
    spark.createDataFrame([(1, 2.0)], "VendorID int, fare_amount double").write.parquet(f"{root}/a")
    spark.createDataFrame([(3.5, 2)], "fare_amount double, VendorID int").write.parquet(f"{root}/b")
    spark.createDataFrame([(7, 1)], "VendorID int, passenger_count int").write.parquet(f"{root}/c")
    out = scan_trip_files(spark, [f"{root}/a", f"{root}/b", f"{root}/c"])
    assert out.columns == [f.name for f in RAW_TRIP_SCHEMA.fields]
    rows = sorted((r.VendorID, r.fare_amount, r.passenger_count) for r in out.collect())
    assert rows == [(1, 2.0, None), (2, 3.5, None), (7, None, 1)]
    with pytest.raises(ValueError):
        scan_trip_files(spark, [])


def test_scan_reads_drifting_types_and_exact_names(spark):
    root = fresh()
    spark.createDataFrame([(1, 2, 3.0)], "VendorID int, fare_amount bigint, passenger_count double").write.parquet(f"{root}/a")
    spark.createDataFrame([(2, 2.5, 4)], "VendorID int, fare_amount double, passenger_count bigint").write.parquet(f"{root}/b")
    spark.createDataFrame([(3, 9.0)], "VendorID int, FARE_AMOUNT double").write.parquet(f"{root}/c")
    out = scan_trip_files(spark, [f"{root}/a", f"{root}/b", f"{root}/c"])
    assert out.schema.simpleString() == RAW_TRIP_SCHEMA.simpleString()
    rows = sorted((r.VendorID, r.fare_amount, r.passenger_count) for r in out.collect())
    assert rows == [(1, 2.0, 3), (2, 2.5, 4), (3, None, None)]


def test_weather_replies_with_text_around_the_object_are_invalid(spark):
    # Made-up replies: one whole, the others with something behind the object.
    good = '{"hourly": {"time": ["2025-01-01T00:00"], "temperature_2m": [1.5], "precipitation": [0], "windspeed_10m": [3]}}'
    t = dt.datetime(2025, 1, 1)
    replies = [good, good + " stray", good + "," + good, good + "]", " " + good + "\n", "", "7", good + ',"next":1', good + ',"reply":1}']
    df = spark.createDataFrame([(i, t, 40.7, -74.0, r) for i, r in enumerate(replies)], WEATHER_PAYLOAD_SCHEMA)
    assert sorted(r.payload_id for r in weather_json_to_rows(df).collect()) == [0, 4]
    assert sorted(r.payload_id for r in invalid_payloads(df).collect()) == [1, 2, 3, 5, 6, 7, 8]


def test_union_by_name_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([("y", 1), ("y", 1)], "c string, a int")
    out = union_by_name([a, b])
    assert out.columns == ["a", "b", "c"] and out.count() == 3


def test_csv_snapshot_round_trip_keeps_text_exactly(spark):
    # Made-up zone rows with awkward text: spaces, case, slashes, accents, commas, quotes.
    rows = [(1, "N/A", "  Spaced  ", None), (2, "unknown", "Zoë, \"Q\"", ""), (3, None, None, "Boro Zone ")]
    df = spark.createDataFrame(rows, ZONE_SCHEMA)
    path = f"{fresh()}/zones"
    write_csv_snapshot(df, path)
    write_csv_snapshot(df, path)
    back = read_csv_snapshot(spark, path, ZONE_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_heatmap_csv_path_names_axes_value_and_aggregate(spark):
    df = spark.createDataFrame([(1, 2, 3.0)], "y int, x int, v double")
    root = fresh()
    table = heatmap(df, "x", "y", "v", "sum")
    path = write_heatmap_csv(table, root, "x", "y", "v", "sum")
    assert path == os.path.join(root, "heatmap_v_sum_by_y_and_x") and ":" not in path
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["y", "2"]


def test_weather_replies(spark):
    # Made-up replies: a valid one, one cut off, one with unequal arrays, and a NULL payload.
    good = '{"hourly":{"time":["2025-01-01T00:00","2025-01-01T01:00"],"temperature_2m":[1.5,null],"precipitation":[0.0,0.2],"windspeed_10m":[3.0,20.0]},"timezone":"x"}'
    cut = '{"hourly":{"time":["2025-01-01T00:00"'
    uneven = '{"hourly":{"time":["2025-01-01T00:00"],"temperature_2m":[1.0,2.0],"precipitation":[0.0],"windspeed_10m":[1.0]}}'
    t = dt.datetime(2025, 1, 2)
    df = spark.createDataFrame(
        [(1, t, 40.7, -74.0, good), (2, t, 40.7, -74.0, cut), (3, t, 40.7, -74.0, uneven), (4, t, 40.7, -74.0, None)],
        WEATHER_PAYLOAD_SCHEMA,
    )
    rows = sorted(tuple(r) for r in weather_json_to_rows(df).collect())
    assert rows == [(1, dt.datetime(2025, 1, 1, 0), 1.5, 0.0, 3.0), (1, dt.datetime(2025, 1, 1, 1), None, 0.2, 20.0)]
    assert sorted(r.payload_id for r in invalid_payloads(df).collect()) == [2, 3, 4]


def test_weather_lookup_means_repeats_and_drops_unreadable(spark):
    rows = [
        ("2025-01-01 00:00:00", 1.0, 0.0, 1.0),
        ("2025-01-01 00:00:00", 1.0, 0.0, 1.0),
        ("2025-01-01T00:00", 3.0, None, 1.0),
        ("2025-02-30 03:00:00", 9.0, 9.0, 9.0),
        ("n/a", 9.0, 9.0, 9.0),
    ]
    df = spark.createDataFrame(rows, "time string, temperature double, precipitation double, windspeed double")
    (row,) = load_weather_lookup(df).collect()
    assert (row.date, row.hour_of_day, row.temperature, row.precipitation) == (dt.date(2025, 1, 1), 0, 2.0, 0.0)
    assert unreadable_weather_rows(df).count() == 2
    gaps = {(r.hour, r.issue, r.rows) for r in weather_gaps(df, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 2)).collect()}
    assert gaps == {(dt.datetime(2025, 1, 1, 0), "repeated", 3), (dt.datetime(2025, 1, 1, 1), "missing", 0)}


def test_preparation_outputs_overwrite_and_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    prep = preparation_jobs.prepared(spark, root)
    out_root = fresh()
    write_preparation(prep, out_root, partition_by_date=True)
    out = write_preparation(prep, out_root, partition_by_date=True)
    back = spark.read.parquet(out.trips).select(*prep.trips.columns)
    assert back.count() == prep.trips.count()
    assert back.exceptAll(prep.trips).count() == 0
    assert dict(back.dtypes)["date"] == "date"
    raw = spark.read.parquet(out.raw_rejects)
    derived = spark.read.parquet(out.derived_rejects)
    assert raw.count() + derived.count() == prep.quarantine.count()


def test_prepare_from_paths_with_csv_lookups(spark, data_dir):
    from cabtrail.sources.tables import read_weather, read_zones, table_path

    root = os.path.join(data_dir, "sf0.001")
    work = fresh()
    zones_csv, weather_csv = f"{work}/zones.csv", f"{work}/weather.csv"
    keep_spaces = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    read_zones(spark, root).write.options(**keep_spaces).csv(zones_csv)
    read_weather(spark, root).write.options(**keep_spaces).csv(weather_csv)
    outputs, raw_fences, derived_fences = preparation_jobs.prepare_trip_files(
        spark, [table_path(root, "trip_records")], zones_csv, weather_csv, f"{work}/out"
    )
    expected = preparation_jobs.prepared_trips(spark, root)
    written = spark.read.parquet(outputs.trips)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    assert len(raw_fences) == 11 and len(derived_fences) == 4


def test_lookup_columns_are_found_by_name_in_each_file(spark, tmp_path):
    # Made-up zones; an empty cell is NULL, quotes keep an empty text and outer spaces.
    (tmp_path / "a.csv").write_text('Zone,extra,Borough,LocationID,service_zone\nHill,x,North,7,""\nLake,y,South,none,\n')
    (tmp_path / "b.csv").write_text("LocationID,service_zone,Borough,Zone\n8,S, East ,\"Bay, N/A\"\n")
    found = read_zone_csv(spark, f"file://{tmp_path}")
    assert found.schema.simpleString() == ZONE_SCHEMA.simpleString()
    assert {tuple(r) for r in found.collect()} == {(7, "North", "Hill", ""), (None, "South", "Lake", None), (8, " East ", "Bay, N/A", "S")}
    (tmp_path / "c.csv").write_text("LocationID,Borough,Zone\n9,West,Dune\n")
    with pytest.raises(LookupColumnError, match="c.csv lacks service_zone"):
        read_zone_csv(spark, f"file://{tmp_path}")
    with pytest.raises(LookupColumnError, match="windspeed"):
        read_weather_csv(spark, f"file://{tmp_path}/b.csv")


def test_later_replies_replace_older_readings(spark, tmp_path):
    # Made-up readings: hour 0 in the lookup only, hour 1 in both, hour 2 in three replies.
    day, hour = dt.datetime(2025, 1, 1), dt.timedelta(hours=1)
    lookup = spark.createDataFrame([(day, 1.0, 0.1, 5.0), (day + hour, 2.0, 0.2, 6.0)], "time timestamp_ntz, temperature double, precipitation double, windspeed double")
    entries = [
        (5, day, 0, day + hour, None, 0.5, 7.0),
        (6, day + hour, 0, day + 2 * hour, 3.5, 0.0, 1.0),
        (7, day + hour, 0, day + 2 * hour, 9.5, 0.0, 1.0),
        (7, day + hour, 1, day + 2 * hour, 0.1 + 0.2, None, 1.0),
        (8, day, 0, day + 2 * hour, 4.5, 0.0, 1.0),
        (9, day, 0, None, 4.5, 0.0, 1.0),
    ]
    replies = spark.createDataFrame(
        entries, "payload_id long, fetched_at timestamp_ntz, entry int, time timestamp_ntz, temperature double, precipitation double, windspeed double"
    )
    path = write_csv_snapshot(refresh_weather(lookup, replies), f"file://{tmp_path}/weather.csv")
    found = {r.hour_of_day: tuple(r)[3:] for r in load_weather_lookup(read_weather_csv(spark, path)).collect()}
    assert found == {0: (1.0, 0.1, 5.0), 1: (None, 0.5, 7.0), 2: (0.1 + 0.2, None, 1.0)}


def test_reply_rows_serve_as_a_weather_lookup(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1, 5), 2.5, 0.0, 9.0)],
        "payload_id long, time timestamp_ntz, temperature double, precipitation double, windspeed double",
    )
    write_csv_snapshot(rows, f"file://{tmp_path}/weather", time_format=SECONDS)
    found = load_weather_lookup(read_weather_csv(spark, f"file://{tmp_path}/weather")).collect()
    assert [(r.hour_of_day, r.temperature, r.windspeed) for r in found] == [(5, 2.5, 9.0)]


def test_snapshots_keep_microseconds(spark, tmp_path):
    rows = spark.createDataFrame([(dt.datetime(2025, 1, 1, 5, 0, 0, 123456),)], "at timestamp_ntz")
    write_csv_snapshot(rows, f"file://{tmp_path}/times")
    assert read_csv_snapshot(spark, f"file://{tmp_path}/times", rows.schema).collect() == rows.collect()


def test_faulty_sensors_are_no_road_speed(spark):
    at = dt.datetime(2025, 1, 1, 5, 10)
    readings = spark.createDataFrame(
        [(1, "North", at, 30.0, 0), (1, "North", at, 30.0, 0), (2, "North", at, 0.0, -101)],
        "reading_id long, borough string, data_as_of timestamp_ntz, speed double, status int",
    )
    row = area_hourly_speed(readings).first()
    assert (row.area_speed, row.area_readings) == (30.0, 1)


def test_snapshots_keep_text_that_looks_like_null(spark, tmp_path):
    texts = ["\\N", "\\\\N", "N", None, "", "a \\N", " \\N"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    write_csv_snapshot(df, str(tmp_path / "s"))
    back = read_csv_snapshot(spark, str(tmp_path / "s"), df.schema)
    assert [r.t for r in back.orderBy("i").collect()] == texts


def test_large_snapshots_are_cut_into_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cabtrail.sources.snapshots.FILE_ROWS", 10)
    rows = spark.range(35).select("id", F.lit("two\nlines").alias("text")).coalesce(1)
    path = write_csv_snapshot(rows, str(tmp_path / "small"))
    assert len(list((tmp_path / "small").glob("*.csv"))) == 4
    assert sorted(read_csv_snapshot(spark, path, rows.schema).collect()) == sorted(rows.collect())
    write_csv_snapshot(rows, str(tmp_path / "one"), single_file=True)
    assert len(list((tmp_path / "one").glob("*.csv"))) == 1
