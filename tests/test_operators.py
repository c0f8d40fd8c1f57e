"""Hand-worked cases for the cleaning rules, features and heatmaps."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cabtrail import functions as fx
from cabtrail.operators import quality as Q
from cabtrail.operators.enrich import LookupKeyError, check_lookup, label_zones
from cabtrail.operators.heatmap import heatmap
from cabtrail.operators.relational import filter_excluded_boroughs, filter_period, rename_columns


def values(spark, xs, name="v"):
    return spark.createDataFrame([(None if x is None else float(x),) for x in xs], f"{name} double")


def column(df, name="v"):
    return sorted((r[0] for r in df.select(name).collect()), key=lambda x: (x is None, x if x is not None else 0))


def fences(df, rules):
    return Q.fit_fences(df, rules, 1.5, "exact")


def test_plain_outlier(spark):
    df = values(spark, [1, 2, 3, 4, 5, 6, 7, 8, 100])
    (f,) = fences(df, [Q.Rule("v")])
    assert (f.q1, f.q3, f.lower, f.upper) == (3.0, 7.0, -3.0, 13.0)
    assert column(Q.iqr_inliers(df, [f])) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert column(Q.iqr_outliers(df, [f])) == [100]


def test_value_on_the_fence_is_kept(spark):
    df = values(spark, [1, 2, 3, 4, 5, 6, 7, 8, 13])
    assert Q.iqr_inliers(df, fences(df, [Q.Rule("v")])).count() == 9


def test_bounds_narrow_but_do_not_move_quartiles(spark):
    df = values(spark, [1, 2, 3, 4, 5, 6, 7, 8, 100])
    fs = fences(df, [Q.Rule("v", min=2, max=7)])
    assert (fs[0].q1, fs[0].q3) == (3.0, 7.0)
    assert column(Q.iqr_inliers(df, fs)) == [2, 3, 4, 5, 6, 7]
    assert column(Q.iqr_outliers(df, fs)) == [1, 8, 100]


def test_zero_range_keeps_only_q1_and_flags_only_null(spark):
    df = values(spark, [0, 0, 0, 0, 0, 0, 0, 6.94, None])
    fs = fences(df, [Q.Rule("v")])
    assert fs[0].iqr == 0
    assert column(Q.iqr_inliers(df, fs)) == [0] * 7
    assert column(Q.iqr_outliers(df, fs)) == [None]
    rejected = df.filter(Q.first_failed_fence(fs).isNotNull())
    assert column(rejected) == [6.94, None]


def test_null_under_positive_range_is_in_neither_but_rejected_by_the_split(spark):
    df = values(spark, [1, 2, 3, 4, 5, 6, 7, 8, 100, None])
    fs = fences(df, [Q.Rule("v")])
    assert None not in column(Q.iqr_inliers(df, fs))
    assert None not in column(Q.iqr_outliers(df, fs))
    assert None in column(df.filter(Q.first_failed_fence(fs).isNotNull()))


def test_absent_or_empty_columns_skip_their_rules(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "v double, e double")
    fs = fences(df, [Q.Rule("missing", min=1), Q.Rule("e", min=1)])
    assert fs == []
    assert Q.iqr_inliers(df, fs).count() == 2
    empty = Q.iqr_outliers(df, fs)
    assert empty.count() == 0 and empty.columns == df.columns


def test_nan_is_missing_for_drop_not_for_quarantine_and_is_filled(spark):
    df = values(spark, [1.0, float("nan"), None])
    assert column(Q.drop_missing_required(df, ["v"])) == [1.0]
    assert column(Q.missing_required_rows(df, ["v"])) == [None]
    assert column(Q.fill_missing_optional(df, ["v"], 0.0)) == [0.0, 0.0, 1.0]


def test_missing_rules_skip_unknown_columns(spark):
    df = values(spark, [1.0, None])
    assert Q.drop_missing_required(df, ["nope"]).count() == 2
    empty = Q.missing_required_rows(df, ["nope"])
    assert empty.count() == 0 and empty.columns == ["v"]


def test_fill_leaves_strings_alone(spark):
    df = spark.createDataFrame([(None, None)], "s string, x bigint")
    row = Q.fill_missing_optional(df, ["s", "x"], 0.0).first()
    assert row["s"] is None and row["x"] == 0


def test_nan_fails_the_fences(spark):
    df = values(spark, [1, 2, 3, 4, 5, 6, 7, 8, float("nan")])
    fs = fences(df, [Q.Rule("v")])
    assert all(not math.isnan(v) for v in column(Q.iqr_inliers(df, fs)))
    assert any(math.isnan(v) for v in column(Q.iqr_outliers(df, fs)))


def test_period_is_half_open(spark):
    rows = [(dt.datetime(2025, 1, 1),), (dt.datetime(2025, 3, 31, 23, 59, 59),), (dt.datetime(2025, 4, 1),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    kept = filter_period(df, "t", dt.datetime(2025, 1, 1), dt.datetime(2025, 4, 1))
    assert sorted(r[0] for r in kept.collect()) == [dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 31, 23, 59, 59)]


def test_rename_swaps_at_once_and_ignores_unknown_keys(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = rename_columns(df, {"a": "b", "b": "a", "z": "y"})
    assert out.columns == ["b", "a"] and tuple(out.first()) == (1, 2)


def test_unknown_location_gets_null_labels_and_is_dropped_by_the_borough_rule(spark):
    zones = spark.createDataFrame([(1, "Alder Point", "Zone A", "Yellow Zone"), (2, "EWR", "Airfield", "EWR")], "LocationID int, Borough string, Zone string, service_zone string")
    trips = spark.createDataFrame([(1, 1), (1, 99), (2, 1)], "pu int, do int")
    labels = {"Borough": "borough", "Zone": "zone", "service_zone": "service_zone"}
    out = label_zones(trips, zones, {"pu": "pickup", "do": "dropoff"}, labels)
    assert out.count() == 3
    assert out.filter("do = 99").first()["dropoff_borough"] is None
    kept = filter_excluded_boroughs(out, ["pickup_borough", "dropoff_borough"], ["Unknown", "N/A", "EWR"])
    assert [(r["pu"], r["do"]) for r in kept.collect()] == [(1, 1)]


def test_lookup_with_repeated_or_null_key_fails(spark):
    twice = spark.createDataFrame([(1, "a"), (1, "b")], "LocationID int, Borough string")
    with pytest.raises(LookupKeyError):
        check_lookup(twice, ["LocationID"])
    null = spark.createDataFrame([(None, "a")], "LocationID int, Borough string")
    with pytest.raises(LookupKeyError):
        check_lookup(null, ["LocationID"])


def test_calendar_parts_and_flags(spark):
    days = [dt.datetime(2025, 1, d, 12) for d in (4, 5, 6)]
    df = spark.createDataFrame([(d,) for d in days], "t timestamp_ntz").select(fx.day_of_week("t").alias("d"))
    out = df.select("d", fx.is_weekend("d").alias("w")).collect()
    assert [(r.d, r.w) for r in out] == [(6, 1), (7, 1), (1, 0)]
    hours = spark.createDataFrame([(h,) for h in (5, 6, 21, 22)], "h int")
    assert [r[0] for r in hours.select(fx.is_night("h")).collect()] == [1, 0, 0, 1]
    hours = spark.createDataFrame([(h,) for h in (6, 7, 10, 11, 15, 16, 19, 20)], "h int")
    assert [r[0] for r in hours.select(fx.is_rush_hour("h")).collect()] == [0, 1, 1, 0, 0, 1, 1, 0]


def test_duration_speed_and_rates(spark):
    start = dt.datetime(2025, 1, 2, 8)
    rows = [(start, start + dt.timedelta(seconds=s), 1.5, 10.0) for s in (90, 0, -120)]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz, dist double, fare double")
    out = df.select(
        fx.trip_duration_min("s", "e").alias("m"),
    ).withColumns({"speed": fx.speed_mph(F.lit(1.5), "m"), "rate": fx.fare_per_min(F.lit(10.0), "m")}).collect()
    assert [r.m for r in out] == [1.5, 0.0, -2.0]
    assert [r.speed for r in out] == [60.0, None, None]
    assert [r.rate for r in out][1:] == [0.0, 0.0]


def test_duration_counts_whole_seconds_of_the_wall_clock(spark):
    rows = [(dt.datetime(2025, 1, 1, 0, 0, 0, 900000), dt.datetime(2025, 1, 1, 0, 1, 0, 100000)),
            (dt.datetime(2025, 3, 9, 1, 55), dt.datetime(2025, 3, 9, 3, 5))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(fx.trip_duration_min("s", "e")).collect()] == [1.0, 70.0]


def test_tip_percent(spark):
    df = spark.createDataFrame([(2.0, 10.0), (2.0, 0.0), (2.0, None), (None, 10.0)], "tip double, fare double")
    assert [r[0] for r in df.select(fx.tip_percent("tip", "fare")).collect()] == [20.0, 0.0, 0.0, None]


def test_weather_flags(spark):
    df = spark.createDataFrame([(0.2, 20.0), (0.3, 0.0), (None, 21.0), (None, None)], "p double, w double")
    out = df.select(fx.is_raining("p"), fx.bad_weather("p", "w", 0.2, 20.0)).collect()
    assert [tuple(r) for r in out] == [(1, 0), (1, 1), (0, 1), (0, 0)]


def test_route(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(fx.route("a", "b")).collect()] == ["A->B", "A", ""]


def test_count_heatmap_null_cells_and_column_order(spark):
    df = spark.createDataFrame([("a", 10, 1.0), ("a", 2, None), ("b", 2, 3.0), ("b", None, 4.0)], "y string, x int, v double")
    out = heatmap(df, "x", "y", "v", "count")
    assert out.columns == ["y", "null", "2", "10"]
    rows = {r["y"]: tuple(r)[1:] for r in out.collect()}
    assert rows == {"a": (None, 0, 1), "b": (1, 1, None)}


def test_heatmap_average_and_sum(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 3.0), (None, 2, 5.0)], "y string, x int, v double")
    avg = {r["y"]: tuple(r)[1:] for r in heatmap(df, "x", "y", "v", "avg").collect()}
    assert avg == {"a": (2.0, None), None: (None, 5.0)}
    total = {r["y"]: tuple(r)[1:] for r in heatmap(df, "x", "y", "v", "sum", values=[1, 2]).collect()}
    assert total == {"a": (4.0, None), None: (None, 5.0)}


def test_unknown_aggregate_is_an_error(spark):
    df = spark.createDataFrame([("a", 1, 1.0)], "y string, x int, v double")
    with pytest.raises(ValueError):
        heatmap(df, "x", "y", "v", "median")


def test_local_time_forms(spark):
    texts = ["2025-01-16 04:00:00", "2025-01-16T04:00", "2025-02-30 03:00:00", "n/a", "2025-13-01 00:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fx.parse_local_time("t")).collect()]
    assert got == [dt.datetime(2025, 1, 16, 4), dt.datetime(2025, 1, 16, 4), None, None, None, None]


def test_period_and_duration_ignore_the_session_time_zone(spark):
    rows = [(dt.datetime(2025, 3, 9, 1, 55), dt.datetime(2025, 3, 9, 3, 5)), (dt.datetime(2024, 12, 31, 23, 30), dt.datetime(2025, 1, 1, 0, 10))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            kept = filter_period(df, "s", dt.datetime(2025, 1, 1), dt.datetime(2025, 4, 1))
            assert [r[0] for r in kept.select(fx.trip_duration_min("s", "e")).collect()] == [70.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_zero_range_can_leave_the_bounds_alone(spark):
    df = values(spark, [0.0] * 9 + [5.0, -1.0])
    strict = Q.fit_fences(df, [Q.Rule("v", min=0.0)])
    bounds = Q.fit_fences(df, [Q.Rule("v", min=0.0)], zero_iqr="skip")
    assert column(Q.iqr_inliers(df, strict)) == [0.0] * 9
    assert sorted(column(Q.iqr_inliers(df, bounds))) == [0.0] * 9 + [5.0]
