"""Demand for taxis over time: balances per zone, daily trends, a dashboard summary and a forecast.

Reports over time stand on a calendar without gaps, so that a day or hour without trips counts as
zero and moving frames cover the same span everywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtrail import presets as P
from cabtrail.functions.time import day_of_week, hour_of_day, hour_start, local_time
from cabtrail.operators.relational import filter_period
from cabtrail.plans.preparation_jobs import prepared_trips, save_prepared_trips
from cabtrail.sources.lookups import load_weather_lookup
from cabtrail.sources.tables import read_traffic, read_trips, read_weather
from cabtrail.sources.traffic import area_hourly_speed, is_usable_reading

TRIP_IDENTITY = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def distinct_trips(trips: DataFrame, start: dt.datetime = P.PERIOD_START, end: dt.datetime = P.PERIOD_END) -> DataFrame:
    """One row for each trip picked up in ``[start, end)``: repeats and refunds of a trip share vendor, times and locations."""
    picked_up = filter_period(trips, "tpep_pickup_datetime", start, end).select(*TRIP_IDENTITY)
    complete = picked_up.dropna(subset=TRIP_IDENTITY[2:])
    return complete.filter("tpep_dropoff_datetime >= tpep_pickup_datetime").distinct()


def taxi_balance(trips: DataFrame, start: dt.datetime = P.PERIOD_START, end: dt.datetime = P.PERIOD_END) -> DataFrame:
    """Departures and arrivals per location and hour, and how many more taxis came than left since ``start``.

    Hours in which nothing happens at a location have no row.  Trips are counted by hour before the running
    sum, which then passes over one row an hour for each location, however many trips it has.
    """
    event = lambda location, time, departures, arrivals: F.struct(
        F.col(location).alias("location_id"),
        hour_start(time).alias("hour_start"),
        F.lit(departures).alias("departures"),
        F.lit(arrivals).alias("arrivals"),
    )
    events = distinct_trips(trips, start, end).select(
        F.inline(F.array(event("PULocationID", "tpep_pickup_datetime", 1, 0), event("DOLocationID", "tpep_dropoff_datetime", 0, 1)))
    )
    hourly = (
        events.filter(F.col("hour_start") < local_time(end))
        .groupBy("location_id", "hour_start")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    )
    so_far = Window.partitionBy("location_id").orderBy("hour_start")
    return hourly.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


def zone_taxi_balance(spark: SparkSession, root: str) -> DataFrame:
    """Where taxis gather and where they run short: hourly departures, arrivals and running balance per zone."""
    return taxi_balance(read_trips(spark, root))


# Passengers of two trips with no more than this each fit into one taxi.
SHARED_PASSENGERS = 2
SHARED_WITHIN = "INTERVAL 300 SECONDS"


def joined_runs(runs: DataFrame, within: list[str]) -> DataFrame:
    """Runs of pickups (``start``, ``end``, ``trips``) with those joined that follow each other closely enough to share.

    Only runs with equal ``within`` are joined, in order of time.
    """
    ordered = Window.partitionBy(*within).orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("end").over(ordered) > F.expr(SHARED_WITHIN), F.lit(True))
    numbered = runs.withColumn("apart", apart).withColumn("run", F.count_if("apart").over(ordered))
    return numbered.groupBy(*within, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("trips").alias("trips"))


def shared_rides(trips: DataFrame, start: dt.datetime = P.PERIOD_START, end: dt.datetime = P.PERIOD_END) -> DataFrame:
    """Per route its trips and the most pairs of them that could have shared a taxi, no trip in two pairs.

    Trips can share if they are picked up within 300 seconds.  In a run of pickups, each within that
    time of the one before, neighbours can always be paired, so a run of n trips gives n / 2 pairs.
    Runs are found within each hour first, so that a busy route is spread over many tasks; what is
    left to join for a route is a few runs an hour.
    """
    small = trips.filter(F.col("passenger_count").between(1, SHARED_PASSENGERS))
    pickup = F.col("tpep_pickup_datetime")
    same_time = distinct_trips(small, start, end).groupBy(
        F.col("PULocationID").alias("pickup_location"), F.col("DOLocationID").alias("dropoff_location"), pickup.alias("start")
    )
    pickups = same_time.agg(F.count(F.lit(1)).alias("trips")).withColumns({"end": F.col("start"), "hour": hour_start("start")})
    route = ["pickup_location", "dropoff_location"]
    runs = joined_runs(joined_runs(pickups, [*route, "hour"]), route)
    return runs.groupBy(*route).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs"))


def shared_ride_potential(spark: SparkSession, root: str) -> DataFrame:
    """How many rides each route could have saved if passengers had shared taxis."""
    return shared_rides(read_trips(spark, root))


def on_calendar(counted: DataFrame, key: str, time: str, first: Column, last: Column, step: str) -> DataFrame:
    """A row for every value of ``key`` in ``counted`` and every ``step`` from ``first`` to ``last``, NULLs where it had none."""
    whole = counted.select(key).distinct().select(key, F.explode(F.sequence(first, last, F.expr(f"INTERVAL {step}"))).alias(time))
    return whole.join(counted, [key, time], "left")


def daily_trends(trips: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Trips, fares and tips of each pickup borough on every date, with the weekly average and its change in a week.

    The average over seven days is NULL until seven days have passed; the change is NULL where
    the average of a week earlier is NULL or 0.
    """
    daily = trips.groupBy("pickup_borough", "date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("total_fare"), F.avg("tip_percent").alias("avg_tip_percent")
    )
    # One row for each borough and date; kept, so that the trips are not read for each use of it.
    whole = on_calendar(daily.checkpoint(), "pickup_borough", "date", F.lit(first), F.lit(last), "1 DAY").fillna(0, ["trips", "total_fare"])
    by_date = Window.partitionBy("pickup_borough").orderBy("date")
    week = by_date.rowsBetween(-6, 0)
    average = F.when(F.count(F.lit(1)).over(week) == 7, F.avg("trips").over(week))
    earlier = F.lag("trips_7d", 7).over(by_date)
    return whole.withColumn("trips_7d", average).withColumn(
        "weekly_ratio", F.when(earlier != 0, F.col("trips_7d") / earlier)
    )


def borough_daily_trends(spark: SparkSession, root: str) -> DataFrame:
    """Daily trends of every pickup borough over the trip period."""
    last = P.PERIOD_END - dt.timedelta(days=1)
    return daily_trends(prepared_trips(spark, root), P.PERIOD_START.date(), last.date())


CUBE_DIMENSIONS = ["month", "pickup_borough", "day_of_week", "hour_of_day"]
CUBE_MEANS = {"avg_fare": "fare", "avg_tip_percent": "tip_percent", "avg_duration_min": "trip_duration_min", "avg_speed_mph": "speed_mph"}


def trip_cube(trips: DataFrame) -> DataFrame:
    """Trips, fares and means for every combination of month, borough, weekday and hour, and for all their totals.

    NULL in a dimension stands for all its values.  Trips are added up once for the finest combinations;
    totals are made from those sums and counts, so they are means over trips, not means of means.
    """
    sums = [f(value).alias(f"{f.__name__}_{name}") for name, value in CUBE_MEANS.items() for f in (F.sum, F.count)]
    finest = trips.groupBy(*CUBE_DIMENSIONS).agg(F.count(F.lit(1)).alias("n"), *sums)
    means = [(F.sum(f"sum_{name}") / F.sum(f"count_{name}")).alias(name) for name in CUBE_MEANS]
    return finest.cube(*CUBE_DIMENSIONS).agg(F.sum("n").alias("trips"), F.sum("sum_avg_fare").alias("total_fare"), *means)


def trip_dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Prepare the trips, save them, and summarise the saved table for dashboards."""
    return trip_cube(spark.read.parquet(save_prepared_trips(spark, root)))


def hourly_conditions(trips: DataFrame, weather: DataFrame, readings: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every pickup borough and hour of ``[start, end)`` with its trips, the hour's weather and the mean road speed.

    Weather that is missing is 0.0; road speed is NULL in an hour without usable readings in the borough.
    """
    hourly = trips.groupBy("pickup_borough", hour_start("start_time").alias("hour_start")).agg(F.count(F.lit(1)).alias("trips"))
    last = local_time(end - dt.timedelta(hours=1))
    whole = on_calendar(hourly.checkpoint(), "pickup_borough", "hour_start", local_time(start), last, "1 HOUR").fillna(0, ["trips"])
    measures = ["temperature", "precipitation", "windspeed"]
    speeds = area_hourly_speed(readings.filter(is_usable_reading()))
    speeds = speeds.select(F.col("borough").alias("pickup_borough"), "hour_start", F.col("area_speed").alias("road_speed"))
    joined = whole.join(weather.select(F.col("time").alias("hour_start"), *measures), "hour_start", "left").fillna(0.0, measures)
    return joined.join(speeds, ["pickup_borough", "hour_start"], "left").select(
        "pickup_borough", "hour_start", "trips", *measures, "road_speed"
    )


def forecast_demand(hours: DataFrame, first: dt.datetime) -> DataFrame:
    """Add ``predicted_trips`` to the hours from ``first`` on: the mean of earlier hours of the same borough,
    time of day, and kind of day (weekday, Saturday or Sunday).

    Earlier hours have no prediction.  Trips from ``first`` on are never read.
    """
    known = F.col("hour_start") < local_time(first)
    kind = F.greatest(day_of_week("hour_start"), F.lit(5))
    alike = Window.partitionBy("pickup_borough", hour_of_day("hour_start"), kind)
    expected = F.avg(F.when(known, F.col("trips"))).over(alike)
    return hours.withColumn("predicted_trips", F.when(~known, expected))


def borough_hour_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Hourly trips per pickup borough, forecast for the last month of the period from the months before."""
    weather = load_weather_lookup(read_weather(spark, root))
    hours = hourly_conditions(prepared_trips(spark, root), weather, read_traffic(spark, root), P.PERIOD_START, P.PERIOD_END)
    return forecast_demand(hours, dt.datetime(2025, 3, 1))
