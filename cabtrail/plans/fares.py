"""Fares that are unusual for their own route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail import presets as P
from cabtrail.operators.enrich import join_on_keys
from cabtrail.operators.quantiles import grouped_quantiles
from cabtrail.operators.relational import filter_period
from cabtrail.sources.tables import read_trips

ROUTE = ["PULocationID", "DOLocationID"]


def route_outliers(trips: DataFrame, multiplier: float = P.IQR_MULTIPLIER) -> DataFrame:
    """The trips whose fare lies outside the interquartile fences of all trips between the same two locations.

    Adds ``lower``, ``upper`` and ``route_trips``.  A fare equal to a fence is no outlier.
    """
    reach = F.lit(multiplier) * (F.col("q1") - F.col("q0"))
    fences = grouped_quantiles(trips, ROUTE, "fare_amount", (0.25, 0.75)).select(
        *ROUTE, (F.col("q0") - reach).alias("lower"), (F.col("q1") + reach).alias("upper"), F.col("n").alias("route_trips")
    )
    # One row for each route; kept, as it is counted before the join.
    judged = join_on_keys(trips, fences.checkpoint(), ROUTE, ["lower", "upper", "route_trips"], name="route fences")
    return judged.filter((F.col("fare_amount") < F.col("lower")) | (F.col("fare_amount") > F.col("upper")))


def route_fare_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trips of the period with an unusual fare for their route, among those with a plausible fare and distance."""
    trips = filter_period(read_trips(spark, root), "tpep_pickup_datetime", P.PERIOD_START, P.PERIOD_END)
    plausible = trips.filter((F.col("fare_amount") >= 2.5) & (F.col("trip_distance") >= 0.1))
    usable = plausible.filter(~F.isnan("fare_amount") & ~F.isnan("trip_distance")).dropna(subset=ROUTE)
    columns = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", *ROUTE, "trip_distance", "fare_amount"]
    return route_outliers(usable.select(*columns)).select(*columns, "lower", "upper", "route_trips")
