"""Models over prepared trips, trained with Spark ML on earlier months and
applied to the last month of the period.

Training runs as distributed Spark ML jobs (tree aggregation of gradients),
so neither the trips nor a sample of them pass through the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.plans.preparation_jobs import prepared_trips
from cabtrail.plans.reports import hourly_demand_by_date
from cabtrail.operators.quantiles import exact_quantiles
from cabtrail.functions.time import local_time

# Trips before this time train the models; trips from it to the end of the
# period are predicted.
TEST_FROM = dt.datetime(2025, 3, 1)


def split_by_time(df: DataFrame, column: str, test_from: dt.datetime = TEST_FROM) -> tuple[DataFrame, DataFrame]:
    cut = local_time(test_from)
    return df.filter(F.col(column) < cut), df.filter(F.col(column) >= cut)


def _encoded(categorical: list[str], numeric: list[str]) -> list:
    """Index and one-hot encode categories (unseen ones get their own slot), then assemble."""
    indexed = [f"{c}__idx" for c in categorical]
    encoded = [f"{c}__vec" for c in categorical]
    return [
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, *encoded], outputCol="features"),
    ]


FARE_CATEGORICAL = ["pickup_borough", "dropoff_borough", "hour_of_day", "day_of_week"]
FARE_NUMERIC = ["distance_miles", "trip_duration_min", "passenger_count"]


def fit_fare_model(train: DataFrame):
    """Linear model of fare on distance, duration, passengers, boroughs and pickup time."""
    cast = train.withColumns({c: F.col(c).cast("string") for c in ["hour_of_day", "day_of_week"]})
    stages = _encoded(FARE_CATEGORICAL, FARE_NUMERIC) + [
        LinearRegression(featuresCol="features", labelCol="fare", predictionCol="predicted_fare", regParam=0.0)
    ]
    return Pipeline(stages=stages).fit(cast)


def fare_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Fares of the last month predicted by a model trained on the earlier months."""
    trips = prepared_trips(spark, root)
    train, test = split_by_time(trips, "start_time")
    model = fit_fare_model(train)
    scored = model.transform(test.withColumns({c: F.col(c).cast("string") for c in ["hour_of_day", "day_of_week"]}))
    return scored.select("start_time", "end_time", "distance_miles", "trip_duration_min", "fare", "predicted_fare")


def r_squared(scored: DataFrame, label: str, prediction: str) -> float:
    """1 - SSE / SST over the scored rows, from one aggregate."""
    stats = scored.agg(
        F.avg(label).alias("mean"), F.count(F.lit(1)).alias("n"), F.sum(F.pow(F.col(label) - F.col(prediction), 2)).alias("sse")
    ).first()
    sst = scored.agg(F.sum(F.pow(F.col(label) - F.lit(stats["mean"]), 2)).alias("sst")).first()["sst"]
    return 1.0 - stats["sse"] / sst if sst else float("nan")


TIP_CATEGORICAL = ["pickup_borough", "dropoff_borough", "hour_of_day", "day_of_week"]
TIP_NUMERIC = ["fare", "distance_miles", "trip_duration_min", "passenger_count", "other_fees", "is_night", "is_weekend", "bad_weather"]


def tip_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Whether a trip of the last month is tipped, from a model of the earlier months.

    The tip itself and features computed from it are not inputs.
    """
    trips = prepared_trips(spark, root).withColumns(
        {c: F.col(c).cast("string") for c in ["hour_of_day", "day_of_week"]}
    ).withColumn("label", F.col("tipped").cast("double"))
    train, test = split_by_time(trips, "start_time")
    stages = _encoded(TIP_CATEGORICAL, TIP_NUMERIC) + [
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select(
        "start_time",
        "fare",
        "tipped",
        vector_to_array("probability")[1].alias("tip_probability"),
        F.col("prediction").cast("int").alias("predicted_tipped"),
    )


def rush_hour_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Flag high-demand hours of the last month from calendar and weather features.

    An hour is high-demand when its trip count is above the third quartile
    of the training hours' counts.  The model sees the hour, weekday and the
    hour's weather, not the count.
    """
    demand = hourly_demand_by_date(spark, root).withColumn(
        "hour_start", F.make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"), F.col("hour_of_day"), F.lit(0), F.lit(0))
    )
    train, test = split_by_time(demand, "hour_start")
    q3 = exact_quantiles(train, ["trips"], [0.75])["trips"][0]
    label = (F.col("trips") > F.lit(q3)).cast("double")
    weekday = (F.weekday("date") + 1).cast("string")
    prep = lambda df: df.withColumns({"label": label, "day_of_week": weekday, "hour": F.col("hour_of_day").cast("string")})
    stages = _encoded(["hour", "day_of_week"], ["temperature", "precipitation", "windspeed"]) + [
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)
    ]
    model = Pipeline(stages=stages).fit(prep(train))
    scored = model.transform(prep(test))
    return scored.select(
        "date",
        "hour_of_day",
        "trips",
        F.col("label").cast("int").alias("high_demand"),
        vector_to_array("probability")[1].alias("high_demand_probability"),
        F.col("prediction").cast("int").alias("predicted_high_demand"),
    )
