"""Models judged on the held-out last month of prepared trips."""

import os

import pytest
from pyspark.sql import functions as F

from cabtrail.functions.time import local_time
from cabtrail.plans import models
from cabtrail.plans.preparation_jobs import prepared_trips


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_fare_regressor_explains_held_out_fares(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    scored = models.fare_regressor(spark, root).cache()
    held_out = prepared_trips(spark, root).filter(F.col("start_time") >= local_time(models.TEST_FROM))
    assert scored.columns == ["start_time", "end_time", "distance_miles", "trip_duration_min", "fare", "predicted_fare"]
    assert scored.count() == held_out.count() > 0
    assert scored.filter(F.col("predicted_fare").isNull()).count() == 0
    assert scored.filter(F.col("start_time") < local_time(models.TEST_FROM)).count() == 0
    assert models.r_squared(scored, "fare", "predicted_fare") >= 0.8


def test_tip_classifier_is_no_worse_than_the_majority_class(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    scored = models.tip_classifier(spark, root)
    stats = scored.agg(
        F.avg((F.col("tipped") == F.col("predicted_tipped")).cast("double")).alias("accuracy"),
        F.avg(F.col("tipped").cast("double")).alias("tipped_share"),
        F.min("tip_probability").alias("low"),
        F.max("tip_probability").alias("high"),
    ).first()
    majority = max(stats["tipped_share"], 1 - stats["tipped_share"])
    assert 0.0 <= stats["low"] <= stats["high"] <= 1.0
    assert stats["accuracy"] >= majority - 0.01


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_rush_hour_classifier_labels_held_out_hours(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    scored = models.rush_hour_classifier(spark, root).cache()
    demand = models.hourly_demand_by_date(spark, root)
    held_out = demand.filter(F.col("date") >= F.lit(models.TEST_FROM.date()))
    assert scored.count() == held_out.count() > 0
    # Labels follow trip counts: every high-demand hour has more trips than every hour that is not.
    busy = scored.filter("high_demand = 1").agg(F.min("trips")).first()[0]
    quiet = scored.filter("high_demand = 0").agg(F.max("trips")).first()[0]
    assert busy is None or quiet is None or busy > quiet
    stats = scored.agg(
        F.avg((F.col("high_demand") == F.col("predicted_high_demand")).cast("double")).alias("accuracy"),
        F.avg("high_demand").alias("busy_share"),
        F.min("high_demand_probability").alias("low"),
        F.max("high_demand_probability").alias("high"),
    ).first()
    assert 0.0 <= stats["low"] <= stats["high"] <= 1.0
    assert stats["accuracy"] >= max(stats["busy_share"], 1 - stats["busy_share"]) - 0.01
