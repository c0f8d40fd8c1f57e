"""Corrected trip files: each file's newest version replaces all that came from older ones.

A target folder holds ``trips`` and ``quarantine``, one folder for each load, and ``loaded``, which
names the files and versions that each finished load brought.  A load counts only once it stands in ``loaded``,
which is written last and at once.  Readers therefore see a file's old rows or its new ones, never a mix, and a
load that was stopped is simply run again; what it left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.operators.enrich import check_lookup, sized_for_join
from cabtrail.plans.prepare import DELIVERED, PrepareConfig, load_fences, prepare_with_fences, surviving
from cabtrail.schemas import ENRICHED_TRIP_COLUMNS

LOADED = "load string, source_file string, version int"


def newest_versions(spark: SparkSession, target: str) -> DataFrame:
    """The newest finished version of each file and the load that brought it."""
    spark.createDataFrame([], LOADED).write.mode("ignore").parquet(f"{target}/loaded")
    loaded = spark.read.schema(LOADED).parquet(f"{target}/loaded")
    newest = loaded.groupBy("source_file").agg(F.max(F.struct("version", "load")).alias("newest"))
    return newest.select("source_file", "newest.version", "newest.load")


def same_file() -> Column:
    """Whether rows ``a`` and ``b`` of a join come from one file; rows without a file name count as one."""
    return F.col("a.source_file").eqNullSafe(F.col("b.source_file"))


def load_trip_versions(
    deliveries: DataFrame,
    zones: DataFrame,
    weather_lookup: DataFrame,
    fences: str,
    target: str,
    cfg: PrepareConfig = PrepareConfig(),
) -> None:
    """Prepare delivered files that are newer than what ``target`` holds of them.

    ``deliveries`` has the raw trip columns and a ``version``.  Rows are judged by the fences saved at
    ``fences``, so a correction changes no other file.  Older versions that come late, and versions already
    loaded, change nothing.
    """
    spark, load = deliveries.sparkSession, f"run-{uuid.uuid4().hex}"
    delivered = deliveries.groupBy("source_file").agg(F.max("version").cast("int").alias("version"))
    known = same_file() & (F.col("b.version") >= F.col("a.version"))
    new = delivered.alias("a").join(newest_versions(spark, target).alias("b"), known, "left_anti").checkpoint()
    files = new.count()
    if not files:
        return
    wanted = same_file() & (F.col("a.version") == F.col("b.version"))
    rows = deliveries.alias("a").join(sized_for_join(new.alias("b"), files), wanted, "left_semi")
    zone_rows = check_lookup(zones, ["LocationID"], "zone lookup")
    weather_rows = check_lookup(weather_lookup, ["date", "hour_of_day"], "weather lookup")
    prep = prepare_with_fences(
        rows, zones, weather_lookup, *load_fences(spark, fences), cfg, zone_rows, weather_rows
    )
    trips = surviving(prep.reached).select(*ENRICHED_TRIP_COLUMNS, f"{DELIVERED}.source_file")
    trips.write.parquet(f"{target}/trips/load={load}")
    prep.quarantine.write.parquet(f"{target}/quarantine/load={load}")
    finished = new.select(F.lit(load).alias("load"), "source_file", "version")
    finished.coalesce(1).write.mode("append").parquet(f"{target}/loaded")


def read_newest(spark: SparkSession, target: str, table: str = "trips") -> DataFrame:
    """The rows of every file's newest version, with ``source_file`` and ``version``.

    ``table`` is ``trips`` or ``quarantine``.
    """
    rows, newest = spark.read.parquet(f"{target}/{table}"), newest_versions(spark, target)
    current = same_file() & (F.col("a.load") == F.col("b.load"))
    columns = [f"a.{c}" for c in rows.columns if c != "load"]
    joined = rows.alias("a").join(sized_for_join(newest.alias("b"), newest.count()), current)
    return joined.select(*columns, "b.version")
