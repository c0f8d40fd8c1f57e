"""Raw weather API replies to hourly rows.

A reply holds parallel arrays under ``hourly``.  Parsing and flattening run
as native expressions (``from_json``, ``arrays_zip``, ``posexplode``), one reply
per row, so the work spreads over however many replies there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.time import parse_local_time
from cabtrail.schemas import WEATHER_REPLY_SCHEMA

ARRAYS = ["time", "temperature_2m", "precipitation", "windspeed_10m"]


def _parsed(payloads: DataFrame) -> DataFrame:
    """Add ``reply``, NULL unless the payload is one JSON object and nothing else.

    The parser stops at the end of an object.  So the payload is put into an outer object, whose
    last key no text behind the reply can hold, as it is the payload's own digest.
    """
    digest = F.md5("payload")
    outer = F.concat(F.lit('{"reply":'), F.col("payload"), F.lit(',"'), digest, F.lit('":0}'))
    whole = F.json_object_keys(outer) == F.array(F.lit("reply"), digest)
    return payloads.withColumn("reply", F.when(whole, F.from_json("payload", WEATHER_REPLY_SCHEMA, {"mode": "PERMISSIVE"})))


def payload_problem() -> Column:
    """Why a parsed reply is unusable, or NULL when it is valid."""
    h = F.col("reply.hourly")
    sizes = [F.size(h[a]) for a in ARRAYS]
    same = sizes[0] == sizes[1]
    for s in sizes[2:]:
        same = same & (sizes[0] == s)
    missing = None
    for a in ARRAYS:
        test = h[a].isNull()
        missing = test if missing is None else missing | test
    return (
        F.when(F.col("payload").isNull(), F.lit("null payload"))
        .when(F.col("reply").isNull() | F.col("reply.hourly").isNull(), F.lit("malformed JSON or no hourly data"))
        .when(missing, F.lit("missing hourly array"))
        .when(~same, F.lit("hourly arrays of unequal length"))
    )


def invalid_payloads(payloads: DataFrame) -> DataFrame:
    """Replies that give no rows, with their ID and reason, for quarantine."""
    return (
        _parsed(payloads)
        .withColumn("reason", payload_problem())
        .filter(F.col("reason").isNotNull())
        .select("payload_id", "reason")
    )


def dated_readings(payloads: DataFrame) -> DataFrame:
    """One row per hour of each valid reply: its ID and fetch time, the entry's place, local time and three readings.

    A JSON null reading gives NULL, as does a time that cannot be read.
    """
    h = F.col("reply.hourly")
    entries = F.arrays_zip(
        h["time"].alias("t"),
        h["temperature_2m"].alias("temperature"),
        h["precipitation"].alias("precipitation"),
        h["windspeed_10m"].alias("windspeed"),
    )
    valid = _parsed(payloads).filter(payload_problem().isNull())
    return valid.select("payload_id", "fetched_at", F.posexplode(entries).alias("entry", "reading")).select(
        "payload_id",
        "fetched_at",
        "entry",
        parse_local_time("reading.t").alias("time"),
        "reading.temperature",
        "reading.precipitation",
        "reading.windspeed",
    )


def weather_json_to_rows(payloads: DataFrame) -> DataFrame:
    """One row per hour of each valid reply: ID, local time and three readings.

    A JSON null reading gives NULL; replies fetched twice both give their rows.
    """
    return dated_readings(payloads).select("payload_id", "time", "temperature", "precipitation", "windspeed")
