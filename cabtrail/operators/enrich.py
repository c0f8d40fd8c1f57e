"""Lookup joins: zones by trip end, weather by pickup date and hour.

Lookups are small dimension tables.  Each is validated (one row per key) and
measured in the same aggregate; a lookup within ``max_broadcast_rows`` is
broadcast so that trip rows are never shuffled, and a larger one falls back
to a shuffled join (with adaptive skew handling on hot keys).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast limit: a few narrow columns per row keeps this well under 100 MB.
MAX_BROADCAST_ROWS = 500_000


class LookupKeyError(ValueError):
    """A lookup has a NULL or repeated key, which would drop or multiply trips."""


def check_lookup(lookup: DataFrame, keys: Sequence[str], name: str = "lookup") -> int:
    """Fail on a NULL or repeated key; return the row count."""
    key_cols = [F.col(k) for k in keys]
    any_null = F.lit(False)
    for k in key_cols:
        any_null = any_null | k.isNull()
    stats = (
        lookup.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("n"), F.max(any_null).alias("null_key"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.max("n"), F.lit(0)).alias("max_repeat"),
            F.coalesce(F.max("null_key"), F.lit(False)).alias("null_key"),
        )
        .first()
    )
    if stats["null_key"]:
        raise LookupKeyError(f"{name}: NULL in key {list(keys)}")
    if stats["max_repeat"] > 1:
        raise LookupKeyError(f"{name}: repeated key {list(keys)}")
    return int(stats["rows"])


def sized_for_join(lookup: DataFrame, rows: int, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast the lookup when its checked row count allows it."""
    return F.broadcast(lookup) if rows <= max_broadcast_rows else lookup


def label_trip_end(
    trips: DataFrame,
    zones: DataFrame,
    location_col: str,
    prefix: str,
    labels: Mapping[str, str],
    key: str = "LocationID",
) -> DataFrame:
    """Left-join zone labels for one trip end, as ``{prefix}_{label}`` columns.

    A NULL or unknown location gives NULL labels; the row count is unchanged
    because ``zones`` has one row per key (see ``check_lookup``).
    """
    join_key = f"__{prefix}_zone_key"
    side = zones.select(
        F.col(key).alias(join_key), *[F.col(src).alias(f"{prefix}_{dst}") for src, dst in labels.items()]
    )
    out = trips.join(side, trips[location_col] == side[join_key], "left")
    return out.drop(join_key)


def label_zones(
    trips: DataFrame,
    zones: DataFrame,
    ends: Mapping[str, str],
    labels: Mapping[str, str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows: int | None = None,
) -> DataFrame:
    """Attach zone labels for each ``{location column: prefix}`` in ``ends``.

    ``rows`` is the row count of an already checked lookup; without it the
    lookup is checked here.
    """
    if rows is None:
        rows = check_lookup(zones, ["LocationID"], "zone lookup")
    side = sized_for_join(zones, rows, max_broadcast_rows)
    for location_col, prefix in ends.items():
        trips = label_trip_end(trips, side, location_col, prefix, labels)
    return trips


def join_on_keys(
    trips: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    name: str = "lookup",
    rows: int | None = None,
) -> DataFrame:
    """Left-join ``columns`` of a lookup on equal ``keys``; unmatched rows get NULLs.

    ``rows`` is the row count of an already checked lookup; without it the
    lookup is checked here.
    """
    if rows is None:
        rows = check_lookup(lookup, keys, name)
    renamed = {k: f"__{name.replace(' ', '_')}_{k}" for k in keys}
    side = sized_for_join(
        lookup.select(*[F.col(k).alias(renamed[k]) for k in keys], *columns), rows, max_broadcast_rows
    )
    cond = None
    for k in keys:
        eq = trips[k] == side[renamed[k]]
        cond = eq if cond is None else cond & eq
    return trips.join(side, cond, "left").drop(*renamed.values())
