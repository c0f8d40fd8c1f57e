"""Fare, weather and route features.

A flag is 1 when its condition is true and 0 when it is false or NULL.  Each
ratio is guarded by its own condition so that no division by zero (or by a
negative duration) is ever evaluated under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """1 if ``condition`` is true, 0 if false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def safe_ratio(num: str | Column, den: str | Column, otherwise: float | None) -> Column:
    """num / den where den > 0, else ``otherwise`` (NULL when None)."""
    den_c = _col(den)
    ratio = F.when(den_c > 0, _col(num) / den_c)
    return ratio if otherwise is None else ratio.otherwise(F.lit(float(otherwise)))


def other_fees(columns: Sequence[str]) -> Column:
    """Sum of the fee columns in the given order, a NULL fee counting as 0.0."""
    total = None
    for c in columns:
        term = F.coalesce(F.col(c), F.lit(0.0))
        total = term if total is None else total + term
    return total


def speed_mph(distance: str | Column, duration_min: str | Column) -> Column:
    """Miles per hour; NULL unless the duration is positive."""
    dur = _col(duration_min)
    return F.when(dur > 0, _col(distance) / (dur / 60.0))


def is_weekend(day_of_week: str | Column) -> Column:
    return flag(_col(day_of_week).isin(6, 7))


def is_night(hour: str | Column) -> Column:
    """22:00 to 05:59."""
    h = _col(hour)
    return flag((h >= 22) | (h < 6))


def is_rush_hour(hour: str | Column) -> Column:
    """07:00 to 10:59 or 16:00 to 19:59, any day."""
    h = _col(hour)
    return flag(h.between(7, 10) | h.between(16, 19))


def tip_percent(tip: str | Column, fare: str | Column) -> Column:
    """(tip / fare) * 100 if fare > 0, else 0.0."""
    f = _col(fare)
    return F.when(f > 0, (_col(tip) / f) * 100).otherwise(F.lit(0.0))


def fare_per_mile(fare: str | Column, distance: str | Column) -> Column:
    return safe_ratio(fare, distance, 0.0)


def tipped(tip: str | Column) -> Column:
    return flag(_col(tip) > 0)


def fare_per_min(fare: str | Column, duration_min: str | Column) -> Column:
    return safe_ratio(fare, duration_min, 0.0)


def is_raining(precipitation: str | Column) -> Column:
    return flag(_col(precipitation) > 0)


def bad_weather(
    precipitation: str | Column,
    windspeed: str | Column,
    precipitation_above: float,
    windspeed_above: float,
) -> Column:
    """Rain above or wind above the thresholds, both strict."""
    return flag((_col(precipitation) > precipitation_above) | (_col(windspeed) > windspeed_above))


def route(pickup_zone: str | Column, dropoff_zone: str | Column) -> Column:
    """``pickup->dropoff``; a NULL side is left out with its arrow, two give ''."""
    return F.concat_ws("->", _col(pickup_zone), _col(dropoff_zone))
