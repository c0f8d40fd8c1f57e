"""Calendar and duration expressions over zoneless (wall-clock) timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_seconds(ts: Column) -> Column:
    # Whole seconds since the epoch of the wall-clock value.  On a zoneless
    # timestamp this ignores the session time zone and daylight saving, so a
    # trip across a clock change keeps its wall-clock length.
    return F.unix_timestamp(ts)


def trip_duration_min(start: str | Column, end: str | Column) -> Column:
    """(whole epoch seconds of end - those of start) / 60; fractional, may be <= 0."""
    return (_epoch_seconds(_col(end)) - _epoch_seconds(_col(start))) / 60.0


def hour_of_day(ts: str | Column) -> Column:
    """Hour of the wall-clock time, 0 to 23."""
    return F.hour(_col(ts)).cast("int")


def day_of_week(ts: str | Column) -> Column:
    """Weekday with 1 = Monday to 7 = Sunday; NULL stays NULL."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def trip_date(ts: str | Column) -> Column:
    """Calendar day of the wall-clock time."""
    return F.to_date(_col(ts))


def trip_month(ts: str | Column) -> Column:
    """Month of the wall-clock time, 1 to 12."""
    return F.month(_col(ts)).cast("int")


def parse_local_time(text: str | Column) -> Column:
    """Read a local time written ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm``.

    Text that is not a valid time of either form (an impossible date, ``n/a``)
    gives NULL instead of failing the job.
    """
    t = _col(text)
    return F.when(t.rlike(LOCAL_TIME_PATTERN), t.try_cast("timestamp_ntz"))


# The two accepted spellings of a local time.
LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2})$"


def hour_start(ts: str | Column) -> Column:
    """The wall-clock time truncated to its hour, still zoneless.

    Built from the calendar parts rather than ``date_trunc`` so that no
    session time zone (and no daylight-saving gap) is involved.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def local_time(value: dt.datetime) -> Column:
    """A zoneless timestamp literal with the given wall-clock value.

    Built from text, so neither the session nor the process time zone is
    involved (a Python datetime literal would pass through the local zone).
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
