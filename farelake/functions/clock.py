"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` use the session time zone and shift
timestamps that fall into a daylight-saving gap. These helpers are independent of that time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECOND = timedelta(seconds=1)


def interval(duration: timedelta) -> Column:
    """Return ``duration`` as an interval literal in whole seconds."""
    return F.expr(f"INTERVAL '{duration // _SECOND}' SECOND")


def whole_seconds(elapsed: Column) -> Column:
    """Convert an interval to whole seconds, rounding toward negative infinity."""
    truncated = elapsed.cast("long")
    return truncated - (elapsed < truncated.cast("interval second")).cast("long")


def interval_to_seconds(elapsed: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return elapsed.cast("decimal(20,6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the whole wall-clock seconds since 1970-01-01."""
    return whole_seconds(timestamp - _epoch())


def slot_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned slot of ``duration`` that contains the timestamp."""
    return F.floor(epoch_seconds(timestamp) / (duration // _SECOND))


def slot_start(slot_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the slot with the given index."""
    return _epoch() + (slot_index * (duration // _SECOND)).cast("interval second")


def floor_time(timestamp: Column, duration: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``duration``, such as an hour or 15 minutes."""
    return slot_start(slot_number(timestamp, duration), duration)


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key whose ascending order puts the latest timestamp first."""
    return _epoch() - timestamp


def week_start(day: Column) -> Column:
    """Return the Monday of the week that contains the date."""
    return F.trunc(day, "week")


def is_weekend(day: Column) -> Column:
    """Return true if the date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
