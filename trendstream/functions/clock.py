"""Arithmetic on timezone-naive timestamps (`timestamp_ntz`).

`date_trunc`, `unix_timestamp` and `timestampdiff` convert through the session time zone, which
shifts timestamps around DST transitions. These functions use interval arithmetic instead, so
their results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# A midnight earlier than any log timestamp, so integer division always rounds down.
_ORIGIN = datetime(1, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return F.expr(f"INTERVAL {seconds:d} SECONDS")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def to_micros(timestamp: Column | str) -> Column:
    """Convert `timestamp` to microseconds since `_ORIGIN`, for use in window range frames."""
    return micros_between(timestamp_literal(_ORIGIN), timestamp)


def slot(timestamp: Column | str, slot_seconds: int) -> Column:
    """Return the index of the slot (tumbling window of `slot_seconds`) containing `timestamp`."""
    return F.call_function(
        "div",
        _to_column(timestamp) - timestamp_literal(_ORIGIN),
        interval_literal(slot_seconds),
    )


def slot_start(slot_index: Column | str, slot_seconds: int) -> Column:
    """Return the start timestamp for `slot_index`; the inverse of `slot`."""
    return timestamp_literal(_ORIGIN) + interval_literal(slot_seconds) * _to_column(
        slot_index
    )


def floor_to_slot(timestamp: Column | str, slot_seconds: int) -> Column:
    """Floor `timestamp` to its slot start. Durations that evenly divide a day align to midnight."""
    return slot_start(slot(timestamp, slot_seconds), slot_seconds)


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether `timestamp` falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= 5


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
