"""Event-time expressions that do not depend on the session time zone.

Epoch milliseconds are turned into a wall-clock ``timestamp_ntz`` by plain
arithmetic on the epoch, then shifted to the wanted zone with
``convert_timezone``.  Its text form never consults the session zone, unlike
``date_format``, so the same job gives the same days and hours on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"

# Epoch milliseconds of the years 0001 to 9999, one day short at both ends for the shift to another zone.
FIRST_MS, LAST_MS = -62_135_510_400_000, 253_402_214_399_999


def wall_clock(epoch_ms: Column, tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` of an epoch-millisecond value, as ``timestamp_ntz``."""
    utc = F.timestamp_add("MILLISECOND", epoch_ms, F.lit(EPOCH).cast("timestamp_ntz"))
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def event_date(epoch_ms: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd`` day of an epoch-millisecond event time."""
    return F.substring(wall_clock(epoch_ms, tz).cast("string"), 1, 10)


def event_hour(epoch_ms: Column, tz: str = "UTC") -> Column:
    """Zero-padded two-digit hour of an epoch-millisecond event time."""
    return F.substring(wall_clock(epoch_ms, tz).cast("string"), 12, 2)


def event_timestamp(epoch_ms: Column) -> Column:
    """The instant of an epoch-millisecond value, for event-time watermarks."""
    return F.timestamp_millis(epoch_ms)
