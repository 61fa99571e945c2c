"""Compute trip durations correctly across daylight saving time (DST) transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    from_utc_timestamp,
    timestamp_micros,
    to_utc_timestamp,
    unix_micros,
    when,
)

from farehouse.functions.times import as_instant, as_wall_clock, seconds_between
from farehouse.operators.columns import derive

CITY_TIME_ZONE = "America/Toronto"


def with_utc_times(raw: DataFrame, time_zone: str = CITY_TIME_ZONE) -> DataFrame:
    """Add ``pickup_utc``, ``dropoff_utc`` and the ``elapsed_seconds`` between them.

    Nonexistent local times are shifted forward by the DST gap. Ambiguous times resolve to the
    earlier instant, unless that would put a drop-off before its pickup.
    """
    pickup = to_utc_timestamp(expr(as_instant("lpep_pickup_datetime")), time_zone)
    local_dropoff = expr(as_instant("lpep_dropoff_datetime"))
    earlier_utc = to_utc_timestamp(local_dropoff, time_zone)
    # Resolve the later instant of an ambiguous time using the next day's UTC offset.
    later_utc = _add_hours(
        to_utc_timestamp(_add_hours(local_dropoff, hours=24), time_zone), hours=-24
    )
    use_later = (earlier_utc < pickup) & (
        from_utc_timestamp(later_utc, time_zone) == local_dropoff
    )
    dropoff = when(use_later, later_utc).otherwise(earlier_utc)
    column_exprs = {
        "pickup_utc": as_wall_clock("pickup_utc"),
        "dropoff_utc": as_wall_clock("dropoff_utc"),
        "elapsed_seconds": seconds_between("pickup_utc", "dropoff_utc"),
    }
    return derive(
        raw.withColumns({"pickup_utc": pickup, "dropoff_utc": dropoff}), column_exprs
    )


def _add_hours(timestamp: Column, hours: int) -> Column:
    """Add hours in epoch time, since interval arithmetic follows DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + hours * 3600 * 10**6)
