"""Conversions between wall-clock times (``TIMESTAMP_NTZ``) and instants (``TIMESTAMP``).

Taxi meters record wall-clock time. The lake stores those values as if they were UTC, so keys and
durations are independent of the session time zone.
"""

from __future__ import annotations

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Constant-folded during planning. In a UTC session a plain cast is correct and cheaper.
_SESSION_IS_UTC = "current_timezone() IN ('UTC', 'Etc/UTC')"


def as_instant(wall_time: str) -> str:
    """Convert a wall-clock time to an instant, interpreting it as UTC."""
    from_epoch = f"timestamp_seconds(CAST({wall_time} - {_EPOCH} AS DECIMAL(19, 6)))"
    return f"if({_SESSION_IS_UTC}, CAST({wall_time} AS TIMESTAMP_LTZ), {from_epoch})"


def as_wall_clock(instant: str) -> str:
    """Convert an instant to UTC wall-clock time; the inverse of ``as_instant``."""
    from_epoch = f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH})"
    return f"if({_SESSION_IS_UTC}, CAST({instant} AS TIMESTAMP_NTZ), {from_epoch})"


def seconds_between(start: str, end: str) -> str:
    """Compute the seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def hour_start(wall_time: str) -> str:
    """Truncate a wall-clock time to the hour."""
    midnight = f"CAST(CAST({wall_time} AS DATE) AS TIMESTAMP_NTZ)"
    return f"timestampadd(HOUR, hour({wall_time}), {midnight})"
