"""Event-time expressions over epoch-millisecond columns.

Windows are tumbling and epoch aligned: ``[start, start + size)`` with
``start = floor(ts_ms / size) * size``, so a negative or zero ``ts_ms`` falls in
the window that holds it, and empty windows never appear.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def millis(duration: timedelta | int) -> int:
    """A duration in whole milliseconds; rejects negative durations."""
    ms = duration if isinstance(duration, int) else int(duration / timedelta(milliseconds=1))
    if ms < 0:
        raise ValueError(f"durations must not be negative, got {duration!r}")
    return ms


def event_time_of(ts_ms: Column) -> Column:
    """The instant ``ts_ms`` milliseconds after the epoch, exact to the millisecond."""
    return F.timestamp_millis(ts_ms)


def window_start_of(ts_ms: Column, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``ts_ms`` (floor division)."""
    size = F.lit(size_ms).cast("bigint")
    return ts_ms - F.pmod(ts_ms, size)


def epoch_millis_utc(ts: Column) -> Column:
    """Whole epoch milliseconds (truncated) of a timestamp read as UTC.

    Zone-less timestamps are read as UTC wall-clock time; the job sessions pin
    the session time zone to UTC.
    """
    return F.unix_millis(ts.cast("timestamp"))
