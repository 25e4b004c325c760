"""Epoch-aligned time bins computed on integer microseconds.

All window arithmetic runs on ``unix_micros`` so that results do not depend on the session time
zone and bin edges are exact. A bin of width ``w`` holds ``[k*w, (k+1)*w)``; windows are named by
their end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000

# Trend windows of the live job: 10 seconds long, sliding by the 2-second batch interval.
WINDOW_US = 10 * SECOND_US
SLIDE_US = 2 * SECOND_US


def micros(ts: Column | str) -> Column:
    """Timestamp as microseconds since the epoch."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def bin_index(us: Column, width_us: int) -> Column:
    """Index ``k`` of the bin ``[k*w, (k+1)*w)`` holding ``us``.

    ``us - pmod(us, w)`` is an exact multiple of ``w``, so the quotient is exact for every time
    whose microseconds fit a double exactly (until about the year 2255).
    """
    return ((us - F.pmod(us, F.lit(width_us))) / F.lit(width_us)).cast("long")


def floor_to(ts: Column | str, width_us: int) -> Column:
    """Timestamp truncated to a multiple of ``width_us`` (UTC, time-zone independent)."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def to_ts(us: Column) -> Column:
    """Microseconds since the epoch as a timestamp."""
    return F.timestamp_micros(us)


def duration_seconds(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double."""
    return (micros(later) - micros(earlier)) / F.lit(float(SECOND_US))
