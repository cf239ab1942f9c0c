"""Durations and epoch-aligned time bins on microsecond integers.

Windows here are [start, end) with start a multiple of the bin width since
the Unix epoch (UTC). Working on microsecond longs keeps the arithmetic exact
and inside generated code.
"""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds per unit name accepted in duration strings.
UNIT_US = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def duration_us(duration: str | int | timedelta) -> int:
    """'10 seconds', '1 hour', '15 minutes' ... or a timedelta, in microseconds."""
    if isinstance(duration, timedelta):
        return int(duration.total_seconds() * 1_000_000)
    if isinstance(duration, int):
        return duration
    total = 0
    parts = re.findall(r"(-?\d+)\s*([a-z]+?)s?\b", duration.strip().lower())
    if not parts:
        raise ValueError(f"cannot read duration {duration!r}")
    for amount, unit in parts:
        if unit not in UNIT_US:
            raise ValueError(f"unknown time unit {unit!r} in {duration!r}")
        total += int(amount) * UNIT_US[unit]
    return total


def to_us(ts: Column) -> Column:
    """Timestamp to microseconds since the epoch."""
    return F.unix_micros(ts)


def from_us(us: Column) -> Column:
    """Microseconds since the epoch to a timestamp."""
    return F.timestamp_micros(us)


def bin_start(us: Column, width_us: int) -> Column:
    """Start of the epoch-aligned bin of `width_us` holding `us` (floor, also below zero)."""
    return us - F.pmod(us, F.lit(width_us))
