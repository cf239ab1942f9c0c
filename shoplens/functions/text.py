"""Strict text-to-value parsing as column expressions.

Raw feeds are comma- or space-separated lines whose fields may be padded,
damaged or out of range. These expressions return null for anything that is
not exactly a well-formed value, so callers can mark the line malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a field: space, tab, CR and LF.
EDGE_WHITESPACE = "[ \\t\\r\\n]"

# An optionally signed run of decimal digits, nothing else.
INTEGER_PATTERN = "^[+-]?[0-9]+$"

# Seconds since the epoch that a Spark timestamp can hold: a 64-bit count of microseconds.
MAX_EPOCH_SECONDS = (2 ** 63 - 1) // 1_000_000
MIN_EPOCH_SECONDS = -MAX_EPOCH_SECONDS


def trim_edges(col: Column) -> Column:
    """Strip spaces, tabs, CR and LF from both ends (Spark's trim keeps tabs)."""
    return F.regexp_replace(col, f"^{EDGE_WHITESPACE}+|{EDGE_WHITESPACE}+$", "")


def strict_integer(col: Column, type_name: str = "bigint") -> Column:
    """The field as an integer of `type_name`, or null unless it is only
    optional sign plus digits and fits the type."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(type_name))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Whole Unix seconds to a timestamp; null when out of the timestamp range."""
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )
