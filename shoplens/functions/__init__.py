"""Column expressions shared by the jobs; all run inside the JVM."""

from shoplens.functions.hashing import bit_position
from shoplens.functions.text import epoch_seconds_to_ts, strict_integer, trim_edges
from shoplens.functions.timebins import (
    bin_start, duration_us, from_us, to_us,
)

__all__ = [
    "bit_position", "epoch_seconds_to_ts", "strict_integer", "trim_edges",
    "bin_start", "duration_us", "from_us", "to_us",
]
