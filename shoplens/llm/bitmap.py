"""A bitmap of 64-bit hashes, to pass over most rows that a later exact join would drop.

Its size is fixed, so tasks can always hold it. The more values it holds, the
more rows it passes, but it never misses one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 26
_BUCKET_BYTES = 4096  # of one row of Spark's bitmap aggregate


def place(hashes):
    """The place of unsigned hashes (an array), from 0 to _BITS - 1: their low bits."""
    return (hashes & np.uint64(_BITS - 1)).astype(np.int64)


def build(values: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of hashes: 8 MiB, however many there are."""
    place = F.col(column).bitwiseAND(F.lit(_BITS - 1)) + 1  # Spark numbers places and buckets from 1
    rows = values.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((_BITS // 8 // _BUCKET_BYTES, _BUCKET_BYTES), dtype=np.uint8)
    for row in rows:
        bits[row.bucket - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.reshape(-1)


def holds(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each place is set."""
    return ((bits[places >> 3] >> (places & 7)) & 1).astype(bool)
