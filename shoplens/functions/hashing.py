"""Bit positions for memory-bounded visitor counting.

A visitor id maps to one position in a bitmap of `bits` bits: over the
decimal text of the id (with a leading '-' when negative), start from 0 and
for each character set h = (h * seed + code point) mod bits. The fold is a
higher-order SQL expression, so it stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier of the fold and default bitmap size of the hashed visitor count.
DEFAULT_SEED = 61
DEFAULT_BITS = 2 ** 29
# Bitmap size used when a non-positive size is asked for.
FALLBACK_BITS = 2 ** 27


def bit_position(id_col: Column, seed: int = DEFAULT_SEED, bits: int = DEFAULT_BITS) -> Column:
    """Bit position of an id column; null for a null id."""
    if bits <= 0:
        bits = FALLBACK_BITS
    if bits > 2 ** 40 or seed <= 0 or seed > 2 ** 20:
        raise ValueError("bits must be at most 2**40 and seed in 1..2**20 so the fold cannot overflow")
    chars = F.split(id_col.cast("string"), "", -1)
    return F.aggregate(
        chars,
        F.lit(0).cast("bigint"),
        lambda h, c: F.pmod(h * F.lit(seed) + F.ascii(c), F.lit(bits)),
    )
