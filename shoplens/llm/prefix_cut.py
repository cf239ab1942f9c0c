"""Order rows at random within groups and locate positions in that order.

A group may hold a large part of all rows, so nothing here sorts a whole group
in one task: the random order is cut into ranges, ranges are summed, and only
rows of one range are ever ordered together.
"""

from __future__ import annotations

from pyspark.sql import functions as F

# The unsigned order hash is 53 bits long, exact in a double as well.
ORDER_BITS = 53


def order_hash(seed: int, *cols: F.Column) -> F.Column:
    """Seeded pseudo-random position of a row, from 0 to 2**53 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 64 - ORDER_BITS)


def order_range(position: F.Column, bits: int) -> F.Column:
    """The range, of 2**bits equal ones, into which a position falls."""
    return F.shiftright(position, ORDER_BITS - bits).cast("int")
