"""Time-bounded outer joins between two event tables.

A left row and a right row match when their keys are equal and
`lower <= right_ts - left_ts <= upper`. Both tables are laid into one, sorted
once by key and time, and each row looks at the stretch of time in which its
partners lie. So pairs and unmatched rows of both sides come from one pass.

The key is extended with a time bucket at least as wide as that stretch, so a hot
key is spread over as many tasks as it has buckets; rows near a bucket's
edge are copied to the neighbour, where they are only looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timebins import duration_us, to_us

# Smallest bucket width for the interval joins.
MIN_BUCKET = "1 minute"


def _side(rows: DataFrame, key: str, ts: str, width: int, reach: int, left: Column, right: Column) -> DataFrame:
    """One table's rows in their buckets, with copies for the neighbours within `reach`."""
    us = to_us(F.col(ts))
    own = F.floor(us / F.lit(width))
    near = F.array(*[F.floor((us + F.lit(off)) / F.lit(width)) for off in (-reach, 0, reach)])
    return rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), us.alias("_us"), own.alias("_home"), left.alias("_left"), right.alias("_right"),
        F.explode(F.array_distinct(near)).alias("_bucket"))


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, lower: str, upper: str,
                  how: str = "full", right_keep: tuple[str, str] | None = None, bucket: str = MIN_BUCKET) -> DataFrame:
    """`key`, the left columns and the right columns: one row per pair, and one per
    unmatched row, with nulls for the other side.

    `how` is "full", or "left" to leave out unmatched right rows. Columns of the
    two sides must not overlap except `key`. Rows with a null key are left out.
    `right_keep`, a (lower, upper) range, makes a right row count as matched
    whenever some left row lies in that range, even if it is not paired.
    """
    lo_us, hi_us = duration_us(lower), duration_us(upper)
    if lo_us > hi_us:
        raise ValueError("lower must not exceed upper")
    keep_lo, keep_hi = (lo_us, hi_us) if right_keep is None else tuple(map(duration_us, right_keep))
    reach = max(abs(us) for us in (lo_us, hi_us, keep_lo, keep_hi))
    width = max(duration_us(bucket), reach, 1)
    left_cols, right_cols = ([c for c in side.columns if c != key] for side in (left, right))
    left_type, right_type = (side.select(F.struct(*cols).alias("s")).schema["s"].dataType
                             for side, cols in ((left, left_cols), (right, right_cols)))
    rows = (_side(left, key, left_ts, width, reach, F.struct(*left_cols), F.lit(None).cast(right_type))
            .union(_side(right, key, right_ts, width, reach, F.lit(None).cast(left_type), F.struct(*right_cols))))

    by_time = Window.partitionBy("_key", "_bucket").orderBy("_us")
    partners = F.collect_list("_right").over(by_time.rangeBetween(lo_us, hi_us))
    is_left = F.col("_left").isNotNull()
    nothing = F.array(F.lit(None).cast(right_type))
    found = F.when(is_left, F.when(F.size("_partners") > 0, F.col("_partners")).otherwise(nothing))
    if how == "full":
        # A left row that a right row at r can pair with lies in [r - upper, r - lower].
        rows = rows.withColumn("_known", F.count("_left").over(by_time.rangeBetween(-keep_hi, -keep_lo)))
        found = found.when(F.col("_known") == 0, F.array("_right"))
    elif how != "left":
        raise ValueError("how must be 'full' or 'left'")
    return (rows.withColumn("_partners", F.when(is_left, partners)).where(F.col("_bucket") == F.col("_home"))
            .select("_key", "_left", F.explode(found).alias("_match"))
            .select(F.col("_key").alias(key), *[F.col("_left")[c].alias(c) for c in left_cols],
                    *[F.col("_match")[c].alias(c) for c in right_cols]))
