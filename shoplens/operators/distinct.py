"""Distinct counts per window: exact, hashed bit positions, and sketches.

Hashed counts keep, per window, a bitmap of the positions seen, cut into
fixed 32768-bit chunks (Spark's bitmap functions). Chunks aggregate partially
in each task and merge by OR after the shuffle, so memory per window is
bounded by the bitmap size however many rows arrive, and the count is the
exact number of distinct positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def position_chunks(df: DataFrame, group_cols: list[str], pos: Column) -> DataFrame:
    """group_cols..., _chunk, _bits: one bitmap chunk per group and chunk number."""
    one_based = pos + F.lit(1)
    return (df.where(pos.isNotNull())
            .groupBy(*group_cols, F.bitmap_bucket_number(one_based).alias("_chunk"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(one_based)).alias("_bits")))


def count_from_chunks(chunks: DataFrame, group_cols: list[str], name: str) -> DataFrame:
    """Sum the set bits of every chunk per group."""
    return chunks.groupBy(*group_cols).agg(
        F.sum(F.bitmap_count("_bits")).cast("bigint").alias(name))


def distinct_positions(df: DataFrame, group_cols: list[str], pos: Column, name: str) -> DataFrame:
    """group_cols..., name: number of distinct non-null positions per group."""
    return count_from_chunks(position_chunks(df, group_cols, pos), group_cols, name)


def exact_distinct(df: DataFrame, group_cols: list[str], value: Column, name: str) -> DataFrame:
    """group_cols..., name: distinct non-null values per group (0 when all are null)."""
    return df.groupBy(*group_cols).agg(F.count_distinct(value).cast("bigint").alias(name))


def sketch_distinct(df: DataFrame, group_cols: list[str], value: Column, name: str,
                    lg_k: int = 12) -> DataFrame:
    """group_cols..., name: HyperLogLog estimate of distinct non-null values.

    Each group keeps a fixed-size sketch of 2**lg_k registers; sketches merge
    across tasks, so the state per group never grows with the data.
    """
    return (df.where(value.isNotNull())
            .groupBy(*group_cols)
            .agg(F.hll_sketch_agg(value, lg_k).alias("_sketch"))
            .select(*group_cols, F.hll_sketch_estimate("_sketch").cast("bigint").alias(name)))
