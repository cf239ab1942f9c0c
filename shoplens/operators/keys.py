"""Joins on key lists where null keys must match each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` with null-safe equality; keeps the left key columns.

    Spark plans `<=>` keys as ordinary hash/sort-merge join keys.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return joined
    return joined.drop(*[f"_rk_{k}" for k in keys])
