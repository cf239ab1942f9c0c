"""Running aggregates over a key's whole history, split into stretches of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(rows: DataFrame, keys: list[str], place: Column, value: Column, width: int, out: str) -> DataFrame:
    """Add `out`: the largest `value` among the rows of the same keys up to this one's
    `place` (a whole number), itself and others at that place included.

    Each stretch of `width` places is scanned by itself, so a key with a third of
    all rows is spread over many tasks; only the largest value of every stretch
    is carried on to later ones. Null values don't count. Rows with a null key or
    place are left out.
    """
    known = rows.withColumns({"_place": place, "_value": value}).dropna(subset=[*keys, "_place"])
    known = known.withColumn("_stretch", F.floor(F.col("_place") / F.lit(width)))
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    tops = (known.groupBy(*keys, "_stretch").agg(F.max("_value").alias("_top"))
            .select(*keys, "_stretch", F.max("_top").over(earlier).alias("_before")))
    here = Window.partitionBy(*keys, "_stretch").orderBy("_place")
    scanned = known.withColumn("_here", F.max("_value").over(here)).join(tops, [*keys, "_stretch"])
    return scanned.select(*rows.columns, F.coalesce(F.greatest("_here", "_before"), "_here", "_before").alias(out))
