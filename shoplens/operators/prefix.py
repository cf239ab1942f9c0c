"""Running totals over time per key, distributed by (key, time bucket).

A plain `sum().over(Window.partitionBy(key).orderBy(t))` sends all of a key's
history to one task. Here each key's timeline is cut into buckets: one small
window over per-bucket totals gives every bucket its starting offset, and the
running sum inside a bucket runs in its own task. A hot key is thereby spread
over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(points: DataFrame, keys: list[str], t: str, value: str,
                  bucket_us: int, out: str = "running_total") -> DataFrame:
    """One row per distinct (keys, t): the step at t and the total of `value`
    over rows with the same keys and time <= t.

    Returns columns keys..., t, `_bucket`, `_step`, out.
    """
    steps = (points.groupBy(*keys, t).agg(F.sum(value).alias("_step"))
             .withColumn("_bucket", F.floor(F.col(t) / F.lit(bucket_us))))
    totals = steps.groupBy(*keys, "_bucket").agg(F.sum("_step").alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"),
    )
    # Each bucket's offset comes before its steps, as a row of its own, so the steps need no join.
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(F.col("_offset").isNull(), t)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (steps.unionByName(offsets, allowMissingColumns=True)
            .withColumn(out, F.max("_offset").over(inside) + F.sum("_step").over(inside))
            .where(F.col("_offset").isNull()).drop("_offset"))
