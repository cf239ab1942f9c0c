"""Continuous versions of the behaviour window jobs.

Each definition pairs the streaming aggregate (what Spark keeps in state per
window) with the finishing step applied to a window once it closes. The
results, once every window has closed, equal the batch jobs over the rows
that arrived in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.behavior import is_page_view
from shoplens.streaming.windowed import WindowedJob

# Watermark delay of the behaviour streams: the largest event
# time of earlier micro-batches minus this.
DELAY = "1 millisecond"


def _count() -> tuple[str, F.Column, str]:
    return ("_n", F.count(F.lit(1)), "count")


def page_views_job(size: str = "1 hour", delay: str = DELAY) -> WindowedJob:
    def finish(closed: DataFrame) -> DataFrame:
        return closed.select(F.col("window.end").alias("window_end"),
                             F.col("_n").cast("bigint").alias("pv_count"))

    return WindowedJob("ts", size, None, delay, (), _count(), finish, is_page_view())


def unique_visitors_job(size: str = "1 hour", delay: str = DELAY) -> WindowedJob:
    """State holds one row per (window, visitor); a closed window counts them."""

    def finish(closed: DataFrame) -> DataFrame:
        return (closed.groupBy(F.col("window.end").alias("window_end"))
                .agg(F.count("user_id").cast("bigint").alias("uv_count")))

    return WindowedJob("ts", size, None, delay, ("user_id",), _count(), finish, is_page_view())


def unique_visitors_hll_job(size: str = "1 hour", lg_k: int = 12, delay: str = DELAY) -> WindowedJob:
    """State holds one fixed-size HyperLogLog sketch per window."""

    def finish(closed: DataFrame) -> DataFrame:
        return closed.select(F.col("window.end").alias("window_end"),
                             F.hll_sketch_estimate("_sketch").cast("bigint").alias("uv_estimate"))

    sketch = ("_sketch", F.hll_sketch_agg(F.col("user_id"), lg_k), "buf")
    return WindowedJob("ts", size, None, delay, (), sketch, finish,
                       is_page_view() & F.col("user_id").isNotNull())
