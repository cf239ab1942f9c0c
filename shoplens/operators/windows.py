"""Windowed counts over event time: tumbling and sliding, keyed or global.

Windows are [start, end) with start a multiple of the slide since the Unix
epoch (UTC); a window with no counted row gives no row.

Sliding windows with a high overlap (size / slide, 120 for 10 min / 5 s and
360 for 1 h / 10 s) are not expanded row by row. Instead ("panes"):
  1. count rows per (key, slide-sized pane): one partial+final aggregate;
  2. a pane of count n adds n to window ends pane+slide .. pane+size, so emit
     +n at pane+slide and -n at pane+size+slide;
  3. a running total of those steps per key is the count of every window end
     between two steps; expand each step to the window ends up to the next.
Running totals are cut into time buckets, so a hot key spreads over many tasks:
a pane whose windows reach into the next bucket enters that one at its start.
The expansion happens once per output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timebins import bin_start, duration_us, from_us, to_us

# Above this many windows per row, sliding counts use the pane plan.
PANE_PLAN_MIN_OVERLAP = 5
# Smallest time bucket for the pane plan's running totals.
MIN_PANE_BUCKET_US = duration_us("1 day")
# Fewest window ends in a stretch of time that one task searches for the largest counts.
MIN_CELL_ENDS = 60


def _counted(df: DataFrame, where: Column | None) -> DataFrame:
    return df if where is None else df.where(where)


def tumbling_count(df: DataFrame, ts: str, size: str, keys: list[str] | tuple = (),
                   where: Column | None = None, name: str = "count") -> DataFrame:
    """keys..., window_start, window_end, name: rows per key and tumbling window."""
    size_us = duration_us(size)
    start = bin_start(to_us(F.col(ts)), size_us)
    counts = (_counted(df, where)
              .groupBy(*keys, start.alias("_start"))
              .agg(F.count(F.lit(1)).alias(name)))
    return counts.select(
        *keys,
        from_us(F.col("_start")).alias("window_start"),
        from_us(F.col("_start") + F.lit(size_us)).alias("window_end"),
        name,
    )


def plan_of(size_us: int, slide_us: int, plan: str = "auto") -> str:
    """The plan for such windows: "window" or "panes"; "auto" picks by overlap."""
    if size_us <= 0 or slide_us <= 0 or slide_us > size_us:
        raise ValueError("need 0 < slide <= size")
    aligned = size_us % slide_us == 0
    if plan == "auto":
        plan = "panes" if aligned and size_us // slide_us >= PANE_PLAN_MIN_OVERLAP else "window"
    if plan == "panes" and not aligned:
        raise ValueError("the pane plan needs size to be a multiple of slide")
    return plan


def sliding_count(df: DataFrame, ts: str, size: str, slide: str,
                  keys: list[str] | tuple = (), where: Column | None = None,
                  name: str = "count", plan: str = "auto") -> DataFrame:
    """keys..., window_start, window_end, name: rows per key and sliding window.

    plan: "window" adds each count to all of its windows (best for low overlap),
    "panes" uses the pane and running-total plan, "auto" picks by overlap.
    """
    keys = list(keys)
    size_us, slide_us = duration_us(size), duration_us(slide)
    counted = _counted(df, where)
    if plan_of(size_us, slide_us, plan) == "window":
        if size_us % slide_us == 0:
            # Rows are counted once per pane first, so no task holds a count for each of their windows.
            ends = F.explode(F.sequence(F.col("_pane") + F.lit(slide_us), F.col("_pane") + F.lit(size_us), F.lit(slide_us)))
            counts = count_panes(counted, ts, f"{slide_us} microseconds", keys).select(*keys, "_n", ends.alias("_end"))
            return _bounds(counts.groupBy(*keys, "_end").agg(F.sum("_n").alias(name)), size_us, keys, name)
        win = F.window(F.col(ts), f"{size_us} microseconds", f"{slide_us} microseconds")
        return (counted.groupBy(win.alias("_w"), *keys)
                .agg(F.count(F.lit(1)).alias(name))
                .select(*keys, F.col("_w.start").alias("window_start"),
                        F.col("_w.end").alias("window_end"), name))
    return _pane_sliding_count(counted, ts, size_us, slide_us, keys, name)


def count_panes(df: DataFrame, ts: str, slide: str, keys: list[str]) -> DataFrame:
    """keys..., _pane (its start in microseconds), _n: rows per key and slide-sized pane."""
    pane = bin_start(to_us(F.col(ts)), duration_us(slide))
    return df.groupBy(*keys, pane.alias("_pane")).agg(F.count(F.lit(1)).alias("_n"))


def _pane_sliding_count(df: DataFrame, ts: str, size_us: int, slide_us: int,
                        keys: list[str], name: str) -> DataFrame:
    return windows_of_panes(count_panes(df, ts, f"{slide_us} microseconds", keys), size_us, slide_us, keys, name)


def windows_of_panes(panes: DataFrame, size_us: int, slide_us: int, keys: list[str], name: str,
                     after: str | None = None, touched: str | None = None) -> DataFrame:
    """keys..., window_start, window_end, name: sliding counts from counted panes.

    A pane counts in every window that holds it; with `after`, a column in
    microseconds, only in those that end later than that. With `touched`, a
    boolean column, only windows in which a pane counts that has it are returned.
    """
    segments = segments_of_panes(panes, size_us, slide_us, keys, after, touched)
    ends = F.explode(F.sequence(F.col("_e"), F.col("_until") - F.lit(slide_us), F.lit(slide_us)))
    return _bounds(segments.select(*keys, ends.alias("_end"), F.col("_count").alias(name)), size_us, keys, name)


def _bounds(counts: DataFrame, size_us: int, keys: list[str], name: str) -> DataFrame:
    return counts.select(*keys, from_us(F.col("_end") - F.lit(size_us)).alias("window_start"),
                         from_us(F.col("_end")).alias("window_end"), name)


def segments_of_panes(panes: DataFrame, size_us: int, slide_us: int, keys: list[str],
                      after: str | None = None, touched: str | None = None) -> DataFrame:
    """keys..., _e, _until, _count: the count of all windows that end from `_e` to before `_until`.

    These are the rows of `windows_of_panes`, with successive windows of one count folded into one row.
    """
    # Buckets are whole multiples of the slide and at least one window long, so a pane lives in one or two.
    bucket_us = max(size_us, MIN_PANE_BUCKET_US)
    bucket_us = -(-bucket_us // slide_us) * slide_us
    enters, leaves = F.col("_pane") + F.lit(slide_us), F.col("_pane") + F.lit(size_us + slide_us)
    if after:
        next_end = bin_start(F.col(after), slide_us) + F.lit(slide_us)
        enters = F.greatest(enters, next_end)
        panes = panes.where(F.coalesce(next_end < leaves, F.lit(True)))
    edge = bin_start(leaves, bucket_us)
    mark = F.col(touched).cast("int") if touched else F.lit(1)

    def step(at: Column, sign: int) -> Column:
        return F.struct(at.alias("_e"), (F.col("_n") * F.lit(sign)).alias("_d"), (mark * F.lit(sign)).alias("_m"),
                        bin_start(at, bucket_us).alias("_bucket"))

    steps = panes.select(*keys, F.explode(F.array_compact(F.array(
        step(enters, 1), step(leaves, -1), F.when(edge > enters, step(edge, 1))))).alias("_s")).select(*keys, "_s.*")
    in_order = Window.partitionBy(*keys, "_bucket").orderBy("_e")
    # The range frame counts all steps at one time together; the last of them carries the segment.
    so_far = in_order.rangeBetween(Window.unboundedPreceding, 0)
    return (steps.withColumn("_count", F.sum("_d").over(so_far)).withColumn("_marks", F.sum("_m").over(so_far))
            .withColumn("_until", F.coalesce(F.lead("_e").over(in_order), F.col("_bucket") + F.lit(bucket_us)))
            .where((F.col("_marks") > 0) & (F.col("_until") > F.col("_e"))).select(*keys, "_e", "_until", "_count"))


def top_of_panes(panes: DataFrame, size_us: int, slide_us: int, key: str, n: int, name: str, after: str | None = None,
                 ends_after: int | None = None, ends_until: int | None = None) -> DataFrame:
    """Of the windows that `windows_of_panes` gives, each one's rows that can be among its `n` largest counts.

    Ties are all kept, so any order among equal counts can still rank them. Only
    these rows are ever sorted or sent: counts stay folded into segments, which
    are cut into stretches of time. In each window the keys are dealt into groups;
    n groups reach the n-th largest of the groups' top counts, so no row below it matters.
    The bounds, in microseconds, limit the windows by their end.
    """
    segments = segments_of_panes(panes, size_us, slide_us, [key], after)
    if ends_after is not None:
        first = ends_after // slide_us * slide_us + slide_us
        segments = segments.withColumn("_e", F.greatest("_e", F.lit(first)))
    if ends_until is not None:
        past = ends_until // slide_us * slide_us + slide_us
        segments = segments.withColumn("_until", F.least("_until", F.lit(past)))
    segments = segments.where("_until > _e")
    cell_us = max(size_us, MIN_CELL_ENDS * slide_us)
    cells = F.sequence(bin_start(F.col("_e"), cell_us), F.col("_until") - F.lit(slide_us), F.lit(cell_us))
    cut = (segments.select(key, "_e", "_until", "_count", F.explode(cells).alias("_cell"))
           .select(key, "_cell", "_count", F.greatest("_e", "_cell").alias("_e"),
                   F.least("_until", F.col("_cell") + F.lit(cell_us)).alias("_until")).repartition("_cell"))
    ends = F.sequence(F.col("_e"), F.col("_until") - F.lit(slide_us), F.lit(slide_us))

    groups = 4 * n
    group = F.pmod(F.hash(key), F.lit(groups))
    tops = (cut.select("_cell", "_count", group.alias("_group"), F.explode(ends).alias("_end"))
            .groupBy("_cell", "_end").agg(*[F.max(F.when(F.col("_group") == g, F.col("_count"))).alias(f"_top{g}") for g in range(groups)]))
    least = F.get(F.sort_array(F.array(*[F.coalesce(f"_top{g}", F.lit(0)) for g in range(groups)]), asc=False), n - 1)
    limits = (tops.select("_cell", F.struct("_end", least.alias("_least")).alias("_limit"))
              .groupBy("_cell").agg(F.map_from_entries(F.collect_list("_limit")).alias("_known")))
    # One place for each window end of the cell, so that a limit is found by its place.
    places = F.sequence(F.lit(0), F.lit(cell_us // slide_us - 1))
    by_place = F.transform(F.array("_known"), lambda known: F.transform(places, lambda i: known[F.col("_cell") + i * F.lit(slide_us)]))
    limits = limits.select("_cell", by_place[0].alias("_limits"))

    place = lambda end: ((end - F.col("_cell")) / F.lit(slide_us)).cast("int")
    kept = F.filter(ends, lambda end: F.col("_count") >= F.get(F.col("_limits"), place(end)))
    rows = cut.join(limits, "_cell").select(key, F.explode(kept).alias("_end"), F.col("_count").alias(name))
    return _bounds(rows, size_us, [key], name)
