"""Continuous jobs that refresh or finalize results with every micro-batch.

They run as `foreachBatch` steps over durable tables under the job's folder
rather than as append-only windowed aggregates:

- what later batches still need is carried from batch to batch
  (`streaming.carried`), so a batch reads no more on an old stream than on a
  young one, and rows behind the watermark expire;
- results are written under the batch's own id (replaying a batch after a
  failure rewrites the same folder), so output is never lost or counted twice.

A returned result never reads what is carried, so it stays readable while a
later run goes on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.hashing import DEFAULT_BITS, DEFAULT_SEED
from shoplens.functions.timebins import duration_us
from shoplens.operators.windows import count_panes, segments_of_panes, top_of_panes, windows_of_panes
from shoplens.plans import behavior as behavior_plans
from shoplens.plans import shoppers
from shoplens.sources import ingest
from shoplens.sources.sinks import KeyedTable, save_and_reload
from shoplens.streaming import runner
from shoplens.streaming.carried import CarriedRows, EventClock

# Sources of the raw four-feed line stream, one typed table each.
FEED_SOURCES = ("behavior", "login", "order", "receipt")


# Hashed visitor counts -------------------------------------------------

VISITOR_COUNTS = T.StructType([T.StructField("window_end", T.TimestampType()), T.StructField("uv_count", T.LongType())])
POSITIONS = T.StructType([T.StructField("window_us", T.LongType()), T.StructField("bit_position", T.LongType())])


def visitor_counts(spark: SparkSession, stream: DataFrame, folder: str, drop_late: bool,
                   size: str = "1 hour", bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED,
                   delay: str = "1 millisecond", trigger: dict | None = None) -> DataFrame:
    """Keep `<folder>/counts`: one row per window_end with the number of
    distinct hashed visitor positions seen so far.

    Each batch recounts the windows it touched, and replaces their rows. With
    `drop_late`, a row is left out of its window when the batch's watermark is
    already at or past the window's end, and a window's positions expire then.
    Without, any window may still grow, so all positions are kept, by window.
    Returns the count table.
    """
    clock = EventClock(spark, folder, delay)
    open_positions = CarriedRows(spark, f"{folder}/open", POSITIONS)
    counts = KeyedTable(spark, f"{folder}/counts", VISITOR_COUNTS)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clock.record(batch_id, "ts", rows=batch)
        touched = (behavior_plans.positions(batch, size, bits, seed)
                   .select(F.unix_micros("window_end").alias("window_us"), "bit_position").distinct())
        if drop_late:
            known = _known_while_open(touched, batch_id)
        else:
            known = _known_by_window(touched, batch_id)
        now = (known.groupBy("window_us").agg(F.count_distinct("bit_position").alias("uv_count"))
               .select(F.timestamp_micros("window_us").alias("window_end"), "uv_count"))
        counts.upsert(now, "window_end")
        batch.unpersist()

    def _known_while_open(touched: DataFrame, batch_id: int) -> DataFrame:
        before, after = clock.watermark(batch_id), clock.watermark(batch_id + 1)
        if before is not None:
            touched = touched.where(F.col("window_us") > F.lit(before))
        known = open_positions.left_by(batch_id - 1).union(touched.select(*POSITIONS.names)).distinct()
        open_positions.store(known if after is None else known.where(F.col("window_us") > F.lit(after)), batch_id)
        return known.join(touched.select("window_us").distinct(), "window_us", "left_semi")

    def _known_by_window(touched: DataFrame, batch_id: int) -> DataFrame:
        (touched.withColumn(runner.BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("window_us", runner.BATCH_COL).parquet(f"{folder}/positions"))
        stored = runner.read_batches(spark, f"{folder}/positions", POSITIONS)
        return stored.join(touched.select("window_us").distinct(), "window_us", "left_semi")

    runner.run(stream.select("user_id", "behavior", "ts"), f"{folder}/checkpoint", step, "append", trigger)
    return counts.read()


# Sliding counts kept as panes --------------------------------------------

def _pane_schema(stream: T.StructType, keys: list[str]) -> T.StructType:
    """One row per key and slide-wide pane of a micro-batch; it counts only in windows that end after `_after`."""
    return T.StructType([*[stream[k] for k in keys], *[T.StructField(c, T.LongType()) for c in ("_pane", "_n", "_after")]])


def _new_panes(rows: DataFrame, ts: str, slide: str, keys: list[str], closed: int | None) -> DataFrame:
    return count_panes(rows, ts, slide, keys).select(*keys, "_pane", "_n", F.lit(closed).cast("bigint").alias("_after"))


def _reaches(end_us: int | None, size_us: int) -> Column:
    """Whether a pane lies in a window that ends after `end_us`."""
    return F.lit(True) if end_us is None else F.col("_pane") + F.lit(size_us) > F.lit(end_us)


# Shopper profiles ---------------------------------------------------------

def shopper_profiles(spark: SparkSession, stream: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    """Keep `<folder>/profiles`, a durable table with one row per shopper.

    A batch's events are added to the totals so far per shopper and category, in
    one aggregation, however late they arrive. So a batch costs as much as there
    are shoppers, not as there were events; it should take many events at once.
    Returns the table.
    """
    none = shoppers.single_totals(spark.createDataFrame([], stream.schema))
    totals = CarriedRows(spark, f"{folder}/totals", none.schema)
    profiles = KeyedTable(spark, f"{folder}/profiles", shoppers.profiles(none).schema)

    def step(batch: DataFrame, batch_id: int) -> None:
        known = totals.left_by(batch_id - 1).unionByName(shoppers.single_totals(batch))
        totals.store(shoppers.add_up(known), batch_id)
        profiles.replace(shoppers.profiles(totals.left_by(batch_id)))

    runner.run(stream, f"{folder}/checkpoint", step, "append", trigger)
    return profiles.read()


# Per-URL traffic with late corrections ---------------------------------

# One count holds for all windows that end from `window_end` to `last_end`; for a single one if that is null.
URL_COUNT_SCHEMA = T.StructType([T.StructField("url", T.StringType()),
                                 T.StructField("window_end", T.TimestampType()),
                                 T.StructField("last_end", T.TimestampType()),
                                 T.StructField("view_count", T.LongType())])
URL_PANES = _pane_schema(T.StructType([URL_COUNT_SCHEMA["url"]]), ["url"])


def url_traffic_updates(spark: SparkSession, lines: DataFrame, folder: str, size: str = "10 minutes",
                        slide: str = "5 seconds", delay: str = "1 second", lateness: str = "60 seconds",
                        trigger: dict | None = None) -> None:
    """Per-URL sliding-window counts, refreshed with every micro-batch.

    A batch's parsed lines add to every window holding them whose end plus
    `lateness` lies after the batch's watermark. The batch emits, under `out/`,
    the corrected total of every window it changed, from its own panes and those
    carried for windows that are still open. Successive windows with one total
    share a row, since a request alone changes 120 of them. A pane whose windows
    have all closed moves to `closed/`, which no batch reads.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    clock = EventClock(spark, folder, f"{duration_us(delay) + duration_us(lateness)} microseconds")
    carried = CarriedRows(spark, f"{folder}/open", URL_PANES)

    def step(batch: DataFrame, batch_id: int) -> None:
        requests = ingest.parse_access_log(batch).select("url", "ts").persist()
        clock.record(batch_id, "ts", rows=requests)
        closed, closing = clock.watermark(batch_id), clock.watermark(batch_id + 1)
        own = _new_panes(requests, "ts", slide, ["url"], closed).persist()
        earlier = carried.left_by(batch_id - 1)
        panes = earlier.unionByName(own)
        marked = earlier.withColumn("_new", F.lit(False)).unionByName(own.withColumn("_new", F.lit(True)))
        changed = segments_of_panes(marked, size_us, slide_us, ["url"], "_after", "_new")
        (changed.select("url", F.timestamp_micros("_e").alias("window_end"),
                        F.timestamp_micros(F.col("_until") - F.lit(slide_us)).alias("last_end"), F.col("_count").alias("view_count"))
         .write.mode("overwrite").parquet(f"{folder}/out/{runner.BATCH_COL}={batch_id}"))
        panes.where(~_reaches(closing, size_us)).write.mode("overwrite").parquet(f"{folder}/closed/{runner.BATCH_COL}={batch_id}")
        carried.store(panes.where(_reaches(closing, size_us)), batch_id)
        own.unpersist()
        requests.unpersist()

    runner.run(lines.select("line_id", "value"), f"{folder}/checkpoint", step, "append", trigger)


def url_traffic_totals(spark: SparkSession, folder: str, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    """url, window_end, view_count: the latest count of every window."""
    last = EventClock(spark, folder, "0 seconds").last_batch()
    still_open = save_and_reload(CarriedRows(spark, f"{folder}/open", URL_PANES).left_by(last), f"{folder}/open-at-end")
    closed = runner.read_batches(spark, f"{folder}/closed", URL_PANES).drop(runner.BATCH_COL)
    counts = windows_of_panes(closed.unionByName(still_open), duration_us(size), duration_us(slide), ["url"], "view_count", "_after")
    return counts.select("url", "window_end", F.col("view_count").cast("bigint"))


def url_traffic_emitted(spark: SparkSession, folder: str, slide: str = "5 seconds") -> DataFrame:
    """batch_id, url, window_end, view_count: every early or corrected count
    in the order the job emitted them."""
    first, last = F.unix_micros("window_end"), F.unix_micros(F.coalesce("last_end", "window_end"))
    ends = F.explode(F.sequence(first, last, F.lit(duration_us(slide))))
    emitted = runner.read_batches(spark, f"{folder}/out", URL_COUNT_SCHEMA).select(runner.BATCH_COL, "url", ends.alias("_end"), "view_count")
    return emitted.select(runner.BATCH_COL, "url", F.timestamp_micros("_end").alias("window_end"), "view_count")


# Landing the raw feed --------------------------------------------------

def land_feed(spark: SparkSession, lines: DataFrame, folder: str, trigger: dict | None = None) -> dict[str, str]:
    """Parse each micro-batch of raw feed lines into four typed tables.

    Every source's parsed lines of batch n land in `<folder>/<source>/batch_id=<n>`,
    so a replayed batch replaces its own rows and each line is stored once.
    Returns the table folders by source.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for source, table in ingest.route_feed(batch).items():
            table.write.mode("overwrite").parquet(f"{folder}/{source}/{runner.BATCH_COL}={batch_id}")
        batch.unpersist()

    runner.run(lines.select("line_id", "source", "value"), f"{folder}/checkpoint", step, "append", trigger)
    return {source: f"{folder}/{source}" for source in FEED_SOURCES}


# High-overlap sliding counts, emitted as windows close -------------------

def sliding_counts(spark: SparkSession, stream: DataFrame, folder: str, ts: str, size: str, slide: str,
                   keys: list[str], name: str = "count", delay: str = "1 millisecond",
                   counted: Column | None = None, finish: Callable[[DataFrame], DataFrame] | None = None,
                   top: int | None = None, trigger: dict | None = None) -> DataFrame:
    """keys..., window_start, window_end, name: counts per sliding window,
    each window emitted once the watermark reaches its end.

    For windows that overlap heavily (1 h sliding by 10 s puts a row in 360
    of them) a streaming `window()` aggregate keeps one state row per
    (window, key) for every row's windows. Here each micro-batch counts its
    rows once per slide-wide pane, and carries the panes of open windows; only
    windows that close are derived from them, and written to
    `out/batch_id=<n>`. A row is left out of the windows whose end the batch's
    watermark has already reached. Rows outside `counted` only move the
    watermark.

    Returns what was emitted plus the windows still open, which is the final
    result once the watermark has passed them all. `finish` turns the counts of
    whole windows into what is emitted and returned. If it needs no more than the
    `top` largest counts of each window, and ties with them, it gets only these;
    there must be one key then.
    """
    finish = finish or (lambda counts: counts)
    size_us, slide_us = duration_us(size), duration_us(slide)
    clock = EventClock(spark, folder, delay)
    carried = CarriedRows(spark, f"{folder}/open", _pane_schema(stream.schema, keys))

    def windows(panes: DataFrame, after: int | None, until: int | None = None) -> DataFrame:
        if top:
            return finish(top_of_panes(panes, size_us, slide_us, *keys, top, name, "_after", after, until))
        counts = windows_of_panes(panes, size_us, slide_us, keys, name, "_after").withColumn(name, F.col(name).cast("bigint"))
        end = F.unix_micros("window_end")
        if after is not None:
            counts = counts.where(end > F.lit(after))
        return finish(counts if until is None else counts.where(end <= F.lit(until)))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clock.record(batch_id, ts, rows=batch)
        before, after = clock.watermark(batch_id), clock.watermark(batch_id + 1)
        own = _new_panes(batch if counted is None else batch.where(counted), ts, slide, keys, before)
        panes = carried.left_by(batch_id - 1).unionByName(own).persist()
        if after is not None:
            windows(panes, before, after).write.mode("overwrite").parquet(f"{folder}/out/{runner.BATCH_COL}={batch_id}")
        carried.store(panes.where(_reaches(after, size_us)), batch_id)
        panes.unpersist()
        batch.unpersist()

    runner.run(stream, f"{folder}/checkpoint", step, "append", trigger)
    last = clock.last_batch()
    pending = save_and_reload(windows(carried.left_by(last), clock.watermark(last + 1)), f"{folder}/pending")
    return runner.read_batches(spark, f"{folder}/out", pending.schema).select(*pending.columns).unionByName(pending)


# Event-time patterns finalized slice by slice -----------------------------

def finalized_slices(spark: SparkSession, inputs: dict[str, DataFrame], folder: str, delay: str | dict[str, str],
                     back: str, ahead: str, analyse, anchor: Column,
                     partition_by: list[str] | None = None, idle_batches: int | None = None,
                     needed: dict[str, Column] | None = None, trigger: dict | None = None) -> DataFrame:
    """Run a batch pattern analysis on a stream, one finalized time slice per micro-batch.

    `inputs` are streams with a `ts` column, by side name; every micro-batch
    carries a `_side` column naming the side of each row. A row whose ts is
    below the job's watermark on arrival is dropped. `analyse(rows by side)` is
    the batch analysis; a result is final once the watermark is past its
    `anchor` time plus `ahead`, because no row it depends on can still arrive.
    Each batch emits, under `out/batch_id=<n>`, the results whose anchor it
    finalizes. It carries on only the rows that a later result can depend on:
    those from `ahead` plus `back` behind the watermark.

    Of a side in `needed`, only the rows that match are analysed and carried; the
    others still move the watermark.

    The watermark is the smallest of all sides', which may have a `delay` each. With `idle_batches`, a side
    that falls silent for so many batches no longer holds it back.

    Returns what was emitted plus the results not yet final (what later event
    time would emit).
    """
    back_us, ahead_us = duration_us(back), duration_us(ahead)
    clock = EventClock(spark, folder, delay, tuple(inputs), idle_batches)
    carried = {side: CarriedRows(spark, f"{folder}/open/{side}", df.schema) for side, df in inputs.items()}

    def finished(rows: dict[str, DataFrame], lo: int | None, hi: int | None) -> DataFrame:
        """Results that become final between these watermarks."""
        result, at = analyse(rows), F.unix_micros(anchor)
        if lo is not None:
            result = result.where(at >= F.lit(lo - ahead_us))
        return result if hi is None else result.where(at < F.lit(hi - ahead_us))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        arrived = {side: batch.where(F.col("_side") == F.lit(side)).select(*df.columns) for side, df in inputs.items()}
        clock.record(batch_id, "ts", **arrived)
        before, after = clock.watermark(batch_id), clock.watermark(batch_id + 1)
        at, rows = F.unix_micros("ts"), {}
        for side, new in arrived.items():
            in_time = new if before is None else new.where(at >= F.lit(before))
            if needed and side in needed:
                in_time = in_time.where(needed[side])
            rows[side] = carried[side].left_by(batch_id - 1).unionByName(in_time)
        if after is not None:
            writer = finished(rows, before, after).write.mode("overwrite")
            (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{folder}/out/{runner.BATCH_COL}={batch_id}")
        for side, known in rows.items():
            carried[side].store(known if after is None else known.where(at >= F.lit(after - ahead_us - back_us)), batch_id)
        batch.unpersist()

    tagged = [df.withColumn("_side", F.lit(side)) for side, df in inputs.items()]
    union = tagged[0]
    for other in tagged[1:]:
        union = union.unionByName(other, allowMissingColumns=True)
    runner.run(union, f"{folder}/checkpoint", step, "append", trigger)

    last = clock.last_batch()
    still_open = {side: rows.left_by(last) for side, rows in carried.items()}
    pending = save_and_reload(finished(still_open, clock.watermark(last + 1), None), f"{folder}/pending")
    emitted = runner.read_batches(spark, f"{folder}/out", pending.schema).select(*pending.columns)
    return emitted.unionByName(pending)
