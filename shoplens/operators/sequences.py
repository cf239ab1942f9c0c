"""Event-sequence patterns per key, in event-time order.

All patterns here look at a bounded stretch of each key's history: the
events of the last `within` before an event, or the first matching events in
the `within` after it. That bound lets the work be split by (key, time
bucket) instead of by key alone, so a key holding a third of all rows is
still spread over as many tasks as it has buckets. Each bucket also receives
copies of the rows of its neighbour that fall within `within` of its edge,
so no pattern that crosses a bucket edge is lost. Buckets are at least
`within` wide, so a row is copied at most once.

Rows of a key are ordered by `ts` and then by the `order` columns; rows equal
in all of them are interchangeable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timebins import duration_us, to_us

# Default width of the time buckets that split a key's history.
DEFAULT_BUCKET = "1 hour"


def _bucket_width(within_us: int, bucket: str) -> int:
    return max(duration_us(bucket), within_us)


def _in_buckets(rows: DataFrame, us: Column, width: int, context: Column, step: int) -> DataFrame:
    """Place each row in its own time bucket (`_own`), and where `context` holds also in the one `step` away.

    The rows are read once and copied in place.
    """
    bucket = F.floor(us / F.lit(width))
    own = F.struct(bucket.alias("_bucket"), F.lit(True).alias("_own"))
    near = F.struct((bucket + F.lit(step)).alias("_bucket"), F.lit(False).alias("_own"))
    placed = rows.withColumn("_at", F.explode(F.when(context, F.array(own, near)).otherwise(F.array(own))))
    return placed.select(*rows.columns, "_at._bucket", "_at._own")


def with_predecessors(events: DataFrame, keys: list[str], ts: str, order: list[str],
                      n: int, within: str, cols: list[str], bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Add, for every event, columns `_p{i}_{c}` (i = 1..n) holding column c of
    the i-th event before it of the same key.

    A predecessor is guaranteed only when it lies less than `within` before
    the event; an older one may come back as null. Callers must therefore only
    ask questions whose answer is "no" when the predecessor is that old.
    """
    within_us = duration_us(within)
    width = _bucket_width(within_us, bucket)
    us = to_us(F.col(ts))
    # Rows near the end of a bucket are also context for the next bucket.
    both = _in_buckets(events, us, width, F.pmod(us, F.lit(width)) > F.lit(width - within_us), 1)
    w = Window.partitionBy(*keys, "_bucket").orderBy(F.col(ts), *[F.col(c) for c in order])
    lagged = both.select(
        "*",
        *[F.lag(F.col(c), i).over(w).alias(f"_p{i}_{c}") for i in range(1, n + 1) for c in cols],
    )
    return lagged.where(F.col("_own")).drop("_own", "_bucket")


def run_alerts(events: DataFrame, keys: list[str], ts: str, order: list[str],
               is_hit: Column, hit_col: str, length: int, within: str,
               bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Events that end a run of `length` consecutive hits spanning less than `within`.

    `is_hit` is evaluated per event into column `hit_col`. Runs overlap, so
    every qualifying event yields one row. Output: the event's columns plus
    `first_ts` (the ts of the run's first event).
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    marked = events.withColumn(hit_col, F.coalesce(is_hit, F.lit(False)))
    if length == 1:
        return marked.where(F.col(hit_col)).withColumn("first_ts", F.col(ts)).drop(hit_col)
    lagged = with_predecessors(marked, keys, ts, order, length - 1, within, [ts, hit_col], bucket)
    hits = reduce(lambda a, b: a & b,
                  [F.coalesce(F.col(f"_p{i}_{hit_col}"), F.lit(False)) for i in range(1, length)],
                  F.col(hit_col))
    first = F.col(f"_p{length - 1}_{ts}")
    span_ok = (to_us(F.col(ts)) - to_us(first)) < F.lit(duration_us(within))
    helpers = [c for c in lagged.columns if c.startswith("_p")]
    return (lagged.where(hits & span_ok)
            .withColumn("first_ts", first)
            .drop(hit_col, *helpers))


def at_once(events: DataFrame, keys: list[str], ts: str, order: list[str], steps: list[Column],
            gaps: list[str], bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Strict sequence "A, then at once B, then at once C...": neighbouring events of
    a key that match `steps` in turn, each less than its gap after the one before.

    Output: the last event's columns plus `earlier_ts`, the times of the events before it.
    """
    if len(steps) != len(gaps) + 1 or not gaps:
        raise ValueError("every step but the first needs a gap")
    back = len(gaps)
    marked = events.withColumns({f"_is{i}": F.coalesce(step, F.lit(False)) for i, step in enumerate(steps)})
    within = f"{sum(duration_us(gap) for gap in gaps)} microseconds"
    lagged = with_predecessors(marked, keys, ts, order, back, within, [ts, *[f"_is{i}" for i in range(back)]], bucket)
    times = [F.col(f"_p{back - i}_{ts}") for i in range(back)] + [F.col(ts)]
    hit = F.col(f"_is{back}")
    for i, gap in enumerate(gaps):
        close = to_us(times[i + 1]) - to_us(times[i]) < F.lit(duration_us(gap))
        hit = hit & F.coalesce(F.col(f"_p{back - i}__is{i}") & close, F.lit(False))
    return lagged.where(hit).select(*events.columns, F.array(*times[:-1]).alias("earlier_ts"))


def sticky_alerts(events: DataFrame, keys: list[str], ts: str, order: list[str],
                  is_hit: Column, within: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Pair alerts with a sticky anchor.

    Walking a key's events in order with an anchor hit: a hit with no anchor
    becomes the anchor; a hit less than `within` after the anchor alerts and
    becomes the anchor; a later hit changes nothing; any other event clears
    the anchor. Equivalently, an event alerts when it and its predecessor are
    hits less than `within` apart and no "stale" hit (one `within` or more
    after a hit predecessor) came since the last non-hit.

    Per (key, bucket) the events are scanned once; a small per-key pass over
    bucket summaries carries the predecessor and the last marker across
    bucket edges. Output: the alerting event's columns plus `first_ts`.
    """
    within_us = duration_us(within)
    width = _bucket_width(within_us, bucket)
    us = to_us(F.col(ts))
    rows = (events.withColumn("_hit", F.coalesce(is_hit, F.lit(False)))
            .withColumn("_bucket", F.floor(us / F.lit(width))))
    part = [*keys, "_bucket"]
    ordered = Window.partitionBy(*part).orderBy(F.col(ts), *[F.col(c) for c in order])
    rows = (rows.withColumn("_rn", F.row_number().over(ordered))
            .withColumn("_prev_ts", F.lag(F.col(ts)).over(ordered))
            .withColumn("_prev_hit", F.lag("_hit").over(ordered)))

    def marker(prev_ts: Column, prev_hit: Column) -> Column:
        stale = F.col("_hit") & prev_hit & ((us - to_us(prev_ts)) >= F.lit(within_us))
        return F.when(~F.col("_hit"), F.lit("break")).when(F.coalesce(stale, F.lit(False)), F.lit("stale"))

    rows = rows.withColumn("_marker", F.when(F.col("_rn") > 1, marker(F.col("_prev_ts"), F.col("_prev_hit"))))

    summary = rows.groupBy(*part).agg(
        F.min(F.struct("_rn", F.col(ts).alias("t"), F.col("_hit").alias("h"))).alias("_first"),
        F.max(F.struct("_rn", F.col(ts).alias("t"), F.col("_hit").alias("h"))).alias("_last"),
        F.max(F.when(F.col("_marker").isNotNull(), F.struct("_rn", "_marker"))).alias("_inner"),
    )
    per_key = Window.partitionBy(*keys).orderBy("_bucket")
    summary = (summary
               .withColumn("_in_ts", F.lag(F.col("_last.t")).over(per_key))
               .withColumn("_in_hit", F.lag(F.col("_last.h")).over(per_key)))
    first_us = to_us(F.col("_first.t"))
    first_stale = (F.col("_first.h") & F.col("_in_hit")
                   & ((first_us - to_us(F.col("_in_ts"))) >= F.lit(within_us)))
    first_marker = (F.when(~F.col("_first.h"), F.lit("break"))
                    .when(F.coalesce(first_stale, F.lit(False)), F.lit("stale")))
    summary = (summary.withColumn("_first_marker", first_marker)
               .withColumn("_bucket_marker", F.coalesce(F.col("_inner._marker"), F.col("_first_marker"))))
    earlier = per_key.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_in_marker", F.last("_bucket_marker", ignorenulls=True).over(earlier))
    carried = summary.select(*part, "_in_ts", "_in_hit", "_first_marker", "_in_marker")

    joined = rows.join(carried, on=part, how="inner")
    is_first = F.col("_rn") == 1
    pred_ts = F.when(is_first, F.col("_in_ts")).otherwise(F.col("_prev_ts"))
    pred_hit = F.when(is_first, F.col("_in_hit")).otherwise(F.col("_prev_hit"))
    own_marker = F.when(is_first, F.col("_first_marker")).otherwise(F.col("_marker"))
    joined = joined.withColumn("_own_marker", own_marker)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    marker_before = F.coalesce(F.last("_own_marker", ignorenulls=True).over(before), F.col("_in_marker"))
    pair = F.col("_hit") & F.coalesce(pred_hit, F.lit(False)) & ((us - to_us(pred_ts)) < F.lit(within_us))
    alerts = (joined.withColumn("_before", marker_before)
              .withColumn("first_ts", pred_ts)
              .where(pair & (F.col("_before").isNull() | (F.col("_before") != F.lit("stale")))))
    return alerts.select(*events.columns, "first_ts")


def in_time(events: DataFrame, keys: list[str], ts: str, steps: dict[str, Column], within: str,
            bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Relaxed sequence "A, later B, later C..., within T": how far each A gets.

    `steps` names a time column for each step, in order, and says which events
    belong to it; an event belongs to the first step that it matches. Each event
    of the first step takes the earliest event of the second at or after it, that
    one the earliest of the third, and so on. Output: `keys` and one time column
    per step, for every event of the first step. Times `within` or more after the
    first are null. One event may serve several starts.

    The events are read, shuffled and sorted once, whatever the number of steps.
    """
    names, within_us = list(steps), duration_us(within)
    width = _bucket_width(within_us, bucket)
    step = F.coalesce(*[F.when(match, F.lit(i)) for i, match in enumerate(steps.values())])
    marked = events.select(*keys, F.col(ts).alias("_ts"), step.alias("_step")).where("_step is not null")
    us = to_us(F.col("_ts"))
    # Later steps early in a bucket may complete what started late in the one before.
    near = (F.col("_step") > 0) & (F.pmod(us, F.lit(width)) < F.lit(within_us))
    rows = _in_buckets(marked, us, width, near, -1)
    # From the latest event back, so that each one knows what follows; events of one instant see each other.
    latest_first = (Window.partitionBy(*keys, "_bucket").orderBy(F.col("_ts").desc())
                    .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    for i in range(len(names) - 1, 0, -1):
        later = [F.col(f"_next{i + 1}")] if i + 1 < len(names) else []
        follow = F.struct(F.col("_ts").alias("ts"), *[c.alias("then") for c in later])
        rows = rows.withColumn(f"_next{i}", F.min(F.when(F.col("_step") == i, follow)).over(latest_first))
    times, path = [], "_next1"
    for name in names[1:]:
        at = F.col(f"{path}.ts")
        times.append(F.when(to_us(at) - us < F.lit(within_us), at).alias(name))
        path += ".then"
    return rows.where("_step = 0").select(*keys, F.col("_ts").alias(names[0]), *times)
