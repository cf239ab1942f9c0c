"""Shopper-behaviour analyses: trending items, page views, visitors, carts.

Input is a behaviour table (user_id, item_id, category_id, behavior, ts).
A page view is a row whose behavior is exactly 'pv'; case and white space
matter. Windows are [start, end) aligned to the Unix epoch in UTC, and every
result carries the exclusive `window_end`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.hashing import DEFAULT_BITS, DEFAULT_SEED, bit_position
from shoplens.functions.timebins import bin_start, duration_us, from_us, to_us
from shoplens.operators.distinct import distinct_positions, exact_distinct, sketch_distinct
from shoplens.operators.prefix import running_total
from shoplens.operators.ranking import leaderboard, top_n
from shoplens.operators.sequences import in_time
from shoplens.operators.windows import sliding_count, tumbling_count

PAGE_VIEW = "pv"


def is_page_view(behavior: str = "behavior") -> Column:
    """Exactly 'pv': 'PV', 'pv ' and null are not page views."""
    return F.coalesce(F.col(behavior) == F.lit(PAGE_VIEW), F.lit(False))


def page_view_rows(behavior: DataFrame) -> DataFrame:
    return behavior.where(is_page_view())


def window_end_of(ts: str, size: str) -> Column:
    """Exclusive end of the tumbling window of `size` holding `ts`."""
    size_us = duration_us(size)
    return from_us(bin_start(to_us(F.col(ts)), size_us) + F.lit(size_us))


def item_view_counts(behavior: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                     plan: str = "auto") -> DataFrame:
    """item_id, window_end, view_count: page views of every item per sliding window."""
    views = page_view_rows(behavior).where(F.col("item_id").isNotNull())
    counts = sliding_count(views, "ts", size, slide, keys=["item_id"], name="view_count", plan=plan)
    return counts.select("item_id", "window_end", F.col("view_count").cast("bigint"))


def hot_items(behavior: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
              n: int = 3, plan: str = "auto") -> DataFrame:
    """window_end, rank, item_id, view_count: the n most viewed items per window.

    Ties go to the smaller item_id. Each task keeps only its local top n per
    window before the shuffle (WindowGroupLimit), so a window with millions
    of items ships n rows per task.
    """
    return rank_items(item_view_counts(behavior, size, slide, plan), n)


def rank_items(counts: DataFrame, n: int = 3) -> DataFrame:
    """window_end, rank, item_id, view_count: the top n of each window's counts per item."""
    ranked = top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "rank", "item_id", "view_count")


def hot_items_report(behavior: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                     n: int = 3) -> DataFrame:
    """window_end, report: one printable leaderboard text per window."""
    return leaderboard(hot_items(behavior, size, slide, n))


def page_views(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """window_end, pv_count: page views per tumbling window (any user, repeats count)."""
    counts = tumbling_count(page_view_rows(behavior), "ts", size, name="pv_count")
    return counts.select("window_end", F.col("pv_count").cast("bigint"))


def category_views(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """category_id, window_end, view_count: page views per category per window."""
    views = page_view_rows(behavior).where(F.col("category_id").isNotNull())
    counts = tumbling_count(views, "ts", size, keys=["category_id"], name="view_count")
    return counts.select("category_id", "window_end", F.col("view_count").cast("bigint"))


def unique_visitors(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """window_end, uv_count: distinct non-null users with a page view per window.

    A window whose page views all lack a user gives 0.
    """
    views = page_view_rows(behavior).withColumn("window_end", window_end_of("ts", size))
    return exact_distinct(views, ["window_end"], F.col("user_id"), "uv_count")


def positions(behavior: DataFrame, size: str, bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Page views with a visitor, with their window_end and hashed bit_position."""
    views = page_view_rows(behavior).where(F.col("user_id").isNotNull())
    return (views.withColumn("window_end", window_end_of("ts", size))
            .withColumn("bit_position", bit_position(F.col("user_id"), seed, bits)))


def approx_unique_visitors(behavior: DataFrame, size: str = "1 hour", bits: int = DEFAULT_BITS,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """window_end, uv_count: distinct hashed bit positions of page-view users.

    Colliding users count once, so the count never exceeds the exact one.
    """
    pos = positions(behavior, size, bits, seed).select("window_end", "bit_position").distinct()
    return distinct_positions(pos, ["window_end"], F.col("bit_position"), "uv_count")


def unique_visitors_hll(behavior: DataFrame, size: str = "1 hour", lg_k: int = 12) -> DataFrame:
    """window_end, uv_estimate: HyperLogLog estimate of page-view users per window."""
    views = (page_view_rows(behavior).where(F.col("user_id").isNotNull())
             .withColumn("window_end", window_end_of("ts", size)))
    return sketch_distinct(views, ["window_end"], F.col("user_id"), "uv_estimate", lg_k)


def repeat_visits(behavior: DataFrame, size: str = "1 hour", bits: int = DEFAULT_BITS,
                  seed: int = DEFAULT_SEED, bucket: str = "1 minute") -> DataFrame:
    """window_end, ts, bit_position, running_uv: every page view whose bit was
    already set in its window, with the window's running hashed visitor count.

    The first sighting of a position in a window is never a repeat; the other
    views at that same instant are. running_uv counts the positions first
    seen at or before the view's ts.
    """
    in_order = Window.partitionBy("window_end", "bit_position").orderBy("ts")
    # A view without a time is in no window. Left to the join below, that filter would stand on one side
    # only, and the two sides couldn't share a shuffle.
    seen = (positions(behavior, size, bits, seed).where(F.col("window_end").isNotNull()).select("window_end", "bit_position", "ts")
            .withColumn("_nth", F.row_number().over(in_order)).withColumn("_t", to_us(F.col("ts"))))
    # Repeats add nothing to the total, but make it known at their time.
    points = seen.select("window_end", "_t", (F.col("_nth") == 1).cast("bigint").alias("_v"))
    totals = running_total(points, ["window_end"], "_t", "_v", duration_us(bucket), out="running_uv")
    lookup = totals.select("window_end", "_t", F.col("running_uv").cast("bigint"))
    return (seen.where(F.col("_nth") > 1).join(lookup, ["window_end", "_t"])
            .select("window_end", "ts", F.col("bit_position").cast("bigint"), "running_uv"))


def traffic_hourly(behavior: DataFrame, size: str = "1 hour", bits: int = DEFAULT_BITS,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """window_end, pv_count, uv_count, hashed_uv_count side by side per window.

    Views are first counted per (window, user), which shrinks the data before
    the per-window pass; that pass has a single distinct aggregate.
    """
    per_user = (page_view_rows(behavior)
                .groupBy(window_end_of("ts", size).alias("window_end"), "user_id")
                .agg(F.count(F.lit(1)).alias("_n")))
    pos = bit_position(F.col("user_id"), seed, bits)
    return per_user.groupBy("window_end").agg(
        F.sum("_n").cast("bigint").alias("pv_count"),
        F.count("user_id").cast("bigint").alias("uv_count"),
        F.count_distinct(pos).cast("bigint").alias("hashed_uv_count"),
    )


def cart_then_buy(behavior: DataFrame, within: str = "15 minutes") -> DataFrame:
    """user_id, item_id, cart_ts, status, buy_ts: for each cart add, whether the
    same user bought the same item less than `within` later.

    Each cart takes the earliest buy of its (user, item) at or after it.
    """
    keyed = behavior.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    steps = {"cart_ts": F.col("behavior") == F.lit("cart"), "buy_ts": F.col("behavior") == F.lit("buy")}
    matched = in_time(keyed, ["user_id", "item_id"], "ts", steps, within)
    return matched.select(
        "user_id", "item_id", "cart_ts",
        F.when(F.col("buy_ts").isNotNull(), F.lit("bought")).otherwise(F.lit("abandoned")).alias("status"), "buy_ts")


# Reference SQL (DuckDB) for the tests: each states a result directly from
# the behaviour table, with window ends computed on epoch microseconds.
PV_FILTER = "behavior = 'pv'"

HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, epoch_us(ts) AS us FROM user_behavior
           WHERE behavior = 'pv' AND item_id IS NOT NULL),
w AS (SELECT item_id, (us // 5000000 + r.i) * 5000000 AS e FROM v, range(1, 3) r(i)),
c AS (SELECT e, item_id, count(*) AS view_count FROM w GROUP BY e, item_id),
k AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY view_count DESC, item_id) AS rank FROM c)
SELECT make_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count
FROM k WHERE rank <= 3
"""

HOT_ITEMS_DAILY_SQL = """
WITH v AS (SELECT item_id, epoch_us(ts) AS us FROM user_behavior
           WHERE behavior = 'pv' AND item_id IS NOT NULL),
w AS (SELECT item_id, (us // 43200000000 + r.i) * 43200000000 AS e FROM v, range(1, 3) r(i)),
c AS (SELECT e, item_id, count(*) AS view_count FROM w GROUP BY e, item_id),
k AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY view_count DESC, item_id) AS rank FROM c)
SELECT make_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count
FROM k WHERE rank <= 3
"""

ITEM_VIEW_COUNTS_SQL = """
WITH v AS (SELECT item_id, epoch_us(ts) AS us FROM user_behavior
           WHERE behavior = 'pv' AND item_id IS NOT NULL),
w AS (SELECT item_id, (us // 5000000 + r.i) * 5000000 AS e FROM v, range(1, 3) r(i))
SELECT item_id, make_timestamp(e) AS window_end, count(*) AS view_count FROM w GROUP BY item_id, e
"""

PAGE_VIEWS_SQL = """
SELECT make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end, count(*) AS pv_count
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

PAGE_VIEWS_LITERAL_HOURS_SQL = """
SELECT make_timestamp((epoch_us(ts) // 3600000000000 + 1) * 3600000000000) AS window_end, count(*) AS pv_count
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

CATEGORY_VIEWS_SQL = """
SELECT category_id, make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       count(*) AS view_count
FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY 1, 2
"""

UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       count(DISTINCT user_id) AS uv_count
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

# Bit position: fold h = (h * 61 + code point) mod 2^29 over the id's text.
_BIT_POSITION_SQL = ("list_reduce(list_prepend(0::BIGINT, list_transform(string_split(CAST(user_id AS VARCHAR), ''), "
                     "lambda c: unicode(c)::BIGINT)), lambda h, x: (h * 61 + x) % 536870912)")

APPROX_UNIQUE_VISITORS_SQL = f"""
SELECT make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       count(DISTINCT {_BIT_POSITION_SQL}) AS uv_count
FROM user_behavior WHERE behavior = 'pv' AND user_id IS NOT NULL GROUP BY 1
"""

TRAFFIC_HOURLY_SQL = f"""
SELECT make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       count(*) AS pv_count, count(DISTINCT user_id) AS uv_count,
       count(DISTINCT CASE WHEN user_id IS NOT NULL THEN {_BIT_POSITION_SQL} END) AS hashed_uv_count
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

REPEAT_VISITS_SQL = f"""
WITH p AS (SELECT (epoch_us(ts) // 3600000000 + 1) * 3600000000 AS e, epoch_us(ts) AS us,
                  {_BIT_POSITION_SQL} AS pos
           FROM user_behavior WHERE behavior = 'pv' AND user_id IS NOT NULL),
f AS (SELECT e, pos, min(us) AS first_us FROM p GROUP BY e, pos),
r AS (SELECT p.e, p.us, p.pos, row_number() OVER (PARTITION BY p.e, p.pos, p.us) AS k, f.first_us
      FROM p JOIN f USING (e, pos))
SELECT make_timestamp(r.e) AS window_end, make_timestamp(r.us) AS ts, r.pos AS bit_position,
       (SELECT count(*) FROM f f2 WHERE f2.e = r.e AND f2.first_us <= r.us) AS running_uv
FROM r WHERE r.us > r.first_us OR r.k > 1
"""

CART_THEN_BUY_SQL = """
WITH c AS (SELECT user_id, item_id, ts FROM user_behavior
           WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL),
b AS (SELECT user_id, item_id, ts FROM user_behavior WHERE behavior = 'buy'),
m AS (SELECT c.user_id, c.item_id, c.ts AS cart_ts,
             (SELECT min(b.ts) FROM b WHERE b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts >= c.ts) AS nb
      FROM c)
SELECT user_id, item_id, make_timestamp(epoch_us(cart_ts)) AS cart_ts,
       CASE WHEN nb IS NOT NULL AND epoch_us(nb) - epoch_us(cart_ts) < 900000000 THEN 'bought' ELSE 'abandoned' END AS status,
       CASE WHEN nb IS NOT NULL AND epoch_us(nb) - epoch_us(cart_ts) < 900000000 THEN make_timestamp(epoch_us(nb)) END AS buy_ts
FROM m
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH h AS ({HOT_ITEMS_SQL})
SELECT window_end,
       '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rank || ': 商品ID=' || item_id || ' 浏览量=' || view_count, chr(10) ORDER BY rank)
       || chr(10) || repeat('=', 28) AS report
FROM h GROUP BY window_end
"""
