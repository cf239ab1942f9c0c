"""What single shoppers did: visits, and items bought together.

Input is the behaviour table (user_id, item_id, category_id, behavior, ts).
Behaviours are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timebins import bin_start, duration_us, from_us, to_us
from shoplens.operators.ranking import top_n

PURCHASE = "buy"


def visitor_sessions(behavior: DataFrame, idle: str = "30 minutes") -> DataFrame:
    """user_id, session_start, session_end, event_count, pv_count, buy_count: visits that end after `idle`.

    Two events in one time bin as long as `idle` always belong to one visit,
    so events are first summed per bin. A very active user thus has a few
    rows to put in order, whatever their number of events.
    """
    idle_us = duration_us(idle)
    us = to_us(F.col("ts"))
    bins = behavior.where(F.col("user_id").isNotNull()).groupBy("user_id", bin_start(us, idle_us).alias("_bin")).agg(
        F.min(us).alias("_first"), F.max(us).alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("behavior") == "pv").alias("_pv"), F.count_if(F.col("behavior") == PURCHASE).alias("_buy"))
    in_order = Window.partitionBy("user_id").orderBy("_bin")
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(in_order) >= idle_us, F.lit(True))
    visits = bins.withColumn("_starts", starts.cast("int")).withColumn("_visit", F.sum("_starts").over(in_order))
    return visits.groupBy("user_id", "_visit").agg(
        from_us(F.min("_first")).alias("session_start"), from_us(F.max("_last")).alias("session_end"),
        F.sum("_n").alias("event_count"), F.sum("_pv").alias("pv_count"), F.sum("_buy").alias("buy_count")).drop("_visit")


def also_bought(behavior: DataFrame, n: int = 3) -> DataFrame:
    """item_id, rank, other_item_id, buyer_count: the n other items that most buyers of an item also bought.

    Each pair of items is counted once and then read in both directions.
    """
    bought = behavior.where((F.col("behavior") == PURCHASE) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    bought = bought.select("user_id", "item_id").distinct()
    others = bought.withColumnRenamed("item_id", "other_item_id")
    pairs = (bought.join(others, "user_id").where("item_id < other_item_id")
             .groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("buyer_count")))
    both = pairs.union(pairs.select("other_item_id", "item_id", "buyer_count"))
    ranked = top_n(both, ["item_id"], [F.col("buyer_count").desc(), F.col("other_item_id").asc()], n)
    return ranked.select("item_id", "rank", "other_item_id", "buyer_count")


def single_totals(behavior: DataFrame) -> DataFrame:
    """Counts and first and last times of each event by itself; `add_up` sums them per shopper and category."""
    count = lambda name: F.coalesce((F.col("behavior") == F.lit(name)).cast("bigint"), F.lit(0).cast("bigint"))
    return behavior.where(F.col("user_id").isNotNull()).select(
        "user_id", "category_id", F.col("ts").alias("first_seen_ts"), F.col("ts").alias("last_seen_ts"),
        count("pv").alias("pv_count"), count(PURCHASE).alias("buy_count"))


_ADDED = {"first_seen_ts": F.min, "last_seen_ts": F.max, "pv_count": F.sum, "buy_count": F.sum}


def add_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy("user_id", "category_id").agg(*[add(name).alias(name) for name, add in _ADDED.items()])


def profiles(totals: DataFrame) -> DataFrame:
    """user_id, first_seen_ts, last_seen_ts, pv_count, buy_count, top_category_id: one row per shopper.

    The favourite category has most page views; of equals, the smallest id counts.
    """
    viewed = F.col("category_id").isNotNull() & (F.col("pv_count") > 0)
    best = F.min(F.when(viewed, F.struct((-F.col("pv_count")).alias("n"), F.col("category_id").alias("id"))))
    return totals.groupBy("user_id").agg(*[add(name).alias(name) for name, add in _ADDED.items()], best["id"].alias("top_category_id"))


# Reference SQL (DuckDB) for the tests.
VISITOR_SESSIONS_SQL = """
WITH e AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
           FROM user_behavior WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (behavior = 'pv') AS pv_count, count(*) FILTER (behavior = 'buy') AS buy_count
FROM v GROUP BY user_id, visit"""

ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior
           WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL),
p AS (SELECT a.item_id, o.item_id AS other_item_id, count(*) AS buyer_count
      FROM b a JOIN b o ON a.user_id = o.user_id AND a.item_id <> o.item_id GROUP BY ALL)
SELECT * FROM (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY buyer_count DESC, other_item_id) AS rank,
                      other_item_id, buyer_count FROM p) WHERE rank <= 3"""

SHOPPER_PROFILES_SQL = """
WITH c AS (SELECT user_id, category_id, count(*) AS n FROM user_behavior
           WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY ALL),
t AS (SELECT user_id, category_id FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category_id) = 1)
SELECT b.user_id, min(ts) AS first_seen_ts, max(ts) AS last_seen_ts, count(*) FILTER (behavior = 'pv') AS pv_count,
       count(*) FILTER (behavior = 'buy') AS buy_count, any_value(t.category_id) AS top_category_id
FROM user_behavior b LEFT JOIN t USING (user_id) WHERE b.user_id IS NOT NULL GROUP BY b.user_id
"""
