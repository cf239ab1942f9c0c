"""App-marketing action counts per sliding window, in total and per channel.

Input is the marketing table (user_id, behavior, channel, ts). Every action
counts except those whose behavior is exactly 'UNINSTALL'; a null behavior or
another spelling counts. Channel and behavior are grouped exactly as stored,
a null forming its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timebins import duration_us, to_us
from shoplens.operators.running import running_max
from shoplens.operators.windows import sliding_count

EXCLUDED_BEHAVIOR = "UNINSTALL"
# Labels of the all-channel total row.
TOTAL_CHANNEL = "app marketing"
TOTAL_BEHAVIOR = "total"


def is_counted(behavior: str = "behavior") -> Column:
    """Everything but exactly 'UNINSTALL' (null counts)."""
    return ~F.coalesce(F.col(behavior) == F.lit(EXCLUDED_BEHAVIOR), F.lit(False))


def marketing_total(marketing: DataFrame, size: str = "1 hour", slide: str = "10 seconds",
                    plan: str = "auto") -> DataFrame:
    """window_start, window_end, channel, behavior, event_count over all channels.

    With 360 windows per row (1 h / 10 s), rows are counted once per
    10-second pane and the window counts come from running totals.
    """
    counted = marketing.where(is_counted()).select("ts")
    counts = sliding_count(counted, "ts", size, slide, name="event_count", plan=plan)
    return counts.select(
        "window_start", "window_end",
        F.lit(TOTAL_CHANNEL).alias("channel"), F.lit(TOTAL_BEHAVIOR).alias("behavior"),
        F.col("event_count").cast("bigint"),
    )


def marketing_by_channel(marketing: DataFrame, size: str = "1 hour", slide: str = "10 seconds",
                         plan: str = "auto") -> DataFrame:
    """window_start, window_end, channel, behavior, event_count per (channel, behavior)."""
    counted = marketing.where(is_counted()).select("channel", "behavior", "ts")
    counts = sliding_count(counted, "ts", size, slide, keys=["channel", "behavior"],
                           name="event_count", plan=plan)
    return counts.select("window_start", "window_end", "channel", "behavior",
                         F.col("event_count").cast("bigint"))


FUNNEL = ("CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL")
FUNNEL_COUNTS = ("clicked_users", "downloaded_users", "installed_users", "uninstalled_users")


def channel_funnel(marketing: DataFrame) -> DataFrame:
    """channel and FUNNEL_COUNTS: users who took each step at or after the one before, within one channel.

    Rows with a null user, behaviour or channel are left out. A step counts
    from the first time it follows a counted step; all steps of a user in a
    channel are found in one pass over their distinct events.
    """
    events = marketing.where(F.col("channel").isNotNull() & F.col("user_id").isNotNull()
                             & F.col("behavior").isin(*FUNNEL)).select("channel", "user_id", "behavior", "ts").distinct()
    user = Window.partitionBy("channel", "user_id")
    after = None
    for step in FUNNEL:
        taken = F.col("behavior") == step
        if after is not None:
            taken = taken & (F.col("ts") >= F.col(after))
        events = events.withColumn(f"_{step}", F.min(F.when(taken, F.col("ts"))).over(user))
        after = f"_{step}"
    users = events.groupBy("channel", "user_id").agg(*[F.max(f"_{step}").alias(f"_{step}") for step in FUNNEL])
    return (users.groupBy("channel").agg(*[F.count(f"_{step}").alias(name) for step, name in zip(FUNNEL, FUNNEL_COUNTS)])
            .where("clicked_users > 0"))


def install_attribution(marketing: DataFrame, stretch: str = "1 day") -> DataFrame:
    """user_id, install_ts, install_channel, click_channel, click_ts: each install and
    the last click of its user at or before it, in whatever channel and however long ago.

    Of clicks at one instant, the channel that comes first in code-point order
    counts. Installs without a click have nulls. Repeated rows count once, rows
    with a null user are left out. A user's history is scanned in stretches of time.
    """
    events = marketing.where(F.col("user_id").isNotNull())
    install = F.col("behavior") == F.lit("INSTALL")
    click = (F.col("behavior") == F.lit("CLICK")) & F.col("channel").isNotNull()
    # One row per user and instant: the click that counts, and the channels installed from.
    moments = events.where(install | click).groupBy("user_id", "ts").agg(
        F.min(F.when(click, F.col("channel"))).alias("_click"),
        F.collect_set(F.when(install, F.struct("channel"))).alias("_installs"))
    clicked = F.when(F.col("_click").isNotNull(), F.struct("ts", F.col("_click").alias("channel")))
    known = running_max(moments, ["user_id"], to_us(F.col("ts")), clicked, duration_us(stretch), "_last")
    return known.select("user_id", F.col("ts").alias("install_ts"), F.explode("_installs").alias("_install"), "_last").select(
        "user_id", "install_ts", F.col("_install.channel").alias("install_channel"),
        F.col("_last.channel").alias("click_channel"), F.col("_last.ts").alias("click_ts"))


# Reference SQL (DuckDB) for the tests.
INSTALL_ATTRIBUTION_SQL = """
WITH i AS (SELECT DISTINCT user_id, ts, channel FROM marketing_events WHERE behavior = 'INSTALL' AND user_id IS NOT NULL),
c AS (SELECT user_id, ts, min(channel) AS channel FROM marketing_events
      WHERE behavior = 'CLICK' AND channel IS NOT NULL GROUP BY ALL)
SELECT i.user_id, i.ts AS install_ts, i.channel AS install_channel, c.channel AS click_channel, c.ts AS click_ts
FROM i ASOF LEFT JOIN c ON i.user_id = c.user_id AND i.ts >= c.ts
"""

MARKETING_TOTAL_SQL = """
WITH m AS (SELECT epoch_us(ts) AS us FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'),
w AS (SELECT (us // 10000000 + r.i) * 10000000 AS e FROM m, range(1, 361) r(i))
SELECT make_timestamp(e - 3600000000) AS window_start, make_timestamp(e) AS window_end,
       'app marketing' AS channel, 'total' AS behavior, count(*) AS event_count
FROM w GROUP BY e
"""

MARKETING_BY_CHANNEL_SQL = """
WITH m AS (SELECT channel, behavior, epoch_us(ts) AS us FROM marketing_events
           WHERE behavior IS DISTINCT FROM 'UNINSTALL'),
w AS (SELECT channel, behavior, (us // 10000000 + r.i) * 10000000 AS e FROM m, range(1, 361) r(i))
SELECT make_timestamp(e - 3600000000) AS window_start, make_timestamp(e) AS window_end,
       channel, behavior, count(*) AS event_count
FROM w GROUP BY e, channel, behavior
"""

CHANNEL_FUNNEL_SQL = """
WITH m AS (SELECT DISTINCT channel, user_id, behavior, ts FROM marketing_events
           WHERE channel IS NOT NULL AND user_id IS NOT NULL AND behavior IS NOT NULL),
c AS (SELECT channel, user_id, min(ts) AS t FROM m WHERE behavior = 'CLICK' GROUP BY ALL),
d AS (SELECT channel, user_id, min(ts) AS t FROM m JOIN c USING (channel, user_id) WHERE behavior = 'DOWNLOAD' AND ts >= t GROUP BY ALL),
i AS (SELECT channel, user_id, min(ts) AS t FROM m JOIN d USING (channel, user_id) WHERE behavior = 'INSTALL' AND ts >= t GROUP BY ALL),
u AS (SELECT DISTINCT channel, user_id FROM m JOIN i USING (channel, user_id) WHERE behavior = 'UNINSTALL' AND ts >= t)
SELECT channel, count(*) AS clicked_users, count(d.t) AS downloaded_users, count(i.t) AS installed_users,
       count(u.user_id) AS uninstalled_users
FROM c LEFT JOIN d USING (channel, user_id) LEFT JOIN i USING (channel, user_id) LEFT JOIN u USING (channel, user_id)
GROUP BY channel"""
