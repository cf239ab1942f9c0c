"""Login-security analyses: repeated failures per account or address.

Input is a login table (user_id, ip, event_type, ts). A failure is an event
whose event_type is exactly 'fail'; 'FAIL', 'fail ', null and 'success' are
not failures and break a run. Each key's events are taken in ts order, ties
by event_type (null first, then code-point order) and, for addresses, by
user_id. Repeated rows are separate events.

Every pattern looks back less than `within`, so the work is split by
(key, time bucket) and an account under attack is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timebins import duration_us, to_us
from shoplens.operators.components import connected_components
from shoplens.operators.sequences import at_once, run_alerts, sticky_alerts

FAIL = "fail"
SUCCESS = "success"
# Text of every repeated-failure alert.
ALERT_MESSAGE = "login failed repeatedly within a short time"
# Time buckets that split a key's history; a pattern window of a few
# seconds copies only a few percent of rows across bucket edges.
LOGIN_BUCKET = "1 minute"


def is_failure(event_type: str = "event_type") -> Column:
    return F.coalesce(F.col(event_type) == F.lit(FAIL), F.lit(False))


def _bucket_for(within: str) -> str:
    return LOGIN_BUCKET if duration_us(within) <= duration_us(LOGIN_BUCKET) else within


def login_fail_alerts(logins: DataFrame, within: str = "2 seconds", max_fails: int = 2,
                      message: str = ALERT_MESSAGE) -> DataFrame:
    """user_id, first_fail_ts, last_fail_ts, message: one alert for every
    failure that ends `max_fails` consecutive failures of its account whose
    span is strictly below `within`. Runs overlap, so each qualifying
    failure alerts."""
    events = logins.where(F.col("user_id").isNotNull()).select("user_id", "event_type", "ts")
    alerts = run_alerts(events, ["user_id"], "ts", ["event_type"], is_failure(), "_fail",
                        max_fails, within, bucket=_bucket_for(within))
    return alerts.select("user_id", F.col("first_ts").alias("first_fail_ts"),
                         F.col("ts").alias("last_fail_ts"), F.lit(message).alias("message"))


def login_fail_sticky(logins: DataFrame, within: str = "2 seconds",
                      message: str = ALERT_MESSAGE) -> DataFrame:
    """user_id, first_fail_ts, last_fail_ts, message with an anchoring failure:
    a failure `within` or more after the anchor does not replace it, any
    other event clears it."""
    events = logins.where(F.col("user_id").isNotNull()).select("user_id", "event_type", "ts")
    alerts = sticky_alerts(events, ["user_id"], "ts", ["event_type"], is_failure(), within,
                           bucket=_bucket_for(within))
    return alerts.select("user_id", F.col("first_ts").alias("first_fail_ts"),
                         F.col("ts").alias("last_fail_ts"), F.lit(message).alias("message"))


def ip_fail_alerts(logins: DataFrame, within: str = "2 seconds", max_fails: int = 2) -> DataFrame:
    """ip, first_fail_ts, last_fail_ts: repeated failures from one client
    address across accounts."""
    events = logins.where(F.col("ip").isNotNull()).select("ip", "user_id", "event_type", "ts")
    alerts = run_alerts(events, ["ip"], "ts", ["event_type", "user_id"], is_failure(), "_fail",
                        max_fails, within, bucket=_bucket_for(within))
    return alerts.select("ip", F.col("first_ts").alias("first_fail_ts"),
                         F.col("ts").alias("last_fail_ts"))


def login_fail_then_success(logins: DataFrame, within: str = "2 seconds") -> DataFrame:
    """user_id, fail_ts, success_ts: a success right after a failure of the
    same account, strictly less than `within` later."""
    events = logins.where(F.col("user_id").isNotNull()).select("user_id", "event_type", "ts")
    pairs = at_once(events, ["user_id"], "ts", ["event_type"], [is_failure(), F.col("event_type") == F.lit(SUCCESS)],
                    [within], bucket=_bucket_for(within))
    return pairs.select("user_id", F.col("earlier_ts")[0].alias("fail_ts"), F.col("ts").alias("success_ts"))


def login_alert_summary(alerts: DataFrame) -> DataFrame:
    """user_id, alert_count, first_alert_ts, last_alert_ts from alert rows."""
    return alerts.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("alert_count"),
        F.min("last_fail_ts").alias("first_alert_ts"),
        F.max("last_fail_ts").alias("last_alert_ts"),
    )


def account_takeovers(logins: DataFrame, behavior: DataFrame, burst: str = "2 seconds", within: str = "15 minutes") -> DataFrame:
    """user_id, fail_ts, login_ts, buy_count, first_buy_ts: logins that succeed right
    after a burst of failures, and what the account bought soon after.

    The two events just before such a login are failures less than `burst`
    apart, the later one less than `within` before it. Purchases count from the
    login on, for less than `within`.
    """
    events = logins.where(F.col("user_id").isNotNull()).select("user_id", "event_type", "ts")
    steps = [is_failure(), is_failure(), F.col("event_type") == F.lit(SUCCESS)]
    entered = at_once(events, ["user_id"], "ts", ["event_type"], steps, [burst, within]).select(
        "user_id", F.col("earlier_ts")[1].alias("fail_ts"), F.col("ts").alias("login_ts"))
    # Purchases meet a login in the one or two stretches of time that follow it.
    width = duration_us(within)
    stretch = lambda ts: F.floor(to_us(F.col(ts)) / F.lit(width))
    watched = entered.withColumn("_stretch", F.explode(F.array(stretch("login_ts"), stretch("login_ts") + 1)))
    buys = behavior.where(is_purchase()).select(
        F.col("user_id").alias("_buyer"), F.col("ts").alias("_buy_ts"), stretch("ts").alias("_in"))
    after = to_us(F.col("_buy_ts")) - to_us(F.col("login_ts"))
    bought = watched.join(buys, (F.col("user_id") == F.col("_buyer")) & (F.col("_stretch") == F.col("_in"))
                          & (after >= 0) & (after < F.lit(width)), "left")
    return bought.groupBy("user_id", "fail_ts", "login_ts").agg(
        F.count("_buy_ts").alias("buy_count"), F.min("_buy_ts").alias("first_buy_ts"))


def is_purchase() -> Column:
    return F.coalesce(F.col("behavior") == F.lit("buy"), F.lit(False))


def linked_accounts(logins: DataFrame) -> DataFrame:
    """user_id, group_id, account_count: accounts that logged in from common addresses,
    directly or through others, form a group named by its smallest account.

    Only successful logins with an address count.
    """
    used = (logins.where((F.col("event_type") == F.lit(SUCCESS)) & F.col("ip").isNotNull() & F.col("user_id").isNotNull())
            .select("user_id", "ip").distinct())
    # Linking all accounts of an address to its smallest one links them all.
    first = used.groupBy("ip").agg(F.min("user_id").alias("_first"))
    links = used.join(first, "ip").select(F.col("user_id").alias("a"), F.col("_first").alias("b"))
    groups = connected_components(links)
    accounts = (used.select("user_id").distinct().join(groups, F.col("user_id") == F.col("node"), "left")
                .select("user_id", F.coalesce("component", "user_id").alias("group_id")))
    sizes = accounts.groupBy("group_id").agg(F.count(F.lit(1)).alias("account_count"))
    return accounts.join(sizes, "group_id").select("user_id", "group_id", "account_count")


# Reference SQL (DuckDB) for the tests. Events of a key are numbered in the
# stated order; the k-th predecessor is read with lag.
_ORDERED_LOGINS_SQL = """
SELECT user_id, event_type, ts, epoch_us(ts) AS us,
       lag(event_type, 1) OVER w AS t1, lag(us, 1) OVER w AS u1,
       lag(event_type, 2) OVER w AS t2, lag(us, 2) OVER w AS u2
FROM login_events
WINDOW w AS (PARTITION BY user_id ORDER BY epoch_us(ts), event_type NULLS FIRST)
"""

LOGIN_FAIL_ALERTS_SQL = f"""
WITH o AS ({_ORDERED_LOGINS_SQL})
SELECT user_id, make_timestamp(u1) AS first_fail_ts, make_timestamp(us) AS last_fail_ts
FROM o WHERE event_type = 'fail' AND t1 = 'fail' AND us - u1 < 2000000
"""

LOGIN_FAIL_TRIPLE_SQL = f"""
WITH o AS ({_ORDERED_LOGINS_SQL})
SELECT user_id, make_timestamp(u2) AS first_fail_ts, make_timestamp(us) AS last_fail_ts
FROM o WHERE event_type = 'fail' AND t1 = 'fail' AND t2 = 'fail' AND us - u2 < 2000000
"""

LOGIN_FAIL_THEN_SUCCESS_SQL = f"""
WITH o AS ({_ORDERED_LOGINS_SQL})
SELECT user_id, make_timestamp(u1) AS fail_ts, make_timestamp(us) AS success_ts
FROM o WHERE event_type = 'success' AND t1 = 'fail' AND us - u1 < 2000000
"""

IP_FAIL_ALERTS_SQL = """
WITH o AS (
  SELECT ip, event_type, epoch_us(ts) AS us,
         lag(event_type) OVER w AS t1, lag(epoch_us(ts)) OVER w AS u1
  FROM login_events WHERE ip IS NOT NULL
  WINDOW w AS (PARTITION BY ip ORDER BY epoch_us(ts), event_type NULLS FIRST, user_id NULLS FIRST))
SELECT ip, make_timestamp(u1) AS first_fail_ts, make_timestamp(us) AS last_fail_ts
FROM o WHERE event_type = 'fail' AND t1 = 'fail' AND us - u1 < 2000000
"""

LOGIN_ALERT_SUMMARY_SQL = f"""
WITH a AS ({LOGIN_FAIL_ALERTS_SQL})
SELECT user_id, count(*) AS alert_count, min(last_fail_ts) AS first_alert_ts, max(last_fail_ts) AS last_alert_ts
FROM a GROUP BY user_id
"""

# Sticky anchoring: an alert needs its predecessor to be a failure less than
# 2 s before it, and no failure 2 s or more after a failing predecessor
# ("stale") since the last non-failure of the account.
LOGIN_FAIL_STICKY_SQL = """
WITH o AS (
  SELECT user_id, event_type = 'fail' AS hit, epoch_us(ts) AS us,
         lag(event_type = 'fail') OVER w AS h1, lag(epoch_us(ts)) OVER w AS u1,
         row_number() OVER w AS rn
  FROM login_events
  WINDOW w AS (PARTITION BY user_id ORDER BY epoch_us(ts), event_type NULLS FIRST)),
s AS (SELECT *, sum(CASE WHEN hit IS NOT TRUE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY rn) AS seg,
             coalesce(hit AND h1 AND us - u1 >= 2000000, false) AS stale
      FROM o),
t AS (SELECT *, sum(CASE WHEN stale THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id, seg ORDER BY rn) AS stale_so_far
      FROM s)
SELECT user_id, make_timestamp(u1) AS first_fail_ts, make_timestamp(us) AS last_fail_ts
FROM t WHERE hit AND h1 AND us - u1 < 2000000 AND stale_so_far = 0
"""

ACCOUNT_TAKEOVERS_SQL = f"""
WITH o AS ({_ORDERED_LOGINS_SQL}),
b AS (SELECT user_id, u1, us FROM o WHERE event_type = 'success' AND t1 = 'fail' AND t2 = 'fail'
      AND u1 - u2 < 2000000 AND us - u1 < 900000000)
SELECT b.user_id, make_timestamp(u1) AS fail_ts, make_timestamp(us) AS login_ts, count(v.ts) AS buy_count,
       make_timestamp(epoch_us(min(v.ts))) AS first_buy_ts
FROM b LEFT JOIN user_behavior v ON v.user_id = b.user_id AND v.behavior = 'buy'
     AND epoch_us(v.ts) >= us AND epoch_us(v.ts) < us + 900000000
GROUP BY b.user_id, u1, us
"""

LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT user_id, ip FROM login_events WHERE event_type = 'success' AND ip IS NOT NULL),
l AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM s a JOIN s b USING (ip)),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
g AS (SELECT a AS user_id, min(b) AS group_id FROM r GROUP BY 1)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS account_count FROM g
"""
