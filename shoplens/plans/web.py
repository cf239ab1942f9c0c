"""Web-server traffic: requests per URL over sliding windows, top URLs, and
distinct client addresses per URL.

Input is the parsed access log (sources.ingest.parse_access_log): line_id, ip,
user_id, ts, method, url. Every method counts; URLs are compared exactly as
written (case, query string and percent escapes kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timebins import duration_us
from shoplens.operators.distinct import exact_distinct
from shoplens.operators.ranking import top_n
from shoplens.operators.windows import count_panes, plan_of, sliding_count, top_of_panes
from shoplens.plans.behavior import window_end_of


def url_traffic(requests: DataFrame, size: str = "10 minutes", slide: str = "5 seconds",
                plan: str = "auto") -> DataFrame:
    """url, window_end, view_count: requests per URL per sliding window.

    With 120 windows per line (10 min / 5 s) the pane plan counts each
    5-second pane once and derives the window counts from running totals,
    instead of copying every line 120 times before the shuffle.
    """
    counts = sliding_count(requests.select("url", "ts"), "ts", size, slide,
                           keys=["url"], name="view_count", plan=plan)
    return counts.select("url", "window_end", F.col("view_count").cast("bigint"))


def hot_urls(requests: DataFrame, size: str = "10 minutes", slide: str = "5 seconds",
             n: int = 3, plan: str = "auto") -> DataFrame:
    """window_end, rank, url, view_count: the n most requested URLs per window.

    Ties go to the smaller URL in code-point order (Spark compares strings
    by their UTF-8 bytes, which orders code points the same way).
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if plan_of(size_us, slide_us, plan) == "window":
        return rank_urls(url_traffic(requests, size, slide, plan), n)
    panes = count_panes(requests.select("url", "ts"), "ts", slide, ["url"])
    return rank_urls(top_of_panes(panes, size_us, slide_us, "url", n, "view_count"), n)


def rank_urls(counts: DataFrame, n: int = 3) -> DataFrame:
    """window_end, rank, url, view_count: the top n of each window's counts per URL."""
    ranked = top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col("url").asc()], n)
    return ranked.select("window_end", "rank", "url", "view_count")


def url_unique_ips(requests: DataFrame, size: str = "1 hour") -> DataFrame:
    """url, window_end, ip_count: distinct client addresses per URL per tumbling window.

    Spark plans the distinct count as an aggregate on (url, window, ip)
    first, so a hot URL is spread over many tasks by address before the
    per-URL count.
    """
    keyed = requests.select("url", "ip", window_end_of("ts", size).alias("window_end"))
    return exact_distinct(keyed, ["url", "window_end"], F.col("ip"), "ip_count")


# Reference SQL (DuckDB) for the tests, parsing the raw log itself.
ACCESS_LOG_PARSED_SQL = r"""
WITH t AS (SELECT line_id, string_split(regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ' ') AS tok
           FROM access_log),
p AS (SELECT line_id, tok[1] AS ip, tok[2] AS user_id,
             CASE WHEN regexp_full_match(tok[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') END AS ts,
             tok[6] AS method, tok[7] AS url, len(tok) AS n
      FROM t)
SELECT line_id, ip, user_id, ts, method, url FROM p WHERE n >= 7 AND ts IS NOT NULL
"""

INGEST_ACCESS_LOG_SQL = ACCESS_LOG_PARSED_SQL

URL_TRAFFIC_SQL = f"""
WITH p AS ({ACCESS_LOG_PARSED_SQL}),
w AS (SELECT url, (epoch_us(ts) // 5000000 + r.i) * 5000000 AS e FROM p, range(1, 121) r(i))
SELECT url, make_timestamp(e) AS window_end, count(*) AS view_count FROM w GROUP BY url, e
"""

HOT_URLS_SQL = f"""
WITH c AS ({URL_TRAFFIC_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, url) AS rank FROM c)
SELECT window_end, CAST(rank AS INTEGER) AS rank, url, view_count FROM k WHERE rank <= 3
"""

URL_UNIQUE_IPS_SQL = f"""
WITH p AS ({ACCESS_LOG_PARSED_SQL})
SELECT url, make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       count(DISTINCT ip) AS ip_count
FROM p GROUP BY 1, 2
"""
