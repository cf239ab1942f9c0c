"""Reports over the behaviour, login, order and receipt feeds as a whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timebins import to_us
from shoplens.operators.running import running_max
from shoplens.plans import behavior, payments, security
from shoplens.sources import ingest

COUNTS = ("pv_count", "uv_count", "alert_count", "paid_count", "timeout_count",
          "matched_count", "unmatched_pay_count", "unmatched_receipt_count")


def hourly_operations_report(events: DataFrame, logins: DataFrame, orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """window_end and COUNTS, one row per clock hour in which anything counts.

    Alerts count by their last failure, orders by their creation, and payments
    by the time of the pay, or of the receipt where there is no pay. The
    parts are hourly counts already, so putting them together costs little.
    """
    alerts = security.login_fail_alerts(logins).groupBy(
        behavior.window_end_of("last_fail_ts", "1 hour").alias("window_end")).agg(F.count(F.lit(1)).alias("alert_count"))
    reconciled = payments.reconcile_summary(payments.reconcile_payments(orders, receipts)).select(
        "window_end", *[F.when(F.col("status") == status, F.col("row_count")).alias(f"{status}_count")
                        for status in (payments.MATCHED, payments.UNMATCHED_PAY, payments.UNMATCHED_RECEIPT)])
    parts = [behavior.page_views(events), behavior.unique_visitors(events), alerts,
             payments.order_timeout_summary(payments.order_timeouts(orders)), reconciled]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    report = rows.groupBy("window_end").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS])
    return report.where(F.greatest(*COUNTS) > 0)


def feed_lateness(lines: DataFrame, stretch: int = 1_000_000) -> DataFrame:
    """source, lateness_s, line_count: how many lines of each raw feed came how late.

    A line is as late as the latest event time that its feed had reached before
    it, in line_id order, lies after its own, in whole seconds. The share of
    lines above a delay is what a stream with that watermark delay would lose.
    Malformed lines and other feeds are left out. A feed is scanned in stretches
    of `stretch` line ids.
    """
    arrived = ingest.feed_times(lines).select("source", "line_id", to_us(F.col("ts")).alias("_us"))
    reached = running_max(arrived, ["source"], F.col("line_id"), F.col("_us"), stretch, "_reached")
    late = F.floor((F.col("_reached") - F.col("_us")) / F.lit(1_000_000)).cast("bigint")
    return reached.groupBy("source", late.alias("lateness_s")).agg(F.count(F.lit(1)).alias("line_count"))


# Reference SQL (DuckDB) for the tests.
FEED_LATENESS_SQL = f"""
WITH t AS ({" UNION ALL ".join(f"SELECT '{source}' AS source, line_id, epoch_us(ts) // 1000000 AS s FROM ({sql})" for source, sql in (
    ("behavior", ingest.INGEST_BEHAVIOR_SQL), ("login", ingest.INGEST_LOGINS_SQL),
    ("order", ingest.INGEST_ORDERS_SQL), ("receipt", ingest.INGEST_RECEIPTS_SQL)))}),
l AS (SELECT source, greatest(0, coalesce(max(s) OVER (PARTITION BY source ORDER BY line_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - s, 0)) AS lateness_s FROM t)
SELECT source, lateness_s, count(*) AS line_count FROM l GROUP BY ALL"""
