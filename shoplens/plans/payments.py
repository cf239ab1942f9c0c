"""Order-payment analyses: payment timeouts and payment-to-receipt reconciliation.

Orders are (order_id, event_type, tx_id, ts); receipts are (tx_id,
pay_channel, ts). Event types and transaction ids match exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timebins import duration_us, to_us
from shoplens.operators.intervals import interval_join
from shoplens.operators.sequences import in_time
from shoplens.plans.behavior import window_end_of

CREATE = "create"
PAY = "pay"
PAID = "paid"
TIMEOUT = "timeout"
SETTLED = "settled"
UNCONFIRMED = "unconfirmed"
MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"

RESULT_COLUMNS = ["tx_id", "status", "order_id", "pay_ts", "pay_channel", "receipt_ts"]


def order_timeouts(orders: DataFrame, within: str = "15 minutes") -> DataFrame:
    """order_id, create_ts, status, pay_ts: each create is 'paid' when the
    earliest pay of its order at or after it comes strictly less than
    `within` later, else 'timeout' with a null pay_ts.

    Creates and pays of one order meet in one task per time bucket, never all
    of a hot order at once.
    """
    steps = {"create_ts": F.col("event_type") == F.lit(CREATE), "pay_ts": F.col("event_type") == F.lit(PAY)}
    matched = in_time(orders, ["order_id"], "ts", steps, within)
    return matched.select(
        "order_id", "create_ts",
        F.when(F.col("pay_ts").isNotNull(), F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status"), "pay_ts")


def order_timeout_summary(timeouts: DataFrame, size: str = "1 hour") -> DataFrame:
    """window_end, paid_count, timeout_count per tumbling window of create_ts."""
    return (timeouts.groupBy(window_end_of("create_ts", size).alias("window_end"))
            .agg(F.count(F.when(F.col("status") == F.lit(PAID), 1)).cast("bigint").alias("paid_count"),
                 F.count(F.when(F.col("status") == F.lit(TIMEOUT), 1)).cast("bigint").alias("timeout_count")))


def payments_of(orders: DataFrame) -> DataFrame:
    """tx_id, order_id, pay_ts: order rows with a non-empty transaction id,
    whatever their event type."""
    return (orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != F.lit("")))
            .select("tx_id", "order_id", F.col("ts").alias("pay_ts")))


def receipts_of(receipts: DataFrame) -> DataFrame:
    return receipts.where(F.col("tx_id").isNotNull()).select(
        "tx_id", "pay_channel", F.col("ts").alias("receipt_ts"))


def reconcile_payments(orders: DataFrame, receipts: DataFrame, tolerance: str = "5 seconds",
                       receipt_first_only: bool = False) -> DataFrame:
    """tx_id, status, order_id, pay_ts, pay_channel, receipt_ts.

    A pay and a receipt of the same tx_id match when |receipt_ts - pay_ts|
    <= tolerance: one 'matched' row per pair, and one 'unmatched_pay' or
    'unmatched_receipt' row per row of either side with no match.

    receipt_first_only keeps the literal rule of a job that only matches a
    receipt already seen when the pay arrives: pairs need pay_ts - tolerance
    <= receipt_ts <= pay_ts, and a receipt counts as unmatched only when no
    pay of its tx_id lies within the tolerance on either side (a receipt
    shortly after its pay is dropped).
    """
    pays, recs = payments_of(orders), receipts_of(receipts)
    tol_us = duration_us(tolerance)
    before, after = f"{-tol_us} microseconds", f"{tol_us} microseconds"
    rows = interval_join(pays, recs, "tx_id", "pay_ts", "receipt_ts", before,
                         "0 microseconds" if receipt_first_only else after, right_keep=(before, after))
    status = (F.when(F.col("receipt_ts").isNull(), F.lit(UNMATCHED_PAY))
              .when(F.col("pay_ts").isNull(), F.lit(UNMATCHED_RECEIPT)).otherwise(F.lit(MATCHED)))
    return rows.withColumn("status", status).select(*RESULT_COLUMNS)


def order_settlement(orders: DataFrame, receipts: DataFrame, within: str = "15 minutes",
                     tolerance: str = "5 seconds") -> DataFrame:
    """order_id, create_ts, status, pay_ts, receipt_ts: how far each created order got.

    'settled' if a pay less than `within` after the creation has a receipt of
    its transaction at most `tolerance` away, 'unconfirmed' if there are only
    other pays, else 'timeout'. Times are those of the first confirmed pay, or
    else of the first pay. Repeated rows change nothing.
    """
    created = orders.where(F.col("event_type") == F.lit(CREATE)).groupBy("order_id").agg(F.min("ts").alias("create_ts"))
    pays = (orders.where(F.col("event_type") == F.lit(PAY)).select("order_id", F.col("ts").alias("pay_ts"), "tx_id").distinct()
            .join(created, "order_id"))
    after = to_us(F.col("pay_ts")) - to_us(F.col("create_ts"))
    pays = pays.where((after >= 0) & (after < F.lit(duration_us(within)))).select("order_id", "pay_ts", "tx_id")
    has_tx = F.coalesce(F.col("tx_id") != F.lit(""), F.lit(False))
    tol_us = duration_us(tolerance)
    confirmed = interval_join(pays.where(has_tx), receipts_of(receipts).select("tx_id", "receipt_ts").distinct(), "tx_id",
                              "pay_ts", "receipt_ts", f"{-tol_us} microseconds", f"{tol_us} microseconds", how="left")
    events = (created.unionByName(confirmed.drop("tx_id"), allowMissingColumns=True)
              .unionByName(pays.where(~has_tx).drop("tx_id"), allowMissingColumns=True))
    orders_seen = events.groupBy("order_id").agg(
        F.max("create_ts").alias("create_ts"), F.min("pay_ts").alias("_first"),
        F.min(F.when(F.col("receipt_ts").isNotNull(), F.struct("pay_ts", "receipt_ts"))).alias("_settled"))
    status = (F.when(F.col("_settled").isNotNull(), F.lit(SETTLED))
              .when(F.col("_first").isNotNull(), F.lit(UNCONFIRMED)).otherwise(F.lit(TIMEOUT)))
    return orders_seen.select("order_id", "create_ts", status.alias("status"),
                              F.coalesce("_settled.pay_ts", "_first").alias("pay_ts"), F.col("_settled.receipt_ts").alias("receipt_ts"))


def reconcile_summary(reconciled: DataFrame, size: str = "1 hour") -> DataFrame:
    """window_end, status, row_count: reconciliation rows per tumbling window of
    pay_ts, or of receipt_ts when there is no pay."""
    keyed = reconciled.withColumn("_t", F.coalesce(F.col("pay_ts"), F.col("receipt_ts")))
    return (keyed.groupBy(window_end_of("_t", size).alias("window_end"), "status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))


# Reference SQL (DuckDB) for the tests.
ORDER_TIMEOUTS_SQL = """
WITH c AS (SELECT order_id, ts FROM order_events WHERE event_type = 'create'),
p AS (SELECT order_id, ts FROM order_events WHERE event_type = 'pay'),
m AS (SELECT c.order_id, c.ts AS create_ts,
             (SELECT min(p.ts) FROM p WHERE p.order_id = c.order_id AND p.ts >= c.ts) AS np FROM c)
SELECT order_id, make_timestamp(epoch_us(create_ts)) AS create_ts,
       CASE WHEN np IS NOT NULL AND epoch_us(np) - epoch_us(create_ts) < 900000000 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN np IS NOT NULL AND epoch_us(np) - epoch_us(create_ts) < 900000000 THEN make_timestamp(epoch_us(np)) END AS pay_ts
FROM m
"""

ORDER_TIMEOUT_SUMMARY_SQL = f"""
WITH t AS ({ORDER_TIMEOUTS_SQL})
SELECT make_timestamp((epoch_us(create_ts) // 3600000000 + 1) * 3600000000) AS window_end,
       count(*) FILTER (WHERE status = 'paid') AS paid_count,
       count(*) FILTER (WHERE status = 'timeout') AS timeout_count
FROM t GROUP BY 1
"""


def _reconcile_sql(lo_us: int, hi_us: int, keep_lo_us: int, keep_hi_us: int) -> str:
    return f"""
WITH p AS (SELECT tx_id, order_id, epoch_us(ts) AS pu FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT tx_id, pay_channel, epoch_us(ts) AS ru FROM receipt_events),
m AS (SELECT p.tx_id, p.order_id, p.pu, r.pay_channel, r.ru FROM p JOIN r
      ON p.tx_id = r.tx_id AND r.ru - p.pu BETWEEN {lo_us} AND {hi_us})
SELECT tx_id, 'matched' AS status, order_id, make_timestamp(pu) AS pay_ts, pay_channel, make_timestamp(ru) AS receipt_ts FROM m
UNION ALL
SELECT tx_id, 'unmatched_pay', order_id, make_timestamp(pu), NULL, NULL FROM p
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.tx_id = p.tx_id AND r.ru - p.pu BETWEEN {lo_us} AND {hi_us})
UNION ALL
SELECT tx_id, 'unmatched_receipt', NULL, NULL, pay_channel, make_timestamp(ru) FROM r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.tx_id = r.tx_id AND r.ru - p.pu BETWEEN {keep_lo_us} AND {keep_hi_us})
"""


RECONCILE_PAYMENTS_SQL = _reconcile_sql(-5_000_000, 5_000_000, -5_000_000, 5_000_000)
RECONCILE_RECEIPT_FIRST_SQL = _reconcile_sql(-5_000_000, 0, -5_000_000, 5_000_000)

RECONCILE_SUMMARY_SQL = f"""
WITH x AS ({RECONCILE_PAYMENTS_SQL})
SELECT make_timestamp((epoch_us(coalesce(pay_ts, receipt_ts)) // 3600000000 + 1) * 3600000000) AS window_end,
       status, count(*) AS row_count
FROM x GROUP BY 1, 2
"""

ORDER_SETTLEMENT_SQL = """
WITH c AS (SELECT order_id, min(epoch_us(ts)) AS cu FROM order_events WHERE event_type = 'create' GROUP BY 1),
p AS (SELECT o.order_id, epoch_us(o.ts) AS pu, o.tx_id FROM order_events o JOIN c USING (order_id)
      WHERE event_type = 'pay' AND epoch_us(o.ts) >= cu AND epoch_us(o.ts) < cu + 900000000),
r AS (SELECT p.order_id, pu, min(epoch_us(ts)) AS ru FROM p JOIN receipt_events r ON p.tx_id = r.tx_id AND p.tx_id <> ''
      AND abs(epoch_us(ts) - pu) <= 5000000 GROUP BY ALL),
s AS (SELECT order_id, min(pu) AS pu, arg_min(ru, pu) AS ru FROM r GROUP BY 1),
f AS (SELECT order_id, min(pu) AS pu FROM p GROUP BY 1)
SELECT order_id, make_timestamp(cu) AS create_ts,
       CASE WHEN s.pu IS NOT NULL THEN 'settled' WHEN f.pu IS NOT NULL THEN 'unconfirmed' ELSE 'timeout' END AS status,
       make_timestamp(coalesce(s.pu, f.pu)) AS pay_ts, make_timestamp(s.ru) AS receipt_ts
FROM c LEFT JOIN s USING (order_id) LEFT JOIN f USING (order_id)
"""
