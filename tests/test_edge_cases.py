"""Hand-built rows for the boundary rules of each analysis."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import types as T

from shoplens.operators.prefix import running_total
from shoplens.plans import behavior, payments, security

T0 = datetime(2025, 11, 10, 0, 0, 0)

LOGINS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("ip", T.StringType()),
                       T.StructField("event_type", T.StringType()), T.StructField("ts", T.TimestampType())])
ORDERS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("event_type", T.StringType()),
                       T.StructField("tx_id", T.StringType()), T.StructField("ts", T.TimestampType())])
RECEIPTS = T.StructType([T.StructField("tx_id", T.StringType()), T.StructField("pay_channel", T.StringType()),
                         T.StructField("ts", T.TimestampType())])
BEHAVIOR = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
                         T.StructField("category_id", T.IntegerType()), T.StructField("behavior", T.StringType()),
                         T.StructField("ts", T.TimestampType())])


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def alert_pairs(df):
    return sorted((r.user_id, (r.first_fail_ts - T0).total_seconds(), (r.last_fail_ts - T0).total_seconds())
                  for r in df.collect())


def test_login_alerts_overlap_and_break(spark):
    rows = [
        (1, "a", "fail", at(0)), (1, "a", "fail", at(1)), (1, "a", "fail", at(2)),  # (0,1), (1,2)
        (2, "a", "fail", at(0)), (2, "a", "fail", at(2)),  # 2 s apart: none
        (3, "a", "fail", at(0)), (3, "a", "success", at(0.5)), (3, "a", "fail", at(1)),  # broken: none
        (4, "a", "FAIL", at(0)), (4, "a", "fail ", at(0.5)), (4, None, None, at(0.7)), (4, "a", "fail", at(1)),
        (5, "b", "fail", at(3)), (5, "b", "fail", at(3)),  # repeated rows are two events
        (None, "c", "fail", at(0)), (None, "c", "fail", at(1)),  # no account: no alert
    ]
    got = alert_pairs(security.login_fail_alerts(spark.createDataFrame(rows, LOGINS)))
    assert got == [(1, 0.0, 1.0), (1, 1.0, 2.0), (5, 3.0, 3.0)]


def test_login_alerts_across_bucket_edges(spark):
    # A burst spanning a minute boundary still pairs across it.
    rows = [(7, "a", "fail", at(59.5)), (7, "a", "fail", at(60.5)), (7, "a", "fail", at(180))]
    got = alert_pairs(security.login_fail_alerts(spark.createDataFrame(rows, LOGINS)))
    assert got == [(7, 59.5, 60.5)]


def test_login_alerts_null_type_sorts_first_at_equal_time(spark):
    # At equal ts a null event_type comes before 'fail', so it does not break the pair.
    rows = [(8, "a", "fail", at(0)), (8, "a", None, at(1)), (8, "a", "fail", at(1))]
    got = alert_pairs(security.login_fail_alerts(spark.createDataFrame(rows, LOGINS)))
    assert got == []
    rows = [(9, "a", None, at(0)), (9, "a", "fail", at(0)), (9, "a", "fail", at(1))]
    assert alert_pairs(security.login_fail_alerts(spark.createDataFrame(rows, LOGINS))) == [(9, 0.0, 1.0)]


def test_order_timeouts_boundaries(spark):
    rows = [
        (1, "create", "", at(0)), (1, "pay", "t1", at(899)),       # paid
        (2, "create", "", at(0)), (2, "pay", "t2", at(900)),       # timeout at exactly 15 min
        (3, "create", "", at(5)), (3, "pay", "t3", at(5)),         # same second: paid
        (4, "create", "", at(0)), (4, "create", "", at(0)), (4, "pay", "t4", at(10)),  # repeated create
        (5, "pay", "t5", at(0)),                                   # pay without create: no row
        (6, "create", "", at(100)), (6, "pay", "t6", at(50)),      # pay before create: timeout
        (7, "create", "", at(0)), (7, "modify", "", at(1)),        # never paid
    ]
    got = sorted((r.order_id, r.status, None if r.pay_ts is None else (r.pay_ts - T0).total_seconds())
                 for r in payments.order_timeouts(spark.createDataFrame(rows, ORDERS)).collect())
    assert got == [(1, "paid", 899.0), (2, "timeout", None), (3, "paid", 5.0), (4, "paid", 10.0),
                   (4, "paid", 10.0), (6, "timeout", None), (7, "timeout", None)]


def test_reconcile_boundaries(spark):
    orders = [
        (1, "pay", "a", at(10)),    # receipt at +5 s: matched
        (2, "pay", "b", at(10)),    # receipt at +6 s: both unmatched
        (3, "pay", "c", at(10)),    # receipt 3 s before: matched
        (4, "pay", "", at(10)),     # empty tx: not a pay
        (5, "pay", None, at(10)),   # null tx: not a pay
        (6, "pay", "d", at(10)), (6, "pay", "d", at(10)),  # repeated pay: every pair
        (7, "create", "E", at(10)),  # any event type with a tx is a pay
    ]
    receipts = [("a", "wechat", at(15)), ("b", "alipay", at(16)), ("c", None, at(7)),
                ("d", "wechat", at(11)), ("e", "wechat", at(10)), ("zz", "Alipay", at(0))]
    got = sorted((r.tx_id, r.status, r.order_id) for r in payments.reconcile_payments(
        spark.createDataFrame(orders, ORDERS), spark.createDataFrame(receipts, RECEIPTS)).collect())
    assert got == sorted([
        ("a", "matched", 1), ("b", "unmatched_pay", 2), ("b", "unmatched_receipt", None),
        ("c", "matched", 3), ("d", "matched", 6), ("d", "matched", 6),
        ("E", "unmatched_pay", 7), ("e", "unmatched_receipt", None), ("zz", "unmatched_receipt", None)])


def test_hot_items_ties_and_strays(spark):
    rows = [(1, 10, 1, "pv", at(1)), (1, 10, 1, "pv", at(1)), (2, 20, 1, "pv", at(2)), (3, 20, 1, "pv", at(3)),
            (4, 30, 1, "pv", at(4)), (5, 40, 1, "pv", at(4)), (6, 50, 1, "PV", at(4)), (6, 50, 1, "pv ", at(4)),
            (6, None, 1, "pv", at(4)), (6, 60, 1, "cart", at(4))]
    got = sorted((r.window_end, r.rank, r.item_id, r.view_count)
                 for r in behavior.hot_items(spark.createDataFrame(rows, BEHAVIOR)).collect())
    # Every row lies in [-5, 5) and [0, 10); items 10 and 20 tie on 2, ranked by id; 30 beats 40.
    expected = []
    for end in (at(5), at(10)):
        expected += [(end, 1, 10, 2), (end, 2, 20, 2), (end, 3, 30, 1)]
    assert got == sorted(expected)


def test_repeat_visits_at_one_instant_and_without_a_time(spark):
    rows = [(1, 10, 1, "pv", at(1)), (1, 20, 1, "pv", at(1)), (1, 10, 1, "pv", at(1)),  # one sighting, two repeats
            (2, 10, 1, "pv", at(1)), (3, 10, 1, "pv", at(70)),
            (2, 10, 1, "pv", at(70)),  # counts visitor 3, who comes at the same time
            (1, 10, 1, "pv", at(3599)), (1, 10, 1, "pv", at(3600)),  # the next hour starts anew
            (1, 10, 1, "pv", None), (1, 10, 1, "pv", None), (None, 10, 1, "pv", at(2)), (None, 10, 1, "pv", at(2)),
            (1, 10, 1, "PV", at(2)), (1, 10, 1, None, at(2))]
    views = spark.createDataFrame(rows, BEHAVIOR)
    got = sorted(tuple(r) for r in behavior.repeat_visits(views).collect())
    end, one, two = at(3600), 49, 50  # bit positions: code points of '1' and '2'
    assert got == [(end, at(1), one, 2), (end, at(1), one, 2), (end, at(70), two, 3), (end, at(3599), one, 3)]
    assert behavior.repeat_visits(views.limit(0)).collect() == []


def test_running_total_of_null_keys_and_times(spark):
    points = spark.createDataFrame([("a", 5, 1), ("a", 5, 2), ("a", 25, 4), ("a", -3, 8), ("a", None, 16), (None, 5, 32), (None, 31, None), (None, 32, 1)],
                                   "key string, t long, n long")
    got = {(r.key, r.t): (r._bucket, r._step, r.total) for r in running_total(points, ["key"], "t", "n", 10, "total").collect()}
    assert got == {("a", None): (None, 16, 16), ("a", -3): (-1, 8, 24), ("a", 5): (0, 3, 27), ("a", 25): (2, 4, 31),
                   (None, 5): (0, 32, 32), (None, 31): (3, None, None), (None, 32): (3, 1, 33)}
