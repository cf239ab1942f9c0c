"""What streams keep from batch to batch: it must not grow with the stream's age."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplens.session import job_folder
from shoplens.sources.sinks import KeyedTable
from shoplens.streaming import jobs as streams

from test_stream_watermarks import _batches, at, view

BATCHES = 30


def _stored(spark, folder: str) -> tuple[int, int]:
    """Rows and files that the next batch would read."""
    slots = [(os.path.getmtime(top), top) for top, _, names in os.walk(folder) if "_SUCCESS" in names]
    latest = max(slots)[1]
    return spark.read.parquet(latest).count(), sum(f.endswith(".parquet") for f in os.listdir(latest))


def test_patterns_forget_what_no_result_needs(spark, tmp_path):
    # Every batch brings a create that is paid five minutes later, in the next batch.
    event = lambda i, kind, s: {"order_id": i, "event_type": kind, "tx_id": f"t{i}" if kind == "pay" else "", "ts": at(s)}
    batches = [[event(i, "create", 300 * i), event(i - 1, "pay", 300 * i)] for i in range(BATCHES)]
    root = _batches(tmp_path, "order_events", batches)
    got = streams.order_timeouts_stream(spark, root, files_per_trigger=1)
    assert {(r.order_id, r.status) for r in got.collect()} == {
        (i, "paid" if i < BATCHES - 1 else "timeout") for i in range(BATCHES)}
    rows, files = _stored(spark, f"{job_folder(spark, 'order_timeouts_stream/carried', root)}/open/orders")
    assert rows <= 10 and files <= 8
    # A restart goes on from there: the last order is paid after all.
    _batches(tmp_path, "order_events", [*batches, [event(BATCHES - 1, "pay", 300 * BATCHES)]])
    again = streams.order_timeouts_stream(spark, root, files_per_trigger=1)
    assert {(r.order_id, r.status) for r in again.collect()} == {(i, "paid") for i in range(BATCHES)}
    assert got.count() == BATCHES  # the earlier result stays readable


def test_url_panes_leave_when_their_windows_close(spark, tmp_path):
    line = lambda i: {"line_id": i, "value": f"1.2.3.4 - - {at(120 * i):%d/%m/%Y:%H:%M:%S} +0000 GET /a"}
    root = _batches(tmp_path, "access_log", [[line(i)] for i in range(BATCHES)])
    got = streams.url_traffic_stream(spark, root, files_per_trigger=1)
    assert got.agg(F.sum("view_count")).first()[0] == 120 * BATCHES
    rows, files = _stored(spark, f"{job_folder(spark, 'url_traffic_stream/carried', root)}/open")
    assert rows <= 7 and files <= 8


def test_url_counts_are_stored_once_for_windows_alike(spark, tmp_path):
    line = lambda i, s: {"line_id": i, "value": f"1.2.3.4 - - {at(s):%d/%m/%Y:%H:%M:%S} +0000 GET /a"}
    # The second request is late: it corrects 118 windows and adds two.
    root = _batches(tmp_path, "access_log", [[line(0, 610)], [line(1, 600)]])
    got = streams.url_traffic_corrections(spark, root, files_per_trigger=1)
    counts = {(r.batch_id, r.end): r.view_count for r in got.withColumn("end", F.unix_seconds("window_end")).collect()}
    first = int(at(600).timestamp())
    assert counts == {**{(0, first + 10 + 5 * k): 1 for k in range(1, 121)},
                      **{(1, first + 5 * k): 1 if k <= 2 else 2 for k in range(1, 121)}}
    out = f"{job_folder(spark, 'url_traffic_corrections/carried', root)}/out"
    assert spark.read.parquet(out).count() <= 5


def test_visitor_positions_leave_with_their_hour(spark, tmp_path):
    root = _batches(tmp_path, "user_behavior", [[view(1800 * i, user=i)] for i in range(8)])
    got = streams.approx_unique_visitors_stream(spark, root, files_per_trigger=1)
    assert [r.uv_count for r in got.collect()] == [2] * 4
    assert _stored(spark, f"{job_folder(spark, 'approx_unique_visitors_stream/carried', root)}/open")[0] == 2


@pytest.mark.parametrize("idle_batches, final", [(None, 0), (2, 4)])
def test_reconciliation_goes_on_when_receipts_stop(spark, tmp_path, idle_batches, final):
    pay = lambda i: {"order_id": i, "event_type": "pay", "tx_id": f"t{i}", "ts": at(60 * i)}
    _batches(tmp_path, "order_events", [[pay(i)] for i in range(6)])
    root = _batches(tmp_path, "receipt_events", [[{"tx_id": "t0", "pay_channel": "wechat", "ts": at(1)}], *[[]] * 5])
    got = streams.reconcile_payments_stream(spark, root, files_per_trigger=1, idle_batches=idle_batches)
    assert {(r.tx_id, r.status) for r in got.collect()} == {("t0", "matched"), *((f"t{i}", "unmatched_pay") for i in range(1, 6))}
    out = f"{job_folder(spark, 'reconcile_payments_stream/carried', root)}/out"
    assert spark.read.schema("tx_id string, status string").parquet(out).where("status = 'unmatched_pay'").count() == final


def test_profiles_add_up_over_batches_and_restarts(spark, tmp_path):
    events = [[{**view(s, user=s % 3), "category_id": c}] for s, c in ((50, 2), (10, 1), (4, None), (1, 1), (7, 2))]
    root = _batches(tmp_path, "user_behavior", events[:4])
    columns = ["user_id", "unix_seconds(last_seen_ts) - unix_seconds(first_seen_ts)", "pv_count", "buy_count", "top_category_id"]
    content = lambda df: sorted(map(tuple, df.selectExpr(*columns).collect()))
    first = streams.shopper_profiles(spark, root, files_per_trigger=1)
    assert content(first) == [(1, 9, 3, 0, 1), (2, 0, 1, 0, 2)]
    _batches(tmp_path, "user_behavior", events)
    again = streams.shopper_profiles(spark, root, files_per_trigger=1)
    assert content(again) == [(1, 9, 4, 0, 1), (2, 0, 1, 0, 2)]
    assert content(first) == [(1, 9, 3, 0, 1), (2, 0, 1, 0, 2)]  # a result in use stays as it was


def test_takeovers_wait_for_their_purchases(spark, tmp_path):
    login = lambda s, kind, user=1: {"user_id": user, "ip": "10.0.0.1", "event_type": kind, "ts": at(s)}
    buy = lambda s, user=1: {**view(s, user=user), "behavior": "buy"}
    logins = [[login(0, "fail"), login(1, "fail")], [login(10, "success")], [login(600, "fail", 2)], [login(4000, "fail", 2)],
              [login(12, "fail"), login(13, "fail"), login(14, "success")]]
    _batches(tmp_path, "login_events", logins)
    root = _batches(tmp_path, "user_behavior", [[view(0)], [buy(9), buy(10)], [buy(909), buy(20, 2)], [buy(4000)], [buy(11)]])
    got = streams.account_takeovers(spark, root, files_per_trigger=1)
    # The last batch lies behind the watermark.
    assert [(r.user_id, r.buy_count) for r in got.collect()] == [(1, 2)]
    out = f"{job_folder(spark, 'account_takeovers', root)}/out"
    assert spark.read.schema("user_id long").parquet(out).count() == 1


def test_keyed_table_keeps_earlier_results_readable(spark, tmp_path):
    frame = lambda *rows: spark.createDataFrame(rows, "hour int, n int")
    path = str(tmp_path / "counts")
    values = lambda df: sorted(map(tuple, df.collect()))
    assert KeyedTable(spark, path, frame((0, 0)).schema).read().count() == 0
    first = KeyedTable(spark, path, frame((0, 0)).schema).upsert(frame((1, 10), (2, 20)), "hour")
    later = KeyedTable(spark, path, frame((0, 0)).schema)
    for n in range(21, 26):
        second = later.upsert(frame((2, n), (3, 30)), "hour")
    assert values(second) == [(1, 10), (2, 25), (3, 30)]
    assert values(first) == [(1, 10), (2, 20)]
    assert len(os.listdir(path)) == 3  # the last two of the later run, and the earlier run's
