"""Continuous jobs: whole input in one micro-batch equals the batch SQL,
a rerun resumes without repeating output, and input spread over several
micro-batches drops exactly the rows the watermark rule drops."""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import behavior, marketing, payments, security, shoppers, web
from shoplens.sources import ingest, topic
from shoplens.streaming import jobs as streams

from sqlcheck import assert_matches_sql, connect, spark_rows

CASES = {
    "hot_items_stream": (streams.hot_items_stream, behavior.HOT_ITEMS_SQL),
    "page_views_stream": (streams.page_views_stream, behavior.PAGE_VIEWS_SQL),
    "unique_visitors_stream": (streams.unique_visitors_stream, behavior.UNIQUE_VISITORS_SQL),
    "marketing_total_stream": (streams.marketing_total_stream, marketing.MARKETING_TOTAL_SQL),
    "marketing_by_channel_stream": (streams.marketing_by_channel_stream, marketing.MARKETING_BY_CHANNEL_SQL),
    "login_fail_alerts_stream": (streams.login_fail_alerts_stream, security.LOGIN_FAIL_ALERTS_SQL),
    "order_timeouts_stream": (streams.order_timeouts_stream, payments.ORDER_TIMEOUTS_SQL),
    "reconcile_payments_stream": (streams.reconcile_payments_stream, payments.RECONCILE_PAYMENTS_SQL),
    "approx_unique_visitors_stream": (streams.approx_unique_visitors_stream, behavior.APPROX_UNIQUE_VISITORS_SQL),
    "visitor_count_table": (streams.visitor_count_table, behavior.APPROX_UNIQUE_VISITORS_SQL),
    "url_traffic_stream": (streams.url_traffic_stream, web.URL_TRAFFIC_SQL),
    "hot_urls_stream": (streams.hot_urls_stream, web.HOT_URLS_SQL),
    "login_fail_triple_stream": (streams.login_fail_triple_stream, security.LOGIN_FAIL_TRIPLE_SQL),
    "order_timeouts_from_topic": (streams.order_timeouts_from_topic, jobs.ORDER_TIMEOUTS_FROM_FEED_SQL),
    "hot_items_from_topic": (streams.hot_items_from_topic, jobs.HOT_ITEMS_FROM_FEED_SQL),
    "account_takeovers": (streams.account_takeovers, security.ACCOUNT_TAKEOVERS_SQL),
    "shopper_profiles": (streams.shopper_profiles, shoppers.SHOPPER_PROFILES_SQL),
    "feed_subscribe": (streams.feed_subscribe, topic.FEED_SUBSCRIBE_SQL),
    "ingest_feed_stream": (streams.ingest_feed_stream, ingest.INGEST_BEHAVIOR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_whole_input_matches_sql(spark, data_dir, name):
    job, sql = CASES[name]
    tables = f"{data_dir}/odd"
    assert_matches_sql(job(spark, tables), connect(tables), sql)


@pytest.mark.parametrize("name", ["login_fail_alerts_stream", "reconcile_payments_stream", "url_traffic_stream"])
def test_rerun_resumes_without_repeats(spark, data_dir, name):
    job, _ = CASES[name]
    tables = f"{data_dir}/sf0.001"
    first = spark_rows(job(spark, tables), job(spark, tables).columns)
    again = job(spark, tables)
    assert spark_rows(again, again.columns) == first


def _split(table: pa.Table, parts: int, folder: str, name: str) -> str:
    """Write rows in arrival order as `parts` files with rising modification times."""
    os.makedirs(f"{folder}/{name}.parquet")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = f"{folder}/{name}.parquet/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


def _kept(table: pa.Table, parts: int, delay_us: int) -> pa.Table:
    """Rows whose ts is not below the watermark of their micro-batch."""
    step = -(-table.num_rows // parts)
    kept, seen = [], None
    for i in range(parts):
        part = table.slice(i * step, step)
        us = pc.cast(part["ts"], pa.timestamp("us")).cast(pa.int64())
        kept.append(part if seen is None else part.filter(pc.greater_equal(us, seen - delay_us)))
        top = pc.max(us).as_py()
        seen = top if seen is None else max(seen, top)
    return pa.concat_tables(kept)


def test_login_alerts_over_several_batches(spark, data_dir, tmp_path):
    logins = pq.read_table(f"{data_dir}/sf0.001/login_events.parquet")
    root = _split(logins, 4, str(tmp_path), "login_events")
    got = streams.login_fail_alerts_stream(spark, root, files_per_trigger=1)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("login_events", _kept(logins, 4, 5_000_000))
    assert_matches_sql(got, con, security.LOGIN_FAIL_ALERTS_SQL)


def test_order_timeouts_over_several_batches(spark, data_dir, tmp_path):
    orders = pq.read_table(f"{data_dir}/sf0.001/order_events.parquet")
    root = _split(orders, 4, str(tmp_path), "order_events")
    got = streams.order_timeouts_stream(spark, root, files_per_trigger=1)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("order_events", _kept(orders, 4, 1_000))
    assert_matches_sql(got, con, payments.ORDER_TIMEOUTS_SQL)


def test_visitor_table_upserts_over_several_batches(spark, data_dir, tmp_path):
    views = pq.read_table(f"{data_dir}/sf0.001/user_behavior.parquet")
    root = _split(views, 3, str(tmp_path), "user_behavior")
    got = streams.visitor_count_table(spark, root, files_per_trigger=1)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("user_behavior", views)
    assert_matches_sql(got, con, behavior.APPROX_UNIQUE_VISITORS_SQL)
    keys = [r.window_end for r in got.select("window_end").collect()]
    assert len(keys) == len(set(keys))


def test_url_corrections_end_at_the_final_counts(spark, data_dir, tmp_path):
    log = pq.read_table(f"{data_dir}/sf0.001/access_log.parquet")
    root = _split(log, 3, str(tmp_path), "access_log")
    final = streams.url_traffic_stream(spark, root, files_per_trigger=1)
    emitted = streams.url_traffic_corrections(spark, root, files_per_trigger=1)
    latest = (emitted.toPandas().sort_values("batch_id").groupby(["url", "window_end"]).tail(1)
              .set_index(["url", "window_end"])["view_count"].sort_index())
    totals = final.toPandas().set_index(["url", "window_end"])["view_count"].sort_index()
    assert latest.equals(totals)
    assert emitted.select("batch_id").distinct().count() == 3


def test_marketing_windows_over_several_batches(spark, data_dir, tmp_path):
    events = pq.read_table(f"{data_dir}/sf0.001/marketing_events.parquet")
    parts = 3
    root = _split(events, parts, str(tmp_path), "marketing_events")
    got = streams.marketing_by_channel_stream(spark, root, files_per_trigger=1)
    # Brute force: every counted row in each of its 360 windows, left out of
    # the windows whose end its batch's watermark (1 ms) has reached.
    step = -(-events.num_rows // parts)
    want, seen = {}, None
    for i in range(parts):
        part = events.slice(i * step, step).to_pylist()
        for row in part:
            if row["behavior"] == "UNINSTALL":
                continue
            us = int(row["ts"].timestamp() * 1_000_000)
            for k in range(1, 361):
                end = (us // 10_000_000 + k) * 10_000_000
                if seen is None or end > seen - 1_000:
                    key = (row["channel"], row["behavior"], end)
                    want[key] = want.get(key, 0) + 1
        top = max(int(r["ts"].timestamp() * 1_000_000) for r in part)
        seen = top if seen is None else max(seen, top)
    rows = got.select("channel", "behavior", F.unix_micros("window_end").alias("e"), "event_count").collect()
    assert {(r.channel, r.behavior, r.e): r.event_count for r in rows} == want


def test_reconcile_over_several_batches_of_both_streams(spark, data_dir, tmp_path):
    orders = pq.read_table(f"{data_dir}/sf0.001/order_events.parquet")
    receipts = pq.read_table(f"{data_dir}/sf0.001/receipt_events.parquet")
    parts = 3
    root = str(tmp_path)
    _split(orders, parts, root, "order_events")
    _split(receipts, parts, root, "receipt_events")
    got = streams.reconcile_payments_stream(spark, root, files_per_trigger=1)
    # Each micro-batch takes one part of each table; the job's watermark is
    # the smaller of the two tables' largest earlier ts, minus 1 ms.
    kept = {"order_events": [], "receipt_events": []}
    tops: dict[str, int] = {}
    for i in range(parts):
        mark = min(tops.values()) - 1_000 if tops else None
        for name, table in (("order_events", orders), ("receipt_events", receipts)):
            step = -(-table.num_rows // parts)
            part = table.slice(i * step, step)
            us = pc.cast(part["ts"], pa.timestamp("us")).cast(pa.int64())
            kept[name].append(part if mark is None else part.filter(pc.greater_equal(us, mark)))
            top = pc.max(us).as_py()
            if top is not None:
                tops[name] = max(tops.get(name, top), top)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, tables in kept.items():
        con.register(name, pa.concat_tables(tables))
    assert_matches_sql(got, con, payments.RECONCILE_PAYMENTS_SQL)


def _late_slice_first(table: pa.Table, parts: int = 3) -> pa.Table:
    """Rows by ts in `parts` slices, arriving as slice 1, slice 0, then the
    rest, so most of slice 0 is behind the watermark when it arrives."""
    ordered = table.sort_by("ts")
    step = -(-ordered.num_rows // parts)
    slices = [ordered.slice(i * step, step) for i in range(parts)]
    return pa.concat_tables([slices[1], slices[0], *slices[2:]])


def test_login_alerts_drop_a_late_slice(spark, data_dir, tmp_path):
    logins = _late_slice_first(pq.read_table(f"{data_dir}/sf0.001/login_events.parquet"))
    root = _split(logins, 3, str(tmp_path), "login_events")
    kept = _kept(logins, 3, 5_000_000)
    assert kept.num_rows < logins.num_rows
    got = streams.login_fail_alerts_stream(spark, root, files_per_trigger=1)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("login_events", kept)
    assert_matches_sql(got, con, security.LOGIN_FAIL_ALERTS_SQL)


def test_reconcile_drops_a_late_slice_of_both_streams(spark, data_dir, tmp_path):
    orders = _late_slice_first(pq.read_table(f"{data_dir}/sf0.001/order_events.parquet"))
    receipts = _late_slice_first(pq.read_table(f"{data_dir}/sf0.001/receipt_events.parquet"))
    root = str(tmp_path)
    _split(orders, 3, root, "order_events")
    _split(receipts, 3, root, "receipt_events")
    got = streams.reconcile_payments_stream(spark, root, files_per_trigger=1)
    # One slice of each table per micro-batch; the job's watermark is the
    # smaller of the two tables' largest earlier ts, minus 1 ms.
    kept = {"order_events": [], "receipt_events": []}
    tops: dict[str, int] = {}
    for i in range(3):
        mark = min(tops.values()) - 1_000 if tops else None
        for name, table in (("order_events", orders), ("receipt_events", receipts)):
            step = -(-table.num_rows // 3)
            part = table.slice(i * step, step)
            us = pc.cast(part["ts"], pa.timestamp("us")).cast(pa.int64())
            kept[name].append(part if mark is None else part.filter(pc.greater_equal(us, mark)))
            tops[name] = max(tops.get(name, 0), pc.max(us).as_py())
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, tables in kept.items():
        con.register(name, pa.concat_tables(tables))
    assert sum(t.num_rows for t in kept["order_events"]) < orders.num_rows
    assert_matches_sql(got, con, payments.RECONCILE_PAYMENTS_SQL)


def test_order_timeouts_drop_a_late_slice(spark, data_dir, tmp_path):
    orders = _late_slice_first(pq.read_table(f"{data_dir}/sf0.001/order_events.parquet"))
    root = _split(orders, 3, str(tmp_path), "order_events")
    kept = _kept(orders, 3, 1_000)
    assert kept.num_rows < orders.num_rows
    got = streams.order_timeouts_stream(spark, root, files_per_trigger=1)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("order_events", kept)
    assert_matches_sql(got, con, payments.ORDER_TIMEOUTS_SQL)


def test_hashed_visitors_leave_late_rows_out_of_closed_hours(spark, data_dir, tmp_path):
    views = _late_slice_first(pq.read_table(f"{data_dir}/sf0.001/user_behavior.parquet"))
    root = _split(views, 3, str(tmp_path), "user_behavior")
    got = streams.approx_unique_visitors_stream(spark, root, files_per_trigger=1)
    # A row is left out of its hour when its batch's watermark (largest
    # earlier ts minus 1 ms) is at or past the hour's end.
    step = -(-views.num_rows // 3)
    kept, seen = [], None
    for i in range(3):
        part = views.slice(i * step, step)
        us = pc.cast(part["ts"], pa.timestamp("us")).cast(pa.int64())
        end = pc.multiply(pc.add(pc.divide(us, 3_600_000_000), 1), 3_600_000_000)
        kept.append(part if seen is None else part.filter(pc.greater(end, seen - 1_000)))
        top = pc.max(us).as_py()
        seen = top if seen is None else max(seen, top)
    kept = pa.concat_tables(kept)
    assert kept.num_rows < views.num_rows
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("user_behavior", kept)
    assert_matches_sql(got, con, behavior.APPROX_UNIQUE_VISITORS_SQL)
