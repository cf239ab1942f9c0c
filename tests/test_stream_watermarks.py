"""Streams whose first batches hold only rows that don't count, and rows that only move the watermark."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplens import jobs
from shoplens.session import checkpoint_root
from shoplens.sources import ingest, tables
from shoplens.streaming import jobs as streams

T0 = datetime(2025, 11, 10, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def _batches(folder, name: str, batches: list[list[dict]]) -> str:
    """One file per micro-batch, in order."""
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
                                  "timestamp": pa.timestamp("us", "UTC")}[f.dataType.simpleString()])
                        for f in tables.SCHEMAS[name]])
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    for i, rows in enumerate(batches):
        path = f"{folder}/{name}.parquet/part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return str(folder)


def view(seconds, behavior="pv", user=1, item=7):
    return {"user_id": user, "item_id": item, "category_id": 1, "behavior": behavior, "ts": at(seconds)}


@pytest.mark.parametrize("job,column", [
    (streams.page_views_stream, "pv_count"), (streams.unique_visitors_stream, "uv_count"),
    (streams.unique_visitors_hll_stream, "uv_estimate"), (streams.approx_unique_visitors_stream, "uv_count")])
def test_a_cart_closes_the_hour(spark, tmp_path, job, column):
    root = _batches(tmp_path, "user_behavior", [
        [view(10)], [view(7300, "cart")], [view(20, user=2), view(7400, user=3)]])  # user 2 comes too late
    assert {(r[0], r[column]) for r in job(spark, root, files_per_trigger=1).selectExpr("unix_timestamp(window_end)", column).collect()} \
        == {(int(at(3600).timestamp()), 1), (int(at(10800).timestamp()), 1)}


def test_a_cart_closes_ranked_windows(spark, tmp_path):
    root = _batches(tmp_path / "typed", "user_behavior", [[view(1)], [view(60, "cart")], [view(2), view(61)]])
    line = lambda i, s, kind="pv": {"line_id": i, "source": "behavior", "value": f"1,7,1,{kind},{int(at(s).timestamp())}"}
    raw = _batches(tmp_path / "raw", "log_lines", [[line(1, 1)], [line(2, 60, "cart")], [line(3, 2), line(4, 61)]])
    for got in (streams.hot_items_stream(spark, root, files_per_trigger=1), streams.hot_items_from_topic(spark, raw, files_per_trigger=1)):
        assert {r.view_count for r in got.collect()} == {1} and got.count() == 4
    # Counts of open windows wait in stored panes, not in the tasks' memory.
    folder = checkpoint_root(spark).removeprefix("file:")
    assert glob.glob(f"{folder}/shoplens/hot_items_*/**/checkpoint/offsets", recursive=True)
    assert not glob.glob(f"{folder}/shoplens/hot_items_*/**/checkpoint/state/0", recursive=True)


@pytest.mark.parametrize("job", [streams.marketing_total_stream, streams.marketing_by_channel_stream])
def test_an_uninstall_closes_marketing_windows(spark, tmp_path, job):
    click = lambda s, kind="CLICK": {"user_id": "u", "behavior": kind, "channel": "wechat", "ts": at(s)}
    root = _batches(tmp_path, "marketing_events", [[click(5)], [click(8000, "UNINSTALL")], [click(6)]])
    assert [r.event_count for r in job(spark, root, files_per_trigger=1).collect()] == [1] * 360


def test_first_batch_without_page_views(spark, tmp_path):
    root = _batches(tmp_path, "user_behavior", [[view(1, "cart")], [view(2)]])
    for job in (streams.approx_unique_visitors_stream, streams.visitor_count_table):
        assert [r.uv_count for r in job(spark, root, files_per_trigger=1).collect()] == [1]


def test_receipts_that_start_after_the_orders(spark, tmp_path):
    pay = lambda i, s: {"order_id": i, "event_type": "pay", "tx_id": f"t{i}", "ts": at(s)}
    receipt = lambda i, s: {"tx_id": f"t{i}", "pay_channel": "wechat", "ts": at(s)}
    _batches(tmp_path, "order_events", [[pay(1, 10)], [pay(2, 500)]])
    root = _batches(tmp_path, "receipt_events", [[], [receipt(1, 12), receipt(2, 501)]])
    got = streams.reconcile_payments_stream(spark, root, files_per_trigger=1)
    assert sorted((r.tx_id, r.status) for r in got.collect()) == [("t1", "matched"), ("t2", "matched")]


def test_lines_up_to_a_minute_late_still_count(spark, tmp_path):
    line = lambda i, s: {"line_id": i, "value": f"1.2.3.4 - - {at(s):%d/%m/%Y:%H:%M:%S} +0000 GET /a"}
    # The window that ends at 600 closes when the watermark, one second behind, is at 660.
    for last, total in ((660, 2), (661, 1)):
        root = _batches(tmp_path / str(last), "access_log", [[line(1, 599)], [line(2, last)], [line(3, 598)]])
        for job in (streams.url_traffic_stream, streams.hot_urls_stream):
            got = job(spark, root, files_per_trigger=1).selectExpr("unix_timestamp(window_end) e", "view_count").collect()
            assert [r.view_count for r in got if r.e == int(at(600).timestamp())] == [total]


def test_subscription_reads_on_from_stored_positions(spark, tmp_path):
    message = lambda o, p: {"offset": o, "topic": "t", "partition": p, "value": f"line {o}"}
    commit = lambda i, group, p, o: {"commit_id": i, "group_id": group, "topic": "t", "partition": p, "next_offset": o}
    _batches(tmp_path, "topic_commits", [[commit(1, "consumer-group", 0, 9), commit(2, "consumer-group", 0, 3), commit(3, "other", 1, 0)]])
    root = _batches(tmp_path, "topic_messages", [[message(1, 0), message(3, 0), message(5, 0), message(6, 1)]])
    assert sorted(r.offset for r in streams.feed_subscribe(spark, root).collect()) == [3, 5]
    pq.write_table(pa.Table.from_pylist([message(7, 1), message(8, 2)]), f"{root}/topic_messages.parquet/part-001.parquet")
    assert sorted(r.offset for r in streams.feed_subscribe(spark, root).collect()) == [3, 5, 7, 8]


def test_results_stay_readable_after_a_rerun(spark, tmp_path):
    root = _batches(tmp_path, "user_behavior", [[view(1)]])
    first = jobs.page_views(spark, root)
    jobs.page_views(spark, root)
    assert first.count() == 1


def test_unreadable_state_fails(spark, tmp_path):
    root = _batches(tmp_path, "user_behavior", [[view(1)]])
    from shoplens.streaming import runner
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        runner.read_batches(spark, str(tmp_path / "out"), tables.SCHEMAS["user_behavior"]).collect()
    assert runner.read_batches(spark, f"{root}/none", tables.SCHEMAS["user_behavior"]).count() == 0


def test_times_at_the_edges(spark):
    lines = spark.createDataFrame([("1,2,3,pv,1762732800000",), ("1,2,3,pv,-5",), ("1,2,3,pv,1.5",)], "value string")
    got = ingest.parse_behavior(lines).selectExpr("unix_seconds(ts) AS s").collect()
    assert sorted(r.s for r in got) == [-5, 1762732800000]
    log = spark.createDataFrame([(f"ip - - 10/11/2025:00:00:{s} +0000 GET /",) for s in ("59", "60")], "value string")
    assert ingest.parse_access_log(log).count() == 1


def test_page_views_from_a_text_file(spark, tmp_path):
    from shoplens.plans import behavior
    path = tmp_path / "behavior.log"
    path.write_text(f"1,2,3,pv,{int(T0.timestamp())}\n1,2,3,cart,{int(T0.timestamp())}\r\nbad\n")
    events = ingest.parse_behavior(tables.read_lines(spark, str(path)))
    assert [r.pv_count for r in behavior.page_views(events).collect()] == [1]
    assert events.count() == 2


def test_page_views_over_arriving_text_files(spark, tmp_path):
    from shoplens.streaming import behavior, windowed
    (tmp_path / "logs").mkdir()
    job, folder = behavior.page_views_job(size="1 minute"), str(tmp_path / "job")
    for name, second in (("a.log", 5), ("b.log", 65)):
        (tmp_path / "logs" / name).write_text(f"1,2,3,pv,{int(at(second).timestamp())}\n,,\n")
        stream = ingest.parse_behavior(tables.stream_lines(spark, str(tmp_path / "logs")))
        windowed.start(job, stream, folder)
    got = windowed.final_result(spark, job, stream, folder).selectExpr("unix_timestamp(window_end) AS e", "pv_count").collect()
    assert {(r.e, r.pv_count) for r in got} == {(int(at(60).timestamp()), 1), (int(at(120).timestamp()), 1)}
