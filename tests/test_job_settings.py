"""Settings of the ready-made jobs, and text logs as their input."""

from __future__ import annotations

from datetime import datetime

import pytest

from shoplens import jobs
from shoplens.streaming import jobs as streams

VIEWS = [(1, 10, "2025-11-10 00:00:01"), (2, 10, "2025-11-10 00:20:00"), (1, 11, "2025-11-10 00:40:00"), (3, 11, "2025-11-10 01:10:00")]


@pytest.fixture()
def shop(spark, tmp_path):
    rows = [(user, item, 1, "pv", datetime.fromisoformat(ts)) for user, item, ts in VIEWS]
    spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts timestamp").coalesce(1).write.parquet(
        f"{tmp_path}/user_behavior.parquet")
    return str(tmp_path)


def test_windows_and_limits_of_batch_and_stream_agree(spark, shop):
    half_hours = [1, 1, 2]
    for job in (jobs.page_views, streams.page_views_stream):
        assert sorted(r.pv_count for r in job(spark, shop, size="30 minutes").collect()) == half_hours
        assert sorted(r.pv_count for r in job(spark, shop).collect()) == [1, 3]  # the usual hours, not mixed with the others
    for job in (jobs.hot_items, streams.hot_items_stream):
        top = job(spark, shop, size="2 hours", slide="2 hours", n=1).collect()
        assert [(r["rank"], r.item_id, r.view_count) for r in top] == [(1, 10, 2)]


def test_unknown_setting_fails(spark, shop):
    with pytest.raises(TypeError):
        jobs.page_views(spark, shop, width="1 hour")


def test_jobs_read_text_logs(spark, tmp_path):
    # Made-up log lines.
    (tmp_path / "behavior").write_text("1,10,1,pv,1762732801\n2,10,1,pv,1762732860\nbroken\n2,10,1,buy,1762732861\n")
    (tmp_path / "login").mkdir()
    (tmp_path / "login" / "day1").write_text("7,10.0.0.1,fail,1762732801\n7,10.0.0.1,fail,1762732802\n")
    (tmp_path / "order").write_text("1,create,,1762732801\n1,pay,t1,1762732900\n2,create,,1762732801\n")
    (tmp_path / "receipt").write_text("t1,wechat,1762732903\n")
    (tmp_path / "access").write_text("10.0.0.1 - - 10/11/2025:00:00:59 +0000 GET /a\n")
    logs = str(tmp_path)
    assert [r.pv_count for r in jobs.page_views_from_feed(spark, logs).collect()] == [2]
    assert [r.uv_count for r in jobs.unique_visitors_from_feed(spark, logs).collect()] == [2]
    assert [r.user_id for r in jobs.login_fail_alerts_from_feed(spark, logs).collect()] == [7]
    assert {(r.order_id, r.status) for r in jobs.order_timeouts_from_feed(spark, logs).collect()} == {(1, "paid"), (2, "timeout")}
    assert [r.status for r in jobs.reconcile_payments_from_feed(spark, logs).collect()] == ["matched"]
    assert jobs.reconcile_payments_from_feed(spark, logs, tolerance="2 seconds").count() == 2
    assert jobs.url_unique_ips(spark, logs).count() == 1
