"""Every batch job with a SQL statement of its result, run over the small
tables and over the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from shoplens import jobs
from shoplens.plans import behavior, marketing, operations, payments, security, shoppers, web
from shoplens.sources import ingest

from sqlcheck import assert_matches_sql, connect

CASES = {
    "ingest_behavior": (jobs.ingest_behavior, ingest.INGEST_BEHAVIOR_SQL),
    "ingest_logins": (jobs.ingest_logins, ingest.INGEST_LOGINS_SQL),
    "ingest_orders": (jobs.ingest_orders, ingest.INGEST_ORDERS_SQL),
    "ingest_receipts": (jobs.ingest_receipts, ingest.INGEST_RECEIPTS_SQL),
    "ingest_access_log": (jobs.ingest_access_log, web.INGEST_ACCESS_LOG_SQL),
    "hot_items": (jobs.hot_items, behavior.HOT_ITEMS_SQL),
    "hot_items_daily": (jobs.hot_items_daily, behavior.HOT_ITEMS_DAILY_SQL),
    "hot_items_report": (jobs.hot_items_report, behavior.HOT_ITEMS_REPORT_SQL),
    "hot_items_from_feed": (jobs.hot_items_from_feed, jobs.HOT_ITEMS_FROM_FEED_SQL),
    "item_view_counts": (jobs.item_view_counts, behavior.ITEM_VIEW_COUNTS_SQL),
    "category_views": (jobs.category_views, behavior.CATEGORY_VIEWS_SQL),
    "page_views": (jobs.page_views, behavior.PAGE_VIEWS_SQL),
    "page_views_literal_hours": (jobs.page_views_literal_hours, behavior.PAGE_VIEWS_LITERAL_HOURS_SQL),
    "page_views_from_feed": (jobs.page_views_from_feed, jobs.PAGE_VIEWS_FROM_FEED_SQL),
    "unique_visitors": (jobs.unique_visitors, behavior.UNIQUE_VISITORS_SQL),
    "unique_visitors_from_feed": (jobs.unique_visitors_from_feed, jobs.UNIQUE_VISITORS_FROM_FEED_SQL),
    "approx_unique_visitors": (jobs.approx_unique_visitors, behavior.APPROX_UNIQUE_VISITORS_SQL),
    "approx_unique_visitors_from_feed": (jobs.approx_unique_visitors_from_feed,
                                         jobs.APPROX_UNIQUE_VISITORS_FROM_FEED_SQL),
    "repeat_visits": (jobs.repeat_visits, behavior.REPEAT_VISITS_SQL),
    "traffic_hourly": (jobs.traffic_hourly, behavior.TRAFFIC_HOURLY_SQL),
    "cart_then_buy": (jobs.cart_then_buy, behavior.CART_THEN_BUY_SQL),
    "url_traffic": (jobs.url_traffic, web.URL_TRAFFIC_SQL),
    "hot_urls": (jobs.hot_urls, web.HOT_URLS_SQL),
    "url_unique_ips": (jobs.url_unique_ips, web.URL_UNIQUE_IPS_SQL),
    "marketing_total": (jobs.marketing_total, marketing.MARKETING_TOTAL_SQL),
    "marketing_by_channel": (jobs.marketing_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    "login_fail_alerts": (jobs.login_fail_alerts, security.LOGIN_FAIL_ALERTS_SQL),
    "login_fail_alerts_from_feed": (jobs.login_fail_alerts_from_feed, jobs.LOGIN_FAIL_ALERTS_FROM_FEED_SQL),
    "login_fail_sticky": (jobs.login_fail_sticky, security.LOGIN_FAIL_STICKY_SQL),
    "login_fail_triple": (jobs.login_fail_triple, security.LOGIN_FAIL_TRIPLE_SQL),
    "ip_fail_alerts": (jobs.ip_fail_alerts, security.IP_FAIL_ALERTS_SQL),
    "login_fail_then_success": (jobs.login_fail_then_success, security.LOGIN_FAIL_THEN_SUCCESS_SQL),
    "login_alert_summary": (jobs.login_alert_summary, security.LOGIN_ALERT_SUMMARY_SQL),
    "order_timeouts": (jobs.order_timeouts, payments.ORDER_TIMEOUTS_SQL),
    "order_timeouts_from_feed": (jobs.order_timeouts_from_feed, jobs.ORDER_TIMEOUTS_FROM_FEED_SQL),
    "order_timeout_summary": (jobs.order_timeout_summary, payments.ORDER_TIMEOUT_SUMMARY_SQL),
    "reconcile_payments": (jobs.reconcile_payments, payments.RECONCILE_PAYMENTS_SQL),
    "reconcile_payments_from_feed": (jobs.reconcile_payments_from_feed, jobs.RECONCILE_PAYMENTS_FROM_FEED_SQL),
    "reconcile_receipt_first": (jobs.reconcile_receipt_first, payments.RECONCILE_RECEIPT_FIRST_SQL),
    "reconcile_summary": (jobs.reconcile_summary, payments.RECONCILE_SUMMARY_SQL),
    "feed_publish": (jobs.feed_publish, jobs.FEED_PUBLISH_SQL),
    "feed_rejects": (jobs.feed_rejects, ingest.FEED_REJECTS_SQL),
    "visitor_sessions": (jobs.visitor_sessions, shoppers.VISITOR_SESSIONS_SQL),
    "also_bought": (jobs.also_bought, shoppers.ALSO_BOUGHT_SQL),
    "channel_funnel": (jobs.channel_funnel, marketing.CHANNEL_FUNNEL_SQL),
    "install_attribution": (jobs.install_attribution, marketing.INSTALL_ATTRIBUTION_SQL),
    "feed_lateness": (jobs.feed_lateness, operations.FEED_LATENESS_SQL),
    "linked_accounts": (jobs.linked_accounts, security.LINKED_ACCOUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    tables = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, tables), connect(tables), sql)


def test_strict_ingest_fails_on_malformed_lines(spark, data_dir):
    with pytest.raises(Exception, match="(?i)malformed"):
        jobs.ingest_behavior_strict(spark, f"{data_dir}/odd")  # before any row is returned
