"""Ready-made batch jobs: read the shop's tables under a folder, run one
analysis, land the result, and hand back the stored table.

Every job takes (spark, root), where `root` holds the tables as
`<root>/<name>.parquet`. Jobs whose output is a deliverable write it under
the shared checkpoint folder (`spark.checkpoint.dir`) and return the table
read back from there, so consumers never recompute the job and a lost
executor costs a re-read rather than a rerun.

`settings` are those of the analysis that a job runs, such as the size and
slide of its windows, by name: `hot_items(spark, root, size="1 hour",
slide="5 minutes", n=10)`.

Jobs over raw lines read the table log_lines, or access_log for requests. A
`root` without it holds plain text logs instead, as files or folders named
`behavior`, `login`, `order`, `receipt` and `access`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import behavior, marketing, operations, payments, security, shoppers, web
from shoplens.session import configure, job_folder, path_exists
from shoplens.sources import ingest
from shoplens.sources.sinks import KeyedTable, save_and_reload
from shoplens.sources.tables import read_lines, read_table, table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, name)


def _land(spark: SparkSession, job: str, root: str, df: DataFrame,
          partition_by: list[str] | None = None) -> DataFrame:
    return save_and_reload(df, f"{job_folder(spark, job, root)}/result", partition_by)


def _feed(spark: SparkSession, root: str, source: str, table: str = "log_lines") -> DataFrame:
    """Raw lines of one source, from the table of lines or else from its text log."""
    if path_exists(spark, table_path(root, table)):
        return _read(spark, root, table)
    configure(spark)
    return read_lines(spark, f"{root.rstrip('/')}/{source}")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_access_log(_feed(spark, root, "access", "access_log"))


def _behavior_feed(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_behavior(_feed(spark, root, "behavior")).drop("line_id")


# Ingestion --------------------------------------------------------------

def ingest_behavior(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_behavior(_feed(spark, root, "behavior"))


def ingest_behavior_strict(spark: SparkSession, root: str) -> DataFrame:
    """Fails with an error naming a malformed line, before any row is returned."""
    return _land(spark, "ingest_behavior_strict", root,
                 ingest.parse_behavior(_read(spark, root, "log_lines"), on_malformed="fail"))


def ingest_access_log(spark: SparkSession, root: str) -> DataFrame:
    return _requests(spark, root)


def ingest_logins(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_logins(_feed(spark, root, "login"))


def ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_orders(_feed(spark, root, "order"))


def ingest_receipts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_receipts(_feed(spark, root, "receipt"))


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The lines that ingestion drops, kept with the reason so that they can be repaired."""
    return _land(spark, "feed_rejects", root, ingest.feed_rejects(_read(spark, root, "log_lines")))


# Trending items and traffic -------------------------------------------

def hot_items(spark: SparkSession, root: str, **settings) -> DataFrame:
    return _land(spark, "hot_items", root, behavior.hot_items(_read(spark, root, "user_behavior"), **settings))


def hot_items_daily(spark: SparkSession, root: str) -> DataFrame:
    return behavior.hot_items(_read(spark, root, "user_behavior"), size="1 day", slide="12 hours")


def hot_items_report(spark: SparkSession, root: str, **settings) -> DataFrame:
    report = behavior.hot_items_report(_read(spark, root, "user_behavior"), **settings)
    return _land(spark, "hot_items_report", root, report)


def hot_items_from_feed(spark: SparkSession, root: str, **settings) -> DataFrame:
    return _land(spark, "hot_items_from_feed", root, behavior.hot_items(_behavior_feed(spark, root), **settings))


def item_view_counts(spark: SparkSession, root: str, **settings) -> DataFrame:
    return behavior.item_view_counts(_read(spark, root, "user_behavior"), **settings)


def category_views(spark: SparkSession, root: str, **settings) -> DataFrame:
    return behavior.category_views(_read(spark, root, "user_behavior"), **settings)


def page_views(spark: SparkSession, root: str, **settings) -> DataFrame:
    return _land(spark, "page_views", root, behavior.page_views(_read(spark, root, "user_behavior"), **settings))


def page_views_literal_hours(spark: SparkSession, root: str) -> DataFrame:
    """The literal counts of a job that read epoch seconds as milliseconds,
    which stretches each 'hour' to 1000 real hours."""
    return behavior.page_views(_read(spark, root, "user_behavior"), size="1000 hours")


def page_views_from_feed(spark: SparkSession, root: str, **settings) -> DataFrame:
    return _land(spark, "page_views_from_feed", root, behavior.page_views(_behavior_feed(spark, root), **settings))


def unique_visitors(spark: SparkSession, root: str, **settings) -> DataFrame:
    return _land(spark, "unique_visitors", root,
                 behavior.unique_visitors(_read(spark, root, "user_behavior"), **settings))


def unique_visitors_from_feed(spark: SparkSession, root: str, **settings) -> DataFrame:
    return _land(spark, "unique_visitors_from_feed", root,
                 behavior.unique_visitors(_behavior_feed(spark, root), **settings))


def approx_unique_visitors(spark: SparkSession, root: str, **settings) -> DataFrame:
    return _land(spark, "approx_unique_visitors", root,
                 behavior.approx_unique_visitors(_read(spark, root, "user_behavior"), **settings))


def approx_unique_visitors_from_feed(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Hashed hourly counts from the raw feed, kept in a durable table with
    one row per window that a newer count replaces."""
    counts = behavior.approx_unique_visitors(_behavior_feed(spark, root), **settings)
    # Counts under other settings are another table.
    source = "\n".join([root, *(f"{name}={value}" for name, value in sorted(settings.items()))])
    path = f"{job_folder(spark, 'approx_unique_visitors_from_feed/versions', source)}/counts"
    return KeyedTable(spark, path, counts.schema).upsert(counts, "window_end")


def unique_visitors_hll(spark: SparkSession, root: str, **settings) -> DataFrame:
    return behavior.unique_visitors_hll(_read(spark, root, "user_behavior"), **settings)


def repeat_visits(spark: SparkSession, root: str, **settings) -> DataFrame:
    return behavior.repeat_visits(_read(spark, root, "user_behavior"), **settings)


def traffic_hourly(spark: SparkSession, root: str, **settings) -> DataFrame:
    return behavior.traffic_hourly(_read(spark, root, "user_behavior"), **settings)


def cart_then_buy(spark: SparkSession, root: str, **settings) -> DataFrame:
    return behavior.cart_then_buy(_read(spark, root, "user_behavior"), **settings)


def visitor_sessions(spark: SparkSession, root: str, **settings) -> DataFrame:
    return shoppers.visitor_sessions(_read(spark, root, "user_behavior"), **settings)


def also_bought(spark: SparkSession, root: str, **settings) -> DataFrame:
    return shoppers.also_bought(_read(spark, root, "user_behavior"), **settings)


def url_traffic(spark: SparkSession, root: str, **settings) -> DataFrame:
    requests = _requests(spark, root)
    return _land(spark, "url_traffic", root, web.url_traffic(requests, **settings))


def hot_urls(spark: SparkSession, root: str, **settings) -> DataFrame:
    return web.hot_urls(_requests(spark, root), **settings)


def url_unique_ips(spark: SparkSession, root: str, **settings) -> DataFrame:
    return web.url_unique_ips(_requests(spark, root), **settings)


def marketing_total(spark: SparkSession, root: str, **settings) -> DataFrame:
    return _land(spark, "marketing_total", root,
                 marketing.marketing_total(_read(spark, root, "marketing_events"), **settings))


def marketing_by_channel(spark: SparkSession, root: str, **settings) -> DataFrame:
    return _land(spark, "marketing_by_channel", root,
                 marketing.marketing_by_channel(_read(spark, root, "marketing_events"), **settings))


def channel_funnel(spark: SparkSession, root: str) -> DataFrame:
    return marketing.channel_funnel(_read(spark, root, "marketing_events"))


# Login security ---------------------------------------------------------

def login_fail_alerts(spark: SparkSession, root: str, **settings) -> DataFrame:
    return _land(spark, "login_fail_alerts", root,
                 security.login_fail_alerts(_read(spark, root, "login_events"), **settings))


def login_fail_alerts_from_feed(spark: SparkSession, root: str, **settings) -> DataFrame:
    logins = ingest.parse_logins(_feed(spark, root, "login"))
    return _land(spark, "login_fail_alerts_from_feed", root, security.login_fail_alerts(logins, **settings))


def login_fail_sticky(spark: SparkSession, root: str, **settings) -> DataFrame:
    return security.login_fail_sticky(_read(spark, root, "login_events"), **settings)


def login_fail_triple(spark: SparkSession, root: str) -> DataFrame:
    return security.login_fail_alerts(_read(spark, root, "login_events"), max_fails=3)


def ip_fail_alerts(spark: SparkSession, root: str, **settings) -> DataFrame:
    return security.ip_fail_alerts(_read(spark, root, "login_events"), **settings)


def login_fail_then_success(spark: SparkSession, root: str, **settings) -> DataFrame:
    return security.login_fail_then_success(_read(spark, root, "login_events"), **settings)


def login_alert_summary(spark: SparkSession, root: str, **settings) -> DataFrame:
    return security.login_alert_summary(security.login_fail_alerts(_read(spark, root, "login_events"), **settings))


# Orders and payments ----------------------------------------------------

def order_timeouts(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Paid and timed-out orders land in separate folders (status=paid, status=timeout)."""
    result = payments.order_timeouts(_read(spark, root, "order_events"), **settings)
    return _land(spark, "order_timeouts", root, result, partition_by=["status"])


def order_timeouts_from_feed(spark: SparkSession, root: str, **settings) -> DataFrame:
    orders = ingest.parse_orders(_feed(spark, root, "order"))
    return _land(spark, "order_timeouts_from_feed", root, payments.order_timeouts(orders, **settings),
                 partition_by=["status"])


def order_timeout_summary(spark: SparkSession, root: str, **settings) -> DataFrame:
    return payments.order_timeout_summary(payments.order_timeouts(_read(spark, root, "order_events"), **settings))


def reconcile_payments(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Each status lands in its own folder (status=matched, ...)."""
    result = payments.reconcile_payments(_read(spark, root, "order_events"),
                                         _read(spark, root, "receipt_events"), **settings)
    return _land(spark, "reconcile_payments", root, result, partition_by=["status"])


def reconcile_payments_from_feed(spark: SparkSession, root: str, **settings) -> DataFrame:
    result = payments.reconcile_payments(ingest.parse_orders(_feed(spark, root, "order")),
                                         ingest.parse_receipts(_feed(spark, root, "receipt")), **settings)
    return _land(spark, "reconcile_payments_from_feed", root, result, partition_by=["status"])


def reconcile_receipt_first(spark: SparkSession, root: str) -> DataFrame:
    return payments.reconcile_payments(_read(spark, root, "order_events"),
                                       _read(spark, root, "receipt_events"), receipt_first_only=True)


def reconcile_summary(spark: SparkSession, root: str, **settings) -> DataFrame:
    reconciled = payments.reconcile_payments(_read(spark, root, "order_events"),
                                             _read(spark, root, "receipt_events"), **settings)
    return payments.reconcile_summary(reconciled)


def hourly_operations_report(spark: SparkSession, logs: str) -> DataFrame:
    """The hourly report over four plain text logs: `<logs>/behavior`, `login`, `order` and `receipt`."""
    configure(spark)
    report = operations.hourly_operations_report(
        ingest.parse_behavior(read_lines(spark, f"{logs}/behavior")), ingest.parse_logins(read_lines(spark, f"{logs}/login")),
        ingest.parse_orders(read_lines(spark, f"{logs}/order")), ingest.parse_receipts(read_lines(spark, f"{logs}/receipt")))
    return _land(spark, "hourly_operations_report", logs, report)


def order_settlement(spark: SparkSession, logs: str) -> DataFrame:
    """How far each order got, over the plain text logs `<logs>/order` and `receipt`.
    Each status lands in its own folder."""
    configure(spark)
    settled = payments.order_settlement(ingest.parse_orders(read_lines(spark, f"{logs}/order")),
                                        ingest.parse_receipts(read_lines(spark, f"{logs}/receipt")))
    return _land(spark, "order_settlement", logs, settled, partition_by=["status"])


def feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    return operations.feed_lateness(_read(spark, root, "log_lines"))


def install_attribution(spark: SparkSession, root: str, **settings) -> DataFrame:
    return _land(spark, "install_attribution", root, marketing.install_attribution(
        _read(spark, root, "marketing_events"), **settings))


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return security.linked_accounts(_read(spark, root, "login_events"))


# Message topic ----------------------------------------------------------

# Session setting naming the message brokers; without it, messages land in
# a folder topic under the job's folder.
TOPIC_SERVERS_CONF = "spark.shoplens.topic.servers"
TOPIC_NAME_CONF = "spark.shoplens.topic.name"


def feed_publish(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """value: publish the raw feed lines (of one source, or all) as one
    unkeyed message per line, text unchanged; returns the messages sent.

    With `spark.shoplens.topic.servers` set, messages go to the Kafka topic
    named by `spark.shoplens.topic.name` (default 'shop-feed'); otherwise they
    land as (key, value) rows in a folder topic under the job's folder.
    """
    from shoplens.sources import topic

    lines = _read(spark, root, "log_lines")
    if source is not None:
        lines = ingest.lines_of(lines, source)
    servers = spark.conf.get(TOPIC_SERVERS_CONF, None)
    if servers:
        return topic.publish(lines, servers, spark.conf.get(TOPIC_NAME_CONF, "shop-feed"))
    folder = f"{job_folder(spark, 'feed_publish', root)}/{source or 'all'}"
    return save_and_reload(topic.to_messages(lines), folder).select("value")


# Reference SQL (DuckDB) for the tests: the end-to-end jobs over the raw feed
# are the table jobs run over the parsed lines.
HOT_ITEMS_FROM_FEED_SQL = ingest.over_parsed(behavior.HOT_ITEMS_SQL, user_behavior=ingest.INGEST_BEHAVIOR_SQL)
PAGE_VIEWS_FROM_FEED_SQL = ingest.over_parsed(behavior.PAGE_VIEWS_SQL, user_behavior=ingest.INGEST_BEHAVIOR_SQL)
UNIQUE_VISITORS_FROM_FEED_SQL = ingest.over_parsed(behavior.UNIQUE_VISITORS_SQL,
                                                   user_behavior=ingest.INGEST_BEHAVIOR_SQL)
APPROX_UNIQUE_VISITORS_FROM_FEED_SQL = ingest.over_parsed(behavior.APPROX_UNIQUE_VISITORS_SQL,
                                                          user_behavior=ingest.INGEST_BEHAVIOR_SQL)
LOGIN_FAIL_ALERTS_FROM_FEED_SQL = ingest.over_parsed(security.LOGIN_FAIL_ALERTS_SQL,
                                                     login_events=ingest.INGEST_LOGINS_SQL)
ORDER_TIMEOUTS_FROM_FEED_SQL = ingest.over_parsed(payments.ORDER_TIMEOUTS_SQL, order_events=ingest.INGEST_ORDERS_SQL)
FEED_PUBLISH_SQL = "SELECT value FROM log_lines"
RECONCILE_PAYMENTS_FROM_FEED_SQL = ingest.over_parsed(payments.RECONCILE_PAYMENTS_SQL,
                                                      order_events=ingest.INGEST_ORDERS_SQL,
                                                      receipt_events=ingest.INGEST_RECEIPTS_SQL)
