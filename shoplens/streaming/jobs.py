"""Ready-made continuous jobs over the shop's tables.

Every job takes (spark, root) like the batch jobs, reads its table(s) under
`root` as a stream, keeps checkpoint and output in the job's folder under
`spark.checkpoint.dir`, runs until it has caught up with the input, and
returns its result table. Running a job again resumes from its checkpoint:
input already processed is neither lost nor counted twice.

`files_per_trigger` bounds how many new files each micro-batch takes;
`trigger` replaces the catch-up-and-stop default for a job that keeps running.
The other parameters set the windows, limits and watermark delay of a job. A job
with other settings is another job: it has its own checkpoint and results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import payments, security, web
from shoplens.plans.behavior import is_page_view, rank_items
from shoplens.plans.marketing import TOTAL_BEHAVIOR, TOTAL_CHANNEL, is_counted
from shoplens.session import configure, job_folder, path_exists
from shoplens.sources import ingest, topic
from shoplens.sources.tables import read_table
from shoplens.streaming import behavior as stream_behavior
from shoplens.streaming import incremental, runner, windowed
from shoplens.streaming.runner import table_stream


def _folder(spark: SparkSession, job: Callable, layout: str, root: str, *settings: object) -> str:
    """Folder of a job over `root` with these values of its keyword-only parameters, in their order."""
    usual = settings == tuple(job.__kwdefaults__.values())
    return job_folder(spark, f"{job.__name__}/{layout}", root if usual else "\n".join([root, *map(str, settings)]))


def _windowed(spark: SparkSession, root: str, caller: Callable, table: str,
              prepare: Callable[[DataFrame], DataFrame] | None, job: windowed.WindowedJob,
              files_per_trigger: int | None, trigger: dict | None, *settings: object) -> DataFrame:
    configure(spark)
    folder = _folder(spark, caller, "marked", root, *settings)
    stream = table_stream(spark, root, table, files_per_trigger)
    if prepare:
        stream = prepare(stream)
    windowed.start(job, stream, folder, trigger)
    return windowed.final_result(spark, job, stream, folder)


def page_views_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                      trigger: dict | None = None, *,
                      size: str = "1 hour", delay: str = stream_behavior.DELAY) -> DataFrame:
    """window_end, pv_count: hourly page views, each hour emitted once it closes."""
    return _windowed(spark, root, page_views_stream, "user_behavior",
                     None, stream_behavior.page_views_job(size, delay=delay),
                     files_per_trigger, trigger, size, delay)


def unique_visitors_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                           trigger: dict | None = None, *,
                           size: str = "1 hour", delay: str = stream_behavior.DELAY) -> DataFrame:
    """window_end, uv_count: exact hourly distinct visitors, each hour emitted once it closes."""
    return _windowed(spark, root, unique_visitors_stream, "user_behavior",
                     None, stream_behavior.unique_visitors_job(size, delay=delay),
                     files_per_trigger, trigger, size, delay)


def unique_visitors_hll_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                               trigger: dict | None = None, *,
                               size: str = "1 hour", delay: str = stream_behavior.DELAY) -> DataFrame:
    """window_end, uv_estimate: hourly HyperLogLog visitor estimates from fixed-size state."""
    return _windowed(spark, root, unique_visitors_hll_stream, "user_behavior",
                     None, stream_behavior.unique_visitors_hll_job(size, delay=delay),
                     files_per_trigger, trigger, size, delay)


def _hot_items(spark: SparkSession, behavior: DataFrame, folder: str, size: str, slide: str, n: int, delay: str,
               trigger: dict | None) -> DataFrame:
    """Counts wait in stored panes, since those of all open windows may not fit a task's memory."""
    return incremental.sliding_counts(
        spark, behavior.select("item_id", "behavior", "ts"), folder, "ts", size, slide, ["item_id"], "view_count", delay,
        counted=is_page_view() & F.col("item_id").isNotNull(), finish=lambda counts: rank_items(counts, n), top=n, trigger=trigger)


def hot_items_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                     trigger: dict | None = None, *,
                     size: str = "10 seconds", slide: str = "5 seconds", n: int = 3,
                     delay: str = stream_behavior.DELAY) -> DataFrame:
    """window_end, rank, item_id, view_count: top 3 items per 10 s window sliding by 5 s."""
    configure(spark)
    return _hot_items(spark, table_stream(spark, root, "user_behavior", files_per_trigger),
                      _folder(spark, hot_items_stream, "carried", root, size, slide, n, delay), size, slide, n, delay, trigger)


def hot_items_from_topic(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                         trigger: dict | None = None, *,
                         size: str = "10 seconds", slide: str = "5 seconds", n: int = 3,
                         delay: str = stream_behavior.DELAY) -> DataFrame:
    """Top 3 items per sliding window from a stream of raw behaviour lines.

    The raw-line table stands for the message topic here; with a broker,
    `sources.topic.subscribe` gives the same stream of text lines.
    """
    configure(spark)
    return _hot_items(spark, ingest.parse_behavior(table_stream(spark, root, "log_lines", files_per_trigger)),
                      _folder(spark, hot_items_from_topic, "carried", root, size, slide, n, delay), size, slide, n, delay, trigger)


def marketing_total_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                           trigger: dict | None = None, *,
                           size: str = "1 hour", slide: str = "10 seconds", delay: str = "1 millisecond") -> DataFrame:
    """Marketing actions except uninstalls per 1 h window sliding by 10 s,
    each window emitted once the watermark (1 ms) reaches its end."""
    configure(spark)
    events = table_stream(spark, root, "marketing_events", files_per_trigger)
    counts = incremental.sliding_counts(spark, events, _folder(spark, marketing_total_stream, "carried", root, size, slide, delay),
                                        "ts", size, slide, [], "event_count", delay, counted=is_counted(), trigger=trigger)
    return counts.select("window_start", "window_end", F.lit(TOTAL_CHANNEL).alias("channel"),
                         F.lit(TOTAL_BEHAVIOR).alias("behavior"), "event_count")


def marketing_by_channel_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                                trigger: dict | None = None, *,
                                size: str = "1 hour", slide: str = "10 seconds", delay: str = "1 millisecond") -> DataFrame:
    """Marketing actions per channel and action per 1 h window sliding by
    10 s, each window emitted once the watermark (1 ms) reaches its end."""
    configure(spark)
    events = table_stream(spark, root, "marketing_events", files_per_trigger)
    counts = incremental.sliding_counts(spark, events, _folder(spark, marketing_by_channel_stream, "carried", root, size, slide, delay),
                                        "ts", size, slide, ["channel", "behavior"], "event_count", delay,
                                        counted=is_counted(), trigger=trigger)
    return counts.select("window_start", "window_end", "channel", "behavior", "event_count")


def login_fail_alerts_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                             trigger: dict | None = None, *,
                             within: str = "2 seconds", max_fails: int = 2, delay: str = "5 seconds") -> DataFrame:
    """user_id, first_fail_ts, last_fail_ts, message: repeated-failure alerts
    over out-of-order logins (watermark 5 s); each micro-batch emits the
    alerts whose last failure the watermark has now passed."""
    configure(spark)
    logins = table_stream(spark, root, "login_events", files_per_trigger).select("user_id", "event_type", "ts")
    return incremental.finalized_slices(
        spark, {"logins": logins}, _folder(spark, login_fail_alerts_stream, "carried", root, within, max_fails, delay), delay,
        back=within, ahead="0 seconds",
        analyse=lambda rows: security.login_fail_alerts(rows["logins"], within, max_fails), anchor=F.col("last_fail_ts"),
        trigger=trigger)


def order_timeouts_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                          trigger: dict | None = None, *,
                          within: str = "15 minutes", delay: str = "1 millisecond") -> DataFrame:
    """order_id, create_ts, status, pay_ts: each create's status, emitted by
    the micro-batch whose watermark (1 ms) passes create_ts + 15 minutes;
    paid and timed-out orders land in separate folders."""
    configure(spark)
    orders = table_stream(spark, root, "order_events", files_per_trigger).select("order_id", "event_type", "ts")
    return incremental.finalized_slices(
        spark, {"orders": orders}, _folder(spark, order_timeouts_stream, "carried", root, within, delay), delay,
        back="0 seconds", ahead=within,
        analyse=lambda rows: payments.order_timeouts(rows["orders"], within), anchor=F.col("create_ts"),
        partition_by=["status"], trigger=trigger)


def reconcile_payments_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                              trigger: dict | None = None, idle_batches: int | None = None, *,
                              tolerance: str = "5 seconds", delay: str = "1 millisecond") -> DataFrame:
    """tx_id, status, order_id, pay_ts, pay_channel, receipt_ts: pays and
    receipts of both streams paired within 5 s. The job's watermark is the
    smaller of the two streams' (each 1 ms); a pay's rows are emitted once
    the watermark passes pay_ts + 5 s, a lone receipt once it passes
    receipt_ts + 5 s. Every status lands in its own folder.
    With `idle_batches`, a stream that brings nothing in so many batches no
    longer holds back the other's results."""
    configure(spark)
    orders = table_stream(spark, root, "order_events", files_per_trigger).select("order_id", "event_type",
                                                                                  "tx_id", "ts")
    receipts = table_stream(spark, root, "receipt_events", files_per_trigger).select("tx_id", "pay_channel", "ts")
    return incremental.finalized_slices(
        spark, {"orders": orders, "receipts": receipts}, _folder(spark, reconcile_payments_stream, "carried", root, tolerance, delay),
        delay, back=tolerance, ahead=tolerance,
        analyse=lambda rows: payments.reconcile_payments(rows["orders"], rows["receipts"], tolerance),
        anchor=F.coalesce(F.col("pay_ts"), F.col("receipt_ts")), partition_by=["status"],
        idle_batches=idle_batches, trigger=trigger)


def approx_unique_visitors_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                                  trigger: dict | None = None, *,
                                  size: str = "1 hour", delay: str = "1 millisecond") -> DataFrame:
    """window_end, uv_count: hashed hourly visitor counts refreshed with
    every micro-batch; a row arriving once the watermark (1 ms) has reached
    its hour's end is left out of that hour. Returns the latest counts."""
    configure(spark)
    stream = table_stream(spark, root, "user_behavior", files_per_trigger)
    return incremental.visitor_counts(spark, stream, _folder(spark, approx_unique_visitors_stream, "carried", root, size, delay),
                                      drop_late=True, size=size, delay=delay, trigger=trigger)


def visitor_count_table(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                        trigger: dict | None = None, *,
                        size: str = "1 hour", delay: str = "1 millisecond") -> DataFrame:
    """window_end, uv_count: a durable table with the latest hashed visitor
    count per hour over all input processed so far; every run (or restart)
    upserts the hours its new input touched."""
    configure(spark)
    stream = table_stream(spark, root, "user_behavior", files_per_trigger)
    return incremental.visitor_counts(spark, stream, _folder(spark, visitor_count_table, "versions", root, size, delay),
                                      drop_late=False, size=size, delay=delay, trigger=trigger)


def shopper_profiles(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                     trigger: dict | None = None) -> DataFrame:
    """user_id, first_seen_ts, last_seen_ts, pv_count, buy_count, top_category_id:
    a durable profile of every shopper, brought up to date by every run."""
    configure(spark)
    stream = table_stream(spark, root, "user_behavior", files_per_trigger)
    return incremental.shopper_profiles(spark, stream, job_folder(spark, "shopper_profiles", root), trigger=trigger)


def account_takeovers(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                      trigger: dict | None = None) -> DataFrame:
    """user_id, fail_ts, login_ts, buy_count, first_buy_ts: logins right after a
    burst of failures, with the purchases of the next 15 minutes. Logins may be
    5 s late, behaviour 1 ms; a login is reported once its 15 minutes have passed."""
    configure(spark)
    logins = table_stream(spark, root, "login_events", files_per_trigger).select("user_id", "event_type", "ts")
    behavior = table_stream(spark, root, "user_behavior", files_per_trigger).select("user_id", "behavior", "ts")
    return incremental.finalized_slices(
        spark, {"logins": logins, "behavior": behavior}, job_folder(spark, "account_takeovers", root),
        {"logins": "5 seconds", "behavior": "1 millisecond"}, back="902 seconds", ahead="15 minutes",
        analyse=lambda rows: security.account_takeovers(rows["logins"], rows["behavior"]), anchor=F.col("login_ts"),
        needed={"behavior": security.is_purchase()}, trigger=trigger)


def url_traffic_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                       trigger: dict | None = None, *,
                       size: str = "10 minutes", slide: str = "5 seconds",
                       delay: str = "1 second", lateness: str = "60 seconds") -> DataFrame:
    """url, window_end, view_count: requests per URL per 10-minute window
    sliding by 5 s, counts corrected for lines up to 60 s late (watermark
    1 s). Returns the latest count of every window."""
    configure(spark)
    folder = _folder(spark, url_traffic_stream, "carried", root, size, slide, delay, lateness)
    incremental.url_traffic_updates(spark, table_stream(spark, root, "access_log", files_per_trigger),
                                    folder, size, slide, delay, lateness, trigger)
    return incremental.url_traffic_totals(spark, folder, size, slide)


def url_traffic_corrections(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                            trigger: dict | None = None, *,
                            size: str = "10 minutes", slide: str = "5 seconds",
                            delay: str = "1 second", lateness: str = "60 seconds") -> DataFrame:
    """batch_id, url, window_end, view_count: the early and corrected counts
    the URL-traffic job emitted, one row per changed window per micro-batch."""
    configure(spark)
    folder = _folder(spark, url_traffic_corrections, "carried", root, size, slide, delay, lateness)
    incremental.url_traffic_updates(spark, table_stream(spark, root, "access_log", files_per_trigger),
                                    folder, size, slide, delay, lateness, trigger)
    return incremental.url_traffic_emitted(spark, folder, slide)


def hot_urls_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                    trigger: dict | None = None, *,
                    size: str = "10 minutes", slide: str = "5 seconds", n: int = 3, delay: str = "61 seconds") -> DataFrame:
    """window_end, rank, url, view_count: top 3 URLs per 10-minute window
    sliding by 5 s, ranked once the window closes: when the watermark (1 s) is
    60 s past its end."""
    configure(spark)
    requests = ingest.parse_access_log(table_stream(spark, root, "access_log", files_per_trigger)).select("url", "ts")
    return incremental.sliding_counts(
        spark, requests, _folder(spark, hot_urls_stream, "carried", root, size, slide, n, delay), "ts", size, slide, ["url"],
        "view_count", delay=delay, finish=lambda counts: web.rank_urls(counts, n), top=n, trigger=trigger)


def login_fail_triple_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """user_id, first_fail_ts, last_fail_ts, message: alerts for three
    failures in a row within 2 s over out-of-order logins (watermark 5 s)."""
    return login_fail_alerts_stream(spark, root, files_per_trigger, trigger, max_fails=3)


def order_timeouts_from_topic(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                              trigger: dict | None = None, *,
                              within: str = "15 minutes", delay: str = "1 millisecond") -> DataFrame:
    """Each created order as paid or timed out, from a stream of raw order
    lines; malformed lines are dropped and don't move the watermark (1 ms)."""
    configure(spark)
    lines = table_stream(spark, root, "log_lines", files_per_trigger)
    return incremental.finalized_slices(
        spark, {"orders": ingest.parse_orders(lines).select("order_id", "event_type", "ts")},
        _folder(spark, order_timeouts_from_topic, "carried", root, within, delay), delay, back="0 seconds", ahead=within,
        analyse=lambda rows: payments.order_timeouts(rows["orders"], within), anchor=F.col("create_ts"),
        partition_by=["status"], trigger=trigger)


def feed_subscribe(spark: SparkSession, root: str, group: str = "consumer-group", files_per_trigger: int | None = None,
                   trigger: dict | None = None) -> DataFrame:
    """topic, partition, offset, value: recorded messages that `group` has not
    read yet, as a stream of text. Where each partition starts is settled at
    the first start and kept, so messages that arrive later are all read."""
    configure(spark)
    folder = job_folder(spark, f"feed_subscribe/{group}", root)
    starts = f"{folder}/positions"
    if not path_exists(spark, f"{starts}/_SUCCESS"):
        topic.start_positions(read_table(spark, root, "topic_messages"), read_table(spark, root, "topic_commits"),
                              group).write.mode("overwrite").parquet(starts)
    positions = spark.read.schema("topic string, partition bigint, next_offset bigint").parquet(starts)
    messages = table_stream(spark, root, "topic_messages", files_per_trigger)
    unread = (messages.join(positions, ["topic", "partition"], "left")
              .where(F.coalesce(F.col("offset") >= F.col("next_offset"), F.lit(True)))
              .select("topic", "partition", "offset", "value"))
    runner.run(unread, f"{folder}/checkpoint", runner.batch_writer(f"{folder}/out", lambda batch: batch), "append", trigger)
    return runner.read_batches(spark, f"{folder}/out", unread.schema).drop(runner.BATCH_COL)


def ingest_feed_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Land the raw four-feed line stream into typed behaviour, login, order
    and receipt tables (malformed lines dropped, each line once even across
    restarts); returns the behaviour table."""
    configure(spark)
    folder = job_folder(spark, "ingest_feed_stream", root)
    tables = incremental.land_feed(spark, table_stream(spark, root, "log_lines", files_per_trigger),
                                   folder, trigger=trigger)
    schema = ingest.parse_behavior(spark.createDataFrame([], "line_id long, source string, value string")).schema
    return runner.read_batches(spark, tables["behavior"], schema).drop(runner.BATCH_COL)
