"""Typed schemas of the shop's event tables and a reader that enforces them.

Reading with an explicit schema skips inference, keeps the plan stable, and
lets the parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

MARKETING_EVENTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

RECEIPT_EVENTS = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("value", T.StringType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.LongType()),
    T.StructField("value", T.StringType()),
])

TOPIC_COMMITS = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.LongType()),
    T.StructField("next_offset", T.LongType()),
])

SCHEMAS = {
    "topic_messages": TOPIC_MESSAGES,
    "topic_commits": TOPIC_COMMITS,
    "user_behavior": USER_BEHAVIOR,
    "access_log": ACCESS_LOG,
    "marketing_events": MARKETING_EVENTS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipt_events": RECEIPT_EVENTS,
    "log_lines": LOG_LINES,
}


def table_path(root: str, name: str) -> str:
    """Location of table `name` under the folder `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one event table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines (value) of a text log: a file, a folder or a glob. Only a line feed ends a line."""
    return spark.read.text(path, lineSep="\n")


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines (value) of the text files in a folder, as they arrive."""
    return spark.readStream.text(path, lineSep="\n")
