"""Message-topic envelopes: publish raw lines, subscribe to them as text.

Publishing sends one unkeyed message per line with the line unchanged.
Subscribing yields a stream of strings that starts at the newest offset when
the checkpoint holds no position. Both need Spark's Kafka connector on the
classpath; the envelope helpers are plain projections and need nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_messages(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One message per row: a null key and the text unchanged."""
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(value_col).cast("string").alias("value"),
    )


def publish(lines: DataFrame, bootstrap_servers: str, topic: str,
            value_col: str = "value", options: dict[str, str] | None = None) -> DataFrame:
    """Write each row's text as one unkeyed message; returns the messages sent."""
    messages = to_messages(lines, value_col)
    writer = (messages.write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return messages.select("value")


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str,
              starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Stream of message text from `topic`; with no stored position, start at the newest."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_messages(reader.load())


def from_messages(messages: DataFrame) -> DataFrame:
    """Topic records (key, value bytes, partition, offset, timestamp) to text lines."""
    return messages.select(
        F.col("value").cast("string").alias("value"),
        F.col("partition"),
        F.col("offset"),
    )


def start_positions(messages: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """topic, partition, next_offset: where a group of readers starts in a recorded topic.

    The last stored position holds, also one that goes back. Without one, a
    partition starts behind its newest message.
    """
    stored = commits.where(F.col("group_id") == group).groupBy("topic", "partition").agg(
        F.max_by("next_offset", "commit_id").alias("_stored"))
    newest = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_newest"))
    return newest.join(stored, ["topic", "partition"], "full").select(
        "topic", "partition", F.coalesce("_stored", "_newest").alias("next_offset"))


# Reference SQL (DuckDB) for the tests: what a group finds at its first start.
FEED_SUBSCRIBE_SQL = """
WITH p AS (SELECT topic, partition, arg_max(next_offset, commit_id) AS start
           FROM topic_commits WHERE group_id = 'consumer-group' GROUP BY ALL)
SELECT m.topic, m.partition, m."offset", m.value FROM topic_messages m JOIN p USING (topic, partition) WHERE m."offset" >= start"""
