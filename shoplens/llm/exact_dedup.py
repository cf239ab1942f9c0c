"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to
one keeper per digest, anti-joined with the index by sort-merge on the bucketed
side (which is never shuffled), and the digests not yet known are appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.workspace import Workspace

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: F.Column) -> F.Column:
    """SHA-256 (binary) of the text without its white space; null counts as empty."""
    bare = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")
    return F.unhex(F.sha2(bare, 256))


class DigestIndex:
    """Digests seen so far and the id of the document kept for each.

    `path` must be a folder that all executors share. Opening the same path
    again continues the index. A new one takes `buckets`, by default the
    session's shuffle partitions, so that a batch meets the index, and is
    appended to it, as its aggregation leaves it. The number is stored with
    the index, and any later session goes by it. Columns: digest, keep_id.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None):
        self.spark = spark
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        stored = f"{path}/buckets"
        spark.range(1).select(F.lit(str(buckets))).write.mode("ignore").text(stored)
        buckets = int(spark.read.text(stored).first()[0])
        self.name = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        location = f"{path}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id {id_type})
            USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
            LOCATION '{location}'""")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_unseen(self, keepers: DataFrame) -> None:
        """Add the rows of (digest, keep_id) whose digest the index lacks."""
        unseen = keepers.join(self.table().select("digest").hint("merge"), "digest", "left_anti")
        unseen.select("digest", "keep_id").write.insertInto(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex, *, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Decide for every row of `docs` which document stands for its text.

    Texts are equal when they match after white space is deleted; a null text
    counts as empty. Among equal texts of the batch the longest original (in
    code points) stays, then the smallest id, null ids last. A text that the
    index already knows keeps its earlier document. Rows that repeat both id
    and text share one decision. Other columns of `docs` are ignored. An empty
    table gives an empty result.

    Returns id, keep_id, group_size (equal texts in this batch), kept, digest.
    """
    work = Workspace(docs.sparkSession, "exact-dedup")
    rows = work.land(docs.select(
        F.col(id_col).alias("id"),
        text_digest(F.col(text_col)).alias("digest"),
        F.coalesce(F.char_length(F.col(text_col)), F.lit(0)).alias("points"),
    ), "digests")

    # Each task first reduces its rows to one per digest, however many copies there are.
    best = F.min(F.struct(-F.col("points"), F.col("id").isNull(), F.col("id")))["id"]
    groups = rows.groupBy("digest").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    index.append_unseen(groups)
    # Landed, so that the join below can split the rows of a text with very many copies.
    decided = work.land(groups.drop("keep_id").join(index.table().hint("merge"), "digest"), "decided")
    return rows.join(decided, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
