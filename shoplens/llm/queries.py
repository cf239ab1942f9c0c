"""The corpus operators applied to a folder of tables, with production settings.

Each function takes the session and the folder that holds `<table>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    bpe, decontaminate, exact_dedup, importance, mixing, near_copies, passages, quality, secret_scan, sharding, url_filter, warc,
)
from shoplens.llm.workspace import Workspace
from shoplens.sources.tables import table_path

URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)

# Sources by domain; the others are general web text.
DOMAINS = {
    "reference": ("src1", "src2", "src3"),
    "forum": ("src4", "src5", "src6", "src7"),
}
MIX_WEIGHTS = {
    "domain": {"web": 5.0, "reference": 3.0, "forum": 2.0},
    "lang": {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the column `domain` of each document's source."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return docs.withColumn("domain", domain)


def trusted_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that are labelled as good text."""
    return _table(spark, root, "labels").where("quality = 1").select("doc_id")


def decontaminate_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every copy of a benchmark item in the corpus."""
    return decontaminate.find_benchmark_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def warc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read every record back."""
    path = Workspace(spark, "warc").folder("archives")
    index = warc.write_archives(_table(spark, root, "pages"), path)
    return warc.read_records(index, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """A training mix as large as the corpus: scarce leaves repeat for up to four epochs."""
    docs = with_domain(_table(spark, root, "documents"))
    return mixing.mix(docs, MIX_WEIGHTS, max_epochs=4).select("doc_id", "domain", "lang", "source", "epoch")


def deduplicate_exact(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each text, from an index built of the whole corpus."""
    index = exact_dedup.DigestIndex(spark, Workspace(spark, "digest-index").folder("index"))
    decided = exact_dedup.deduplicate(_table(spark, root, "documents"), index)
    return decided.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus into eight shards, and show where a ninth would take rows."""
    tree = sharding.balanced_tree()
    path = Workspace(spark, "shards").folder("shards")
    stored = sharding.write_shards(_table(spark, root, "documents"), tree, path)
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(sharding.with_new_shard(tree, 8), F.col("doc_id")).alias("grown_shard"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 50-word passages that an earlier one has."""
    cut = passages.remove_repeated_passages(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all documents; a source is an owner and holds a repository per language."""
    found = secret_scan.scan(_table(spark, root, "documents"), owner=F.col("source"),
                             repository=F.concat_ws("/", "source", "lang"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"),
                        "spans", "n_live", "n_example")


def filter_urls(spark: SparkSession, root: str, labelled: DataFrame) -> DataFrame:
    """A verdict on every page's URL: that of a rule, else of a model trained on `labelled` (url, blocked 0/1)."""
    url = F.col("url")
    model = url_filter.train(labelled.select(url_filter.url_host(url).alias("host"), url_filter.url_path(url).alias("path"), "blocked"))
    judged = url_filter.judge(_table(spark, root, "pages").select("page_id", "url"), URL_RULES, model)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of the text labelled as good."""
    return quality.classify(_table(spark, root, "documents"), trusted_ids(spark, root))


def join_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share 90 % of their 3-word runs."""
    return near_copies.join_near_copies(_table(spark, root, "documents"), words=3, percent=90)


def tokenize_documents(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Every document as token ids, and the bytes that these ids give back.

    `ranks_file` lies on the driver; by default it is the vocabulary for many languages in TOKENIZER_DIR.
    """
    ranks = bpe.read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = bpe.decode(bpe.encode(_table(spark, root, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def resample_to_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn to read like the benchmark's texts."""
    return importance.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
