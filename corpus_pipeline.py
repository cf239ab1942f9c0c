"""Turn raw documents into training shards.

Each stage takes (spark, docs, sf_dir) and returns what it keeps; its result is
stored as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import decontaminate, mixing, near_copies, quality, queries, sharding
from shoplens.llm.workspace import Workspace
from shoplens.sources.tables import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike the text labelled as good."""
    judged = quality.classify(docs, queries.trusted_ids(spark, sf_dir))
    return docs.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80 % of their 5-word runs, keep the one with the smallest id."""
    classes = near_copies.join_near_copies(docs)
    return docs.join(classes.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontaminate.find_benchmark_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take four fifths of the tokens, shared out by domain and language, no document twice."""
    mixed = mixing.mix(queries.with_domain(docs), queries.MIX_WEIGHTS, budget_share=0.8)
    return mixed.select(*docs.columns)


def write_training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write eight shards, each in random order."""
    return sharding.write_shards(docs, sharding.balanced_tree(), Workspace(spark, "shards").folder("shards"))


STAGES = [
    ("quality", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_to_weights),
    ("sharding", write_training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; returns the rows of the shards."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            docs = work.land(docs, f"stage{number}")
    return docs
