"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root, delete_folder


class _Rounds:
    """Tables of the rounds, stored in the shared folder: each one cuts the lineage of the next."""

    def __init__(self, spark: SparkSession):
        self.spark, self.made, self.count = spark, [], 0
        self.folder = f"{checkpoint_root(spark)}/shoplens/components-{uuid.uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.count}"
        self.count += 1
        df.write.parquet(path)
        self.made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_last(self) -> None:
        while len(self.made) > 1:
            delete_folder(self.spark, self.made.pop(0))


def _smallest_neighbour(links: DataFrame, rounds: _Rounds) -> DataFrame:
    """(node, near, low): `links` with the smallest neighbour of each node.

    The smallest ones are stored before they are joined back, so that Spark can
    split the links of a node that holds a large share of them.
    """
    low = rounds.store(links.groupBy("node").agg(F.min("near").alias("low")))
    return links.join(low, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of `links` (a, b) can reach, itself included.

    In turn, each node's larger neighbours and then its smaller ones are linked
    to the smallest node next to it, until nothing changes. Every component ends
    as a star around its smallest node, after a number of rounds that grows with
    the logarithm of its size. Nodes without a link to another node, and links
    with a null end, are left out.
    """
    rounds = _Rounds(links.sparkSession)
    stars = rounds.store(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())
    before = None
    while (now := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())) != before:
        before = now
        both = stars.union(stars.select("near", "node"))
        outward = _smallest_neighbour(both, rounds).where("near > node").select(
            F.col("near").alias("node"), F.least("node", "low").alias("near")).distinct()
        inward = _smallest_neighbour(rounds.store(outward), rounds)
        # Of the smaller neighbours, the smallest keeps the node, and the others join it.
        stars = rounds.store(inward.select(F.when(F.col("near") > F.col("low"), F.col("near")).otherwise(F.col("node")).alias("node"),
                                           F.col("low").alias("near")).distinct())
        rounds.keep_last()
    centres = stars.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return stars.select("node", F.col("near").alias("component")).union(centres)
