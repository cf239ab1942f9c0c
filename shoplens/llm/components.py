"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workspace import Workspace


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node of `links` (a, b) can reach, itself included.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest node next to it. Every
    component ends as a star around its smallest node, after a number of rounds
    that grows with the logarithm of its size. Links with a null end and loops are ignored.

    Returns (node, component) for nodes with a link to another node.
    """
    work = Workspace(links.sparkSession, "components")
    edges = work.land(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "round0")
    state = _fingerprint(edges)
    turn = 0
    while True:
        both = edges.union(edges.select("v", "u"))
        # Each smallest neighbour is landed, so that the joins can split the links of a node that has very many.
        low = work.land(both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("low")), f"near{turn}")
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        larger = work.land(larger.distinct(), f"larger{turn}")
        low = work.land(larger.groupBy("u").agg(F.min("v").alias("low")), f"low{turn}")
        smaller = larger.join(low, "u")
        starred = (smaller.where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                   .union(low.select("u", F.col("low").alias("v"))).distinct())
        edges = work.land(starred, f"round{turn + 1}")
        work.drop(*[f"{name}{turn}" for name in ("round", "near", "larger", "low")])
        turn += 1
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
