"""Assign documents to shards by a hierarchical weighted hash tree.

The tree has regions, racks and shards. A document descends it: at each node
every child makes a weighted hash draw from the document's key, and the
smallest draw wins. A change of weight below one child alters only that
child's draw, so documents move only into, out of or within that subtree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.prefix_cut import ORDER_BITS, order_hash, order_range
from shoplens.llm.workspace import Workspace


@dataclass(frozen=True)
class Node:
    """A subtree with a stable name. A leaf has a shard number and a weight."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def balanced_tree(regions: int = 2, racks: int = 2, shards: int = 2) -> Node:
    """A tree of equal shards, numbered from 0."""
    number = iter(range(regions * racks * shards))
    return Node("root", tuple(
        Node(f"region{r}", tuple(
            Node(f"region{r}/rack{k}", tuple(
                Node(f"region{r}/rack{k}/{s}", shard=next(number)) for s in range(shards)))
            for k in range(racks)))
        for r in range(regions)))


def with_new_shard(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard in a region of its own.

    No other child's draw changes, so the new shard only takes rows and no row
    moves between the others.
    """
    leaf = Node(f"added{shard}", shard=shard, own_weight=weight)
    return Node(tree.name, (*tree.children, leaf))


def shard_of(tree: Node, *key: F.Column, seed: int = 0) -> F.Column:
    """The shard number that `key` reaches by descending `tree`."""
    if not tree.children:
        return F.lit(tree.shard)

    def draw(child: Node) -> F.Column:
        uniform = (order_hash(seed, F.lit(child.name), *key) + F.lit(0.5)) / F.lit(float(2 ** ORDER_BITS))
        return -F.log(uniform) / F.lit(child.weight)

    live = [c for c in tree.children if c.weight > 0]
    if len(live) == 1:
        return shard_of(live[0], *key, seed=seed)
    winner = F.array_min(F.array(*[
        F.struct(draw(c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(live)]))["child"]
    return F.element_at(F.array(*[shard_of(c, *key, seed=seed) for c in live]), winner + 1)


def write_shards(docs: DataFrame, tree: Node, path: str, *, id_col: str = "doc_id",
                 text_col: str = "text", seed: int = 0, file_bytes: int = 64 << 20) -> DataFrame:
    """Write `docs` into one folder per shard under `path`; return the stored rows.

    Adds `shard` and `slot`, the row's place in its shard, gapless from 0 in a
    seeded random order. Each shard is written in files of about `file_bytes`
    of text, and only one file's rows are sorted together. Columns of `docs`
    named shard or slot are replaced. Null ids share a shard; null texts have
    no bytes. An empty table writes no rows.
    """
    placed = docs.drop("shard", "slot").withColumns({
        "shard": shard_of(tree, F.col(id_col), seed=seed),
        "_at": order_hash(seed + 1, F.col(id_col)),
    })
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = max(1, sum(1 for _ in _leaves(tree)))
    bits = min(20, max(0, math.ceil(math.log2(max(1, total / shards / file_bytes)))))
    placed = placed.withColumn("_range", order_range(F.col("_at"), bits))

    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_range").count()
              .select("shard", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    starts = Workspace(docs.sparkSession, "shard-starts").land(starts, "starts")

    # Rows that repeat an id are told apart by their text, so a retried task numbers them alike.
    within = Window.partitionBy("shard", "_range").orderBy("_at", id_col, F.xxhash64(text_col))
    numbered = (placed.withColumn("_n", F.row_number().over(within) - 1)
                .join(starts, ["shard", "_range"])
                .withColumn("slot", F.col("_start") + F.col("_n"))
                .drop("_at", "_range", "_n", "_start"))
    numbered.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(numbered.schema).parquet(path)


def _leaves(node: Node):
    if not node.children:
        yield node
    for child in node.children:
        yield from _leaves(child)
