"""Shards: complete, balanced, gapless, and stable when the tree grows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from shoplens.llm.sharding import Node, balanced_tree, shard_of, with_new_shard, write_shards
from shoplens.llm.workspace import Workspace


def test_a_new_shard_only_takes_rows(spark):
    tree = balanced_tree()
    rows = spark.range(20_000).select(shard_of(tree, F.col("id")).alias("old"),
                                      shard_of(with_new_shard(tree, 8), F.col("id")).alias("new")).collect()
    assert all(r.new in (r.old, 8) for r in rows)
    assert all(abs(n - 2500) < 250 for n in Counter(r.old for r in rows).values())
    assert abs(sum(r.new == 8 for r in rows) - 20_000 / 9) < 250


def test_a_changed_weight_moves_rows_only_through_its_subtree(spark):
    def tree(weight):
        rack = lambda name, first, w=1.0: Node(name, (Node(name + "a", shard=first, own_weight=w), Node(name + "b", shard=first + 1)))
        return Node("root", (Node("east", (rack("e1", 0, weight), rack("e2", 2))), Node("west", (rack("w1", 4), rack("w2", 6)))))
    moves = spark.range(20_000).select(shard_of(tree(1.0), F.col("id")).alias("old"),
                                       shard_of(tree(3.0), F.col("id")).alias("new")).where("old <> new").collect()
    assert moves and all(m.new < 4 for m in moves)


def test_written_shards_hold_every_row_once(spark):
    rows = [(i, "text " * (i % 50), "x") for i in range(500)] + [(None, "null id", "x"), (7, None, "y"), (7, None, "y"), (8, "é" * 90_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(6)
    stored = write_shards(docs, balanced_tree(), Workspace(spark, "test").folder("shards"), file_bytes=2_000)
    got = stored.collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((i or -1, t or "") for i, t, _ in rows)
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    empty = write_shards(docs.limit(0), balanced_tree(), Workspace(spark, "test").folder("shards"))
    assert empty.count() == 0
