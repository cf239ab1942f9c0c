"""Exact deduplication against the same rules in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from shoplens.llm.exact_dedup import DigestIndex, deduplicate
from shoplens.llm.workspace import Workspace


def _digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).digest()


def _expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[_digest(text)].append((-len(text or ""), i))
    return {i: (min(groups[_digest(t)])[1], len(groups[_digest(t)])) for i, t in rows}


def test_groups_and_keepers(spark):
    rows = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, "a\x0b\tb "), (5, "A b"), (6, None), (7, ""), (8, " \n"),
            (9, "a\u00a0b"), (10, "\U0001f600é"), (11, "\U0001f600 é"), (12, "x" * 200_000)]
    rows += [(100 + i, "copied text") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as digest", "2 as keep_id")
    index = DigestIndex(spark, Workspace(spark, "test").folder("index"))
    got = deduplicate(docs, index).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == _expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) and bytes(r.digest) == _digest(dict(rows)[r.doc_id]) for r in got)


def test_later_batches_keep_the_earlier_document(spark):
    path = Workspace(spark, "test").folder("index")
    first = spark.createDataFrame([(5, "one"), (6, "two")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "o n e"), (2, "three"), (3, "three")], "doc_id long, text string")
    deduplicate(first, DigestIndex(spark, path)).collect()
    got = {r.doc_id: r.keep_id for r in deduplicate(second, DigestIndex(spark, path)).collect()}
    assert got == {1: 5, 2: 2, 3: 2}
    assert DigestIndex(spark, path).table().count() == 3
    assert deduplicate(second.limit(0), DigestIndex(spark, path)).count() == 0


def test_sessions_with_other_shuffle_partitions_know_every_text(spark):
    path = Workspace(spark, "test").folder("index")
    docs = spark.range(200).selectExpr("id as doc_id", "concat('text ', id) as text")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (8, 4, 11):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            index = DigestIndex(spark, path)
            assert deduplicate(docs.selectExpr(f"doc_id + {partitions} * 1000 as doc_id", "text"), index).count() == 200
            assert index.table().agg({"keep_id": "max"}).first()[0] == 8199 and index.table().count() == 200
            spark.sql(f"DROP TABLE {index.name}")  # a new session doesn't know the table; its files stay
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
