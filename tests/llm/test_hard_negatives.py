"""Hard-negative mining against a brute-force search."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives
from shoplens.llm.hard_negatives import mine

SCHEMA = "vec_id long, embedding array<double>, label int"


def _brute(rows, is_anchor, positives=5, negatives=3, scale=256):
    """By the definition, with Python's whole numbers."""
    usable = [(i, [math.floor(x * scale) for x in v], y) for i, v, y in rows
              if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, ya in usable:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, y) for i, v, y in usable if i != a)
        for p, i, _ in [s for s in scored if s[2] == ya][:positives]:
            hits = [s for s in scored if s[2] != ya and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hits, 1)]
    return sorted(out)


def _random(n, seed, labels=3, size=4):
    rng = random.Random(seed)
    return [(i, [rng.gauss(0, 1) for _ in range(size)], rng.randrange(labels)) for i in range(n)]


@pytest.mark.parametrize("passes, block", [(1000, 512), (7, 10)])
def test_finds_what_brute_force_finds(spark, monkeypatch, passes, block):
    monkeypatch.setattr(hard_negatives, "PASS_ANCHORS", passes)
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    rows = _random(400, 1)
    rows += [(i, [0.5, 0.25, 0.0, 0.0], i % 3) for i in range(400, 700)]  # a common vector: all ties
    got = mine(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _brute(rows, lambda i: i % 10 == 0)


def test_bounds_hold_and_exclude_rows_of_other_directions():
    rng = np.random.default_rng(3)
    def some(near, n):
        v = np.floor(100 * (np.array(near) + rng.normal(0, 0.05, (n, 3)))).astype(np.int64)
        norm = np.linalg.norm(v, axis=1)
        return hard_negatives._Rows(np.arange(n), np.zeros(n, np.int64), v, norm, np.arccos(np.clip(v @ np.eye(3) / norm[:, None], -1, 1)))
    anchors = some([1, 0, 0], 50)
    for other in ([1, 0, 0], [0, 1, 0], [-1, 0, 0]):
        rows = some(other, 80)
        low, high = hard_negatives.score_bounds(anchors, rows)
        scores = anchors.vectors @ rows.vectors.T
        assert (scores.min(axis=1) >= low).all() and (scores.max(axis=1) <= high).all()
    assert high.max() < 0


def test_odd_rows(spark):
    rows = _random(60, 4) + [
        (100, None, 1), (110, [], 1), (120, [1.0, None, 0.0, 0.0], 1), (130, [float("nan")] * 4, 1), (140, [float("inf"), 0.0, 0.0, 0.0], 2),
        (150, [1.0, 2.0, 0.0, 0.0], None), (160, [0.0] * 4, 1), (170, [1e5, -1e5, 3e5, 0.1], 1), (171, [1e5, -1e5, 2e5, 0.1], 1),
        (172, [1e5, -1e5, 1e5, 0.1], 2), (180, [0.5], 0)]
    anchor = F.col("vec_id") % 10 == 0
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit("x")).withColumn("rank", F.lit(0))
    padded = [(i, v + [0.0] * (4 - len(v)) if v is not None else v, y) for i, v, y in rows]
    assert sorted(map(tuple, mine(vectors, anchor).collect())) == _brute(padded, lambda i: i % 10 == 0)
    assert mine(vectors.limit(0), anchor).count() == 0
    assert mine(vectors, F.lit(None).cast("boolean")).count() == 0
    beyond = spark.createDataFrame([(0, [1e300], 1), (1, [1.0], 1), (2, [0.7], 2), (10, [1.0], 1), (10, [1.0], 1)], SCHEMA)
    assert sorted(map(tuple, mine(beyond, anchor).collect())) == [(10, 1, 1, 2, 65536, 45824)]
