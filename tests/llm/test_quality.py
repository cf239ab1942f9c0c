"""The Kneser-Ney model, and accuracy on held-out labelled text."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.llm.quality import ORDER, _pack, _unpack, add_cost, classify, train
from shoplens.llm.workspace import Workspace


def _model(texts):
    """Probability of a word after others, by the definition of modified Kneser-Ney smoothing."""
    levels = {ORDER: Counter()}
    for text in texts:
        words = ["<s>"] * ORDER + text.split() + ["</s>"]
        levels[ORDER].update(tuple(words[i - ORDER + 1:i + 1]) for i in range(ORDER, len(words)))
    for k in range(ORDER - 1, 0, -1):
        levels[k] = Counter(gram[1:] for gram in levels[k + 1])
    rows, discounts = {}, {}
    for k, level in levels.items():
        n = Counter(level.values())
        y = n[1] / (n[1] + 2 * n[2]) if all(n[c] for c in range(1, 5)) else None
        discounts[k] = [0] + [min(c, max(0.01, c - (c + 1) * y * n[c + 1] / n[c])) if y else c / 2 for c in (1, 2, 3)]
        rows[k] = defaultdict(dict)
        for gram, count in level.items():
            rows[k][gram[:-1]][gram[-1]] = count

    def estimate(before, word):
        k = len(before) + 1
        lower = estimate(before[1:], word) if before else 1 / (len(levels[1]) + 1)
        row = rows[k].get(before)
        if not row:
            return lower
        taken = discounts[k]
        count = row.get(word, 0)
        return (count - taken[min(count, 3)] + sum(taken[min(c, 3)] for c in row.values()) * lower) / sum(row.values())

    return estimate, {gram[0] for gram in levels[1]}


def test_costs_follow_the_definition_over_words(spark):
    rng = random.Random(1)
    text = lambda names, n: " ".join(names[min(rng.randrange(len(names)), rng.randrange(len(names)))] for _ in range(n))
    known = [f"w{i}" for i in range(40)]
    trusted = [text(known, rng.randrange(1, 40)) for _ in range(120)]
    estimate, words = _model(trusted)
    for before in (("w0", "w1", "w0"), ("<s>",) * 3, ("new", "w0", "w2")):
        assert sum(estimate(before, w) for w in [*words, "new"]) == pytest.approx(1)

    others = [text([*known, "new", "newer"], rng.randrange(1, 30)) for _ in range(60)]
    others += ["w0 " * 50, trusted[0], trusted[0], "new", "", None]
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = train(frame([*trusted, "", None]), Workspace(spark, "quality-test"))
    got = {r.doc_id: r for r in add_cost(frame(others), model).collect()}
    assert len(got) == len(others)
    for i, other in enumerate(others):
        if not other:
            assert got[i].total is None
            continue
        padded = ["<s>"] * ORDER + other.split() + ["</s>"]
        expected = -sum(math.log(estimate(tuple(padded[k - ORDER + 1:k]), padded[k])) for k in range(ORDER, len(padded)))
        assert got[i].total == pytest.approx(expected) and got[i].size == len(padded) - ORDER


def test_model_stores_little_more_than_the_text(spark):
    rng = random.Random(2)
    texts = [" ".join(f"word{rng.randrange(5000)}" for _ in range(1000)) for _ in range(100)]
    work = Workspace(spark, "quality-size")
    train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(2), work)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(work.path)
    stored = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    assert stored < 2 * sum(map(len, texts))


def test_packed_words_take_little_room():
    rng = np.random.default_rng(3)
    frequent, rare = rng.integers(1, 2 ** 48, 1000, dtype=np.uint64), rng.integers(1, 2 ** 48, 100, dtype=np.uint64)
    words, texts = np.append(rng.choice(frequent, 100_000), rare), rng.integers(-9, 9, 50)
    data = _pack({"words": words, "text": texts, "sizes": np.arange(70_000, 70_050, dtype=np.int32)}, codes := pd.Index(frequent))
    got = _unpack(data, codes)
    assert (got["words"] == words).all() and (got["text_values"][got["text"]] == texts).all() and got["sizes"][-1] == 70_049
    assert len(data) < 2 * len(words)


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    trusted = labels.where("quality = 1 and doc_id % 2 = 0").select("doc_id")
    held_out = classify(docs, trusted).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = held_out.groupBy("quality").agg(F.avg(F.expr("int(kept = (quality = 1))"))).collect()
    shares = dict(map(tuple, right))
    assert shares[1] >= 0.98 and shares[0] >= 0.9


def test_odd_rows(spark):
    good = [(i, "the sun was warm and the day was long. we went to the sea, and it was good.", "en") for i in range(30)]
    odd = [(100, None, "en"), (101, "", "en"), (102, " \n", None), (103, "the day was warm.", None), (104, "the sea was long.", "xx"),
           (105, "### $$$ @@@ %%% " * 40, "en"), (106, "the the the the the the the " * 30, "en"), (107, "the sun was warm.", "en")]
    docs = spark.createDataFrame(good + odd, "doc_id long, text string, lang string").selectExpr("*", "0 as cost", "1 as threshold")
    trusted = spark.createDataFrame([(i,) for i in range(30)], "doc_id long")
    got = {r.doc_id: r.kept for r in classify(docs, trusted).collect()}
    assert {i: got[i] for i, *_ in odd} == {100: False, 101: False, 102: False, 103: True, 104: True, 105: False, 106: False, 107: True}
    assert all(got[i] for i in range(30))
    assert classify(docs.limit(0), trusted).count() == 0
    assert classify(docs, trusted.limit(0)).where("kept").count() == len(good) + len(odd) - 3
