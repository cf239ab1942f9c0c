"""Importance resampling against its definition in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from shoplens.llm import importance, queries


def _runs(text, longest=2):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _by_definition(docs, target, longest=2, buckets=10_000, min_words=20, percent=25):
    bucket = lambda run: crc32(run.encode()) % buckets
    s = Counter(bucket(r) for _, text in docs for r in _runs(text, longest)[1])
    t = Counter(bucket(r) for text in target for r in _runs(text, longest)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets))))
    rows, fit = [], []
    for doc_id, text in docs:
        n_words, runs = _runs(text, longest)
        weight = sum(gain(bucket(r)) for r in runs) // max(1, len(runs))
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(runs), weight, score, None])
        if n_words >= min_words:
            fit.append(rows[-1])
    for rank, row in enumerate(sorted(fit, key=lambda r: (-r[3], r[0]))[:len(fit) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_follows_the_definition(spark, data_dir, folder):
    read = lambda name: spark.read.parquet(f"{data_dir}/{folder}/{name}.parquet").collect()
    expected = _by_definition([(r.doc_id, r.text) for r in read("documents")], [r.text for r in read("benchmark")])
    assert sorted(map(tuple, queries.resample_to_benchmark(spark, f"{data_dir}/{folder}").collect())) == expected


def test_longer_runs_and_many_chunks(spark, monkeypatch):
    texts = ["A b c a b c d", "ä-B_9 ä\x00b", "", "...", None, "one", "x " * 50, "a b c " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(importance, "CHUNK_BYTES", 10)
    target = spark.createDataFrame([("a b c d",)], "text string")
    got = importance.resample(docs, target, longest=3, buckets=97, min_words=1, percent=50)
    assert sorted(map(tuple, got.collect())) == _by_definition(
        list(enumerate(texts)), ["a b c d"], longest=3, buckets=97, min_words=1, percent=50)


def test_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(30))
    rows = [(None, words, 1), (1, words, 2), (1, words, 2), (2, None, 3), (3, words, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int")
    target = spark.createDataFrame([(words,)], "text string")
    got = importance.resample(docs, target, percent=100).collect()
    assert sorted((r.doc_id or 0, r.rank is not None) for r in got) == [(0, False), (1, True), (1, True), (2, False), (3, True)]
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3]
    assert importance.resample(docs.limit(0), target).count() == 0
    assert importance.resample(docs, target.limit(0)).count() == len(rows)
    assert importance.resample(docs, target, percent=0).where("rank is not null").count() == 0
