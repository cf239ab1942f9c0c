"""The corpus pipeline on a small folder: what each stage must drop is gone, and clean text stays."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    common = "the a of and sun sea day rain wind road house garden river stone light water morning evening".split()
    text = lambda n=120: " ".join(rng.choice(common) + ("." if rng.random() < 0.1 else "") for _ in range(n))
    item = "which of these rivers runs through the largest number of countries before it reaches the sea"
    clean = {i: text() for i in range(300)}
    junk = {1000 + i: "$$$ BUY!! NOW!! *** " * 40 for i in range(10)}
    copies = {2000 + i: clean[i] + " added" for i in range(10)}
    leaks = {3000 + i: f"{text()} {item.upper()} {text()}" for i in range(10)}
    rows = [(i, t, "en", f"src{i % 6}", len(t)) for i, t in {**clean, **junk, **copies, **leaks}.items()]
    rows.append((4000, None, None, None, None))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage{number}")
        assert set(columns) <= set(docs.columns)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, single, decontaminated, mixed, sharded = kept
    assert not good & (junk.keys() | {4000}) and len(good & clean.keys()) >= 297
    assert single == good - copies.keys()
    assert decontaminated == single - leaks.keys()
    assert mixed < decontaminated and len(mixed) > 0.6 * len(decontaminated)
    assert sharded == mixed and docs.count() == len(mixed)
