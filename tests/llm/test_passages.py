"""Passage removal against a direct comparison of all windows."""

from __future__ import annotations

import random
import re

from shoplens.llm.passages import remove_repeated_passages


def _expected(rows, window: int) -> dict:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    result = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k:k + window])] < i:
                gone.update(range(k, k + window))
        result[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return result


def test_matches_direct_comparison(spark):
    rng = random.Random(11)
    some = lambda n: [rng.choice(("the", "of", "é", "über", "rain", "x1", "!", "sun")) + str(rng.randrange(30)) for _ in range(n)]
    shared = [some(n) for n in (50, 51, 49, 90, 300)]
    rows = []
    for i in range(120):
        parts = [some(rng.randrange(0, 90))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage) // 3)
            parts += [passage[cut:] if rng.random() < 0.5 else passage, some(rng.randrange(0, 70))]
        text = "".join(w + rng.choice((" ", " ", "\n", "\t ", "\r\n")) for part in parts for w in part)
        rows.append((i * 3, text if i % 2 else text.strip()))
    rows += [(1, None), (2, ""), (4, " \n"), (5, rows[7][1]), (1000, rows[7][1]), (1001, "word " * 200), (1002, "word " * 60),
             (1003, "a\x00b c " * 55), (1004, "a\x00b c " * 55)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()}
    assert got == _expected(rows, 50)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, shard int, id string")
    assert remove_repeated_passages(docs).collect() == []
