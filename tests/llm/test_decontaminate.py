"""Benchmark copies against edit distances computed in full."""

from __future__ import annotations

import random
import re

import numpy as np

from shoplens.llm.decontaminate import align, find_benchmark_items


def _bare(text: str) -> bytes:
    return re.sub(rb"[^a-z0-9\x80-\xff]", b"", text.lower().encode())


def _best_match(item: bytes, text: bytes) -> int:
    """Edit distance between the item and the closest part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def _edited(rng, text: str, edits: int) -> str:
    chars = list(text)
    for _ in range(edits):
        k = rng.randrange(len(chars))
        rng.choice((lambda: chars.insert(k, "x"), lambda: chars.pop(k), lambda: chars.__setitem__(k, "z")))()
    return "".join(chars)


def _sentence(rng, words: int) -> str:
    return " ".join("".join(rng.choice(("th", "er", "on", "ä", "ing", "re")) for _ in range(rng.randrange(1, 5)))
                    for _ in range(words))


def test_finds_every_copy_within_the_edit_budget(spark):
    rng = random.Random(5)
    items = [(i, _sentence(rng, rng.randrange(8, 40))) for i in range(12)]
    docs = []
    for d in range(90):
        _, item = items[d % 12]
        copy = _edited(rng, item, rng.randrange(0, 1 + len(item) // 7)).upper().replace(" ", "\n, ", 3)
        docs.append((d, f"{_sentence(rng, 60)} {copy} {_sentence(rng, 60)}" if d % 5 else _sentence(rng, 120)))
    docs += [(100, None), (101, ""), (102, items[0][1]), (103, items[0][1][2:])]
    items += [(50, None), (51, ""), (52, "short"), (53, items[0][1])]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id): r for r in found}
    for d, text in docs:
        for i, item in items:
            bare = _bare(item or "")
            allowed = int(len(bare) * 0.1)
            if len(bare) >= 5 and text is not None and _best_match(bare, _bare(text)) <= allowed:
                row = got.pop((d, i))
                assert _best_match(bare, _bare(text[row.start:row.end])) == row.edits <= allowed
    assert not got


def test_finds_short_items(spark):
    items = [(1, "Paris!"), (2, "What is the capital city"), (3, "yes"), (4, "nine words"), (5, "Name all the moons of Jupiter, please")]
    docs = [(10, "They went to paris by train."), (11, "what is teh capitol city of"), (12, "yes, nine wordz"), (13, "What a capital idea"),
            (14, "name al the moons of jupitr please"), (15, "nine wards"), (16, "p a r i s"), (17, "Parma")]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"), edit_rate=0.1)
    got = {(r.doc_id, r.item_id): r.edits for r in found.collect()}
    expected = {}
    for d, text in docs:
        for i, item in items:
            edits = _best_match(_bare(item), _bare(text))
            if len(_bare(item)) >= 5 and edits <= len(_bare(item)) // 10:
                expected[d, i] = edits
    assert got == expected


def test_banded_alignment_equals_full_alignment():
    rng = random.Random(3)
    for _ in range(60):
        item = bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 12)))
        text = bytes(rng.choice(b"abc") for _ in range(rng.randrange(0, 20)))
        cost, end = align(np.frombuffer(item, np.uint8), np.frombuffer(text, np.uint8), -len(item), len(item) + len(text) + 1)
        assert cost == _best_match(item, text) and 0 <= end <= len(text)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, start int")
    items = spark.createDataFrame([(1, "a benchmark question long enough")], "item_id long, text string")
    assert find_benchmark_items(none, items).count() == 0
    assert find_benchmark_items(spark.createDataFrame([(1, "x")], "doc_id long, text string"), items.limit(0)).count() == 0
