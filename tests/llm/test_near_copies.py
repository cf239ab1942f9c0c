"""Near-copy classes against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from shoplens.llm import near_copies
from shoplens.llm.near_copies import join_near_copies


def _shingles(text: str | None, n: int) -> frozenset:
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return frozenset()
    n = min(n, len(words))
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1))


def _brute_force(rows, n: int, percent: int) -> dict:
    sets = {i: _shingles(t, n) for i, t in rows}
    component = {i: i for i in sets}

    def find(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                component[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def _family(rng, ids, length, edits):
    """Copies of one invented text, each with some words replaced."""
    base = [f"w{rng.randrange(4000)}" for _ in range(length)]
    for i in ids:
        words = list(base)
        for _ in range(rng.randrange(edits + 1)):
            words[rng.randrange(length)] = f"x{rng.randrange(60)}"
        yield i, " ".join(words)


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_matches_comparison_of_all_pairs(spark, words, percent):
    rng = random.Random(words)
    rows = [*_family(rng, range(100, 220), 130, 7), *_family(rng, range(300, 340), 30, 2),
            *_family(rng, range(400, 430), 11, 1), *_family(rng, range(500, 520), 600, 30)]
    # Chains: each text differs a little from the one before it.
    chain = [f"c{k}" for k in range(80)]
    for i in range(600, 625):
        chain[(i * 7) % 80] = f"n{i}"
        rows.append((i, " ".join(chain)))
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One "), (6, "one two"), (7, "Ünit two three"),
             (8, "ünit two three"), (9, rows[0][1]), (10, rows[0][1].upper())]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in join_near_copies(docs, words=words, percent=percent).collect()}
    assert got == _brute_force(rows, words, percent)


def test_low_similarity_joins_sets_of_unlike_sizes(spark):
    # Pairs of texts, the first of each within the second.
    rows = [(100 * size + k, " ".join(f"t{size}x{i}" for i in range(n)))
            for size in range(2, 12) for k, n in enumerate((size, 2 * size - 1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_near_copies(docs, words=1, percent=50).collect()}
    assert got == _brute_force(rows, 1, 50)


@pytest.mark.parametrize("copies", [60, 120])
def test_groups_that_resemble_each_other_take_few_links(spark, monkeypatch, copies):
    rng = random.Random(copies)
    # Two invented texts that share most of their words but are no near copies, and copies of each.
    base = [f"w{i}" for i in range(150)]
    other = base[:115] + [f"v{i}" for i in range(35)]
    rows = []
    for i in range(2 * copies):
        words = list(other if i % 2 else base)
        words[rng.randrange(150)] = f"x{rng.randrange(40)}"
        rows.append((i, " ".join(words)))
    links = []
    join = near_copies._links
    monkeypatch.setattr(near_copies, "_links", lambda *args: links.append(join(*args)) or links[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_near_copies(docs).collect()}
    assert got == _brute_force(rows, 5, 80)
    assert len({component for _, component in got.values()}) == 2
    assert links[0].count() < 12 * copies


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, node long, key string, component_id int")
    result = join_near_copies(docs)
    assert result.columns == ["doc_id", "n_shingles", "component_id"]
    assert result.count() == 0
