"""Connected components against a search from every node."""

from __future__ import annotations

import random

from shoplens.llm.components import connected_components


def test_chains_stars_and_random_links(spark):
    rng = random.Random(9)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(900, 1), (7, 7), (None, 3)]
    links += [(rng.randrange(1000, 1150), rng.randrange(1000, 1150)) for _ in range(90)]
    links += links[:5]
    rng.shuffle(links)
    near: dict[int, set] = {}
    for a, b in links:
        if a is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for node in sorted(near):
        stack = [node] if node not in expected else []
        while stack:
            at = stack.pop()
            if at not in expected:
                expected[at] = node
                stack += near[at]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(expected) and dict(map(tuple, got)) == expected


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
