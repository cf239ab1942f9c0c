"""Budgets and selections of the source mix."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from shoplens.llm.mixing import leaf_budgets, mix

LEVELS = ("domain", "lang", "source")


def _fill(budget, children):
    """Share a budget by weight; what one child can't hold goes to the others. children: name -> (weight, capacity)."""
    got = dict.fromkeys(children, 0.0)
    open_ = {k for k, (w, c) in children.items() if w > 0 and c > 0}
    while open_ and budget > 1e-9:
        total = sum(children[k][0] for k in open_)
        share = {k: min(children[k][1] - got[k], budget * children[k][0] / total) for k in open_}
        for k, s in share.items():
            got[k] += s
        budget -= sum(share.values())
        open_ = {k for k in open_ if children[k][1] - got[k] > 1e-9}
    return got


def _budgets(supply, weights, budget, epochs):
    def weight(level, value):
        return weights.get(LEVELS[level], {}).get(value, 1.0)

    def capacity(prefix):
        return sum(t * epochs for leaf, t in supply.items() if leaf[:len(prefix)] == prefix
                   and all(weight(k, leaf[k]) > 0 for k in range(3)))

    shares = {(): budget}
    for level in range(3):
        nxt = {}
        for parent, b in shares.items():
            names = {leaf[:level + 1] for leaf in supply if leaf[:level] == parent}
            nxt |= _fill(b, {n: (weight(level, n[-1]), capacity(n)) for n in names})
        shares = nxt
    return shares


SUPPLY = {("web", "en", "a"): 1000, ("web", "en", "b"): 10, ("web", "de", "c"): 50, ("web", None, "a"): 5,
          ("books", "en", "d"): 30, ("books", "de", "e"): 0, ("forum", "en", "f"): 400, ("forum", "fr", "g"): 400}


@pytest.mark.parametrize("budget,epochs", [(500, 1), (500, 4), (1900, 1), (5000, 2), (0, 1)])
@pytest.mark.parametrize("weights", [{}, {"domain": {"books": 5.0, "web": 2.0}, "lang": {"de": 3.0}, "source": {"b": 0.0}}])
def test_shortages_go_to_siblings_before_ancestors(spark, budget, epochs, weights):
    supply = spark.createDataFrame([(*k, v) for k, v in SUPPLY.items()], "domain string, lang string, source string, tokens long")
    got = {(r.domain, r.lang, r.source): r.budget
           for r in leaf_budgets(supply, weights, budget, max_epochs=epochs).collect()}
    expected = _budgets(SUPPLY, weights, budget, epochs)
    assert got == {k: pytest.approx(v, abs=1e-6) for k, v in expected.items()}


def test_a_long_document_is_taken_when_it_brings_the_leaf_closer(spark):
    # One document has most of the leaf's words, so stopping before it would miss most of the budget.
    rows = [(i, "w " * (900 if i == 7 else 10), "web", "en", "s") for i in range(11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    for seed in range(4):
        assert 7 in {r.doc_id for r in mix(docs, {}, budget_share=0.8, seed=seed).collect()}


def test_selection_fills_each_leaf(spark):
    rows = [(i, "w " * (1 + i % 7), ("web", "books")[i % 10 == 0], "en", f"s{i % 3}", 9) for i in range(600)]
    rows += [(1000, None, "web", None, None, 9), (1001, "", "web", "en", "s0", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, epoch int")
    got = mix(docs, {"domain": {"books": 1.0, "web": 1.0}}, max_epochs=3, seed=4).collect()
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    supply, used, times = Counter(), Counter(), defaultdict(list)
    for i, _, *leaf, _ in rows:
        supply[tuple(leaf)] += size[i]
    for r in got:
        used[r.domain, r.lang, r.source] += size[r.doc_id]
        times[r.doc_id].append(r.epoch)
    expected = _budgets(dict(supply), {"domain": {"books": 1.0, "web": 1.0}}, sum(supply.values()), 3)
    for leaf, budget in expected.items():
        assert abs(used[leaf] - budget) <= 4  # half of the longest document
    # An epoch starts only when the one before it is complete.
    assert all(sorted(t) == list(range(len(t))) for t in times.values())
    assert mix(docs.limit(0), {}).count() == 0
