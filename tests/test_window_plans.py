"""Both plans for sliding counts give the same rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from shoplens.functions.timebins import duration_us
from shoplens.operators.windows import count_panes, sliding_count, top_of_panes, windows_of_panes
from shoplens.plans import behavior, shoppers


@pytest.mark.parametrize("size,slide", [("10 minutes", "5 seconds"), ("1 day", "1 hour"), ("26 hours", "13 hours"), ("10 seconds", "10 seconds")])
def test_pane_plan_equals_expanded_windows(spark, size, slide):
    rng = random.Random(size)
    # Events cluster around midnight, where the running totals are cut.
    midnight = datetime(2025, 11, 11, tzinfo=timezone.utc)
    rows = [(rng.choice(("a", "b", None)), midnight + timedelta(seconds=rng.choice((0, 1, 5, 700, 86400)) * rng.choice((-1, 1)) + rng.random()))
            for _ in range(60)] + [("a", midnight), ("a", midnight)]
    events = spark.createDataFrame(rows, "key string, ts timestamp")
    for keys in ([], ["key"]):
        panes, expanded = (sorted(map(tuple, sliding_count(events, "ts", size, slide, keys, plan=plan).collect()), key=str)
                           for plan in ("panes", "window"))
        assert panes == expanded


@pytest.mark.parametrize("size,slide", [("10 minutes", "5 seconds"), ("10 seconds", "5 seconds")])
def test_largest_counts_of_a_window_without_sorting_all(spark, size, slide):
    rng = random.Random(size)
    midnight = datetime(2025, 11, 11, tzinfo=timezone.utc)
    rows = [(rng.choice((None, *"aaabbcdefghijkl")), midnight + timedelta(seconds=rng.randrange(-900, 900))) for _ in range(400)]
    events = spark.createDataFrame(rows, "key string, ts timestamp")
    size_us, slide_us = duration_us(size), duration_us(slide)
    counts = sliding_count(events, "ts", size, slide, ["key"], name="n", plan="window").collect()
    got = top_of_panes(count_panes(events, "ts", slide, ["key"]), size_us, slide_us, "key", 3, "n").collect()
    assert set(got) <= set(counts) and len(set(got)) == len(got)
    by_end = defaultdict(list)
    for row in counts:
        by_end[row.window_end].append(row.n)
    needed = {row for row in counts if row.n >= sorted(by_end[row.window_end])[-3:][0]}
    assert needed <= set(got)
    if size == "10 minutes":
        assert len(got) < 0.8 * len(counts)


def test_only_windows_with_a_touched_pane(spark):
    at = duration_us("1 day")
    panes = spark.createDataFrame([("a", at, 2, False), ("a", at + 20_000_000, 1, True), ("b", at, 5, False)],
                                  "key string, _pane long, _n long, new boolean")
    got = windows_of_panes(panes, 30_000_000, 10_000_000, ["key"], "n", touched="new").collect()
    assert sorted((r.key, r.window_end.timestamp() - at / 1e6, r.n) for r in got) == [("a", 30, 3), ("a", 40, 1), ("a", 50, 1)]


def test_rows_are_counted_before_they_are_put_into_windows(spark, capsys):
    events = spark.createDataFrame([("a", datetime(2025, 11, 11, tzinfo=timezone.utc))], "key string, ts timestamp")
    sliding_count(events, "ts", "10 seconds", "5 seconds", ["key"]).explain()
    before_shuffle = capsys.readouterr().out.rsplit("Exchange", 1)[1]
    assert "HashAggregate" in before_shuffle and "Expand" not in before_shuffle and "Generate" not in before_shuffle


def test_new_events_and_totals_are_added_up_at_once(spark, capsys):
    at = datetime(2025, 11, 11, tzinfo=timezone.utc)
    events = spark.createDataFrame([(1, 5, 7, "pv", at), (1, 6, 7, "buy", at), (1, 6, 7, None, at), (None, 6, 7, "pv", at)],
                                   "user_id long, item_id long, category_id int, behavior string, ts timestamp")
    known = shoppers.add_up(shoppers.single_totals(events))
    known.explain()
    assert capsys.readouterr().out.count("HashAggregate") == 2
    assert [tuple(r)[0:2] + tuple(r)[4:] for r in known.collect()] == [(1, 7, 1, 1)]


def test_repeat_visits_read_and_shuffle_all_views_once(spark, capsys):
    views = spark.createDataFrame([(1, "pv", datetime(2025, 11, 11, tzinfo=timezone.utc))], "user_id long, behavior string, ts timestamp")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else reuse shows only once the query has run
    try:
        behavior.repeat_visits(views).explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    plan = capsys.readouterr().out
    assert plan.count("Scan ExistingRDD") == 1 and plan.count("ReusedExchange") == 2
