"""Patterns of several steps, lookups and joins in time against a plain search."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components
from shoplens.operators.intervals import interval_join
from shoplens.operators.running import running_max
from shoplens.operators.sequences import at_once, in_time
from shoplens.plans import marketing, operations

T0 = datetime(2025, 11, 10, tzinfo=timezone.utc)


def _events(seed: int, n: int = 400, span: int = 900) -> list[tuple[int, str, int]]:
    """(user, kind, second), with a busy user, ties and repeats."""
    rng = random.Random(seed)
    return [(min(rng.randrange(4), rng.randrange(4)), rng.choice("abcx"), rng.randrange(span)) for _ in range(n)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "user long, kind string, s long").select("user", "kind", F.timestamp_seconds(F.col("s") + int(T0.timestamp())).alias("ts"))


def _seconds(value) -> int | None:
    return value and int(value.timestamp() - T0.timestamp())


def _sorted(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("within, bucket", [(20, "1 second"), (20, "1 hour"), (200, "1 minute")])
def test_three_steps_in_time(spark, within, bucket):
    rows = _events(within)
    steps = {name: F.col("kind") == kind for name, kind in (("a", "a"), ("b", "b"), ("c", "c"))}
    got = in_time(_frame(spark, rows), ["user"], "ts", steps, f"{within} seconds", bucket).collect()
    expected = []
    for user, kind, start in rows:
        if kind == "a":
            path = [start]
            for step in "bc":
                later = [s for u, k, s in rows if (u, k) == (user, step) and path[-1] is not None and path[-1] <= s < start + within]
                path.append(min(later, default=None))
            expected.append((user, *path))
    assert any(None not in row for row in expected)
    assert _sorted((r.user, *map(_seconds, (r.a, r.b, r.c))) for r in got) == _sorted(expected)


def test_three_steps_at_once(spark):
    rows = _events(5, 1500)
    got = at_once(_frame(spark, rows), ["user"], "ts", ["kind"], [F.col("kind") == k for k in "aab"],
                  ["2 seconds", "5 seconds"], "10 seconds").collect()
    expected = []
    for user in range(4):
        own = sorted((s, k) for u, k, s in rows if u == user)
        expected += [(user, s0, s1, s2) for (s0, k0), (s1, k1), (s2, k2) in zip(own, own[1:], own[2:])
                     if k0 + k1 + k2 == "aab" and s1 - s0 < 2 and s2 - s1 < 5]
    assert expected and _sorted((r.user, *map(_seconds, (*r.earlier_ts, r.ts))) for r in got) == _sorted(expected)


@pytest.mark.parametrize("how", ["full", "left"])
@pytest.mark.parametrize("lower, upper", [(-5, 5), (-5, 0), (3, 90), (0, 0)])
def test_interval_join(spark, lower, upper, how):
    left, right = _events(1, 120), _events(2, 120)
    frame = lambda rows, *names: _frame(spark, rows).toDF("user", *names)
    got = interval_join(frame(left, "lk", "lt"), frame([*right, (None, "a", 1)], "rk", "rt"), "user", "lt", "rt",
                        f"{lower} seconds", f"{upper} seconds", how).collect()
    meets = lambda l, r: l[0] == r[0] and lower <= r[2] - l[2] <= upper
    expected = [(*l, *r[1:]) for l in left for r in right if meets(l, r)]
    expected += [(*l, None, None) for l in left if not any(meets(l, r) for r in right)]
    if how == "full":
        expected += [(r[0], None, None, *r[1:]) for r in right if not any(meets(l, r) for l in left)]
    assert _sorted((r.user, r.lk, _seconds(r.lt), r.rk, _seconds(r.rt)) for r in got) == _sorted(expected)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_running_max(spark, width):
    rng = random.Random(width)
    rows = [(rng.choice("ab"), rng.randrange(-50, 50), rng.choice([None, *range(100)])) for _ in range(200)]
    got = running_max(spark.createDataFrame([*rows, (None, 1, 99)], "k string, at long, v long"), ["k"], F.col("at"), F.col("v"), width, "top")
    expected = [(k, at, v, max((w for j, b, w in rows if j == k and b <= at and w is not None), default=None)) for k, at, v in rows]
    assert _sorted(map(tuple, got.collect())) == _sorted(expected)


def test_installs_find_clicks_of_earlier_stretches(spark):
    rows = [("u", "CLICK", "b", 0), ("u", "CLICK", "a", 0), ("u", "CLICK", None, 50), ("u", "INSTALL", None, 90_000), ("u", "INSTALL", "c", 0),
            ("u", "INSTALL", "c", 0), ("v", "INSTALL", "c", 5), ("v", "CLICK", "c", 6), (None, "CLICK", "c", 1), ("u", "Install", "c", 7)]
    events = spark.createDataFrame(rows, "user_id string, behavior string, channel string, s long").selectExpr("*", "timestamp_seconds(s) AS ts")
    got = marketing.install_attribution(events, stretch="1 minute").selectExpr(
        "user_id", "unix_seconds(install_ts)", "install_channel", "click_channel", "unix_seconds(click_ts)").collect()
    assert _sorted(map(tuple, got)) == _sorted([("u", 90_000, None, "a", 0), ("u", 0, "c", "a", 0), ("v", 5, "c", None, None)])


def test_lateness_over_stretches_of_lines(spark):
    lines = [(100 * i, "receipt", f"t,wechat,{s}") for i, s in enumerate((10, 12, 9, 12, 13))] + [(7, "receipt", "t,wechat"), (8, "other", "1,2,3")]
    for stretch in (1, 250, 10_000):
        got = operations.feed_lateness(spark.createDataFrame(lines, "line_id long, source string, value string"), stretch).collect()
        assert {tuple(r) for r in got} == {("receipt", 0, 4), ("receipt", 3, 1)}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 170)] + [(500, i) for i in range(501, 600)] + [(900, 1), (7, 7), (None, 3), (900, 1)]
    links += [(rng.randrange(1000, 1150), rng.randrange(1000, 1150)) for _ in range(90)]
    group = {n: n for link in links if None not in link and link[0] != link[1] for n in link}
    for _ in group:  # the smallest number spreads by one link a turn
        for a, b in links:
            if a in group and b in group and a != b:
                group[a] = group[b] = min(group[a], group[b])
    got = connected_components(spark.createDataFrame(rng.sample(links, len(links)), "a long, b long")).collect()
    assert len(got) == len(group) and dict(map(tuple, got)) == group
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
