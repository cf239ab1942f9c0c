"""URL parsing, rules, and the model's accuracy on held-out URLs."""

from __future__ import annotations

import random

from shoplens.llm.url_filter import Rule, judge, train

RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"))


def test_rules_and_parsing(spark):
    cases = {
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://x.net?/": ("x.net", "", None, "allow"),
        "x.net/": ("", "", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
        "http://ÄB.com/a\nb#c": ("Äb.com", "/a\nb", None, "allow"),
        "": ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "x", "y") for u in cases] + [(None, "x", "y")], "url string, host string, features string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge(urls, RULES, None).collect()}
    assert got == {**cases, None: ("", "", None, "allow")}


def test_model_learns_from_labelled_urls(spark):
    rng = random.Random(2)
    words = ("news", "shop", "garden", "music", "city", "maps")

    def url(bad):
        host = rng.choice(words) + (rng.choice(("-casino", "-pills", "poker")) if bad else "") + str(rng.randrange(99))
        return f"{host}.com", f"/{rng.choice(words)}/{rng.randrange(9999)}"

    rows = [(*url(i % 2), i % 2) for i in range(800)]
    model = train(spark.createDataFrame(rows[:600], "host string, path string, blocked int"))
    held_out = spark.createDataFrame([(f"http://{h}{p}", b) for h, p, b in rows[600:]], "url string, blocked int")
    judged = judge(held_out, (), model).collect()
    assert sum((r.verdict == "block") == bool(r.blocked) for r in judged) >= 190
    assert judge(held_out.limit(0), RULES, model).count() == 0


def test_one_label_gives_no_model(spark):
    assert train(spark.createDataFrame([("a.com", "/", 1), ("b.com", "/", 1)], "host string, path string, blocked int")) is None
