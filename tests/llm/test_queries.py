"""Every column of the ready-made corpus jobs against plain Python, on one small folder.

All texts, URLs and credentials here are made up for the test.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken

from shoplens.llm import queries
from shoplens.llm.bpe import PATTERN, read_ranks

SPACE = re.compile("[\x20\x09-\x0d]+")


def _sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def _words(text: str | None) -> list[str]:
    return [word for word in SPACE.split(text or "") if word]


def _documents() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    names = [f"{a}{b}" for a in ("wor", "hou", "Tré", "ein", "läu", "日本") for b in ("d", "se", "ft", "er", "42", "s's")]
    text = lambda n: " ".join(rng.choices(names, k=n))
    texts = [text(rng.randrange(1, 160)) for _ in range(40)]
    passage = text(70)
    texts += [f"{text(20)} {passage} {text(9)}", f"{passage} {text(30)}", f"{text(5)}\n{passage}"]  # a common passage
    texts += [texts[3], texts[3].replace(" ", "\t "), texts[3] + "\r\n", texts[5].upper()]  # copies
    long = text(120)
    texts += [long, long + " more", "first " + long, long.replace(" ", "  ")]  # near copies
    texts += [None, "", " \n\t", "one", "one two", "one  two", "   ", "x" * 3000, "a b " * 400]
    texts += ["password=hunter22x and AKIA" + "Q" * 16, "é\U0001f600 Token : 'abcdefgh' " + "0a" * 20, "secret=short"]
    order = list(range(1, len(texts) + 1))
    rng.shuffle(order)
    return list(zip(order, texts))


DOCUMENTS = _documents()
BENCHMARK = ["house word more first", "one two Trése läuer", None, ""]
URLS = [None, "", "no host", "http://a.NET/x", "https://example.net/en/page?q=1", "https://www.example.net/de/", "http://example.com/de/x#y",
        "http://example.com/de", "ftp://shop.org/fr/a", "http://org/fr/", "http://myexample.com/de/x", "http://x.org?/fr/", "//net/", "http://planet/a"]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": ([(i, t, ("en", "de")[i % 2], f"web/src{i % 3}") for i, t in DOCUMENTS], "doc_id long, text string, lang string, source string"),
        "benchmark": (list(enumerate(BENCHMARK)), "item_id long, text string"),
        "pages": ([(i, url, (None, "", "<p>é</p>", "<p>é</p>", f"<b>{i}</b>")[i % 5]) for i, url in enumerate(URLS)],
                  "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _rows(df, *columns: str) -> list[tuple]:
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_exact_duplicates(spark, root):
    plain = {i: SPACE.sub("", text or "") for i, text in DOCUMENTS}
    groups = defaultdict(list)
    for i, text in DOCUMENTS:
        groups[plain[i]].append((-len(text or ""), i))
    expected = [(i, min(groups[t])[1], len(groups[t]), min(groups[t])[1] == i, _sha(t)) for i, t in plain.items()]
    assert _rows(queries.deduplicate_exact(spark, root), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(expected)


def test_shards(spark, root):
    rows = queries.shard_documents(spark, root).collect()
    texts = dict(DOCUMENTS)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert 0 <= r.shard < 8 and r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert any(r.grown_shard == 8 for r in rows)


def test_repeated_passages(spark, root):
    first = {}
    windows = {i: [tuple(words[at:at + 50]) for at in range(len(words) - 49)] for i, words in ((i, _words(t)) for i, t in DOCUMENTS)}
    for i in sorted(windows):
        for window in windows[i]:
            first.setdefault(window, i)
    expected = []
    for i, text in DOCUMENTS:
        words = _words(text)
        gone = {at + k for at, window in enumerate(windows[i]) if first[window] < i for k in range(50)}
        expected.append((i, len(words), len(gone), _sha(" ".join(w for at, w in enumerate(words) if at not in gone))))
    assert sum(row[2] > 0 for row in expected) > 3
    assert _rows(queries.remove_repeated_passages(spark, root), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(expected)


def test_near_copies(spark, root):
    def shingles(text):
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[at:at + 3]) for at in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(text) for i, text in DOCUMENTS}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert len(links) > 5
    assert _rows(queries.join_near_copies(spark, root), "doc_id", "n_shingles", "component_id") == sorted(
        (i, len(sets[i]), label[i]) for i in sets)


def test_tokens(spark, root):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for i, text in DOCUMENTS:
        ids = encoding.encode_ordinary(text or "")
        expected.append((i, len(ids), _sha(",".join(map(str, ids))), _sha(text or "")))
    assert _rows(queries.tokenize_documents(spark, root), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected)


def test_resampling(spark, root):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]

    docs = {i: features(text) for i, text in DOCUMENTS}
    source = Counter(b for _, found in docs.values() for b in found)
    target = Counter(b for text in BENCHMARK for b in features(text)[1])
    s_all, t_all = source.total(), target.total()
    scored = {}
    for i, (n_words, found) in docs.items():
        gains = [math.floor(1000 * math.log((target[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(_sha(f"7:{i}")[:8], 16)
        scored[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((i for i in docs if docs[i][0] >= 20), key=lambda i: (-scored[i][2], i))
    rank = {i: at + 1 for at, i in enumerate(able[:25 * len(able) // 100])}
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in queries.resample_to_benchmark(spark, root).collect()}
    assert got == {i: (*scored[i], rank.get(i)) for i in docs}


def test_archives(spark, root):
    payloads = {i: ((None, "", "<p>é</p>", "<p>é</p>", f"<b>{i}</b>")[i % 5] or "").encode() for i in range(len(URLS))}
    first = {}
    for i, payload in payloads.items():
        first.setdefault(payload, i)
    got = {tuple(r) for r in queries.warc_round_trip(spark, root).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()}
    assert got == {(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[p] == i else "revisit",
                    None if first[p] == i else first[p]) for i, p in payloads.items()}


def test_secrets(spark, root):
    kinds = (("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32))
    got = {r.doc_id: r for r in queries.scan_secrets(spark, root).collect()}
    assert sorted(got) == sorted(i for i, _ in DOCUMENTS)
    for i, text in DOCUMENTS:
        found = sorted((m.start(), at, f"{kind}:{m.start()}:{m.end()}") for at, (kind, pattern, group, least) in enumerate(kinds)
                       for m in pattern.finditer(text or "") if len(m[group]) >= least)
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(at == k for _, at, _ in found) for k in range(3)]
        assert got[i].base_sha256 == _sha(",".join(span for *_, span in found))
        assert {span for *_, span in found} <= set(got[i].spans.split(","))


def test_urls(spark, root):
    rules = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
    labelled = spark.createDataFrame([(f"http://{name}{i}.info/a", int(name == "planet")) for name in ("planet", "garden") for i in range(20)],
                                     "url string, blocked int")
    got = {r.page_id: r for r in queries.filter_urls(spark, root, labelled).collect()}
    assert sorted(got) == list(range(len(URLS)))
    for i, url in enumerate(URLS):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, verdict) for h, p, verdict in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "block" if got[i].score >= 0.5 else "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict)
    assert got[URLS.index("http://planet/a")].verdict == "block"  # by the model
