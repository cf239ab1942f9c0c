"""Archives: an exact round trip, and records that other readers can parse."""

from __future__ import annotations

import base64
import gzip
import hashlib

from shoplens.llm.warc import read_records, write_archives
from shoplens.llm.workspace import Workspace


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip(spark):
    rows = [(i, f"http://host/{i}", f"<p>{i % 40}</p>" * (i % 5)) for i in range(200)]
    rows += [(900, None, None), (901, "http://a b\r\n/é", "é\r\n\r\nbody\r\n\r\n"), (902, "", "x" * 300_000), (903, "u", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as offset").repartition(3)
    path = Workspace(spark, "test").folder("archives")
    index = write_archives(pages, path)
    got = {r.page_id: r for r in read_records(index, path).collect()}
    first: dict[bytes, int] = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault((html or "").encode(), i)
    assert len(got) == len(rows)
    for i, url, html in rows:
        payload, r = (html or "").encode(), got[i]
        original = first[payload]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), _digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert (None if r.payload is None else bytes(r.payload)) == (payload if original == i else None)
    assert got[901].url == "http://a%20b%0D%0A/é"

    some = read_records(index.where("page_id in (3, 902)"), path).collect()
    assert {r.page_id for r in some} == {3, 902}
    r = index.where("page_id = 901").first()
    with open(f"{path.removeprefix('file://')}/{r.file}", "rb") as archive:
        archive.seek(r.offset)
        assert gzip.decompress(archive.read(r.length)).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_small_payloads_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (3, "u", "longer"), (4, "u", "longer")], "page_id long, url string, html string")
    path = Workspace(spark, "test").folder("archives")
    kinds = {r.page_id: r.record_type for r in write_archives(pages, path, min_revisit_bytes=5).collect()}
    assert kinds == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    path = Workspace(spark, "test").folder("archives")
    assert read_records(write_archives(pages.limit(0), path), path).count() == 0
