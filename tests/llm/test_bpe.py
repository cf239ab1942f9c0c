"""Byte-level BPE against the tiktoken library, and there and back."""

from __future__ import annotations

import os
import random
import time

import pyarrow as pa
import pytest
import tiktoken

from shoplens.llm import bpe, queries

FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_merges_like_the_library(ranks, library):
    rng = random.Random(5)
    signs = "abcdeinrst  \n\t'.,0123äéßñ中文字🙂  ́\x1c\x85ÿ"
    texts = ["", " ", "  x", "it's  we'll", "<|endoftext|>", "a" * 5000, " " * 3000 + "x", "\r\n\r\n", "x\n\n y"]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 200))) for _ in range(800)]
    texts += [chr(i) + "a " + chr(i) + chr(i) for i in range(0x3000) if not 0xD800 <= i < 0xE000]
    encoder = bpe.Encoder(ranks)
    for text, ids in zip(texts, encoder.encode(pa.array(texts)).to_pylist(), strict=True):
        assert ids == library.encode_ordinary(text), repr(text)


def test_texts_are_cut_where_no_piece_crosses(ranks, library, monkeypatch):
    monkeypatch.setattr(bpe, "SIDE_BY_SIDE", 3)
    monkeypatch.setattr(bpe, "KNOWN", 5)
    spaces = [" ", "  ", "\t", "\n", "\x1c", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u3000"]
    texts = [f"We said{a}{b}it's é{a}{b} 12 345 中{a}{b}times,{b}" for a in spaces for b in spaces]
    encoder = bpe.Encoder(ranks)
    for _ in range(2):
        assert encoder.encode(pa.array(texts)[3:]).to_pylist() == library.encode_ordinary_batch(texts[3:])


def test_a_long_piece_takes_little_time(ranks):
    tokens = {rank: token for token, rank in ranks.items()}
    started = time.time()
    ids = bpe.merge(b"abcdefghij" * 20_000, ranks)
    assert b"".join(tokens[i] for i in ids) == b"abcdefghij" * 20_000
    assert time.time() - started < 20


def test_odd_rows(spark, ranks, library):
    rows = [(1, None, 0), (2, "", 0), (None, "no id", 0), (4, "again", 0), (4, "again", 0), (5, "long word " * 200_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    expected = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows]
    key = lambda r: (r[0] or 0, len(r[2]))
    assert sorted([(r.doc_id, r.ids, bytes(r.bytes)) for r in got], key=key) == sorted(expected, key=key)
    assert bpe.decode(bpe.encode(docs.limit(0), ranks), ranks).count() == 0


def test_round_trip_of_documents(spark, data_dir, library):
    import hashlib

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    for row in queries.tokenize_documents(spark, f"{data_dir}/odd").collect():
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
