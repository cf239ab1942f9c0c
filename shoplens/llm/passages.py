"""Remove passages of many words that an earlier document already has.

First, phrases are picked from every text so that two texts with a common
window of `window` words pick a common phrase. Phrases that recur in several
documents are compiled into Aho-Corasick automata, one for each shard of
documents with the phrases that occur there, and the shard's documents are
streamed through it to locate every occurrence. The windows around the
occurrences are then compared exactly across the corpus. Documents without any
recurring phrase share no window and skip these steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import bitmap
from shoplens.llm.words import Words, gram_hashes, mix, text_words
from shoplens.llm.workspace import Workspace

PHRASE = 8  # words
SHARD_BYTES = 8 << 20  # text that one task holds at once, unless one document is longer


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest value of every `size` consecutive ones."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def _picked(words: np.ndarray, window: int) -> np.ndarray:
    """Where the phrases start that are the smallest, by hash, of some window."""
    grams = gram_hashes(words, PHRASE)
    span = window - PHRASE + 1
    if len(grams) < span:
        return np.empty(0, dtype=np.int64)
    smallest = _slide(grams, span, np.minimum)
    edge = np.zeros(span - 1, dtype=np.uint64)
    return np.flatnonzero(_slide(np.concatenate([edge, smallest, edge]), span, np.maximum) == grams)


def _joined(words: Words, text: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The text's words joined by one space, and where each starts and ends there."""
    low, high = words.first[text], words.first[text + 1]
    starts, ends = words.starts[low:high], words.ends[low:high]
    if not len(starts):
        return b"", starts, ends
    sizes = ends - starts
    begin = np.cumsum(sizes + 1) - sizes - 1
    inside = np.zeros(ends[-1] - starts[0] + 2, dtype=np.int8)
    inside[starts - starts[0]] += 1
    inside[ends - starts[0] + 1] -= 1  # keeps one byte behind each word for the space
    joined = words.data[starts[0]:ends[-1]][np.cumsum(inside[:ends[-1] - starts[0]], dtype=np.int8) > 0].copy()
    joined[begin[1:] - 1] = 0x20
    return joined.tobytes(), begin, begin + sizes


def _phrases(window: int):
    """Rows (phrase, shard, first_id, last_id): hashes of the phrases picked in a slice of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, shard = (batch.column(i).to_numpy() for i in (0, 1))
            for row, words in text_words(batch.column(2)):
                found = [np.empty((3, 0), dtype=np.int64)]
                for i in range(len(words.first) - 1):
                    phrase = np.unique(gram_hashes(words.of(i), PHRASE)[_picked(words.of(i), window)]).view(np.int64)
                    found.append(np.stack([phrase, np.full(len(phrase), shard[row + i]), np.full(len(phrase), ids[row + i])]))
                phrase, part, own = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(phrase), pa.array(part.astype(np.int32)), pa.array(own)],
                                                 names=["phrase", "shard", "id"])
    return run


def _may_share(words: np.ndarray, window: int, bits: np.ndarray) -> bool:
    """Whether a text has a phrase that the bitmap passes."""
    at = _picked(words, window)
    return bool(len(at)) and bool(bitmap.holds(bits, bitmap.place(gram_hashes(words, PHRASE)[at])).any())


def _pack(window: int, recurring: Broadcast):
    """Split documents: those that may share a window go, compressed, by shard into `pack`.

    The others are done: their row has the id, the number of words and the text.
    """
    names = ["shard", "pack", "id", "n_words", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            shared, done = [], []
            for row, words in text_words(batch.column(2)):
                for i in range(len(words.first) - 1):
                    if _may_share(words.of(i), window, recurring.value):
                        shared.append(row + i)
                    else:
                        done.append((batch.column(0)[row + i].as_py(), len(words.of(i)), _joined(words, i)[0]))
            if done:
                ids, sizes, texts = zip(*done)
                yield pa.RecordBatch.from_arrays([
                    pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary()), pa.array(ids, pa.int64()),
                    pa.array(sizes, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], names=names)
            if shared:
                part = batch.take(shared)
                part = part.take(np.argsort(part.column(1).to_numpy(), kind="stable"))
                shard = part.column(1).to_numpy()
                edges = np.flatnonzero(np.diff(shard, prepend=shard[0] - 1, append=shard[-1] + 1)).tolist()
                packs = []
                for low, high in zip(edges, edges[1:]):
                    out = pa.BufferOutputStream()
                    own = part.slice(low, high - low).select([0, 2])
                    with pa.ipc.new_stream(out, own.schema, options=options) as writer:
                        writer.write_batch(own)
                    packs.append(out.getvalue().to_pybytes())
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard[edges[:-1]], pa.int32()), pa.array(packs, pa.binary()), pa.nulls(len(packs), pa.int64()),
                    pa.nulls(len(packs), pa.int64()), pa.nulls(len(packs), pa.string())], names=names)
    return run


def _unpack(packed: pa.Table) -> Iterator[tuple[int, Words, int]]:
    """(id, words of its slice, place in the slice) for every packed document."""
    for pack in packed.column("pack"):
        for batch in pa.ipc.open_stream(pack.as_buffer()):
            ids = batch.column(0).to_pylist()
            for row, words in text_words(batch.column(1)):
                for i in range(len(words.first) - 1):
                    yield ids[row + i], words, i


def _window_hashes(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every window, of 64 and 32 bits."""
    other = mix(words ^ np.uint64(0x5851F42D4C957F2D))
    return gram_hashes(words, window).view(np.int64), (gram_hashes(other, window) >> np.uint64(33)).view(np.int64)


def _automaton(docs: list[tuple[int, Words, int]], phrases: np.ndarray) -> ahocorasick.Automaton:
    """Automaton of the phrases with these hashes, spelled as the shard's documents have them."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    phrases = np.sort(phrases)
    spelled = np.zeros(len(phrases) + 1, dtype=bool)
    for _, words, i in docs:
        grams = gram_hashes(words.of(i), PHRASE).view(np.int64)
        place = np.searchsorted(phrases, grams)
        new = np.flatnonzero((np.append(phrases, 0)[place] == grams) & (place < len(phrases)) & ~spelled[place])
        if len(new):
            text, starts, ends = _joined(words, i)
            for k in new.tolist():
                # One character per byte, so that places are byte offsets.
                automaton.add_word(f" {text[starts[k]:ends[k + PHRASE - 1]].decode('latin-1')} ")
            spelled[place[new]] = True
    automaton.make_automaton()
    return automaton


def _locate(window: int):
    """Windows around every occurrence of the shard's phrases: (shard, h1, h2, first_id, last_id)."""
    def run(packed: pa.Table, phrases: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), dtype=np.int64)]
        docs = list(_unpack(packed)) if len(phrases) else []
        automaton = _automaton(docs, phrases.column("phrase").to_numpy())
        for own, words, i in docs if len(automaton) else ():
            hashes = words.of(i)
            if len(hashes) < window:
                continue
            text, _, ends = _joined(words, i)
            stops = [end for end, _ in automaton.iter(f" {text.decode('latin-1')} ")]
            if not stops:
                continue
            # A match ends with the space behind its last word; the space in front shifts it by one.
            last = np.searchsorted(ends, np.array(stops) - 1)
            near = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.add.at(near, np.maximum(last - window + 1, 0), 1)
            np.add.at(near, last - PHRASE + 2, -1)
            at = np.flatnonzero(np.cumsum(near)[:len(hashes) - window + 1] > 0)
            h1, h2 = _window_hashes(hashes, window)
            found.append(np.stack([h1[at], h2[at], np.full(len(at), own)]))
        h1, h2, own = np.concatenate(found, axis=1)
        order = np.lexsort((own, h2, h1))
        h1, h2, own = h1[order], h2[order], own[order]
        new = np.ones(len(own) + 1, dtype=bool)
        new[1:-1] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        edges = np.flatnonzero(new)
        first, last = edges[:-1], edges[1:] - 1
        shard = packed.column("shard")[0].as_py() if len(packed) else 0
        return pa.table({"shard": pa.array(np.full(len(first), shard), pa.int32()), "h1": h1[first],
                         "h2": pa.array(h2[first], pa.int32()), "first_id": own[first], "last_id": own[last]})
    return run


def _cut(window: int):
    """(id, n_words, n_removed, text) of the shard's documents without the windows that others have first."""
    def run(packed: pa.Table, windows: pa.Table) -> pa.Table:
        h1, h2, first = (windows.column(c).to_numpy() for c in ("h1", "h2", "first_id"))
        order = np.lexsort((h2, h1))
        h1, h2, first = h1[order], h2[order], first[order]
        rows = []
        for own, words, i in _unpack(packed):
            text, starts, ends = _joined(words, i)
            hashes = words.of(i)
            removed = 0
            if len(hashes) >= window and len(h1):
                own1, own2 = _window_hashes(hashes, window)
                at = np.searchsorted(h1, own1)
                at[at == len(h1)] = 0
                # Where first hashes collide, look on for the second.
                while len(wrong := np.flatnonzero((h1[at] == own1) & (h2[at] != own2) & (np.append(h1[1:], 0)[at] == own1))):
                    at[wrong] += 1
                cut = np.flatnonzero((h1[at] == own1) & (h2[at] == own2) & (first[at] < own))
                if len(cut):
                    cover = np.zeros(len(hashes) + 1, dtype=np.int64)
                    cover[cut] += 1
                    cover[cut + window] -= 1
                    kept = np.cumsum(cover[:-1]) == 0
                    removed = int(len(kept) - kept.sum())
                    text = b" ".join(text[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist()))
            rows.append((own, len(hashes), removed, text))
        ids, sizes, cuts, texts = zip(*rows) if rows else ((), (), (), ())
        return pa.table({"id": pa.array(ids, pa.int64()), "n_words": pa.array(sizes, pa.int64()),
                         "n_removed": pa.array(cuts, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string())})
    return run


def remove_repeated_passages(docs: DataFrame, *, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    A window is `window` consecutive words of one document, words being runs
    of anything but ASCII white space. Windows are judged on the texts as they
    are given. Ids are integers; rows that repeat an id count as one document,
    and a null id as the smallest integer. A null text has no words. Texts shorter than a window
    stay whole. An empty table gives no rows.

    Returns id, n_words, n_removed and text: the kept words joined by a space.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "passages")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_BYTES))
    own = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-2 ** 63))
    rows = docs.select(own.alias("id"), F.pmod(F.xxhash64(own), F.lit(shards)).cast("int").alias("shard"),
                       F.col(text_col).cast("string").alias("text"))

    # A phrase has at most one row per shard after the first step, however many documents have it.
    phrases = rows.mapInArrow(_phrases(window), "phrase bigint, shard int, id bigint").groupBy("phrase", "shard").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    everywhere = Window.partitionBy("phrase")
    recurring = work.land(phrases.withColumn("recurs", F.min("first_id").over(everywhere) < F.max("last_id").over(everywhere))
                          .where("recurs").select("phrase", "shard"), "phrases")

    bits = spark.sparkContext.broadcast(bitmap.build(recurring, "phrase"))
    split = work.land(rows.mapInArrow(
        _pack(window, bits), "shard int, pack binary, id bigint, n_words bigint, text string"), "split")
    packs = split.where("pack is not null").select("shard", "pack")
    windows = packs.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(
        _locate(window), "shard int, h1 bigint, h2 int, first_id bigint, last_id bigint")
    # A window has one row per shard, too. Only shards with a later document than the first need to know.
    first = F.min("first_id").over(Window.partitionBy("h1", "h2"))
    repeated = work.land(windows.withColumn("first_id", first).where("first_id < last_id").drop("last_id"), "windows")
    cut = packs.groupBy("shard").cogroup(repeated.groupBy("shard")).applyInArrow(
        _cut(window), "id bigint, n_words bigint, n_removed bigint, text string")
    whole = split.where("pack is null").select("id", "n_words", F.lit(0).cast("bigint").alias("n_removed"), "text")
    return cut.union(whole).withColumnRenamed("id", id_col)
