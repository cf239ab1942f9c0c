"""Find benchmark items in documents, also where characters were edited.

Texts are compared by their letters and digits in lower case. A copy with at
most k edits keeps all but k * q of the item's character q-grams, and those lie
on neighbouring diagonals (place in the text minus place in the item). So shared
q-grams are counted in overlapping bands of diagonals, bands with too few are
ruled out, and banded alignment decides the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8  # bytes in a q-gram, so that one fits a 64-bit number
# Items of fewer bytes are found by shorter q-grams, of which more survive an edit. Those below SHORT_Q can't be found.
SHORT, SHORT_Q = 4 * Q, 5
BLOCK_BYTES = 4 << 20  # most benchmark text that is sent to the tasks at once
CHUNK_BYTES = 1 << 20
_TABLE_BITS = 24

# Letters and digits; bytes from 0x80 belong to characters beyond ASCII.
_KEPT = np.zeros(256, dtype=bool)
_KEPT[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _qgrams(text: np.ndarray, q: int) -> np.ndarray:
    """Each run of q bytes, at most 8, as one number."""
    if len(text) < q:
        return np.empty(0, dtype=np.uint64)
    padded = np.append(text, np.zeros(8 - q, dtype=np.uint8))
    return np.ndarray(len(text) - q + 1, "<u8", padded, strides=(1,)) & np.uint64(2 ** (8 * q) - 1)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


@dataclass(frozen=True)
class Items:
    """Benchmark items with an index from q-gram to the places where items have it."""

    q: int
    ids: list
    texts: list[np.ndarray]
    edits: np.ndarray  # most edits allowed in each item
    shared: np.ndarray  # q-grams that a copy with so many edits still has
    grams: np.ndarray  # sorted
    item: np.ndarray
    place: np.ndarray

    @staticmethod
    def build(rows: list[tuple], edit_rate: float, q: int, least: int, below: float) -> "Items":
        """Those of `rows` with `least` letters and digits or more, but fewer than `below`."""
        kept = []
        for item_id, text in rows:
            data = np.frombuffer((text or "").lower().encode(), dtype=np.uint8)
            if least <= (bare := data[_KEPT[data]]).size < below:
                kept.append((item_id, bare))
        texts = [t for _, t in kept]
        size = np.array([len(t) for t in texts], dtype=np.int64)
        # More edits than this could leave no q-gram whole, and nothing to find the copy by.
        edits = np.minimum((size * edit_rate).astype(np.int64), size // q - 1)
        grams = np.concatenate([np.empty(0, np.uint64), *[_qgrams(text, q) for text in texts]])
        counts = size - q + 1
        item = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.argsort(grams, kind="stable")
        return Items(q, [i for i, _ in kept], texts, edits, size + 1 - (edits + 1) * q,
                     grams[order], item[order], place[order])


def align(item: np.ndarray, text: np.ndarray, first: int, width: int, anchored: bool = False) -> tuple[int, int]:
    """Fewest edits between `item` and a part of `text`, and where that part ends.

    Looks at `width` diagonals from `first` on. The part may start on any of
    them or, if `anchored`, only at the start of the text.
    """
    columns = np.arange(width)
    far = len(item) + width
    # Cell j stands for the end of row i at place first + i + j of the text.
    cost = np.abs(first + columns) if anchored else np.zeros(width, dtype=np.int64)
    cost[first + columns < 0] = far if anchored else 0
    padded = np.full(len(item) + width, -1, dtype=np.int16)
    low, high = max(0, first), min(len(text), first + len(padded))
    if high > low:
        padded[low - first:high - first] = text[low:high]
    skipped = np.full(width, far + 1)
    for i, symbol in enumerate(item.tolist()):
        skipped[:-1] = cost[1:] + 1
        cost = np.minimum(cost + (padded[i:i + width] != symbol), skipped)
        cost = np.minimum.accumulate(cost - columns) + columns
        if anchored and 0 <= -(first + i + 1) < width:  # the text's start: all of the item so far is missing
            cost[-(first + i + 1)] = i + 1
    cost[first + len(item) + columns > len(text)] = far
    best = int(np.argmin(cost))
    return int(cost[best]), first + len(item) + best


def _search(text: np.ndarray, item: int, hits: np.ndarray, items: Items) -> Iterator[tuple[int, int, int]]:
    """(start, end, edits) of copies of one item; `hits` are diagonals of shared q-grams."""
    edits, pattern = int(items.edits[item]), items.texts[item]
    step = edits + 1
    band = hits // step
    bands, counts = np.unique(np.concatenate([band, band - 1]), return_counts=True)
    done = -1
    for b in bands[counts >= items.shared[item]].tolist():
        start = max(0, b * step)
        if start <= done - len(pattern) // 2:
            continue
        same = text[start:(b + 2) * step + len(pattern)].tobytes().find(pattern.tobytes())
        if same >= 0:  # no edits: nothing to align
            done = start + same + len(pattern)
            yield start + same, done, 0
            continue
        cost, end = align(pattern, text, b * step, 2 * step)
        if cost > edits or end <= done:
            continue
        tail = text[max(0, end - len(pattern) - edits):end][::-1]
        _, length = align(pattern[::-1], tail, -edits, 2 * edits + 1, anchored=True)
        yield end - length, end, cost
        done = end


def _find(items: Items, table: np.ndarray, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item, start, end, edits) for every copy, places in characters of the text."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        part = data[offsets[row]:offsets[stop]]
        kept = np.flatnonzero(_KEPT[part])
        bare = part[kept]
        edges = np.searchsorted(kept, offsets[row:stop + 1] - offsets[row])
        grams = _qgrams(bare, items.q)
        at = np.flatnonzero(table[_slot(grams)])
        low = np.searchsorted(items.grams, grams[at], "left")
        count = np.searchsorted(items.grams, grams[at], "right") - low
        # One entry for each place in an item that has the q-gram found at `at`.
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        entry = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        at = np.repeat(at, count)
        doc = np.searchsorted(edges, at, "right") - 1
        pair = doc * len(items.ids) + items.item[entry]
        # Only pairs that occur are counted, however many documents and items there are.
        enough, shared = np.unique(pair, return_counts=True)
        enough = enough[shared >= items.shared[enough % len(items.ids)]]
        if len(enough):
            chosen = np.isin(pair, enough)
            pair, diagonal = pair[chosen], (at - edges[doc] - items.place[entry])[chosen]
            order = np.argsort(pair, kind="stable")
            pair, diagonal = pair[order], diagonal[order]
            for p in enough.tolist():
                d, item = divmod(p, len(items.ids))
                hits = diagonal[np.searchsorted(pair, p):np.searchsorted(pair, p, "right")]
                for start, end, cost in _search(bare[edges[d]:edges[d + 1]], item, hits, items):
                    # Count characters, not bytes, up to the first and last matched one.
                    begin = int(offsets[row + d] - offsets[row])
                    chars = [int(np.count_nonzero((part[begin:kept[edges[d] + k] + extra] & 0xC0) != 0x80))
                             for k, extra in ((start, 0), (end - 1, 1))]
                    yield row + d, item, chars[0], chars[1], cost
        row = stop


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, *, edit_rate: float = 0.1,
                         id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every copy of a benchmark item in `docs`: (id, item id, start, end, edits).

    Letters and digits count, in lower case; a copy may differ in up to
    `edit_rate` of the item's bytes, but in no more than size // Q - 1 of them
    (size // SHORT_Q - 1 below SHORT bytes), which only binds above the default rate.
    Places are characters of the lower-cased text, the end exclusive. Items with fewer than SHORT_Q such
    bytes, null ones included, are too short to tell from chance; null texts hold nothing. Overlapping
    copies of one item are one. Repeated documents or items are reported each.

    The benchmark goes to the tasks in blocks of about BLOCK_BYTES, each
    matched against all documents: one pass each, and all blocks in the driver's memory.
    """
    spark = docs.sparkSession
    rows = docs.select(id_col, F.col(text_col).cast("string").alias("_text"))
    wanted = benchmark.select(F.col(item_id_col), F.col(item_text_col).cast("string").alias("_text"))
    total = wanted.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    doc_type, item_type = rows.schema[id_col].dataType, wanted.schema[item_id_col].dataType
    schema = (f"`{id_col}` {doc_type.simpleString()}, `{item_id_col}` {item_type.simpleString()}, "
              "start bigint, end bigint, edits bigint")

    def matches(block: int) -> DataFrame:
        own = wanted.where(F.pmod(F.xxhash64("_text"), F.lit(blocks)) == block)
        texts = [tuple(r) for r in own.collect()]
        indexes = [Items.build(texts, edit_rate, Q, SHORT, math.inf), Items.build(texts, edit_rate, SHORT_Q, SHORT_Q, SHORT)]
        shared = spark.sparkContext.broadcast([items for items in indexes if items.ids])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = [np.zeros(1 << _TABLE_BITS, dtype=bool) for _ in shared.value]
            for items, table in zip(shared.value, tables):
                table[_slot(items.grams)] = True
            for batch in batches:
                for items, table in zip(shared.value, tables):
                    if not (found := list(_find(items, table, batch.column(1)))):
                        continue
                    at, item, start, end, edits = (pa.array(x, pa.int64()) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(at), pa.array(items.ids).take(item), start, end, edits],
                                                     names=[id_col, item_id_col, "start", "end", "edits"])

        return rows.mapInArrow(run, schema)

    return reduce(DataFrame.union, [matches(b) for b in range(blocks)])
