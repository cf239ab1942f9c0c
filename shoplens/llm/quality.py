"""Judge text quality by perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over runs of up to four
words. It is larger than the text, so it is never stored: all that the model
knows of a run of four words hangs on runs that share its third word. Texts are
stored as numbered words, which are read once for each slice of the third words.
The runs of a slice are dealt to tasks that count those of trusted text and judge
those of all texts. Only how often each pair of words was seen is kept from one
slice to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import Words, mix, text_words
from shoplens.llm.workspace import Workspace

ORDER = 4
# One in so many trusted documents isn't counted but sets the thresholds: a
# model knows the text it was counted on too well.
HELD_OUT = 10

# Each slice takes a pass over the words; more of them need less disk at a time. A power of two.
SLICES = 16
# A task packs so many words or runs at once.
_PACKED = 1 << 20
# A word that makes up one in so many of the trusted ones has a short code in packed tables.
_CODED = 1 << 22
# A word that makes up one in so many is common. Its runs are split by the word before it.
_COMMON = 200
_PARTS = 16

# Words are told apart by 48 bits of their hashes. These stand for what precedes
# and what ends a text, and for no word.
_START, _END, _NONE = np.uint64(1), np.uint64(2), np.uint64(0)

_PARCELS = "bucket int, kind string, data binary"


def _sequence(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(texts, where each ends, words) of texts one after another, each with ORDER - 1 starts and an end.

    Texts without words are left out.
    """
    sizes = np.diff(words.first)
    texts = np.flatnonzero(sizes)
    sizes = sizes[texts]
    ends = np.cumsum(sizes + ORDER)
    sequence = np.full(int((sizes + ORDER).sum()), _START)
    sequence[ends - 1] = _END
    sequence[np.arange(len(words.hashes)) + np.repeat(ends - 1 - np.cumsum(sizes), sizes)] = words.hashes >> np.uint64(16)
    return texts, ends, sequence


def _runs(sequence: np.ndarray, number: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """(place of the third word, ORDER rows of words) of the runs in a slice."""
    third = np.flatnonzero((_slice_of(sequence[:-1], shift) == number) & (sequence[:-1] != _END) & (sequence[1:] != _START))
    return third, np.stack([sequence[third + k] for k in range(2 - ORDER, 2)])


def _slice_of(word: np.ndarray, shift: int) -> np.ndarray:
    return (word >> np.uint64(shift)) & np.uint64(SLICES - 1)


def _even_shift(common: dict[int, int]) -> int:
    """The bits of words by which common ones (word: count) are spread most evenly over the slices."""
    words, n = np.array(list(common), dtype=np.uint64), list(common.values())
    return min(range(16, 45), key=lambda shift: np.bincount(_slice_of(words, shift).astype(np.int64), n, 1).max())


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of one of each, count) of equal numbers."""
    order = np.argsort(ids)
    ids = ids[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[:len(ids)])
    return order[starts], np.diff(np.append(starts, len(ids)))


def _pack(columns: dict[str, np.ndarray], codes: pd.Index) -> bytes:
    """Compressed columns, of any lengths.

    Unsigned columns are words: those in `codes` are stored as their places there, the others are listed. Long
    signed columns are stored as numbers of their distinct values. All are split into their first bytes, second
    bytes and so on, since the higher ones are mostly alike.
    """
    words = [name for name, column in columns.items() if column.dtype == np.uint64]
    stored = {name: column for name, column in columns.items() if column.dtype == np.int32}
    if words:
        coded = pa.array(np.concatenate([columns[name] for name in words])).dictionary_encode()
        distinct = coded.dictionary.to_numpy()
        code = codes.get_indexer(distinct)
        other = np.flatnonzero(code < 0)
        other = other[np.argsort(distinct[other])]
        code[other] = len(codes) + np.arange(len(other))
        stored["other_words"] = distinct[other]
        numbers = code.astype(np.uint32)[coded.indices.to_numpy()]
        stored |= zip(words, np.split(numbers, np.cumsum([len(columns[name]) for name in words])[:-1]))
    for name, column in columns.items():
        if column.dtype == np.int64:
            coded = pa.array(column).dictionary_encode()
            stored[f"{name}_values"], stored[name] = coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.uint32)
    batch = pa.RecordBatch.from_arrays(
        [pa.array([column.view(np.uint8).reshape(len(column), -1).T.tobytes() if len(column) else b""], pa.large_binary())
         for column in stored.values()], names=[f"{name} {column.dtype}" for name, column in stored.items()])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes, codes: pd.Index) -> dict[str, np.ndarray]:
    """The columns; of a long signed one `c`, the numbers, and as `c_values` what they stand for."""
    batch = pa.ipc.open_stream(data).read_next_batch()
    columns = {}
    for label, column in zip(batch.schema.names, batch.columns):
        name, kind = label.split()
        split = np.frombuffer(column[0].as_buffer(), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
        columns[name] = np.ascontiguousarray(split.T).reshape(-1).view(kind)
    words = np.append(codes.to_numpy(), columns.pop("other_words"))
    return {name: words[column] if column.dtype == np.uint32 and f"{name}_values" not in columns else column
            for name, column in columns.items()}


def _joined(parts: list[dict[str, np.ndarray]], *names: str) -> list[np.ndarray]:
    """Columns of several tables; of no table, empty words."""
    return [np.concatenate([part[name] for part in parts]) if parts else np.empty(0, dtype=np.uint64) for name in names]


def _parcels(bucket: np.ndarray, kind: str, columns: dict[str, np.ndarray], codes: pd.Index) -> Iterator[pa.RecordBatch]:
    """One packed table for each bucket."""
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(order) else []
    for at in np.split(order, starts[1:]) if len(order) else []:
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(bucket[at[0]])], pa.int32()), pa.array([kind]),
             pa.array([_pack({name: column[at] for name, column in columns.items()}, codes)], pa.binary())],
            names=["bucket", "kind", "data"])


def _sequences(texts: DataFrame, codes: Broadcast) -> DataFrame:
    """The words of many (text, key) at a time, packed with the size and key of each text."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            words, sizes, keys = map(np.concatenate, zip(*held))
            data = _pack({"words": words, "sizes": sizes.astype(np.int32), "text": keys}, codes.value)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["data"])

        for batch in batches:
            keys = batch.column(1).to_numpy()
            for row, words in text_words(batch.column(0)):
                of, ends, sequence = _sequence(words)
                held.append((sequence, np.diff(ends, prepend=0), keys[row + of]))
                size += len(sequence)
                if size >= _PACKED:
                    yield packed()
                    held, size = [], 0
        if size:
            yield packed()

    return texts.mapInArrow(pack, "data binary")


def _read(batches: Iterator[pa.RecordBatch], codes: Broadcast) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for data in batch.column(0):
            yield _unpack(data.as_py(), codes.value)


def _recoded(sequences: DataFrame, old: Broadcast, new: Broadcast) -> DataFrame:
    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _read(batches, old):
            texts["text"] = texts.pop("text_values")[texts["text"]]
            yield pa.RecordBatch.from_arrays([pa.array([_pack(texts, new.value)], pa.binary())], names=["data"])

    return sequences.mapInArrow(recode, "data binary")


def _common_words(sequences: DataFrame, codes: Broadcast) -> dict[int, int]:
    """Counts of the words that make up one in _COMMON or more; there are never more than _COMMON."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _read(batches, codes):
            sequence = texts["words"]
            first, n = _distinct(sequence)
            often = n * _COMMON >= len(sequence)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(sequence[first[often]], _NONE).view(np.int64)), pa.array(np.append(n[often], len(sequence)))],
                names=["word", "n"])

    # Not more than _COMMON words of a chunk are common in it, and the total stands first.
    top = sequences.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(_COMMON + 1)
    counts = {row.word: row.n for row in top.collect()}
    total = counts.pop(int(_NONE), 0)
    return {word: n for word, n in counts.items() if n * _COMMON >= total}


def _coded_words(sequences: DataFrame, codes: Broadcast, work: Workspace) -> np.ndarray:
    """The words that make up one in _CODED or more; there are never more than _CODED."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _read(batches, codes):
            first, n = _distinct(texts["words"])
            yield pa.RecordBatch.from_arrays([pa.array(texts["words"][first].view(np.int64)), pa.array(n)], names=["word", "n"])

    counts = work.land(sequences.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    coded = counts.where(F.col("n") * _CODED >= total).orderBy(F.desc("n"), "word").select("word").toArrow()
    work.drop("counts")
    return coded["word"].to_numpy().view(np.uint64)


def _deal_runs(sequences: DataFrame, kind: str, number: int, shift: int, buckets: int, common: dict[int, int],
               codes: Broadcast) -> DataFrame:
    """Runs whose third word is in a slice, packed for the bucket of that word."""
    often = np.array(list(common), dtype=np.uint64)

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        runs = np.concatenate([r for _, r in held], axis=1)
        order = np.argsort(runs[2])  # equal words compress well
        columns = {f"w{k}": runs[k - 1][order] for k in range(1, ORDER + 1)}
        if kind == "judged":
            columns["text"] = np.concatenate([keys for keys, _ in held])[order]
        part = np.where(np.isin(columns["w3"], often), columns["w2"] % np.uint64(_PARTS), np.uint64(0))
        yield from _parcels(((columns["w3"] + part) % np.uint64(buckets)).astype(np.int64), kind, columns, codes.value)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for texts in _read(batches, codes):
            third, runs = _runs(texts["words"], number, shift)
            text = np.searchsorted(np.cumsum(texts["sizes"]), third, "right")
            held.append((texts["text_values"][texts["text"][text]], runs))
            size += len(third)
            if size >= _PACKED:
                yield from packed(held)
                held, size = [], 0
        if size:
            yield from packed(held)

    return sequences.mapInArrow(deal, _PARCELS)


def _id(*words: np.ndarray) -> np.ndarray:
    """One hash for each run of words."""
    return reduce(lambda left, word: mix(left * np.uint64(3) + word), words)


def _count_runs(runs: list[np.ndarray]) -> list[tuple[list[np.ndarray], np.ndarray]]:
    """(words, count) of the distinct runs of four and three words, and of pairs.

    Runs of four are counted themselves, shorter ones by the distinct words before them.
    """
    levels = []
    for _ in range(ORDER - 1):
        first, n = _distinct(_id(*runs))
        levels.append(([word[first] for word in runs], n))
        runs = levels[-1][0][1:]
    return levels


def _summary(n: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4, how many there are, and their sum."""
    return np.append(np.bincount(np.minimum(n, 5), minlength=6)[1:5], [len(n), n.sum()]).astype(np.int64)


def _summaries(*levels: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays(
        [pa.array([-1], pa.int32()), pa.array(["summary"]), pa.array([np.concatenate([_summary(n) for n in levels]).astype("<i8").tobytes()])],
        names=["bucket", "kind", "data"])


def _count_slice(buckets: int, codes: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count runs of trusted text; passes on pairs of words, dealt by the second."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_unpack(data.as_py(), codes.value) for batch in batches for data in batch.column(2)]
        if parts:
            fours, threes, ((before, word), n) = _count_runs(_joined(parts, "w1", "w2", "w3", "w4"))
            yield from _summaries(fours[1], threes[1])
            order = np.argsort(before)
            yield from _parcels((word[order] % np.uint64(buckets)).astype(np.int64), "pairs",
                                {"before": before[order], "word": word[order], "n": n[order].astype(np.int32)}, codes.value)
    return count


def _merge_pairs(batches: Iterator[pa.RecordBatch], shift: int, codes: Broadcast) -> Iterator[pa.RecordBatch]:
    """Add up equal pairs, and count the distinct words before each word; dealt by the slice of the pair's first word."""
    parts = [_unpack(data.as_py(), codes.value) for batch in batches for data in batch.column(2)]
    if not parts:
        return
    before, word, n = _joined(parts, "before", "word", "n")
    _, first, same = np.unique(_id(before, word), return_index=True, return_inverse=True)
    before, word, n = before[first], word[first], np.bincount(same, n).astype(np.int64)
    words, at, befores = np.unique(word, return_inverse=True, return_counts=True)
    yield from _summaries(n, befores)
    # A word's own count goes where it comes third. The end never does; it is counted with the start, which comes third once a text.
    before = np.append(before, np.where(words == _END, _START, words))
    order = np.argsort(before)
    yield from _parcels(_slice_of(before[order], shift).astype(np.int64), "known", {
        "before": before[order], "word": np.append(word, np.full(len(words), _NONE))[order],
        "n": np.append(n, np.zeros(len(words), dtype=np.int64))[order].astype(np.int32),
        "befores": np.append(befores[at], befores)[order].astype(np.int32)}, codes.value)


def _taken(summary: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2, and 3 or more."""
    of = [int(n) for n in summary[:4]]
    # With too few n-grams to estimate from, discounts fall back to a half of the least count.
    y = of[0] / (of[0] + 2 * of[1]) if all(of) else 0
    # Something is always left for unknown words.
    return np.array([0.0] + [min(c, max(0.01, c - (c + 1) * y * of[c] / of[c - 1])) if y else c / 2 for c in (1, 2, 3)])


@dataclass
class Model:
    """What is kept of trusted text: its words in order, the pairs of its words, and discounts by length of run."""

    words: DataFrame
    pairs: DataFrame
    taken: dict[int, np.ndarray]
    total: int  # distinct pairs
    unknown: float  # probability of a word that was never counted
    shift: int  # of the slices
    codes: Broadcast  # of words, in packed tables
    work: Workspace


def _buckets(texts: DataFrame) -> int:
    """Tasks for one slice."""
    spark = texts.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)


def train(trusted: DataFrame, work: Workspace, text_col: str = "text") -> Model:
    """Count all of `trusted`.

    The highest order counts n-grams; lower ones count the distinct words that an
    n-gram follows. A word that was never counted is as likely as any other such word.
    """
    context = trusted.sparkSession.sparkContext
    uncoded = context.broadcast(pd.Index(np.empty(0, dtype=np.uint64)))
    listed = work.land(_sequences(trusted.select(F.col(text_col).cast("string"), F.lit(0).cast("bigint")), uncoded), "listed")
    codes = context.broadcast(pd.Index(_coded_words(listed, uncoded, work)))
    words = work.land(_recoded(listed, uncoded, codes), "words")
    work.drop("listed")
    buckets, common = _buckets(words), _common_words(words, codes)
    shift = _even_shift(common)
    counted = [work.land(_deal_runs(words, "counted", k, shift, buckets, common, codes).repartitionById(buckets, "bucket")
                         .mapInArrow(_count_slice(buckets, codes), _PARCELS), f"counted{k}") for k in range(SLICES)]
    counted = reduce(DataFrame.union, counted)
    merge = partial(_merge_pairs, shift=shift, codes=codes)
    pairs = work.land(counted.where("kind = 'pairs'").repartitionById(buckets, "bucket").mapInArrow(merge, _PARCELS), "pairs")

    def summed(table: DataFrame) -> np.ndarray:
        rows = table.where("kind = 'summary'").select("data").toLocalIterator()
        return sum((np.frombuffer(row.data, dtype="<i8") for row in rows), np.zeros(12, dtype=np.int64)).reshape(2, 6)

    (fours, threes), (twos, ones) = summed(counted), summed(pairs)
    work.drop(*[f"counted{k}" for k in range(SLICES)])
    taken = {4: _taken(fours), 3: _taken(threes), 2: _taken(twos), 1: _taken(ones)}
    known, total = int(ones[4]), int(ones[5])
    freed = taken[1][1] * ones[0] + taken[1][2] * ones[1] + taken[1][3] * (known - ones[0] - ones[1])
    return Model(words, pairs, taken, total, float(freed / total / (known + 1)) if total else 1.0, shift, codes, work)


class _Values:
    """A number for each of many hashes, and 0 or another one for all others."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, other: float = 0.0):
        self.ids = pd.Index(ids)
        if not self.ids.is_unique:  # hashes of different runs may be equal, if hardly ever
            first = ~self.ids.duplicated()
            self.ids, values = self.ids[first], values[first]
        self.values = np.append(values, other)

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.values[self.ids.get_indexer(ids)]  # unknown ones are at -1


def _level(words: list[np.ndarray], n: np.ndarray, taken: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, _Values, _Values]:
    """(probability of each run's last word, what knowing the run adds to its logarithm, what knowing the words before it adds).

    `lower` is the probability given one word less.
    """
    at, context = pd.factorize(_id(*words[:-1]))
    less = taken[np.minimum(n, 3)]
    total = np.bincount(at, n, len(context))
    back = np.bincount(at, less, len(context)) / total
    backed = back[at] * lower
    p = (n - less) / total[at] + backed
    return p, _Values(_id(*words), np.log(p / backed)), _Values(context, np.log(back))


def _judge_slice(taken: dict[int, np.ndarray], total: int, unknown: float,
                 codes: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the model of a bucket's runs, then sum up by text what it says of them."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parcels = {"counted": [], "known": [], "judged": []}
        for batch in batches:
            for kind, data in zip(batch.column(1).to_pylist(), batch.column(2)):
                parcels[kind].append(data.as_py())
        if not parcels["judged"]:
            return
        before, word, n, befores = _joined([_unpack(data, codes.value) for data in parcels["known"]], "before", "word", "n", "befores")
        p = (befores - taken[1][np.minimum(befores, 3).astype(np.int64)]) / max(total, 1) + unknown
        single = word == _NONE
        words = _Values(before[single], np.log(p[single]), float(np.log(unknown)))
        pairs = [before[~single], word[~single]]
        p, *values = _level(pairs, n[~single].astype(np.int64), taken[2], p[~single])
        levels, lower = [values], _Values(_id(*pairs), p)
        fours, threes, _ = _count_runs(_joined([_unpack(data, codes.value) for data in parcels["counted"]], "w1", "w2", "w3", "w4"))
        for k, (runs, n) in ((3, threes), (4, fours)):
            p, *values = _level(runs, n, taken[k], lower.of(_id(*runs[1:])))
            levels.append(values)
            lower = _Values(_id(*runs), p)
        for data in parcels["judged"]:
            run = _unpack(data, codes.value)
            value = words.of(run["w3"])
            at = np.arange(len(value))
            for k, (known, context) in enumerate(levels, 2):
                before = _id(*[run[f"w{j}"][at] for j in range(ORDER - k + 1, ORDER)])
                seen = context.of(before)
                value[at] += seen
                # Words that never came before another don't do so after more words either.
                at, before = at[seen != 0], before[seen != 0]
                value[at] += known.of(_id(before, run[f"w{ORDER}"][at]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(run["text_values"]), pa.array(-np.bincount(run["text"], value)), pa.array(np.bincount(run["text"]))],
                names=["key", "total", "size"])
    return judge


def _deal_pairs(model: Model, number: int, buckets: int, common: dict[int, int]) -> DataFrame:
    """The known pairs of a slice for the bucket of their first word, or for all buckets that share a common one."""
    often, codes = np.array(list(common), dtype=np.uint64), model.codes

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(2):
                pairs = _unpack(data.as_py(), codes.value)
                shared = np.flatnonzero(np.isin(pairs["before"], often))
                parts = min(_PARTS, buckets)
                at = np.concatenate([np.arange(len(pairs["before"])), np.tile(shared, parts - 1)])
                part = np.concatenate([np.zeros(len(pairs["before"]), dtype=np.uint64), np.repeat(np.arange(1, parts, dtype=np.uint64), len(shared))])
                bucket = (pairs["before"][at] + part) % np.uint64(buckets)
                yield from _parcels(bucket.astype(np.int64), "known", {name: column[at] for name, column in pairs.items()}, codes.value)

    return model.pairs.where((F.col("kind") == "known") & (F.col("bucket") == number)).mapInArrow(deal, _PARCELS)


def add_cost(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Negative log probability of each text, as (id, columns of `keep`..., total, size).

    `size` counts its words and its end. Rows with equal ids count as one text.
    A text without any word has nulls.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.xxhash64(id_col).alias("key"))
    work, codes = model.work, model.codes
    texts = work.land(_sequences(texts, codes), "texts")
    buckets, common = _buckets(texts), _common_words(texts, codes)
    judge = _judge_slice(model.taken, model.total, model.unknown, codes)
    parts = []
    for k in range(SLICES):
        runs = (_deal_runs(model.words, "counted", k, model.shift, buckets, common, codes)
                .union(_deal_runs(texts, "judged", k, model.shift, buckets, common, codes))
                .union(_deal_pairs(model, k, buckets, common)))
        judged = runs.repartitionById(buckets, "bucket").mapInArrow(judge, "key bigint, total double, size bigint")
        parts.append(work.land(judged.groupBy("key").agg(F.sum("total").alias("total"), F.sum("size").alias("size")),
                               f"judged{k}"))
    costs = reduce(DataFrame.union, parts).groupBy("key").agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
    named = docs.select(F.col(id_col), *[F.col(c) for c in keep], F.xxhash64(id_col).alias("_key"))
    return named.join(costs.hint("merge"), F.col("_key") == F.col("key"), "left").drop("_key", "key")


def classify(docs: DataFrame, trusted: DataFrame, *, quantile: float = 0.99, slack: float = 1.3, spread: float = 4.0,
             prior: int = 20, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Accept texts that read like those of the documents named in `trusted` (id).

    The model is trained on the trusted documents but for one in HELD_OUT. A
    language's threshold is the `quantile` of these others' perplexity, times
    `slack`; a language without any, or a null one, takes the threshold of all.
    None is below `spread` times their average: trusted texts that are much alike
    don't show how far good text varies.
    Each text is joined by `prior` words of average cost, so that a few words
    are no ground for a verdict. A text without words is rejected. If no document
    is trusted, every text with words is accepted. Repeated rows are judged alike.

    Returns id, language, perplexity, threshold and kept.
    """
    work = Workspace(docs.sparkSession, "quality")
    # The trusted ids grow with the corpus, so they are never broadcast.
    names = trusted.select(F.col(id_col)).distinct().withColumn("_held", F.pmod(F.xxhash64(id_col), F.lit(HELD_OUT)) == 0)
    counted = docs.join(names.where("not _held").hint("merge"), id_col, "left_semi").select(text_col)
    model = train(counted, work, text_col)
    costs = work.land(add_cost(docs, model, id_col=id_col, text_col=text_col, keep=(lang_col,))
                      .select(id_col, F.col(lang_col).alias("_lang"), "total", "size"), "costs")
    work.drop("words", "texts", "pairs", *[f"judged{k}" for k in range(SLICES)])
    known = costs.join(names.hint("merge"), id_col).where("size > 0")
    # So few may be trusted that none is held out.
    held = known.where("_held") if known.where("_held").limit(1).count() else known
    mean = held.agg(F.sum("total") / F.sum("size")).first()[0] or 0.0
    cost = (F.col("total") + prior * mean) / (F.col("size") + prior)
    limit = F.percentile_approx(cost, quantile, 10_000).alias("_limit")
    # One row per language, however many documents there are.
    by_lang = held.where("_lang is not null").groupBy("_lang").agg(limit)
    overall = held.agg(limit).first()[0]
    limit = F.coalesce("_limit", F.lit(overall).cast("double")) + float(np.log(slack))
    limit = F.when(limit.isNotNull(), F.greatest(limit, F.lit(mean + float(np.log(spread)))))
    judged = costs.join(F.broadcast(by_lang), "_lang", "left").withColumn("_cost", cost).withColumn("_limit", limit)
    return judged.select(id_col, F.col("_lang").alias(lang_col), F.exp("_cost").alias("perplexity"), F.exp("_limit").alias("threshold"),
                         (F.col("_cost").isNotNull() & (F.col("_limit").isNull() | (F.col("_cost") <= F.col("_limit")))).alias("kept"))
