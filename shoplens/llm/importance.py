"""Select documents that read like a target text, by importance resampling.

Texts are bags of hashed word n-grams. A bucket's gain is the log ratio of its
share of the target text to its share of the corpus; a document weighs the mean
gain of its n-grams. Seeded Gumbel noise turns the highest weights into a draw
without replacement. The n-grams are made by Arrow's kernels, a few megabytes
of text at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.workspace import Workspace

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
_BETWEEN_WORDS = r"[\x00-/:-`{-\x7f]+"
CHUNK_BYTES = 4 << 20


def _chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive rows of about CHUNK_BYTES of text; a longer text is a chunk of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        yield texts.slice(row, end - row)
        row = end


def _features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket) of each run of 1 to `longest` words, and the number of words of each row."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), _BETWEEN_WORDS)
    words, row = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)  # a separator at either end leaves an empty one
    coded = words.filter(real).dictionary_encode()
    row = row.filter(real).to_numpy().astype(np.int64)
    index = coded.indices.to_numpy().astype(np.int64)
    following = [b" " + word.encode() for word in coded.dictionary.to_pylist()]

    # Equal runs have equal codes; a run's checksum goes on from that of the run without its last word.
    code, sums = index, np.array([crc32(word[1:]) for word in following], dtype=np.int64)
    rows, found = [row], [sums[code] % buckets]
    for length in range(2, longest + 1):
        whole = row[length - 1:] == row[:len(row) - length + 1]
        pairs = code[:-1] * len(following) + index[length - 1:]
        code = np.full(len(pairs), -1)
        distinct, code[whole] = np.unique(pairs[whole], return_inverse=True)
        shorter, last = np.divmod(distinct, max(1, len(following)))
        sums = np.array([crc32(following[w], s) for w, s in zip(last.tolist(), sums[shorter].tolist())], dtype=np.int64)
        rows.append(row[length - 1:][whole])
        found.append(sums[code[whole]] % buckets)
    return np.concatenate(rows), np.concatenate(found), np.bincount(row, minlength=len(texts))


def count_buckets(texts: DataFrame, longest: int = 2, buckets: int = 10_000, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. Each task sends one sum per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for chunk in _chunks(batch.column(0).fill_null("")):
                total += np.bincount(_features(chunk, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = texts.select(F.col(text_col).cast("string")).mapInArrow(run, "bucket bigint, n bigint")
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares, rounded down."""
    k, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + k) / ((s + 1) * (t_all + k))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 2, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight): the mean gain of each text's n-grams, rounded down; 0 without any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for chunk in _chunks(batch.column(1).fill_null("")):
                row, bucket, n_words = _features(chunk, longest, len(gains))
                n = np.bincount(row, minlength=len(chunk))
                total = np.bincount(row, gains.take(bucket), minlength=len(chunk)).astype(np.int64)  # exact: whole numbers
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(chunk)), *map(pa.array, (n_words, n, total // np.maximum(n, 1)))],
                    names=[id_col, "n_words", "n_features", "weight"])
                first += len(chunk)

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, *, percent: int = 25, min_words: int = 20, seed: int = 7,
             longest: int = 2, buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw `percent` of the documents with `min_words` or more, those most like `target` the likeliest.

    Returns id, n_features, weight, score and rank for every row of `docs`:
    ranks run from 1 at the highest score, equal scores by the smaller id, and
    are null for what isn't drawn. A null text has no n-grams. A row with a null
    id has no score and is never drawn, nor counted among those to draw from.
    Repeated rows take part each. Without target text all gains are nearly
    alike, and the draw is random. Other columns of `docs` are ignored.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets, text_col), count_buckets(target, longest, buckets, text_col))
    weighed = weigh(docs, gains, longest, id_col=id_col, text_col=text_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / float(2 ** 32)
    scored = Workspace(docs.sparkSession, "importance").land(
        weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")

    # Scores are whole numbers within some tens of thousands, so their counts stay small on any corpus.
    fit = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = scored.where(fit).groupBy("score").count().select(
        F.col("score").alias("_score"), F.coalesce(F.sum("count").over(above), F.lit(0)).alias("_above"))
    drawn = scored.where(fit).count() * percent // 100
    last = places.where(F.col("_above") < drawn).agg(F.min("_score")).first()[0]
    reached = F.coalesce(fit & (F.col("score") >= F.lit(last).cast("bigint")), F.lit(False))
    equal = Window.partitionBy("score").orderBy(id_col, "n_features")
    rank = F.col("_above") + F.row_number().over(equal)
    ranked = scored.where(reached).join(F.broadcast(places), F.col("score") == F.col("_score")).withColumn(
        "rank", F.when(rank <= drawn, rank))
    rest = scored.where(~reached).withColumn("rank", F.lit(None).cast("bigint"))
    columns = [id_col, "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionAll(rest.select(*columns))
